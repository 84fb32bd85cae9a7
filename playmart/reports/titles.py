"""Song popularity reports: top titles, weekly charts, trending songs and the long tail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.sequences import SkewAwareGroups, with_running_sums
from playmart.plans.star import with_copies
from playmart.sources.scratch import materialize


def plays_by_title(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays and distinct played songs per title. Plays are pre-aggregated by song to avoid join skew."""
    return (
        _count_plays_per_song(plays)
        .join(songs.selectExpr("s_song_id AS song_id", "s_title"), "song_id")
        .groupBy("s_title")
        .agg(F.expr("sum(play_count) AS play_count"), F.expr("count(*) AS song_count"))
    )


def top_titles(plays: DataFrame, songs: DataFrame, limit: int = 1) -> DataFrame:
    """Return the most played titles, breaking ties by ascending title."""
    counts = plays_by_title(plays, songs).select("s_title", "play_count")
    return counts.orderBy(F.desc("play_count"), F.asc_nulls_last("s_title")).limit(
        limit
    )


def weekly_chart(plays: DataFrame, size: int = 40) -> DataFrame:
    """Return each week's top songs, with their previous week's rank (even if off the chart) and weeks on the chart."""
    counts = materialize(
        _count_plays_per_song(
            plays, "trunc(CAST(p_start_time AS date), 'week') AS week_start"
        )
    )
    song_window = "OVER (PARTITION BY song_id ORDER BY week_start)"
    return (
        SkewAwareGroups.of(counts, ["week_start"])
        .with_row_number([F.desc("play_count"), "song_id"], "position")
        .rows()
        .selectExpr(
            "*",
            f"if(lag(week_start) {song_window} = week_start - 7, lag(position) {song_window}, NULL) AS previous_rank",
            f"count_if(position <= {size}) {song_window} AS weeks_on_chart",
        )
        .where(f"position <= {size}")
        .selectExpr(
            "week_start",
            "int(position) AS chart_rank",
            "song_id",
            "play_count",
            "previous_rank",
            "weeks_on_chart",
        )
    )


def trending_songs(
    plays: DataFrame, min_plays: int = 5, factor: int = 3, days: int = 7
) -> DataFrame:
    """Find dates on which a song had at least ``factor`` times its average plays over the previous ``days`` days.

    The first ``days`` days of data are excluded because they have no complete baseline.
    """
    daily_counts = materialize(
        with_copies(plays)
        .groupBy(
            F.expr("p_song_id AS song_id"),
            F.expr("CAST(p_start_time AS date) AS play_date"),
        )
        .agg(
            F.expr("sum(p_copies) AS play_count"),
            F.expr("count(DISTINCT p_user_id) AS listeners"),
        )
    )
    first_day = daily_counts.select(F.min("play_date")).scalar()
    lookback_window = (
        Window.partitionBy("song_id")
        .orderBy(F.unix_date("play_date"))
        .rangeBetween(-days, -1)
    )
    return (
        daily_counts.withColumn(
            "prior_plays",
            F.coalesce(F.sum("play_count").over(lookback_window), F.lit(0)),
        )
        .where(
            f"play_count >= {min_plays} AND {days} * play_count >= {factor} * prior_plays"
        )
        .where(F.datediff("play_date", first_day) >= days)
        .select("song_id", "play_date", "play_count", "prior_plays", "listeners")
        .withColumn("growth", F.expr(f"try_divide({days} * play_count, prior_plays)"))
    )


def long_tail(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Rank all songs by play count, including unplayed songs, and add the cumulative share of plays."""
    counts = materialize(
        _count_plays_per_song(plays)
        .union(songs.selectExpr("s_song_id", "0L"))
        .groupBy("song_id")
        .agg(F.expr("sum(play_count) AS play_count"))
    )
    sum_exprs = {"song_rank": "1", "cumulative_share": "play_count"}
    ranked = with_running_sums(counts, [F.desc("play_count"), "song_id"], sum_exprs)
    total_plays = counts.select(F.sum("play_count")).scalar()
    return ranked.withColumn(
        "cumulative_share", F.try_divide("cumulative_share", total_plays)
    )


def _count_plays_per_song(plays: DataFrame, *period_exprs: str) -> DataFrame:
    group_keys = map(F.expr, ["p_song_id AS song_id", *period_exprs])
    return (
        with_copies(plays)
        .groupBy(*group_keys)
        .agg(F.expr("sum(p_copies) AS play_count"))
    )
