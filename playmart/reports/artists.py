"""Artist reports: monthly metrics, royalty shares, rankings by location and geographic origins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import floor_degrees
from playmart.operators.merging import union_all
from playmart.operators.ranking import top_per_group
from playmart.operators.skew import skew_join
from playmart.plans.star import with_copies
from playmart.sources.scratch import materialize

_MONTH_START_SQL = "trunc(CAST(p_start_time AS date), 'month') AS month_start"
_PARTS_PER_FEE = 10**8


def monthly_report(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Report plays, paid plays, songs, listeners, new listeners and play share per month and artist.

    Grouping sets aggregate plays in one pass to a row per listener and a row per song, each with the other ID null.
    Counting those rows gives both distinct counts. A listener is new in the first month they play the artist.
    """
    group_keys = ["month_start", "artist_id"]
    first_month_sql = (
        "min(month_start) OVER (PARTITION BY artist_id, p_user_id, p_song_id)"
    )
    report = materialize(
        with_copies(plays)
        .selectExpr("*", _MONTH_START_SQL, "p_artist_id AS artist_id")
        .groupingSets(
            [[*group_keys, "p_user_id"], [*group_keys, "p_song_id"]],
            *group_keys,
            "p_user_id",
            "p_song_id",
        )
        .agg(
            F.expr("sum(p_copies) AS plays"),
            F.expr("sum(if(p_level = 'paid', p_copies, 0)) AS paid"),
        )
        .selectExpr(
            "*",
            "p_user_id IS NOT NULL AS is_listener",
            f"month_start = {first_month_sql} AS is_first",
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(plays) FILTER (WHERE is_listener) AS play_count"),
            F.expr("sum(paid) FILTER (WHERE is_listener) AS paid_plays"),
            F.expr("count(p_song_id) AS song_count"),
            F.expr("count_if(is_listener) AS listeners"),
            F.expr("count_if(is_listener AND is_first) AS new_listeners"),
        )
    )
    monthly_totals = report.groupBy("month_start").agg(
        F.expr("sum(play_count) AS month_plays")
    )
    return (
        report.join(
            artists.selectExpr("a_artist_id AS artist_id", "a_name AS artist_name"),
            "artist_id",
        )
        .join(
            F.broadcast(monthly_totals), "month_start"
        )  # Safe to broadcast: at most one row per month.
        .selectExpr(
            *group_keys,
            "artist_name",
            *report.columns[2:],
            "play_count / month_plays AS play_share",
        )
    )


def royalty_shares(plays: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of paying listeners' fees under two royalty models.

    ``pooled_share`` (pro rata) allocates all fees by paid plays, so a venue that streams all day can outweigh hundreds
    of listeners. ``listener_share`` (user-centric) splits each listener's fee among the artists they played. Fees are
    split into integer units so that sums do not depend on aggregation order.
    """
    user_artist_plays = materialize(
        with_copies(plays)
        .where("p_level = 'paid'")
        .groupBy(
            F.expr(_MONTH_START_SQL), F.expr("p_artist_id AS artist_id"), "p_user_id"
        )
        .agg(F.expr("sum(p_copies) AS plays"))
    )
    user_totals = user_artist_plays.groupBy("month_start", "p_user_id").agg(
        F.expr("sum(plays) AS payer_plays")
    )
    monthly_totals = user_totals.groupBy("month_start").agg(
        F.expr("sum(payer_plays) AS month_plays"), F.expr("count(*) AS fees")
    )
    return (
        skew_join(user_artist_plays, user_totals, ["month_start", "p_user_id"])
        .groupBy("month_start", "artist_id")
        .agg(
            F.expr("sum(plays) AS paid_plays"),
            F.expr("count(*) AS paying_listeners"),
            F.expr(
                f"sum(floor(plays / payer_plays * {_PARTS_PER_FEE})) / {_PARTS_PER_FEE} AS own_fees"
            ),
        )
        .join(
            F.broadcast(monthly_totals), "month_start"
        )  # Safe to broadcast: at most one row per month.
        .selectExpr(
            "month_start",
            "artist_id",
            "paid_plays",
            "paying_listeners",
            "paid_plays / month_plays AS pooled_share",
            "own_fees / fees AS listener_share",
        )
    )


def top_by_location(plays: DataFrame, limit: int = 5) -> DataFrame:
    """Return each location's top artists by listener count. ``lift`` is the ratio of local to overall play share."""
    location_stats = materialize(
        with_copies(plays)
        .where("p_location != ''")
        .groupBy(
            F.expr("p_location AS play_location"), F.expr("p_artist_id AS artist_id")
        )
        .agg(
            F.expr("count(DISTINCT p_user_id) AS listeners"),
            F.expr("sum(p_copies) AS play_count"),
        )
    )
    order_by = [F.desc("listeners"), F.desc("play_count"), "artist_id"]
    top_artists = top_per_group(
        location_stats, ["play_location"], order_by, limit, "artist_rank"
    ).join(
        location_stats.groupBy("play_location").agg(
            F.expr("sum(play_count) AS location_plays")
        ),
        "play_location",
    )
    artist_totals = location_stats.groupBy("artist_id").agg(
        F.expr("sum(play_count) AS artist_plays")
    )
    return (
        skew_join(top_artists, artist_totals, ["artist_id"])
        .withColumn("all_plays", location_stats.select(F.sum("play_count")).scalar())
        .withColumn(
            "lift", F.expr("(play_count / location_plays) / (artist_plays / all_plays)")
        )
        .select(
            "play_location",
            "artist_rank",
            "artist_id",
            "listeners",
            "play_count",
            "lift",
        )
    )


def origin_map(
    plays: DataFrame, artists: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Count artists, plays and listeners per grid cell. Artists without valid coordinates share a null cell."""

    def build_cell_corner_sql(axis: str) -> str:
        has_coordinates = "latitude IS NOT NULL AND longitude IS NOT NULL"
        return f"if({has_coordinates}, {axis} - pmod({axis}, {cell_degrees}), NULL) AS cell_{axis}"

    artist_cells = artists.withColumns(
        {
            "latitude": floor_degrees("a_latitude", 90),
            "longitude": floor_degrees("a_longitude", 180),
        }
    ).selectExpr(
        "a_artist_id AS p_artist_id",
        build_cell_corner_sql("latitude"),
        build_cell_corner_sql("longitude"),
    )
    plays_with_cells = skew_join(
        with_copies(plays).select("p_artist_id", "p_user_id", "p_copies"),
        artist_cells,
        ["p_artist_id"],
    )
    return (
        union_all([plays_with_cells, artist_cells])
        .groupBy("cell_latitude", "cell_longitude")
        .agg(
            F.expr("count_if(p_copies IS NULL) AS artist_count"),
            F.expr("coalesce(sum(p_copies), 0) AS play_count"),
            F.expr("count(DISTINCT p_user_id) AS listeners"),
        )
    )
