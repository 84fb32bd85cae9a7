"""Audience reports: user summaries, subscription history, segments, active users and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import event_date, event_time, event_week
from playmart.functions.values import all_not_null
from playmart.operators.merging import union_all
from playmart.operators.sequences import SkewAwareGroups, with_running_sums
from playmart.operators.skew import skew_join
from playmart.plans.star import with_copies
from playmart.sources.scratch import checkpoint

# Fold over the sorted day numbers, tracking the previous day, the current streak and the longest streak.
_LONGEST_STREAK_SQL = """aggregate(
    sort_array(collect_list(day)),
    struct(int(NULL) AS last, 0L AS run, 0L AS longest),
    (seen, next) -> struct(next AS last, if(next = seen.last + 1, seen.run + 1, 1L) AS run,
                           greatest(seen.longest, seen.run) AS longest),
    seen -> greatest(seen.longest, seen.run))"""


def listening_summary(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize each user's plays, songs, active days, longest daily streak, first and last play, and top artist.

    Plays are pre-aggregated in one pass by (user, song), (user, day) and (user, artist). Only a user's distinct
    days are collected into an array, so its size is bounded by the date range.
    """
    dimensions = ["p_song_id", "day", "p_artist_id"]
    plays_by_dimension = (
        with_copies(plays)
        .selectExpr(
            "*", "p_user_id AS user_id", "unix_date(CAST(p_start_time AS date)) AS day"
        )
        .groupingSets(
            [["user_id", dimension] for dimension in dimensions], "user_id", *dimensions
        )
        .agg(
            F.expr("sum(p_copies) AS plays"),
            F.expr("min(p_start_time) AS first_play"),
            F.expr("max(p_start_time) AS last_play"),
        )
    )
    artist_filter = "FILTER (WHERE p_artist_id IS NOT NULL)"
    return (
        union_all([plays_by_dimension, users.selectExpr("u_user_id AS user_id")])
        .groupBy("user_id")
        .agg(
            F.expr("sum(nvl2(day, plays, 0)) AS play_count"),
            F.expr("count(p_song_id) AS song_count"),
            F.expr("count(day) AS active_days"),
            F.expr(f"{_LONGEST_STREAK_SQL} AS longest_streak"),
            F.expr("min(first_play) AS first_play"),
            F.expr("max(last_play) AS last_play"),
            F.expr(
                f"(min(struct(-plays, p_artist_id)) {artist_filter}).p_artist_id AS top_artist_id"
            ),
            F.expr(f"coalesce(max(plays) {artist_filter}, 0) AS top_artist_plays"),
        )
    )


def audience_cube(plays: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays and exact distinct listeners by gender, level and song decade, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask (gender = 4, level = 2, decade = 1), which distinguishes subtotals
    from null values.
    """
    decades = songs.selectExpr(
        "s_song_id AS p_song_id",
        "if(s_year > 0, s_year - s_year % 10, NULL) AS song_decade",
    )
    weighted_plays = with_copies(plays).selectExpr(
        "p_song_id", "p_user_id", "p_level AS play_level", "p_copies"
    )
    return (
        skew_join(weighted_plays, decades, ["p_song_id"])
        .groupBy("p_user_id", "play_level", "song_decade")
        .agg(F.expr("sum(p_copies) AS plays"))
        .join(
            users.selectExpr("u_user_id AS p_user_id", "u_gender AS gender"),
            "p_user_id",
        )
        .cube("gender", "play_level", "song_decade")
        .agg(
            F.expr("int(grouping_id()) AS rolled_up"),
            F.expr("sum(plays) AS play_count"),
            F.expr("count(DISTINCT p_user_id) AS listeners"),
        )
        .select(
            "rolled_up",
            "gender",
            "play_level",
            "song_decade",
            "play_count",
            "listeners",
        )
    )


def level_history(events: DataFrame) -> DataFrame:
    """Build each user's subscription history (SCD Type 2) as numbered periods with no gaps or overlaps.

    When events share a timestamp, the last one by session ID, item in session and level is used.
    """
    order_cols = ["se_ts", "se_sessionid", "se_iteminsession", "user_level"]
    valid_events = events.where(
        all_not_null("se_userid", "se_ts", "se_level")
    ).selectExpr("se_userid AS user_id", *order_cols[:-1], "se_level AS user_level")
    periods = (
        SkewAwareGroups.of(valid_events, ["user_id"], copies_matter=False)
        .with_next(order_cols, "se_ts", "next_ts")
        .where("next_ts IS DISTINCT FROM se_ts")
        .with_previous(["se_ts"], "user_level", "level_before")
        .where("level_before IS DISTINCT FROM user_level")
        .with_row_number(["se_ts"], "period_no")
        .with_next(["se_ts"], "se_ts", "end_ts")
    )
    return periods.rows().select(
        "user_id",
        F.expr("int(period_no) AS period_no"),
        "user_level",
        event_time("se_ts").alias("valid_from"),
        event_time("end_ts").alias("valid_to"),
        F.expr("end_ts IS NULL AS is_current"),
    )


def subscriber_movements(events: DataFrame) -> DataFrame:
    """Count upgrades, downgrades and end-of-day paying users for each day with a paid subscription change.

    ``first_seen_paying`` counts the users whose first known level is 'paid'. A user counts as paying until
    an event shows another level.
    """
    unpivot_expr = """stack(2, CAST(valid_from AS date), if(period_no = 1, 'first_seen_paying', 'upgrades'),
                            CAST(valid_to AS date), 'downgrades') AS (movement_date, kind)"""
    movement_kinds = ("first_seen_paying", "upgrades", "downgrades")
    daily = (
        level_history(events)
        .where("user_level = 'paid'")
        .selectExpr(unpivot_expr)
        .where(all_not_null("movement_date"))
        .groupBy("movement_date")
        .agg(
            *[F.expr(f"count_if(kind = '{kind}') AS {kind}") for kind in movement_kinds]
        )
    )
    return with_running_sums(
        daily,
        ["movement_date"],
        {"paying_users": "first_seen_paying + upgrades - downgrades"},
    )


def rolling_active_users(
    events: DataFrame, week: int = 7, month: int = 28
) -> DataFrame:
    """Compute exact daily, weekly and monthly active users (DAU/WAU/MAU), including days with no activity.

    Each user is counted once per date, based on their most recent active day, so an active day spans the dates
    up to the user's next one. Users are aggregated by day and span first, and only those counts are exploded
    across dates.
    """
    user_window = "OVER (PARTITION BY se_userid ORDER BY day)"
    spans = checkpoint(
        _get_active_periods(events, event_date("se_ts").alias("day"))
        .selectExpr(
            "day",
            f"least(datediff(lead(day) {user_window}, day), {max(week, month)}) AS span",
            f"lag(day) {user_window} IS NULL AS is_new",
        )
        .groupBy("day", "span", "is_new")
        .agg(F.expr("count(*) AS users"))
    )
    conditions = {
        "daily_users": "age = 0",
        "weekly_users": f"age < {week}",
        "monthly_users": f"age < {month}",
        "new_users": "age = 0 AND is_new",
    }
    counts = (
        spans.selectExpr("*", "explode(sequence(0, span - 1)) AS age")
        .groupBy(F.expr("day + age AS activity_date"))
        .agg(
            *[
                F.expr(f"sum(if({condition}, users, 0)) AS {name}")
                for name, condition in conditions.items()
            ]
        )
    )
    return (
        spans.selectExpr(
            "min(day) AS first_day", "datediff(max(day), min(day)) AS days"
        )
        .selectExpr("first_day", "explode(sequence(0, days)) AS age")
        .selectExpr("first_day + age AS activity_date")
        .join(counts, "activity_date", "left")
        .fillna(0)
        .withColumn("stickiness", F.expr("try_divide(daily_users, monthly_users)"))
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    cohort_activity = checkpoint(
        _get_active_periods(events, event_week("se_ts").alias("week"))
        .withColumn("cohort_week", F.expr("min(week) OVER (PARTITION BY se_userid)"))
        .groupBy("cohort_week", "week")
        .agg(F.expr("count(*) AS active_users"))
    )
    return (
        cohort_activity.where("week = cohort_week")
        .withColumn("last_week", cohort_activity.select(F.max("week")).scalar())
        .selectExpr(
            "cohort_week",
            "explode(sequence(0, int(datediff(last_week, cohort_week) div 7))) AS week_offset",
            "active_users AS cohort_users",
        )
        .withColumn("week", F.expr("cohort_week + 7 * week_offset"))
        .join(cohort_activity, ["cohort_week", "week"], "left")
        .drop("week")
        .fillna(0)
        .withColumn("retention", F.expr("active_users / cohort_users"))
    )


def _get_active_periods(events: DataFrame, period: Column) -> DataFrame:
    """Return distinct (user, period) pairs, so per-user window partitions are bounded by the date range."""
    return (
        events.where(all_not_null("se_userid", "se_ts"))
        .select("se_userid", period)
        .distinct()
    )
