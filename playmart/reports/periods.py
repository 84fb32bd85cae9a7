"""Time-based reports: calendar rollups, plays by weekday and hour, and peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import (
    MS_PER_HOUR,
    MS_PER_MINUTE,
    calendar_field,
    event_time,
)
from playmart.functions.values import all_not_null
from playmart.operators.merging import union_all
from playmart.plans.star import SONG_JOIN_KEYS, with_copies

# Format of each grain's part of the period label, ordered from coarsest to finest.
_GRAIN_FORMATS = {"year": "%04d", "month": "-%02d", "day": "-%02d", "hour": " %02d"}
_MAX_LISTEN_SECONDS = 86_400


def calendar_rollup(plays: DataFrame) -> DataFrame:
    """Count plays and exact distinct listeners and songs by hour, day, month and year, with a grand total.

    The first aggregation produces one row per (hour, user) and per (hour, song). The second expands only those
    rows to the five grains, setting finer time columns to null. Counting a period's rows then gives its
    distinct counts.
    """
    time_cols = [f"t_{grain}" for grain in _GRAIN_FORMATS]
    id_cols = ["p_user_id", "p_song_id"]
    plays_by_id = (
        with_copies(plays)
        .select(
            *id_cols,
            "p_copies",
            *[calendar_field(grain, "p_start_time") for grain in _GRAIN_FORMATS],
        )
        .groupingSets(
            [[*time_cols, id_col] for id_col in id_cols], *time_cols, *id_cols
        )
        .agg(F.expr("sum(p_copies) AS plays"))
        .groupingSets(
            [[*time_cols[:depth], *id_cols] for depth in range(len(time_cols) + 1)],
            *time_cols,
            *id_cols,
        )
        .agg(F.expr("sum(plays) AS plays"))
    )
    empty_total = plays.sparkSession.range(1, numPartitions=1).selectExpr("0L AS plays")
    grain_cases = " ".join(
        f"WHEN t_{grain} IS NOT NULL THEN '{grain}'"
        for grain in reversed(_GRAIN_FORMATS)
    )
    label_parts = [
        f"nvl2(t_{grain}, format_string('{fmt}', t_{grain}), '')"
        for grain, fmt in _GRAIN_FORMATS.items()
    ]
    return (
        union_all([plays_by_id, empty_total])
        .groupBy(*time_cols)
        .agg(
            F.expr(f"CASE {grain_cases} ELSE 'total' END AS grain"),
            F.expr(
                f"nvl2(t_year, concat({', '.join(label_parts)}), 'total') AS period_label"
            ),
            F.expr("sum(nvl2(p_user_id, plays, 0)) AS play_count"),
            F.expr("count(p_user_id) AS listeners"),
            F.expr("count(p_song_id) AS song_count"),
        )
        .drop(*time_cols)
    )


def weekday_hours(plays: DataFrame) -> DataFrame:
    """Count free, paid and other plays, and distinct listeners, for each of the 168 hours of the week."""
    time_cols = [calendar_field(field, "p_start_time") for field in ("weekday", "hour")]
    hour_spine = plays.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) AS t_weekday", "int(id % 24) AS t_hour", "0L AS p_copies"
    )
    return (
        union_all(
            [
                with_copies(plays).select(
                    *time_cols, "p_copies", "p_level", "p_user_id"
                ),
                hour_spine,
            ]
        )
        .groupBy("t_weekday", "t_hour")
        .agg(
            F.expr("sum(if(p_level = 'free', p_copies, 0)) AS free_plays"),
            F.expr("sum(if(p_level = 'paid', p_copies, 0)) AS paid_plays"),
            F.expr("sum(if(p_level IN ('free', 'paid'), 0, p_copies)) AS other_plays"),
            F.expr("count(DISTINCT p_user_id) AS listeners"),
        )
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute each hour's peak number of concurrent listens and the time it was first reached.

    Listens are split at hour boundaries so each hour can be computed independently. A sweep line runs over the
    net starts and ends per millisecond, partitioned by minute, which caps each window partition at 60,000 rows
    regardless of traffic. Each minute's peak is then offset by the listens still active from earlier minutes
    of the hour.
    """
    hours_expr = (
        f"sequence(start - pmod(start, {MS_PER_HOUR}), stop - 1, {MS_PER_HOUR}L)"
    )
    deltas_expr = """array(
        struct(greatest(start, hour) AS instant, 1 AS change, start >= hour AS is_start),
        struct(stop AS instant, -1 AS change, false AS is_start))"""
    first_peak = F.expr("max(struct(running, -instant, instant)) AS peak")
    return (
        events.where(all_not_null(*SONG_JOIN_KEYS, "se_ts"))
        .where(f"se_length > 0 AND se_length <= {_MAX_LISTEN_SECONDS}")
        .selectExpr("se_ts AS start", "se_ts + 1000 * ceil(se_length) AS stop")
        .selectExpr("*", f"explode({hours_expr}) AS hour")
        .selectExpr("hour", f"inline({deltas_expr})")
        .where(f"instant < hour + {MS_PER_HOUR}")
        .groupBy("hour", "instant")
        .agg(F.expr("sum(change) AS change"), F.expr("count_if(is_start) AS started"))
        .withColumn("minute", F.expr(f"(instant - hour) div {MS_PER_MINUTE}"))
        .withColumn(
            "running",
            F.expr("sum(change) OVER (PARTITION BY hour, minute ORDER BY instant)"),
        )
        .groupBy("hour", "minute")
        .agg(
            F.expr("sum(change) AS change"),
            F.expr("sum(started) AS started"),
            first_peak,
        )
        .selectExpr(
            "hour",
            "started",
            "peak.instant",
            "peak.running + sum(change) OVER (PARTITION BY hour ORDER BY minute) - change AS running",
        )
        .groupBy("hour")
        .agg(F.expr("sum(started) AS started_listens"), first_peak)
        .select(
            event_time("hour").alias("hour_start"),
            "started_listens",
            F.expr("peak.running AS peak_listens"),
            event_time("peak.instant").alias("peak_at"),
        )
    )
