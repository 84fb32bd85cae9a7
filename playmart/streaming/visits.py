"""Sessionize each user's events into visits by inactivity gap. Logged session IDs span much longer gaps."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import MS_PER_MINUTE, event_time
from playmart.functions.values import is_in, all_not_null
from playmart.operators.merging import get_affected_partitions, union_all
from playmart.plans.star import SONG_JOIN_KEYS
from playmart.schemas import Table
from playmart.sources.scratch import materialized
from playmart.sources.warehouse import Warehouse
from playmart.streaming.batches import Schedule

VISITS = Table(
    "visits",
    {
        "user_id": "bigint",
        "first_event": "timestamp_ntz",
        "last_event": "timestamp_ntz",
        "event_count": "bigint",
        "listen_count": "bigint",
        "first_day": "date",
        "last_day": "date",
    },
    key=("user_id", "first_event"),
    partition_by="last_day",
)


def stream_visits(
    warehouse: Warehouse, events: DataFrame, schedule: Schedule, gap_minutes: int = 30
) -> StreamingQuery:
    """Maintain the visits table from an event stream. Open visits are persisted too, so they survive a restart."""
    warehouse.create_missing(VISITS)
    return schedule.start(
        events,
        lambda batch_df, load_id: merge_visits(
            warehouse, batch_df, load_id, gap_minutes
        ),
    )


def merge_visits(
    warehouse: Warehouse, events: DataFrame, load_id: str, gap_minutes: int = 30
) -> None:
    """Merge events into the stored visits. A late event may start a visit, extend one or merge two.

    Only visits for the affected users and days are merged, and only partitions in which a changed visit ends, or
    previously ended, are rewritten.
    """
    if warehouse.has_load(VISITS, load_id):
        return
    warehouse.create_missing(VISITS)
    gap_interval = f"INTERVAL {gap_minutes} MINUTES"
    stored_visits = warehouse.read(VISITS)
    with materialized(
        _preaggregate_events(events, gap_minutes * MS_PER_MINUTE)
    ) as new_spans:
        if (
            nearby_visits := find_nearby_visits(stored_visits, new_spans, gap_interval)
        ) is None:
            return
        with materialized(
            _merge_spans(union_all([new_spans, nearby_visits]), gap_interval)
        ) as merged_df:
            changed_days_df = merged_df.where("is_changed").selectExpr(
                "explode(array_append(former_days, last_day)) AS day"
            )
            affected_days = get_affected_partitions(changed_days_df, "day")
            visits = stored_visits.join(
                nearby_visits, list(VISITS.key), "left_anti"
            ).unionByName(merged_df.select(*VISITS.columns))
            warehouse.replace_partitions(
                VISITS,
                visits.where(is_in("last_day", affected_days)),
                affected_days,
                load_id,
            )


def find_nearby_visits(
    stored_visits: DataFrame, spans: DataFrame, gap_interval: str
) -> DataFrame | None:
    """Return visits of the users in ``spans`` that overlap a day within the gap of any span, or None if it is empty."""
    days_expr = f"explode(sequence(CAST(first_event - {gap_interval} AS date), CAST(last_event + {gap_interval} AS date))) AS day"
    if not (days := get_affected_partitions(spans.selectExpr(days_expr), "day")):
        return None
    return stored_visits.where(_build_day_overlap_filter(days)).join(
        spans.select("user_id").distinct(), "user_id", "left_semi"
    )


def _build_day_overlap_filter(days: list[date]) -> Column:
    """Build a filter with one predicate per range of consecutive days.

    Partition pruning skips earlier visits, and Parquet statistics skip later ones.
    """
    if days[-1] - days[0] < timedelta(len(days)):
        return (F.col("last_day") >= days[0]) & (F.col("first_day") <= days[-1])
    return _build_day_overlap_filter(
        days[: len(days) // 2]
    ) | _build_day_overlap_filter(days[len(days) // 2 :])


def _preaggregate_events(events: DataFrame, gap_millis: int) -> DataFrame:
    """Aggregate each user's events into gap-sized time buckets, since events in one bucket belong to the same visit.

    This reduces even the busiest account to a few dozen rows per day before any window function sorts them.
    """
    return (
        events.where(all_not_null("se_userid", "se_ts"))
        .groupBy(
            F.expr("se_userid AS user_id"),
            F.expr(f"se_ts - pmod(se_ts, {gap_millis}) AS slot"),
        )
        .agg(
            event_time("min(se_ts)").alias("first_event"),
            event_time("max(se_ts)").alias("last_event"),
            F.expr("count(*) AS event_count"),
            F.count_if(all_not_null(*SONG_JOIN_KEYS)).alias("listen_count"),
        )
        .drop("slot")
    )


def _merge_spans(spans: DataFrame, gap_interval: str) -> DataFrame:
    """Merge each user's spans that overlap or are within the gap of each other. New spans have a null ``last_day``."""
    window_prefix = (
        "PARTITION BY user_id ORDER BY first_event ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        spans.selectExpr(
            "*",
            f"first_event > max(last_event) OVER ({window_prefix} 1 PRECEDING) + {gap_interval} AS is_cut",
        )
        .selectExpr(
            "*", f"count_if(is_cut) OVER ({window_prefix} CURRENT ROW) AS visit_no"
        )
        .groupBy("user_id", "visit_no")
        .agg(
            F.expr("min(first_event) AS first_event"),
            F.expr("max(last_event) AS last_event"),
            F.expr("sum(event_count) AS event_count"),
            F.expr("sum(listen_count) AS listen_count"),
            F.expr("any(last_day IS NULL) AS is_changed"),
            F.expr("collect_set(last_day) AS former_days"),
        )
        .selectExpr(
            "*",
            "CAST(first_event AS date) AS first_day",
            "CAST(last_event AS date) AS last_day",
        )
    )
