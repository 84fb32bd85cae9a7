"""An incrementally maintained daily play summary that handles late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import is_in
from playmart.operators.merging import get_affected_partitions
from playmart.plans.star import with_copies
from playmart.schemas import Table
from playmart.sources.warehouse import Warehouse

# Distinct listener counts are not additive, so each load's plays per day and user are stored to recompute them.
DAILY_LISTENERS = Table(
    "daily_listeners",
    {"play_date": "date", "user_id": "bigint", "play_count": "bigint"},
    sort_by=("play_date", "user_id"),
)
DAILY_PLAYS = Table(
    "daily_plays",
    {"play_count": "bigint", "listeners": "bigint", "play_date": "date"},
    partition_by="play_date",
)


def refresh_daily_plays(
    warehouse: Warehouse, new_plays: DataFrame, load_name: str
) -> None:
    """Add plays to the summary, recomputing only the affected date partitions. Idempotent per ``load_name``."""
    if warehouse.has_load(DAILY_PLAYS, load_name):
        return
    listeners = (
        with_copies(new_plays)
        .groupBy(
            F.expr("CAST(p_start_time AS date) AS play_date"),
            F.expr("p_user_id AS user_id"),
        )
        .agg(F.expr("sum(p_copies) AS play_count"))
    )
    warehouse.append(DAILY_LISTENERS, listeners, load_name)
    affected_dates = get_affected_partitions(
        warehouse.snapshot(DAILY_LISTENERS, load_name), "play_date"
    )
    summary = (
        warehouse.read(DAILY_LISTENERS)
        .where(is_in("play_date", affected_dates))
        .groupBy("play_date")
        .agg(
            F.expr("sum(play_count) AS play_count"),
            F.expr("count(DISTINCT user_id) AS listeners"),
        )
    )
    warehouse.replace_partitions(DAILY_PLAYS, summary, affected_dates, load_name)


def build_refresh_report(warehouse: Warehouse, load_name: str) -> DataFrame:
    """Return the summary with each day's added plays and refresh type for the latest load, ``load_name``."""
    added_counts = (
        warehouse.snapshot(DAILY_LISTENERS, load_name)
        .groupBy("play_date")
        .agg(F.expr("sum(play_count) AS added"))
    )
    return (
        warehouse.read(DAILY_PLAYS)
        .join(added_counts, "play_date", "left")
        .selectExpr(
            "play_date",
            "play_count",
            "listeners",
            "coalesce(added, 0) AS added_plays",
            """CASE WHEN added IS NULL THEN 'kept'
                    WHEN added = play_count THEN 'created'
                    ELSE 'rewritten' END AS refresh_type""",
        )
    )
