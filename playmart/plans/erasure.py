"""Erase user data from a namespace, preserving all other users' rows and play ids."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.operators.merging import local_dataframe
from playmart.operators.skew import skew_join
from playmart.plans.backfill import PENDING_EVENTS
from playmart.plans.build import SONGPLAY_WIDE
from playmart.plans.daily import DAILY_LISTENERS
from playmart.plans.incremental import require_no_partial_loads
from playmart.plans.staging import quarantine_table
from playmart.quality.keys import verify_star
from playmart.schemas import (
    ARTISTS,
    SONGPLAY,
    SONGS,
    STAGE_EVENTS,
    STAGE_SONGS,
    TIME_TABLE,
    USER_RECORDS,
    Table,
)
from playmart.sources.feeds import EVENT_FEED
from playmart.sources.scratch import materialized
from playmart.sources.warehouse import Warehouse
from playmart.streaming.matches import ARRIVED_EVENTS, MATCHES
from playmart.streaming.tables import LIVE_USERS
from playmart.streaming.visits import VISITS

log = logging.getLogger(__name__)

_USER_ID_PATTERN = r'(?i)"user_?id"[\s:"]+([+-]?\d+)'
# Every table that may contain user data, mapped to the SQL expression for its user id.
_USER_ID_BY_TABLE = {
    STAGE_EVENTS: "se_userid",
    SONGPLAY: "p_user_id",
    USER_RECORDS: "u_user_id",
    PENDING_EVENTS: "se_userid",
    SONGPLAY_WIDE: "p_user_id",
    DAILY_LISTENERS: "user_id",
    LIVE_USERS.table: "u_user_id",
    VISITS: "user_id",
    ARRIVED_EVENTS: "se_userid",
    MATCHES: "se_userid",
    quarantine_table(
        EVENT_FEED
    ): f"try_cast(regexp_extract(raw_line, r'{_USER_ID_PATTERN}') AS bigint)",
}


def erase_users(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete all rows for each ``user_id`` in ``requests``, and time dimension rows that no play still references.

    Null, duplicate and unknown ids are ignored. Tables with no matching rows are not rewritten, so a rerun
    completes an interrupted erasure and is a no-op after a successful one.

    Returns each table's ``rows_before``, ``rows_after`` and ``folders_to_clear``, the number of superseded folders
    written by an earlier run. These still contain the erased rows, so the erasure is complete only once a retention
    job has deleted the folders listed by :meth:`Warehouse.superseded_folders`.
    """
    require_no_partial_loads(warehouse)
    spark = warehouse.spark
    with materialized(
        requests.selectExpr("CAST(user_id AS bigint) AS _user").dropna().distinct()
    ) as users:
        tables = [table for table in _USER_ID_BY_TABLE if warehouse.exists(table)]
        row_counts = dict(
            zip(
                tables,
                run_concurrently(
                    spark,
                    *[
                        partial(_delete_user_rows, warehouse, table, users)
                        for table in tables
                    ],
                ),
            )
        )
    referenced_times = (
        warehouse.read(SONGPLAY).selectExpr("p_start_time AS t_start_time").distinct()
    )
    retained_times = warehouse.read(TIME_TABLE).join(
        referenced_times, "t_start_time", "left_semi"
    )
    row_counts[TIME_TABLE] = _overwrite_if_fewer_rows(
        warehouse, TIME_TABLE, retained_times
    )
    row_counts |= {
        table: (warehouse.read(table).count(),) * 2
        for table in (STAGE_SONGS, SONGS, ARTISTS)
    }
    verify_star(warehouse)

    folders_to_clear = {
        table: warehouse.remove_own_superseded(table)
        for table in (*_USER_ID_BY_TABLE, TIME_TABLE)
    }
    if folders := [
        folder
        for table_folders in folders_to_clear.values()
        for folder in table_folders
    ]:
        log.warning(
            "erased rows may remain until these folders are cleared: %s",
            ", ".join(folders),
        )
    report = [
        (table.name, *counts, len(folders_to_clear.get(table, ())))
        for table, counts in row_counts.items()
    ]
    schema = "table_name string, rows_before bigint, rows_after bigint, folders_to_clear bigint"
    return local_dataframe(spark, report, schema)


def _delete_user_rows(
    warehouse: Warehouse, table: Table, users: DataFrame
) -> tuple[int, int]:
    """Delete the rows of ``users`` from ``table``. Null user ids bypass the join, which would shuffle them all to one task."""
    df = warehouse.read(table) if table.partition_by else warehouse.snapshot(table)
    df = df.withColumn("_user", F.expr(_USER_ID_BY_TABLE[table]))
    other_users_df = skew_join(
        df.where("_user IS NOT NULL"), users, ["_user"], "left_anti"
    )
    return _overwrite_if_fewer_rows(
        warehouse,
        table,
        df.where("_user IS NULL").unionByName(other_users_df).drop("_user"),
    )


def _overwrite_if_fewer_rows(
    warehouse: Warehouse, table: Table, retained_df: DataFrame
) -> tuple[int, int]:
    """Overwrite the table with ``retained_df`` if that removes rows, and return the row counts before and after."""
    rows_before = warehouse.read(table).count()
    rows_after = retained_df.count()
    if rows_after < rows_before:
        warehouse.rewrite(table, retained_df)
    return rows_before, rows_after
