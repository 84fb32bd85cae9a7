"""Create, drop, reset and describe the seven warehouse tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from playmart.operators.merging import union_all
from playmart.plans.backfill import PENDING_EVENTS
from playmart.plans.incremental import DELIVERED_SONGS
from playmart.plans.staging import file_table, quarantine_table
from playmart.schemas import SONGPLAY, WAREHOUSE_TABLES, Table
from playmart.sources.feeds import EVENT_FEED, SONG_FEED
from playmart.sources.warehouse import Warehouse

# Load state for the warehouse tables. It is dropped with them, as it would be stale after a reset.
_LOAD_METADATA_TABLES = (
    *[
        table_factory(feed)
        for feed in (EVENT_FEED, SONG_FEED)
        for table_factory in (file_table, quarantine_table)
    ],
    DELIVERED_SONGS,
    PENDING_EVENTS,
)


def drop_tables(warehouse: Warehouse) -> None:
    """Drop the seven warehouse tables and their load metadata tables, if they exist."""
    for table in (*_LOAD_METADATA_TABLES, *WAREHOUSE_TABLES):
        warehouse.drop(table)


def create_tables(warehouse: Warehouse, fact_buckets: int = 0) -> None:
    """Create the seven empty warehouse tables, failing if any already exists.

    If ``fact_buckets`` is set, later jobs bucket plays by id into that many buckets instead of range-partitioning by id.
    """
    for table in WAREHOUSE_TABLES:
        warehouse.create(
            replace(table, buckets=fact_buckets) if table is SONGPLAY else table
        )


def reset_tables(warehouse: Warehouse, fact_buckets: int = 0) -> None:
    """Drop and recreate the seven warehouse tables. Unrelated tables are not affected."""
    drop_tables(warehouse)
    create_tables(warehouse, fact_buckets)


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the column count, first column and row count of each warehouse table, as read from the catalog."""

    def describe_table(table: Table) -> DataFrame:
        df = warehouse.read(table)
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{len(df.columns)} AS column_count",
            f"'{df.columns[0]}' AS first_column",
            "count(*) AS row_count",
        )

    return union_all(describe_table(table) for table in WAREHOUSE_TABLES)
