"""Compact the small files that appends create in the star schema, without changing the data."""

from __future__ import annotations

import logging
import math
from functools import partial

from pyspark.sql import DataFrame

from playmart.concurrency import run_concurrently
from playmart.operators.merging import local_dataframe
from playmart.operators.sequences import sorted_ranges
from playmart.plans.incremental import require_no_partial_loads
from playmart.schemas import STAR_TABLES, USER_RECORDS, USERS, Table
from playmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def compact_star(warehouse: Warehouse, file_bytes: int = 256 << 20) -> DataFrame:
    """Rewrite each fragmented table as files of about ``file_bytes``, keeping its bucketing and key order.

    Each table is replaced atomically, and tables that are already compact are skipped. Returns each table's
    ``files_before`` and ``files_after``, whether it was ``rewritten``, and its ``folders_to_clear``: the number of
    superseded folders that were written by an earlier run and are therefore left to a retention job.
    """
    require_no_partial_loads(warehouse)
    tables = [
        USER_RECORDS if table is USERS else table
        for table in STAR_TABLES
        if warehouse.exists(table)
    ]
    reports = run_concurrently(
        warehouse.spark,
        *[partial(_compact_table, warehouse, table, file_bytes) for table in tables],
    )
    schema = "table_name string, files_before bigint, files_after bigint, rewritten boolean, folders_to_clear bigint"
    return local_dataframe(warehouse.spark, reports, schema)


def _compact_table(
    warehouse: Warehouse, table: Table, file_bytes: int
) -> tuple[str, int, int, bool, int]:
    df = warehouse.snapshot(table)
    table = warehouse.layout(table)
    marker = f"_compacted-{file_bytes}"
    load_folders = warehouse.load_folders(table)
    files_before = len(df.inputFiles())
    target_files = min(
        files_before,
        math.ceil(sum(folder.size() for folder in load_folders.values()) / file_bytes),
    )
    is_compacted = all((folder / marker).exists() for folder in load_folders.values())
    needs_compaction = (
        files_before > 1
        and not is_compacted
        and (len(load_folders) > 1 or files_before > max(target_files, table.buckets))
    )
    if needs_compaction:
        if table.buckets:
            bucketed_df = warehouse.read_by_bucket(table)
            rows_per_file = _rows_per_file(df, target_files)
            output_dir = warehouse.rewrite(
                table, bucketed_df, in_key_order=True, rows_per_file=rows_per_file
            )
        else:
            output_dir = warehouse.rewrite(
                table, sorted_ranges(df, table.order, target_files), in_key_order=True
            )
        (output_dir / marker).make()
    files_after = len(warehouse.snapshot(table).inputFiles())
    log.info("%s had %d files and has %d", table.name, files_before, files_after)
    return (
        table.name,
        files_before,
        files_after,
        needs_compaction,
        len(warehouse.remove_own_superseded(table)),
    )


def _rows_per_file(df: DataFrame, target_files: int) -> int:
    """Return the row limit per file: at least the largest existing file's row count, so that no bucket gains files."""
    total_rows, max_file_rows = (
        df.groupBy("_metadata.file_path")
        .count()
        .selectExpr("sum(count)", "max(count)")
        .first()
    )
    return max(math.ceil(total_rows / target_files), max_file_rows) if total_rows else 0
