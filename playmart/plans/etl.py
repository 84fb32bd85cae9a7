"""The full ETL run: stage both feeds, build the star schema, and report the most played title."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from itertools import dropwhile

from pyspark.sql import DataFrame

from playmart.errors import IncompleteBatchError
from playmart.operators.merging import empty_dataframe, union_all
from playmart.plans.backfill import PENDING_EVENTS, store_unmatched_events
from playmart.plans.build import build_star, write_star
from playmart.plans.incremental import find_incomplete_deliveries
from playmart.plans.staging import BadLinePolicy, file_table, load_folder
from playmart.reports.titles import top_titles
from playmart.schemas import (
    SONGPLAY,
    SONGS,
    STAGE_EVENTS,
    STAGE_SONGS,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    Table,
)
from playmart.sources.commits import generate_load_name
from playmart.sources.feeds import (
    EVENT_FEED,
    SONG_KEYS,
    read_event_mapping,
    build_song_feed,
)
from playmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ATTEMPT_SEPARATOR = ".attempt-"
# Incremental loads overwrite some of a run's tables, so its completion marker goes in one they only append to.
_RUN_MARKS = file_table(EVENT_FEED)
_FINISHED = ".finished"


def run_etl(
    warehouse: Warehouse,
    event_folder: str,
    song_folder: str,
    mapping_file: str,
    run: str | None = None,
    *,
    on_bad_line: BadLinePolicy = BadLinePolicy.SKIP_LINE,
    key_map: Mapping[str, str] = SONG_KEYS,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Overwrite all seven tables from the two feeds, and return the most played title in the stored star schema.

    ``key_map`` maps catalogue columns to their JSON keys where the names differ. With ``keep_unmatched``,
    events with no matching song are stored as pending, to be backfilled by later incremental loads.
    """
    load_warehouse(
        warehouse,
        event_folder,
        song_folder,
        mapping_file,
        run,
        on_bad_line=on_bad_line,
        key_map=key_map,
    )
    if keep_unmatched and not warehouse.exists(PENDING_EVENTS):
        store_unmatched_events(
            warehouse, warehouse.read(STAGE_EVENTS), warehouse.read(STAGE_SONGS)
        )
    return top_titles(warehouse.read(SONGPLAY), warehouse.read(SONGS))


def load_warehouse(
    warehouse: Warehouse,
    event_folder: str,
    song_folder: str,
    mapping_file: str,
    run: str | None = None,
    *,
    on_bad_line: BadLinePolicy = BadLinePolicy.SKIP_LINE,
    key_map: Mapping[str, str] = SONG_KEYS,
    stop_after: Table = WAREHOUSE_TABLES[-1],
) -> None:
    """Overwrite the seven tables in order, up to and including ``stop_after``, with one commit each.

    Each commit is recorded under the ``run`` name. Calling again with the same name resumes from the
    first table that the run has not committed, and is a no-op if the run has finished. A new name, which is
    the default, starts over.
    """
    run = run or generate_load_name("run")
    if warehouse.has_load(_RUN_MARKS, run + _FINISHED):
        log.info("%s is finished already", run)
        return
    feed_folders = {
        read_event_mapping(warehouse.spark, mapping_file): event_folder,
        build_song_feed(key_map): song_folder,
    }
    committed_attempts = _get_committed_attempts(warehouse, run)
    target_tables = WAREHOUSE_TABLES[: WAREHOUSE_TABLES.index(stop_after) + 1]
    remaining_tables = list(
        dropwhile(lambda table: table in committed_attempts, target_tables)
    )
    load_name = (
        f"{run}{_ATTEMPT_SEPARATOR}{max(committed_attempts.values(), default=0) + 1}"
    )
    log.info("%s writes %s", load_name, [table.name for table in remaining_tables])

    for feed, folder in feed_folders.items():
        if feed.table in remaining_tables:
            load_folder(
                warehouse,
                feed,
                folder,
                load_name,
                on_bad_line=on_bad_line,
                replace=True,
            )
    if SONGPLAY in remaining_tables:
        warehouse.drop(PENDING_EVENTS)
    if star_tables := [table for table in STAR_TABLES if table in remaining_tables]:
        write_star(
            warehouse,
            warehouse.read(STAGE_EVENTS),
            warehouse.read(STAGE_SONGS),
            load_name,
            star_tables,
        )
    if stop_after is WAREHOUSE_TABLES[-1]:
        warehouse.mark(_RUN_MARKS, run + _FINISHED)


def rebuild_star(warehouse: Warehouse, fact_buckets: int = 0) -> DataFrame:
    """Rebuild the star schema from the staging tables, without reading the feeds, and return the audit report.

    The commits reuse the name of the latest staged load, so a stream that replays that batch after a
    crash does not duplicate its plays.
    """
    if incomplete_loads := find_incomplete_deliveries(warehouse):
        raise IncompleteBatchError(
            f"take in the new files first, which finishes {', '.join(incomplete_loads)}"
        )
    events = warehouse.read(STAGE_EVENTS)
    catalogue = warehouse.read(STAGE_SONGS)
    load_name = next(reversed(warehouse.loads(STAGE_EVENTS)), None)
    if not warehouse.exists(PENDING_EVENTS):
        return build_star(warehouse, events, catalogue, load_name, fact_buckets)
    # Truncate first, so that a partial failure cannot leave an event both pending and in the fact table.
    warehouse.replace(PENDING_EVENTS, empty_dataframe(warehouse.spark, PENDING_EVENTS))
    audit = build_star(warehouse, events, catalogue, load_name, fact_buckets)
    store_unmatched_events(warehouse, events, catalogue, load_name)
    return audit


def get_run_status(warehouse: Warehouse, run: str) -> DataFrame:
    """Return the status of a run's seven steps: the attempt that committed each table, and its row count.

    Both are null for a table that the run has not committed yet, or that a later job has overwritten.
    """
    committed_attempts = _get_committed_attempts(warehouse, run)

    def get_step_status(step_no: int, table: Table) -> DataFrame:
        step_exprs = (f"'{table.name}' AS table_name", f"{step_no} AS step_no")
        if table in committed_attempts:
            return warehouse.read(table).selectExpr(
                *step_exprs,
                f"{committed_attempts[table]} AS attempt",
                "count(*) AS row_count",
            )
        return warehouse.spark.range(1).selectExpr(
            *step_exprs, "int(NULL) AS attempt", "bigint(NULL) AS row_count"
        )

    return union_all(
        get_step_status(step_no, table)
        for step_no, table in enumerate(WAREHOUSE_TABLES, 1)
    )


def _get_committed_attempts(warehouse: Warehouse, run: str) -> dict[Table, int]:
    return {
        table: int(load_name.removeprefix(run + _ATTEMPT_SEPARATOR))
        for table in WAREHOUSE_TABLES
        for load_name in warehouse.loads(table)
        if load_name.startswith(run + _ATTEMPT_SEPARATOR)
    }
