"""Incrementally load new batches into an existing warehouse without rebuilding it.

Every commit in a batch is tagged with the batch's load name, and each table accepts a load name only once.
Loads are therefore idempotent, and an interrupted job can be resumed by rerunning it.
"""

from __future__ import annotations

import dataclasses
import logging
import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from playmart.concurrency import run_concurrently
from playmart.errors import IncompleteBatchError
from playmart.functions.values import is_in, all_not_null
from playmart.operators.merging import (
    union_all,
    upsert,
    with_change_type,
    exclude_existing_keys,
)
from playmart.operators.skew import skew_join
from playmart.plans import star
from playmart.plans.backfill import (
    PENDING_EVENTS,
    backfill_plays,
    store_unmatched_events,
)
from playmart.plans.build import append_matched_plays
from playmart.plans.staging import (
    NewLinesReader,
    BadLinePolicy,
    file_table,
    get_lines_to_load,
    load_feed,
    get_unread_file_outcomes,
)
from playmart.schemas import (
    ARTISTS,
    LINE_METADATA_COLUMNS,
    SONGS,
    STAGE_EVENTS,
    STAGE_SONGS,
    TIME_TABLE,
    USER_RECORDS,
    USERS,
    WAREHOUSE_TABLES,
    Table,
)
from playmart.sources.commits import STREAM_LOAD_PREFIX, generate_load_name
from playmart.sources.feeds import (
    EVENT_FEED,
    SONG_FEED,
    SONG_KEYS,
    Feed,
    build_song_feed,
)
from playmart.sources.lines import read_new_lines
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# History of all incrementally loaded song records, with the metadata that defines their arrival order.
DELIVERED_SONGS = Table("delivered_songs", STAGE_SONGS.columns | LINE_METADATA_COLUMNS)

_DELIVERY_LOAD_PREFIX = "delivery"
_BACKFILL_SUFFIX = ".backfill"
_DONE_SUFFIX = ".done"

# Maps each dimension to the keys that a batch may have changed.
_AffectedKeys = dict[Table, DataFrame]


def ingest_new_files(
    warehouse: Warehouse,
    event_folder: str,
    song_folder: str,
    event_feed: Feed = EVENT_FEED,
    *,
    on_bad_line: BadLinePolicy = BadLinePolicy.SKIP_LINE,
    key_map: Mapping[str, str] = SONG_KEYS,
) -> DataFrame:
    """Update all seven tables from the files in the two feed folders that have not been loaded yet.

    The latest record for each song replaces its staged rows. Events are appended to staging, and their
    plays to the fact table. Existing events and plays are not rejoined or rewritten, and no dimension keys
    are deleted. If the pending events table exists, plays are backfilled for late-arriving songs.
    Rejected files are retried on every run and loaded once they have been fixed.

    Returns each table's row count before and after the load, and its number of changed rows.
    """
    spark = warehouse.spark
    revision_feed = _to_revision_feed(build_song_feed(key_map))
    readers = {
        event_feed: partial(read_new_lines, spark, event_folder),
        revision_feed: partial(read_new_lines, spark, song_folder, numbered=True),
    }
    return _ingest_feeds(
        warehouse,
        readers,
        on_bad_line,
        {event_feed: event_folder, revision_feed: song_folder},
    )


def ingest_new_lines(
    warehouse: Warehouse,
    event_lines: DataFrame,
    song_lines: DataFrame,
    *,
    on_bad_line: BadLinePolicy = BadLinePolicy.SKIP_LINE,
) -> DataFrame:
    """Run the same load as :func:`ingest_new_files` on files archived as tables of raw lines."""
    readers = {
        feed: partial(skew_join, lines, on=["file_path"], how="left_anti")
        for feed, lines in {
            EVENT_FEED: event_lines,
            _to_revision_feed(SONG_FEED): song_lines,
        }.items()
    }
    return _ingest_feeds(warehouse, readers, on_bad_line, {})


def find_incomplete_deliveries(warehouse: Warehouse) -> set[str]:
    """Return the load names of batches that recorded their files but have no completion marker."""
    started = {
        load
        for feed in (EVENT_FEED, SONG_FEED)
        for load in warehouse.loads(file_table(feed))
    }
    return {
        load
        for load in started
        if re.fullmatch(f"{_DELIVERY_LOAD_PREFIX}-[0-9a-f]+", load)
        and load + _DONE_SUFFIX not in started
    }


def require_no_partial_loads(warehouse: Warehouse) -> None:
    """Raise if a batch or micro-batch is committed to only some tables, since resuming it needs their load history."""
    incomplete_loads = find_incomplete_deliveries(warehouse)
    for load in warehouse.loads(STAGE_EVENTS)[-1:]:
        if load.startswith(STREAM_LOAD_PREFIX) and not all(
            warehouse.has_load(table, load) for table in (TIME_TABLE, USERS)
        ):
            incomplete_loads.add(load)
    if incomplete_loads:
        raise IncompleteBatchError(
            f"first run the update or stream that finishes {', '.join(sorted(incomplete_loads))}"
        )


def update_star(warehouse: Warehouse, load: str) -> None:
    """Update the fact table and the time and user dimensions from one load of staged events."""
    events = warehouse.snapshot(STAGE_EVENTS, load)
    catalogue = warehouse.read(STAGE_SONGS)
    steps = [
        lambda: append_missing_times(
            warehouse, append_matched_plays(warehouse, events, catalogue, load), load
        ),
        lambda: merge_users(warehouse, events, load),
    ]
    if warehouse.exists(PENDING_EVENTS):
        steps.append(lambda: store_unmatched_events(warehouse, events, catalogue, load))
    run_concurrently(warehouse.spark, *steps)


def merge_users(
    warehouse: Warehouse, events: DataFrame, load: str | None = None
) -> None:
    """Merge events into the user dimension. Late-arriving events never overwrite a newer row."""
    latest = star.latest_records(
        union_all([star.extract_user_records(events), warehouse.snapshot(USER_RECORDS)])
    )
    warehouse.replace(USER_RECORDS, latest.select(*USER_RECORDS.columns), load)


def merge_songs(
    warehouse: Warehouse, revisions: DataFrame, load: str | None = None
) -> None:
    """Upsert one catalogue record per song id into the song dimension, replacing matched rows in full."""
    warehouse.create_missing(SONGS)
    warehouse.replace(
        SONGS, upsert(warehouse.read(SONGS), star.project_songs(revisions), SONGS), load
    )


def append_missing_times(
    warehouse: Warehouse, plays: DataFrame, load: str | None = None
) -> None:
    """Append new start times from ``plays`` to the time dimension, scanning only the affected years and months."""
    months = (
        plays.selectExpr("year(p_start_time)", "month(p_start_time)")
        .distinct()
        .collect()
    )
    existing_times = warehouse.snapshot(TIME_TABLE).where(
        is_in("t_year", [year for year, _ in months])
        & is_in("t_month", [month for _, month in months])
    )
    warehouse.append(
        TIME_TABLE,
        exclude_existing_keys(
            star.build_time_dim(plays), existing_times, TIME_TABLE.key
        ),
        load,
    )


def _to_revision_feed(feed: Feed) -> Feed:
    return dataclasses.replace(feed, table=DELIVERED_SONGS)


def _ingest_feeds(
    warehouse: Warehouse,
    readers: dict[Feed, NewLinesReader],
    on_bad_line: BadLinePolicy,
    folders: dict[Feed, str],
) -> DataFrame:
    spark = warehouse.spark
    warehouse.create_missing(*WAREHOUSE_TABLES)
    initial_snapshots = {table: warehouse.snapshot(table) for table in WAREHOUSE_TABLES}

    def ingest_batch(load: str, is_resuming: bool) -> _AffectedKeys:
        def read_feed(feed: Feed) -> tuple[Feed, DataFrame, dict[str, str]]:
            unread = (
                get_unread_file_outcomes(warehouse, feed, folders[feed])
                if folders
                else {}
            )
            return feed, get_lines_to_load(warehouse, feed, readers[feed], load), unread

        def stage_feed(feed: Feed, lines: DataFrame, unread: dict[str, str]) -> None:
            load_feed(
                warehouse, feed, lines, load, on_bad_line=on_bad_line, unread=unread
            )

        feed_inputs = run_concurrently(
            spark, *[partial(read_feed, feed) for feed in readers]
        )
        if not is_resuming and all(
            not unread and lines.isEmpty() for _, lines, unread in feed_inputs
        ):
            log.info("no new files")
            return {}
        run_concurrently(
            spark, *[partial(stage_feed, *feed_input) for feed_input in feed_inputs]
        )
        return _apply_delivery(warehouse, load)

    affected_keys = [
        ingest_batch(load, is_resuming=True)
        for load in find_incomplete_deliveries(warehouse)
    ]
    affected_keys.append(
        ingest_batch(generate_load_name(_DELIVERY_LOAD_PREFIX), is_resuming=False)
    )
    return union_all(
        _count_changes(
            before,
            warehouse.snapshot(table),
            table,
            [keys[table] for keys in affected_keys if table in keys],
        )
        for table, before in initial_snapshots.items()
    )


def _apply_delivery(warehouse: Warehouse, load: str) -> _AffectedKeys:
    """Apply a staged batch to the downstream tables, skipping those whose source feed has no new rows."""
    events = warehouse.snapshot(STAGE_EVENTS, load)
    affected_keys = {}
    steps = []
    revisions = materialize(
        star.get_latest_revisions(warehouse.snapshot(DELIVERED_SONGS, load))
    )
    if not revisions.isEmpty():
        affected_keys |= {
            SONGS: revisions.select("ss_song_id"),
            ARTISTS: _upsert_catalogue(warehouse, revisions, load),
        }
        steps.append(lambda: merge_songs(warehouse, revisions, load))
        if warehouse.exists(PENDING_EVENTS):
            append_missing_times(
                warehouse,
                backfill_plays(warehouse, revisions, load + _BACKFILL_SUFFIX),
                load + _BACKFILL_SUFFIX,
            )
    if not events.isEmpty():
        affected_keys[USERS] = events.select("se_userid")
        steps.append(lambda: update_star(warehouse, load))
    run_concurrently(warehouse.spark, *steps)
    warehouse.mark(file_table(EVENT_FEED), load + _DONE_SUFFIX)
    return affected_keys


def _upsert_catalogue(
    warehouse: Warehouse, revisions: DataFrame, load: str
) -> DataFrame:
    """Upsert the staged songs, recompute the artists that gain or lose a song, and return their artist ids.

    Artists are committed first, because only the old staged rows identify the artists that lose a song.
    """
    staged_songs = warehouse.snapshot(STAGE_SONGS)
    replaced_songs = skew_join(
        staged_songs.where(all_not_null("ss_song_id")),
        revisions,
        ["ss_song_id"],
        "left_semi",
    )
    artist_ids = materialize(
        replaced_songs.select("ss_artist_id")
        .union(revisions.select("ss_artist_id"))
        .distinct()
    )
    updated_catalogue = star.apply_revisions(staged_songs, revisions)
    artist_songs = skew_join(
        updated_catalogue.where(all_not_null("ss_artist_id")),
        artist_ids,
        ["ss_artist_id"],
        "left_semi",
    )
    warehouse.replace(
        ARTISTS,
        upsert(warehouse.read(ARTISTS), star.build_artist_dim(artist_songs), ARTISTS),
        load,
    )
    warehouse.replace(STAGE_SONGS, updated_catalogue, load)
    return artist_ids


def _count_changes(
    before: DataFrame, after: DataFrame, table: Table, affected_keys: list[DataFrame]
) -> DataFrame:
    counts = [
        before.selectExpr("1 AS rows_before"),
        after.selectExpr("1 AS rows_after", "0 AS rows_changed"),
    ]
    if affected_keys:
        keys = union_all(affected_keys).toDF(*table.key).distinct()
        old_rows, new_rows = (
            df.join(keys, list(table.key), "left_semi") for df in (before, after)
        )
        updated_rows = with_change_type(old_rows, new_rows, table).where(
            "change_type = 'updated'"
        )
        counts.append(updated_rows.selectExpr("1 AS rows_changed"))
    agg_exprs = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("rows_before", "rows_after", "rows_changed")
    ]
    return union_all(counts).selectExpr(f"'{table.name}' AS table_name", *agg_exprs)
