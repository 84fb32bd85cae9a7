"""Tests for full and incremental loads from source files to the star schema, including failure recovery."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from playmart.errors import BadLineError, IncompleteBatchError
from playmart.plans import daily, etl, incremental, star
from playmart.plans.backfill import (
    PENDING_EVENTS,
    backfill_plays,
    store_unmatched_events,
)
from playmart.plans.staging import BadLinePolicy, file_table, quarantine_table
from playmart.quality.keys import verify_star
from playmart.schemas import (
    ARTISTS,
    SONGPLAY,
    SONGS,
    STAGE_EVENTS,
    STAGE_SONGS,
    TIME_TABLE,
    USERS,
    WAREHOUSE_TABLES,
)
from playmart.sources.feeds import EVENT_FEED, SONG_FEED
from playmart.sources.replay import write_mapping_file
from playmart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, to_multiset
from tests.failures import stopping_before
from tests.made_up import (
    SAMPLE_SONGS,
    SAMPLE_EVENTS,
    make_songs_df,
    make_event,
    events,
    to_epoch_millis,
    make_song,
    write_feed_file,
)

# The next batch: a late-arriving event, a new user playing a new song, and a deliberately truncated line.
NEXT_BATCH_EVENTS = [
    make_event(
        "Ada Band", "North", ts=to_epoch_millis("2020-01-01"), userid=1, level="free"
    ),
    make_event(
        "Dune", "Sand", ts=to_epoch_millis("2025-01-01"), userid=4, level="paid"
    ),
    '{"artist":',
]
# Two updates to one song, a new song, and an artist spelling that matches a pending event from the first batch.
NEXT_BATCH_SONGS = [
    make_song("SO3", "Draft", "AR1"),
    make_song("SO3", "West", "AR1"),
    make_song("SO6", "Sand", "AR4", "Dune"),
    make_song("SO7", "South", "AR1", "ada band"),
]


def write_input_batch(
    base_dir: Path, file_name: str, event_rows: list, song_rows: list
) -> tuple[str, str]:
    write_feed_file(base_dir / "events" / file_name, event_rows)
    write_feed_file(base_dir / "songs" / file_name, song_rows)
    return str(base_dir / "events"), str(base_dir / "songs")


def collect_warehouse_rows(warehouse: Warehouse) -> dict[str, Counter]:
    return {
        table.name: to_multiset(warehouse.read(table)) for table in WAREHOUSE_TABLES
    }


def files(warehouse: Warehouse) -> set[str]:
    return {
        file
        for table in WAREHOUSE_TABLES
        for file in warehouse.read(table).inputFiles()
    }


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> tuple[str, str, str]:
    return *write_input_batch(
        tmp_path_factory.mktemp("feeds"), "first.json", SAMPLE_EVENTS, SAMPLE_SONGS
    ), write_mapping_file(spark)


@pytest.fixture(scope="module")
def grown_folders(tmp_path_factory) -> tuple[str, str]:
    base_dir = tmp_path_factory.mktemp("grown")
    write_input_batch(base_dir, "first.json", SAMPLE_EVENTS, SAMPLE_SONGS)
    return write_input_batch(
        base_dir, "later/second.json", NEXT_BATCH_EVENTS, NEXT_BATCH_SONGS
    )


@pytest.fixture(scope="module")
def undisturbed(spark, inputs) -> dict[str, Counter]:
    warehouse = Warehouse.scratch(spark)
    etl.run_etl(warehouse, *inputs)
    return collect_warehouse_rows(warehouse)


@pytest.fixture(scope="module")
def updated(spark, inputs, grown_folders) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    etl.run_etl(warehouse, *inputs, "nightly", keep_unmatched=True)
    incremental.ingest_new_files(warehouse, *grown_folders)
    return warehouse


def test_second_full_load_overwrites_tables(
    warehouse, inputs, grown_folders, undisturbed
):
    etl.run_etl(warehouse, *grown_folders, inputs[-1], keep_unmatched=True)
    assert_same_rows(etl.run_etl(warehouse, *inputs), [("North", 3)])
    assert collect_warehouse_rows(warehouse) == undisturbed
    assert not warehouse.exists(PENDING_EVENTS)


@pytest.mark.parametrize(
    "table", [STAGE_SONGS, SONGPLAY, USERS, TIME_TABLE], ids=lambda table: table.name
)
def test_interrupted_run_resumes_at_first_uncommitted_step(
    warehouse, inputs, undisturbed, table
):
    with stopping_before(warehouse, table) as failing_warehouse:
        etl.run_etl(failing_warehouse, *inputs, "nightly")
    num_committed = WAREHOUSE_TABLES.index(table)
    assert [t for t in WAREHOUSE_TABLES if warehouse.exists(t)] == list(
        WAREHOUSE_TABLES[:num_committed]
    )

    etl.run_etl(warehouse, *inputs, "nightly")
    attempts = [
        row.attempt
        for row in etl.get_run_status(warehouse, "nightly").orderBy("step_no").collect()
    ]
    assert attempts == [1] * num_committed + [2] * (7 - num_committed)
    assert collect_warehouse_rows(warehouse) == undisturbed

    files_before_rerun = files(warehouse)
    etl.run_etl(warehouse, *inputs, "nightly")
    assert files(warehouse) == files_before_rerun


def test_failed_song_load_preserves_committed_event_load(warehouse, inputs, tmp_path):
    input_dirs = write_input_batch(
        tmp_path, "first.json", SAMPLE_EVENTS, ["not a record"]
    )
    with pytest.raises(BadLineError):
        etl.run_etl(
            warehouse,
            *input_dirs,
            inputs[-1],
            "strict",
            on_bad_line=BadLinePolicy.FAIL_LOAD,
        )
    status = etl.get_run_status(warehouse, "strict").orderBy("step_no").collect()
    assert [row.row_count for row in status] == [len(SAMPLE_EVENTS)] + [None] * 6


def test_incremental_load_appends_plays_and_backfills_pending_events(updated):
    new_plays_df = (
        updated.read(SONGPLAY)
        .where("p_songplay_id > 6")
        .select("p_songplay_id", "p_user_id", "p_song_id")
    )
    assert_same_rows(new_plays_df, [(7, 3, "SO7"), (8, 1, "SO1"), (9, 4, "SO6")])
    assert updated.read(PENDING_EVENTS).isEmpty()
    assert updated.read(quarantine_table(EVENT_FEED)).count() == 1
    verify_star(updated)


def test_incremental_load_upserts_dimensions_without_deleting_keys(updated):
    assert updated.read(USERS).columns == list(USERS.columns)
    levels_df = updated.read(USERS).select("u_user_id", "u_level")
    assert_same_rows(levels_df, [(1, "paid"), (2, "free"), (3, "free"), (4, "paid")])
    assert_same_rows(
        updated.read(SONGS).where("s_song_id = 'SO3'"),
        [("SO3", "West", "AR1", None, None)],
    )
    assert_same_rows(
        updated.read(ARTISTS).select("a_artist_id"), zip(["AR1", "AR2", "AR3", "AR4"])
    )


def test_reingesting_same_files_is_noop(updated, grown_folders):
    files_before = files(updated)
    report = incremental.ingest_new_files(updated, *grown_folders).collect()
    assert all(
        row.rows_before == row.rows_after and row.rows_changed == 0 for row in report
    )
    assert files(updated) == files_before


def test_rerunning_completed_run_after_incremental_load_is_noop(updated, inputs):
    files_before = files(updated)
    etl.run_etl(updated, *inputs, "nightly")
    assert files(updated) == files_before


def test_rebuild_star_raises_on_incomplete_batch(warehouse, grown_folders):
    with stopping_before(warehouse, STAGE_SONGS) as failing_warehouse:
        incremental.ingest_new_files(failing_warehouse, *grown_folders)
    with pytest.raises(IncompleteBatchError):
        etl.rebuild_star(warehouse)


@pytest.mark.parametrize(
    "table",
    [STAGE_EVENTS, STAGE_SONGS, PENDING_EVENTS, USERS],
    ids=lambda table: table.name,
)
def test_interrupted_incremental_load_completes_on_retry(
    warehouse, inputs, grown_folders, updated, table
):
    etl.run_etl(warehouse, *inputs, keep_unmatched=True)
    with stopping_before(warehouse, table) as failing_warehouse:
        incremental.ingest_new_files(failing_warehouse, *grown_folders)
    incremental.ingest_new_files(warehouse, *grown_folders)
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(updated)


def test_incremental_load_into_empty_warehouse_matches_full_load(
    warehouse, tmp_path, undisturbed, updated
):
    incremental.ingest_new_files(
        warehouse,
        *write_input_batch(tmp_path, "first.json", SAMPLE_EVENTS, SAMPLE_SONGS),
    )
    assert collect_warehouse_rows(warehouse) == undisturbed
    incremental.ingest_new_files(
        warehouse, *write_input_batch(tmp_path, "second.json", NEXT_BATCH_EVENTS, [])
    )
    assert_same_rows(warehouse.read(USERS), updated.read(USERS))


def get_staged_user_ids(warehouse: Warehouse) -> list[int]:
    return sorted(row.se_userid for row in warehouse.read(STAGE_EVENTS).collect())


def test_rejected_file_is_excluded_until_fixed_then_loaded_once(
    warehouse, inputs, tmp_path
):
    input_dirs = write_input_batch(
        tmp_path, "clean.json", [make_event(userid=1)], SAMPLE_SONGS
    )
    write_input_batch(
        tmp_path, "damaged.json", [make_event(userid=2), '{"userId": 3'], ["cut off"]
    )
    etl.run_etl(
        warehouse, *input_dirs, inputs[-1], on_bad_line=BadLinePolicy.REFUSE_FILE
    )
    write_feed_file(
        tmp_path / "events" / "tolerated.json", [make_event(userid=4), "cut off"]
    )
    incremental.ingest_new_files(warehouse, *input_dirs)
    assert get_staged_user_ids(warehouse) == [1, 4]

    write_input_batch(
        tmp_path, "damaged.json", [make_event(userid=2), make_event(userid=3)], []
    )
    for _ in range(2):
        incremental.ingest_new_files(
            warehouse, *input_dirs, on_bad_line=BadLinePolicy.REFUSE_FILE
        )
    assert get_staged_user_ids(warehouse) == [1, 2, 3, 4]
    assert warehouse.read(SONGPLAY).count() == 4
    assert warehouse.read(quarantine_table(EVENT_FEED)).count() == 2
    for feed in (EVENT_FEED, SONG_FEED):
        outcomes_df = (
            warehouse.read(file_table(feed))
            .where("file_path = 'damaged.json'")
            .select("outcome")
        )
        assert_same_rows(outcomes_df, zip(["refused", "refused", "loaded"]))


def test_fixing_file_between_crash_and_retry_creates_no_duplicates(warehouse, tmp_path):
    input_dirs = write_input_batch(
        tmp_path, "damaged.json", [make_event(userid=1), "cut off"], SAMPLE_SONGS
    )
    with stopping_before(warehouse, STAGE_EVENTS) as failing_warehouse:
        incremental.ingest_new_files(
            failing_warehouse, *input_dirs, on_bad_line=BadLinePolicy.REFUSE_FILE
        )
    write_feed_file(
        tmp_path / "events" / "damaged.json",
        [make_event(userid=1), make_event(userid=2)],
    )
    incremental.ingest_new_files(
        warehouse, *input_dirs, on_bad_line=BadLinePolicy.REFUSE_FILE
    )
    assert get_staged_user_ids(warehouse) == [1, 2]


def test_full_load_numbers_bad_lines_across_splits_and_records_ignored_files(
    strained, inputs, tmp_path
):
    warehouse = Warehouse.scratch(strained)
    input_dirs = write_input_batch(
        tmp_path,
        "large.json",
        [*[make_event()] * 700, "cut off", "", *[make_event()] * 300, "[]"],
        SAMPLE_SONGS,
    )
    for name in (
        "_late.json",
        "day/_resent/x.json",
        "_SUCCESS",
        "day/_temporary/0/y.json",
    ):
        write_feed_file(tmp_path / "events" / name, [make_event()])
    etl.run_etl(warehouse, *input_dirs, inputs[-1])
    incremental.ingest_new_files(warehouse, *input_dirs)
    assert_same_rows(
        warehouse.read(quarantine_table(EVENT_FEED)).select("line_no"), zip([701, 1003])
    )
    assert_same_rows(
        warehouse.read(file_table(EVENT_FEED)).select(
            "file_path", "first_bad_line", "outcome"
        ),
        [
            ("large.json", 701, "loaded"),
            ("_late.json", None, "ignored"),
            ("day/_resent/x.json", None, "ignored"),
        ],
    )


def test_batch_without_songs_does_not_rewrite_catalogue_files(warehouse, tmp_path):
    def list_catalogue_files() -> list[list[str]]:
        return [
            warehouse.read(table).inputFiles()
            for table in (STAGE_SONGS, SONGS, ARTISTS)
        ]

    incremental.ingest_new_files(
        warehouse,
        *write_input_batch(tmp_path, "first.json", SAMPLE_EVENTS, SAMPLE_SONGS),
    )
    files_before = list_catalogue_files()
    incremental.ingest_new_files(
        warehouse, *write_input_batch(tmp_path, "second.json", NEXT_BATCH_EVENTS, [])
    )
    assert list_catalogue_files() == files_before


def test_dimension_merges_are_idempotent(spark, warehouse):
    incremental.merge_users(warehouse, events(spark))
    incremental.merge_songs(warehouse, make_songs_df(spark))
    rows_before = [to_multiset(warehouse.read(table)) for table in (USERS, SONGS)]
    incremental.merge_users(
        warehouse, events(spark, SAMPLE_EVENTS[:1] + SAMPLE_EVENTS[3:])
    )
    incremental.merge_songs(warehouse, make_songs_df(spark, SAMPLE_SONGS[:2]))
    assert [
        to_multiset(warehouse.read(table)) for table in (USERS, SONGS)
    ] == rows_before


def test_backfill_is_idempotent(spark, warehouse):
    store_unmatched_events(
        warehouse, events(spark), make_songs_df(spark, SAMPLE_SONGS[:3])
    )
    backfilled_df = backfill_plays(warehouse, make_songs_df(spark), "first")
    assert_same_rows(
        backfilled_df.select("p_user_id", "p_song_id"), [(2, "SO4"), (2, "SO5")]
    )
    assert backfill_plays(warehouse, make_songs_df(spark), "second").isEmpty()
    assert_same_rows(
        warehouse.read(PENDING_EVENTS).select("se_artist"), [("ada band",)]
    )


def test_late_plays_rewrite_only_affected_summary_partitions(spark, warehouse):
    def refresh_summary(rows, load_id):
        daily.refresh_daily_plays(
            warehouse,
            star.build_plays(events(spark, rows), make_songs_df(spark)),
            load_id,
        )
        summary_rows = (
            warehouse.read(daily.DAILY_PLAYS)
            .select("*", "_metadata.file_path")
            .collect()
        )
        return {
            str(row.play_date): (row.play_count, row.listeners, row.file_path)
            for row in summary_rows
        }

    before = refresh_summary(SAMPLE_EVENTS, "first")
    late_events = [
        make_event(ts=to_epoch_millis("2021-01-03T12:00"), userid=user_id)
        for user_id in (1, 9)
    ]
    after = refresh_summary(late_events, "late")
    assert refresh_summary(late_events, "late") == after
    assert (before.pop("2021-01-03")[:2], after.pop("2021-01-03")[:2]) == (
        (2, 1),
        (4, 2),
    )
    assert after == before
