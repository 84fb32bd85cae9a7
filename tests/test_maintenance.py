"""Tests for star schema compaction and user erasure, including failure recovery."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from playmart.plans import build, incremental, setup, staging
from playmart.plans.backfill import PENDING_EVENTS, store_unmatched_events
from playmart.plans.compaction import compact_star
from playmart.plans.erasure import erase_users
from playmart.schemas import SONGPLAY, STAGE_EVENTS, TIME_TABLE, USERS, WAREHOUSE_TABLES
from playmart.sources.feeds import EVENT_FEED
from playmart.sources.warehouse import Warehouse
from playmart.streaming.visits import VISITS, merge_visits
from tests.compare import assert_same_rows, to_multiset, get_physical_plan
from tests.failures import stopping_before
from tests.made_up import make_songs_df, make_event, events, lines


def populate_warehouse(warehouse: Warehouse, buckets: int) -> Warehouse:
    spark = warehouse.spark
    setup.reset_tables(warehouse, buckets)
    staging.import_staging(warehouse, events(spark), make_songs_df(spark))
    build.write_star(warehouse, events(spark), make_songs_df(spark))
    return warehouse


def list_parquet_files(warehouse: Warehouse, table_pattern: str = "*") -> set[Path]:
    return set(
        Path(urlparse(str(warehouse.root)).path).glob(f"{table_pattern}/**/*.parquet")
    )


@pytest.mark.parametrize("buckets", [0, 3])
def test_compaction_merges_and_sorts_files_without_changing_rows(
    spark, warehouse, buckets
):
    populate_warehouse(warehouse, buckets)
    for day in range(3):
        late_df = events(spark, [make_event(ts=10 * i + day) for i in range(9)])
        incremental.append_missing_times(
            warehouse,
            build.append_matched_plays(
                warehouse, late_df, make_songs_df(spark), f"day-{day}"
            ),
        )
    rows_before = [to_multiset(warehouse.read(table)) for table in WAREHOUSE_TABLES]

    report = {row.table_name: row for row in compact_star(warehouse).collect()}
    assert [
        to_multiset(warehouse.read(table)) for table in WAREHOUSE_TABLES
    ] == rows_before
    for table, expected_file_count in {SONGPLAY: buckets or 1, TIME_TABLE: 1}.items():
        keys_per_file = [
            pq.read_table(file)[table.key[0]].to_pylist()
            for file in list_parquet_files(warehouse, table.name)
        ]
        assert (
            report[table.name].files_before
            > report[table.name].files_after
            == len(keys_per_file)
            == expected_file_count
        )
        assert all(keys == sorted(keys) for keys in keys_per_file)
    assert (
        "Exchange"
        in get_physical_plan(warehouse.read(SONGPLAY).groupBy("p_songplay_id").count())
    ) == (not buckets)

    files_before_rerun = list_parquet_files(warehouse)
    assert compact_star(warehouse).where("rewritten").isEmpty()
    build.append_matched_plays(warehouse, late_df, make_songs_df(spark), "day-2")
    assert list_parquet_files(warehouse) == files_before_rerun


def test_interrupted_compaction_preserves_rows_and_small_target_size_writes_multiple_files(
    spark, warehouse
):
    populate_warehouse(warehouse, 0)
    for day in range(5):
        late_df = events(spark, [make_event(ts=i**2 + day) for i in range(2000)])
        incremental.append_missing_times(
            warehouse,
            build.append_matched_plays(warehouse, late_df, make_songs_df(spark)),
        )
    rows_before = [
        to_multiset(warehouse.read(table)) for table in (SONGPLAY, TIME_TABLE)
    ]
    with stopping_before(warehouse, TIME_TABLE) as failing_warehouse:
        compact_star(failing_warehouse, file_bytes=60_000)
    assert [
        to_multiset(warehouse.read(table)) for table in (SONGPLAY, TIME_TABLE)
    ] == rows_before
    assert 1 < len(warehouse.read(SONGPLAY).inputFiles()) < 6
    assert_same_rows(
        compact_star(warehouse, 60_000).where("rewritten").select("table_name"),
        [("time_table",)],
    )


def test_erasure_purges_users_from_all_files_and_preserves_remaining_ids(
    spark, warehouse
):
    populate_warehouse(warehouse, 3)
    store_unmatched_events(warehouse, events(spark), make_songs_df(spark))
    warehouse.create(VISITS)
    merge_visits(warehouse, events(spark), "all")
    staging.load_feed(
        warehouse,
        EVENT_FEED,
        lines(spark, ['{"userId": "3", "cut', '{"userId": 2, "cut']),
    )
    requests_df = spark.sql("VALUES (1), (3), (3), (99), (NULL) AS requests(user_id)")

    report = {
        row.table_name: row[1:] for row in erase_users(warehouse, requests_df).collect()
    }
    expected = {
        STAGE_EVENTS: (8, 4),
        SONGPLAY: (6, 3),
        USERS: (3, 1),
        TIME_TABLE: (5, 2),
        PENDING_EVENTS: (1, 0),
    }
    assert all(
        report[table.name] == (*row_counts, 0) for table, row_counts in expected.items()
    )
    counts_df = warehouse.read(SONGPLAY).groupBy("p_songplay_id").count()
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_same_rows(counts_df, [(3, 1), (4, 1), (5, 1)])
    for arrow_table in map(pq.read_table, list_parquet_files(warehouse)):
        for column in {
            "se_userid",
            "p_user_id",
            "u_user_id",
            "user_id",
            "raw_line",
        } & set(arrow_table.column_names):
            assert set(arrow_table[column].to_pylist()) <= {
                2,
                None,
                '{"userId": 2, "cut',
            }

    files_before_rerun = list_parquet_files(warehouse)
    assert (
        erase_users(warehouse, requests_df).where("rows_before != rows_after").isEmpty()
    )
    assert list_parquet_files(warehouse) == files_before_rerun


def test_erasure_retry_completes_and_reports_stale_directories(spark, warehouse):
    requests_df = spark.range(1, 2).toDF("user_id")
    with stopping_before(
        populate_warehouse(warehouse, 0), TIME_TABLE
    ) as failing_warehouse:
        erase_users(failing_warehouse, requests_df)
    reopened_warehouse = Warehouse(spark, warehouse.namespace, str(warehouse.root))
    report_df = (
        erase_users(reopened_warehouse, requests_df)
        .where("folders_to_clear > 0")
        .drop("folders_to_clear")
    )
    assert_same_rows(
        report_df,
        [
            ("stage_events", 6, 6),
            ("songplay", 4, 4),
            ("users", 2, 2),
            ("time_table", 5, 3),
        ],
    )
