"""Tests for table creation, atomic and idempotent commits, and storage layout."""

from __future__ import annotations

import dataclasses
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from playmart.errors import ConstraintError, LayoutError, TableExistsError
from playmart.plans import setup
from playmart.schemas import SONGPLAY, SONGS, WAREHOUSE_TABLES, Table
from playmart.sources.scratch import (
    CHECKPOINT_DIR_CONF,
    materialize,
    materialized,
    get_shared_folder,
)
from playmart.sources.warehouse import Warehouse
from tests import made_up
from tests.compare import assert_same_rows, get_physical_plan

NAMES_TABLE = Table(
    "names", {"id": "bigint", "name": "string"}, key=("id",), required=("id",)
)
PARTITIONED_TABLE = Table(
    "slices", {"name": "string", "id": "bigint"}, partition_by="id"
)


@pytest.fixture
def names(spark):
    return lambda *rows: made_up.make_df_from_tuples(
        spark, "id bigint, name string", rows
    )


def test_append_matches_columns_by_name_and_null_fills_optional_columns(
    warehouse, names
):
    warehouse.append(NAMES_TABLE, names((1, "a")).select("name", "id"))
    warehouse.append(NAMES_TABLE, names((2, "b")).select("id"))
    assert_same_rows(
        warehouse.spark.sql(f"SELECT * FROM {warehouse.name_of(NAMES_TABLE)}"),
        [(1, "a"), (2, None)],
    )


@pytest.mark.parametrize("write", [Warehouse.append, Warehouse.replace])
def test_null_in_required_column_aborts_entire_write(warehouse, names, write):
    warehouse.append(NAMES_TABLE, names((1, "a")), "first")
    with pytest.raises(ConstraintError, match="names.id"):
        write(warehouse, NAMES_TABLE, names((2, "b"), (None, "c")))
    assert_same_rows(warehouse.read(NAMES_TABLE), [(1, "a")])
    assert warehouse.loads(NAMES_TABLE) == ["first"]
    assert (warehouse.root / "_drafts").names() == []


def test_append_rejects_missing_required_or_unknown_columns(warehouse, names):
    with pytest.raises(ConstraintError, match="requires column id"):
        warehouse.append(NAMES_TABLE, names().drop("id"))
    with pytest.raises(ConstraintError, match="has no column title"):
        warehouse.append(NAMES_TABLE, names().withColumnRenamed("name", "title"))


def test_append_is_idempotent_per_load_id(warehouse, names):
    for load_id, row in [
        ("monday", (1, "a")),
        ("tuesday", (2, "b")),
        ("monday", (3, "c")),
    ]:
        warehouse.append(NAMES_TABLE, names(row), load_id)
    assert_same_rows(warehouse.read(NAMES_TABLE), [(1, "a"), (2, "b")])
    assert_same_rows(warehouse.snapshot(NAMES_TABLE, "tuesday"), [(2, "b")])


def test_replace_can_read_target_table_and_preserves_existing_snapshots(
    warehouse, names
):
    warehouse.append(NAMES_TABLE, names((1, "a")))
    snapshot_df = warehouse.snapshot(NAMES_TABLE)
    warehouse.replace(
        NAMES_TABLE, warehouse.read(NAMES_TABLE).selectExpr("id + 1 AS id", "name")
    )
    assert_same_rows(warehouse.read(NAMES_TABLE), [(2, "a")])
    assert_same_rows(snapshot_df, [(1, "a")])
    assert warehouse.superseded_folders() == [f"{warehouse.root}/names/v00000001"]


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    warehouse, names
):
    warehouse.replace_partitions(
        PARTITIONED_TABLE, names((1, "a"), (2, "b"), (3, "c")), [1, 2, 3], "first"
    )
    warehouse.replace_partitions(
        PARTITIONED_TABLE, names((2, "new"), (4, "d")), [2, 3, 4], "second"
    )
    assert_same_rows(
        warehouse.read(PARTITIONED_TABLE), [("a", 1), ("new", 2), ("d", 4)]
    )
    first_load_dir = warehouse.root / "slices/v00000001/00000001_first"
    assert warehouse.superseded_folders() == [
        f"{first_load_dir}/id=2",
        f"{first_load_dir}/id=3",
    ]


def test_new_catalog_discovers_tables_in_storage(spark, warehouse, names):
    warehouse.append(NAMES_TABLE, names((1, "a")))
    for name in ("old", "new"):
        warehouse.replace_partitions(PARTITIONED_TABLE, names((1, name)), [1], name)
    warehouse.create(SONGS)
    warehouse.drop(SONGS)
    spark.sql(f"DROP TABLE {warehouse.name_of(NAMES_TABLE)}")

    reopened = Warehouse(spark, f"{warehouse.namespace}_again", str(warehouse.root))
    assert_same_rows(reopened.read(NAMES_TABLE), [(1, "a")])
    assert_same_rows(reopened.read(PARTITIONED_TABLE), [("new", 1)])
    assert not reopened.exists(SONGS)


def test_reader_with_separate_catalog_sees_later_commits(spark, tmp_path, names):
    location = str(tmp_path / ".hidden" / "Kim's 100% warehouse")
    writer, reader = (
        Warehouse(spark, namespace, location) for namespace in ("writing", "reading")
    )
    writer.append(NAMES_TABLE, names((1, "a")))
    assert reader.read(NAMES_TABLE).count() == 1
    writer.append(NAMES_TABLE, names((2, "b")))
    assert reader.read(NAMES_TABLE).count() == 2
    writer.replace(NAMES_TABLE, names((3, "c")))
    writer.replace_partitions(PARTITIONED_TABLE, names((4, "d")), [4], "first")
    for warehouse in (reader, Warehouse(spark, "reading")):
        assert_same_rows(warehouse.read(NAMES_TABLE), [(3, "c")])
        assert_same_rows(warehouse.snapshot(NAMES_TABLE), [(3, "c")])
        assert_same_rows(warehouse.read(PARTITIONED_TABLE), [("d", 4)])


def test_files_are_sorted_with_disjoint_key_ranges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    warehouse = Warehouse.scratch(session)
    warehouse.replace(
        NAMES_TABLE, session.range(1000).selectExpr("id * 37 % 1000 AS id")
    )
    ids_per_file = sorted(
        pq.read_table(file)["id"].to_pylist()
        for file in warehouse.read(NAMES_TABLE).inputFiles()
    )
    assert len(ids_per_file) > 1
    assert all(ids == sorted(ids) for ids in ids_per_file)
    assert all(lower[-1] < upper[0] for lower, upper in pairwise(ids_per_file))


def test_group_by_bucket_key_avoids_shuffle(warehouse, names):
    table = dataclasses.replace(NAMES_TABLE, buckets=4)
    for name in "ab":
        warehouse.append(table, names(*[(i, name) for i in range(20)]))
    counts_df = warehouse.read(table).groupBy("id").count()
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_same_rows(counts_df, [(i, 2) for i in range(20)])


def test_bucketing_change_is_rejected_on_append_but_allowed_on_replace(
    warehouse, names
):
    warehouse.append(NAMES_TABLE, names((1, "a")))
    bucketed_table = dataclasses.replace(NAMES_TABLE, buckets=4)
    with pytest.raises(LayoutError):
        warehouse.append(bucketed_table, names((2, "b")))
    warehouse.replace(bucketed_table, warehouse.read(NAMES_TABLE))
    warehouse.append(NAMES_TABLE, names((1, "c")))
    counts_df = warehouse.read(NAMES_TABLE).groupBy("id").count()
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_same_rows(counts_df, [(1, 2)])


def test_cleanup_removes_only_versions_written_exclusively_by_same_instance(
    spark, warehouse, names
):
    warehouse.append(NAMES_TABLE, names((1, "own")))
    Warehouse(spark, warehouse.namespace, str(warehouse.root)).append(
        NAMES_TABLE, names((2, "foreign"))
    )
    for name in ("second", "third"):
        warehouse.replace(NAMES_TABLE, names((3, name)))
    orphaned_draft_dir = (warehouse.root / "_drafts" / "abandoned").make()
    shared_version_dir = f"{warehouse.root}/names/v00000001"
    assert warehouse.remove_own_superseded(NAMES_TABLE) == [shared_version_dir]
    assert warehouse.superseded_folders() == [
        shared_version_dir,
        str(orphaned_draft_dir),
    ]


def test_reset_recreates_empty_warehouse_tables_and_preserves_other_tables(
    spark, warehouse, names
):
    warehouse.append(NAMES_TABLE, names((1, "a")))
    warehouse.append(
        SONGS,
        made_up.make_df(spark, SONGS, [{"s_song_id": "SO1", "s_artist_id": "AR1"}]),
    )
    spark.sql(
        f"CREATE TABLE {warehouse.name_of(SONGPLAY)} USING parquet AS SELECT 1 AS unrelated"
    )
    for _ in range(2):
        setup.reset_tables(warehouse)
        for table in WAREHOUSE_TABLES:
            assert warehouse.read(table).dtypes == list(table.columns.items())
            assert warehouse.read(table).isEmpty()
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {warehouse.name_of(SONGS)}").collect())[
            "primary_key"
        ]
        == "s_song_id"
    )
    assert warehouse.read(NAMES_TABLE).count() == 1
    assert spark.catalog.currentDatabase() == "default"


def test_create_tables_raises_if_table_exists(warehouse):
    setup.create_tables(warehouse)
    with pytest.raises(TableExistsError):
        setup.create_tables(warehouse)


@pytest.mark.parametrize("write", [Warehouse.append, Warehouse.replace])
def test_unrelated_table_with_same_name_is_not_overwritten(
    spark, warehouse, names, write
):
    spark.sql(
        f"CREATE TABLE {warehouse.name_of(NAMES_TABLE)} USING parquet AS SELECT 1 AS unrelated"
    )
    with pytest.raises(TableExistsError):
        write(warehouse, NAMES_TABLE, names((1, "a")))
    assert_same_rows(spark.table(warehouse.name_of(NAMES_TABLE)), [(1,)])


def test_rejects_names_that_allow_sql_injection_or_path_traversal(
    spark, warehouse, names
):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, "a`b")
    with pytest.raises(ValueError, match="load name"):
        warehouse.append(NAMES_TABLE, names(), "../elsewhere")


def test_materialize_writes_to_checkpoint_dir(spark, names):
    assert all(
        spark.conf.get(CHECKPOINT_DIR_CONF) in file
        for file in materialize(names((1, "a"))).inputFiles()
    )


def test_materialized_deletes_intermediate_files_on_exit(names):
    with materialized(names((1, "a"))) as df:
        assert_same_rows(df, [(1, "a")])
        files = [Path(urlparse(file).path) for file in df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.parent.exists() for file in files)


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master: str) -> SimpleNamespace:
        dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: dirs[-1],
            setCheckpointDir=dirs.append,
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(get_shared_folder(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_folder(make_fake_session("yarn"))
