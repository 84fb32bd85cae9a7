"""Parquet tables in one catalog namespace, updated through named commits that are atomic and idempotent."""

from __future__ import annotations

import dataclasses
import logging
import uuid
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from playmart.errors import LayoutError, TableExistsError
from playmart.operators.merging import empty_dataframe
from playmart.schemas import Table
from playmart.sources.catalog import Namespace
from playmart.sources.commits import (
    TableFiles,
    count_loads,
    generate_load_name,
    get_latest_partition_folders,
)
from playmart.sources.folders import Folder
from playmart.sources.layout import write_files
from playmart.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

_DRAFTS_FOLDER = "_drafts"


class Warehouse:
    """Manages the tables of one namespace, creating the namespace if it does not exist.

    ``location`` is the root folder for table files and defaults to the namespace's location in the catalog.
    The files are the source of truth, and the catalog is synced with them on every access. Sessions therefore
    need no persistent catalog, and a crash between a commit and the catalog update is safe.

    Every commit is a named *load*, and each load name is applied once per table. A bucketed table keeps
    its bucketing across writes until it is dropped or replaced with a different definition.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ) -> None:
        self._catalog = Namespace(spark, namespace, location)
        self._last_seen: dict[str, tuple[Folder, int]] = {}
        self._own_loads: dict[Folder, int] = (
            {}
        )  # Loads committed by this instance, per version it created
        self.spark, self.namespace, self.root = spark, namespace, self._catalog.folder

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse in a new, empty namespace whose files are deleted when the application exits."""
        return cls(
            spark, f"playmart_{uuid.uuid4().hex}", str(create_scratch_folder(spark))
        )

    def name_of(self, table: Table) -> str:
        """Sync the catalog and return the table's qualified name for use in SQL."""
        self._sync(table)
        return self._catalog.name_of(table)

    def exists(self, table: Table) -> bool:
        return self._files(table).current() is not None or self._catalog.has(table)

    def create(self, table: Table) -> None:
        """Create an empty table."""
        if self.exists(table):
            raise TableExistsError(f"{self.namespace}.{table.name} exists already")
        self._start_version(table)

    def create_missing(self, *tables: Table) -> None:
        for table in tables:
            if not self.exists(table):
                self.create(table)

    def drop(self, table: Table) -> None:
        """Drop a table if it exists. Its files become superseded."""
        self._catalog.drop(table)
        self._files(table).mark_dropped()

    def layout(self, table: Table) -> Table:
        """Return the table definition for writes, using the stored bucket count unless it declares its own."""
        num_buckets = table.buckets or self._files(table).buckets()
        return (
            table
            if num_buckets == table.buckets
            else dataclasses.replace(table, buckets=num_buckets)
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows through the catalog."""
        return self.spark.table(self.name_of(table))

    def read_by_bucket(self, table: Table) -> DataFrame:
        """Read a bucketed table with one partition per bucket.

        Spark disables bucketed scans unless a join or aggregation needs them. They are forced on here in a
        separate session, so the configuration of concurrent jobs is unaffected.
        """
        session = self.spark.newSession()
        for name, value in self.spark.conf.getAll.items():
            if session.conf.isModifiable(name):
                session.conf.set(name, value)
        session.conf.set("spark.sql.sources.bucketing.enabled", "true")
        session.conf.set(
            "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"
        )
        return session.table(self.name_of(table))

    def snapshot(
        self, table: Table, load_name: str | None = None, *, without: str | None = None
    ) -> DataFrame:
        """Read one load, or all current loads except ``without``. Later commits do not affect the result."""
        folders = self._files(table).loads(only=load_name)
        if load_name and not folders:
            raise LookupError(f"{table.name} has no load {load_name}")
        return self._read_loads(
            table, [folder for name, folder in folders.items() if name != without]
        )

    def snapshot_of(self, table: Table, load_names: Collection[str]) -> DataFrame:
        """Read the given loads without listing the files of any other load."""
        return self._read_loads(
            table,
            [
                folder
                for name, folder in self.load_folders(table).items()
                if name in load_names
            ],
        )

    def load_folders(self, table: Table) -> dict[str, Folder]:
        return self._files(table).loads()

    def loads(self, table: Table) -> list[str]:
        """Return the names of the table's current loads, oldest first."""
        return list(self.load_folders(table))

    def has_load(self, table: Table, load_name: str) -> bool:
        return load_name in self._files(table).loads(only=load_name)

    def append(
        self,
        table: Table,
        df: DataFrame,
        load_name: str | None = None,
        *,
        in_key_order: bool = False,
    ) -> None:
        """Atomically append rows, matching columns by name, unless ``load_name`` is already committed."""
        self._write(table, df, load_name, replace=False, in_key_order=in_key_order)

    def replace(
        self, table: Table, df: DataFrame, load_name: str | None = None
    ) -> None:
        """Atomically overwrite the table unless ``load_name`` is already committed. ``df`` may read the table."""
        self._write(table, df, load_name, replace=True, in_key_order=False)

    def rewrite(
        self,
        table: Table,
        df: DataFrame,
        *,
        in_key_order: bool = False,
        rows_per_file: int = 0,
    ) -> Folder:
        """Replace a table's loads with a single load, and return its folder.

        The new load reuses the name of the latest one, which a restarted stream may replay.
        """
        table, load_name = self.layout(table), self.loads(table)[-1]
        with self.draft() as draft:
            write_files(
                df,
                table,
                draft / table.name,
                in_key_order=in_key_order,
                rows_per_file=rows_per_file,
            )
            self.publish(table, draft / table.name, load_name, replace=True)
        return self.load_folders(table)[load_name]

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Sequence, load_name: str
    ) -> None:
        """Overwrite ``partitions`` with ``df``, unless ``load_name`` is already committed.

        The storage commit is atomic, but the partitions are briefly missing from the catalog while it is updated.
        """
        if self.has_load(table, load_name):
            return
        with self.draft() as draft:
            table, data_folder = self.layout(table), draft / table.name
            write_files(df, table, data_folder)
            for empty_partition in (
                set(map(str, partitions))
                - get_latest_partition_folders(data_folder).keys()
            ):
                (data_folder / f"{table.partition_by}={empty_partition}").make()
            self.publish(table, data_folder, load_name)

    def mark(self, table: Table, load_name: str) -> None:
        """Commit an empty load as a durable marker that :meth:`has_load` can detect."""
        with self.draft() as draft:
            self.publish(table, draft, load_name)

    def draft(self) -> AbstractContextManager[Folder]:
        """Create a temporary folder for uncommitted files. Unpublished files are deleted when the context exits."""
        return (self.root / _DRAFTS_FOLDER).temporary_child()

    def publish(
        self,
        table: Table,
        data_folder: Folder,
        load_name: str,
        *,
        replace: bool = False,
    ) -> None:
        """Commit files written in the layout of ``table`` as a load, creating the table if needed."""
        table_files = self._files(table)
        is_new = table_files.current() is None
        if is_new and self._catalog.has(table):
            raise TableExistsError(
                f"{self.namespace}.{table.name} is not stored under {self.root}"
            )
        if is_new or replace:
            self._start_version(table, (load_name, data_folder))
        elif not self.has_load(table, load_name):
            self._check_buckets(table)
            qualified_name = self.name_of(table)
            load_folder = table_files.add_load(data_folder, load_name)
            if table.partition_by:
                self._catalog.point_partitions(
                    table, get_latest_partition_folders(load_folder)
                )
            self.spark.catalog.refreshTable(qualified_name)
            version, _ = self._last_seen[table.name] = table_files.state()
            if version in self._own_loads:
                self._own_loads[version] += 1
        log.info("%s.%s has %s", self.namespace, table.name, load_name)

    def superseded_folders(self) -> list[str]:
        """List superseded versions and partitions, and orphaned drafts. Only delete them while no job is running."""
        tables = [TableFiles(self.root / name) for name in self.root.names("[^_]*")]
        drafts = [
            self.root / _DRAFTS_FOLDER / name
            for name in (self.root / _DRAFTS_FOLDER).names()
        ]
        return [
            str(folder)
            for folders in (*map(TableFiles.superseded, tables), drafts)
            for folder in folders
        ]

    def remove_own_superseded(self, table: Table) -> list[str]:
        """Delete superseded versions written entirely by this instance, and return the other superseded folders.

        This library never deletes data stored by an earlier run or another writer.
        """
        remaining_folders = []
        for folder in self._files(table).superseded():
            if self._own_loads.pop(folder, None) == count_loads(folder):
                folder.remove()
            else:
                remaining_folders.append(str(folder))
        return remaining_folders

    def _write(
        self,
        table: Table,
        df: DataFrame,
        load_name: str | None,
        replace: bool,
        in_key_order: bool,
    ) -> None:
        if load_name and self.has_load(table, load_name):
            return
        table = self.layout(table)
        with self.draft() as draft:
            write_files(df, table, draft / table.name, in_key_order=in_key_order)
            self.publish(
                table,
                draft / table.name,
                load_name or generate_load_name(),
                replace=replace,
            )

    def _start_version(
        self, table: Table, first_load: tuple[str, Folder] | None = None
    ) -> None:
        with self.draft() as draft:
            version = self._files(table).start_version(draft, table.buckets, first_load)
        self._own_loads[version] = 1 if first_load else 0
        self._sync(table)

    def _check_buckets(self, table: Table) -> None:
        if table.buckets != (stored_buckets := self._files(table).buckets()):
            raise LayoutError(
                f"{table.name} has {stored_buckets} buckets, and cannot take files in {table.buckets}"
            )

    def _read_loads(self, table: Table, folders: list[Folder]) -> DataFrame:
        if table.partition_by:
            raise ValueError(
                f"the loads of {table.name} replace each other's partitions"
            )
        return (
            self.spark.read.schema(table.ddl).parquet(*map(str, folders))
            if folders
            else empty_dataframe(self.spark, table)
        )

    def _files(self, table: Table) -> TableFiles:
        return TableFiles(self.root / table.name)

    def _sync(self, table: Table) -> None:
        """Sync the catalog with the table's files if they changed since this instance last saw them."""
        table_files = self._files(table)
        version, _ = state = table_files.state()
        if version is None or state == self._last_seen.get(table.name):
            return
        self._catalog.point_table(
            dataclasses.replace(table, buckets=table_files.buckets()), version
        )
        if table.partition_by:
            self._catalog.point_partitions(
                table, get_latest_partition_folders(*table_files.loads().values())
            )
        self._last_seen[table.name] = state


def materialize_as_table(df: DataFrame, table: Table) -> DataFrame:
    """Write ``df`` to a table in a scratch namespace, and read it back."""
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.replace(table, df)
    return warehouse.read(table)
