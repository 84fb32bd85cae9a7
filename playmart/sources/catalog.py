"""Register tables in the Spark SQL catalog. All tables are external, so no statement deletes data files."""

from __future__ import annotations

import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession

from playmart.errors import PlaymartError
from playmart.schemas import Table
from playmart.session import is_local_master
from playmart.sources.folders import Folder


class Namespace:
    """A catalog database, created if missing. Uses qualified names, so the current database is never changed."""

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"not a valid namespace: {name!r}")
        self._spark, self._name = spark, name
        custom_folder = Folder.at(spark, location) if location else None
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}`"
            + (f" LOCATION {_quote_literal(custom_folder)}" if custom_folder else "")
        )
        self.folder = custom_folder or Folder.at(
            spark, unquote(spark.catalog.getDatabase(name).locationUri)
        )
        if (
            not custom_folder
            and self.folder.uri.startswith("file:")
            and not is_local_master(spark)
        ):
            raise PlaymartError(
                f"{self.folder} may be local to one machine; name a location that all executors share"
            )

    def name_of(self, table: Table) -> str:
        return f"`{self._name}`.`{table.name}`"

    def has(self, table: Table) -> bool:
        return self._spark.catalog.tableExists(self.name_of(table))

    def drop(self, table: Table) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self.name_of(table)}")

    def point_table(self, table: Table, folder: Folder) -> None:
        """Register the table with ``folder`` as its location. A partitioned table is left with no partitions."""
        name = self.name_of(table)
        exists = self.has(table)
        if (
            exists
            and not table.partition_by
            and self._property(table, "buckets") == str(table.buckets)
        ):
            self._spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(folder)}")
            return
        if exists:
            self.drop(table)
        self._spark.sql(
            f"CREATE TABLE {name} {_build_table_ddl(table)} LOCATION {_quote_literal(folder)}"
        )

    def point_partitions(self, table: Table, folders: Mapping[str, Folder]) -> None:
        """Add or replace partitions, given a mapping of partition value to location."""
        specs = {
            f"PARTITION ({table.partition_by} = {_quote_literal(value)})": folder
            for value, folder in folders.items()
        }
        if specs:
            add_clauses = " ".join(
                f"{spec} LOCATION {_quote_literal(folder)}"
                for spec, folder in specs.items()
            )
            self._spark.sql(
                f"ALTER TABLE {self.name_of(table)} DROP IF EXISTS {', '.join(specs)}"
            )
            self._spark.sql(f"ALTER TABLE {self.name_of(table)} ADD {add_clauses}")

    def _property(self, table: Table, name: str) -> str | None:
        return dict(
            self._spark.sql(f"SHOW TBLPROPERTIES {self.name_of(table)}").collect()
        ).get(name)


def _build_table_ddl(table: Table) -> str:
    key_cols, sort_cols, required_cols = (
        ", ".join(names) for names in (table.key, table.order, table.required)
    )
    clauses = [f"({table.listed.ddl}) USING parquet"]
    if table.partition_by:
        clauses.append(f"PARTITIONED BY ({table.partition_by})")
    else:
        clauses.append("OPTIONS (recursiveFileLookup 'true')")
    if table.buckets:
        clauses.append(
            f"CLUSTERED BY ({key_cols}) SORTED BY ({sort_cols}) INTO {table.buckets} BUCKETS"
        )
    properties = {
        "primary_key": key_cols,
        "sorted_by": sort_cols,
        "required_columns": required_cols,
        "buckets": table.buckets,
    }
    clauses.append(
        f"TBLPROPERTIES ({', '.join(f'{name} = {_quote_literal(value)}' for name, value in properties.items())})"
    )
    return " ".join(clauses)


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
