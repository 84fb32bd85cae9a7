"""Helpers for unions, upserts and change detection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.schemas import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the schema of ``table``. Spark schedules no tasks for it."""
    return (
        spark.range(1)
        .limit(0)
        .selectExpr(
            *[
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in table.columns.items()
            ]
        )
    )


def local_dataframe(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job report, without needing a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def get_affected_partitions(changes: DataFrame, partition_column: str) -> list:
    """Return the distinct partition values in ``changes``. These are dates or slice numbers, so safe to collect."""
    return sorted(
        row[0] for row in changes.select(partition_column).distinct().collect()
    )


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of the aggregated ``df`` whose keys are not in ``existing_df``, which must have unique keys.

    Uses an outer join because Spark may push an anti join below the aggregation, where it would shuffle
    every row of a hot key to one task. Outer joins are not pushed down.
    """
    existing_keys = existing_df.selectExpr(*keys, "true AS _is_known")
    return (
        df.join(existing_keys, list(keys), "left")
        .where("_is_known IS NULL")
        .drop("_is_known")
    )


def upsert(existing_df: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    """Return ``existing_df`` with ``changes`` applied, inserting new keys and replacing rows with matching keys."""
    return existing_df.join(changes, list(table.key), "left_anti").unionByName(changes)


def with_change_type(
    before_df: DataFrame, after_df: DataFrame, table: Table
) -> DataFrame:
    """Return the table's columns from ``after_df`` with a ``change_type`` of 'inserted', 'updated' or 'unchanged'."""
    values_expr = f"struct({', '.join(table.values)})"
    change_type = F.expr(f"""CASE WHEN _before IS NULL THEN 'inserted'
                 WHEN _before <=> {values_expr} THEN 'unchanged'
                 ELSE 'updated' END AS change_type""")
    previous_values = before_df.selectExpr(*table.key, f"{values_expr} AS _before")
    return after_df.join(previous_values, list(table.key), "left").select(
        *table.columns, change_type
    )
