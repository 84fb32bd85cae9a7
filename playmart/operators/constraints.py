"""NOT NULL and unique key constraints, which Parquet tables may declare but never enforce."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.errors import ConstraintError
from playmart.functions.values import all_not_null
from playmart.schemas import Table

_NOT_NULL_ERROR = "null in required column"


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast ``df`` to the table's schema by column name. A null in a required column fails the job that reads it.

    Optional columns missing from ``df`` are filled with null.
    """
    input_columns = {name.lower() for name in df.columns}
    if unknown_columns := sorted(input_columns - table.columns.keys()):
        raise ConstraintError(
            f"{table.name} has no column {', '.join(unknown_columns)}"
        )
    if missing_columns := [
        name for name in table.required if name not in input_columns
    ]:
        raise ConstraintError(
            f"{table.name} requires column {', '.join(missing_columns)}"
        )

    def build_column_expr(name: str, data_type: str) -> str:
        cast_expr = f"CAST({name if name in input_columns else 'NULL'} AS {data_type})"
        if name in table.required:
            return f"coalesce({cast_expr}, raise_error('{_NOT_NULL_ERROR} {table.name}.{name}'))"
        return cast_expr

    return df.selectExpr(
        *[
            f"{build_column_expr(name, data_type)} AS {name}"
            for name, data_type in table.columns.items()
        ]
    )


@contextmanager
def refusing_nulls() -> Iterator[None]:
    """Re-raise NOT NULL violations from :func:`conform_to_schema` as :class:`ConstraintError`."""
    try:
        yield
    except SparkRuntimeException as error:
        if violation := re.search(rf"{_NOT_NULL_ERROR} \w+\.\w+", str(error)):
            raise ConstraintError(violation.group()) from error
        raise


def drop_incomplete(df: DataFrame, table: Table) -> DataFrame:
    """Drop rows with a null in a required column. Absent columns, such as keys not yet generated, are ignored."""
    return df.where(
        all_not_null(*[name for name in table.required if name in df.columns])
    )


def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return each duplicated non-null key with its ``row_count`` and number of distinct rows (``variants``)."""
    return (
        df.where(all_not_null(*table.key))
        .groupBy(*table.columns)
        .count()
        .groupBy(*table.key)
        .agg(F.expr("sum(count) AS row_count"), F.expr("count(*) AS variants"))
        .where("row_count > 1")
    )
