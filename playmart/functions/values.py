"""Null checks, sort keys and literals."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def is_in(column: str, values: Sequence[date | int]) -> Column:
    """Build an ``IN`` predicate for a short list of dates or integers. Supports partition and row group pruning."""
    literals = [
        f"DATE '{value}'" if isinstance(value, date) else str(int(value))
        for value in values
    ]
    return F.expr(f"{column} IN ({', '.join(literals)})" if literals else "false")


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def nulls_last_struct(*columns: str) -> Column:
    """Build a struct of the columns that ``min`` and ``max`` compare in :func:`nulls_last` order."""
    fields = ", ".join(f"{name} IS NULL AS no_{name}, {name}" for name in columns)
    return F.expr(f"struct({fields})")


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal as a single expression, whereas ``lit`` creates one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
