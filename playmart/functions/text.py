"""Numeric parsing, and text normalisation for lenient matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's casts, which also accept 'NaN', '1d', hexadecimal doubles and leading or trailing tabs.
_WHOLE_NUMBER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_NUMBER = r"\A *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"
_PLAIN_DECIMAL = r"\A-?[0-9]+([.][0-9]+)?\z"


def to_number(column: str, data_type: str) -> Column:
    """Parse a string as an ``int``, ``bigint`` or finite ``double``; null if empty, malformed or out of range."""
    if data_type != "double":
        return F.expr(
            f"if({column} RLIKE r'{_WHOLE_NUMBER}', try_cast({column} AS {data_type}), NULL)"
        )
    value = f"try_cast({column} AS double)"
    return F.expr(
        f"if({column} RLIKE r'{_DECIMAL_NUMBER}' AND abs({value}) < double('inf'), {value}, NULL)"
    )


def floor_degrees(column: str, limit: int) -> Column:
    """Return the floor of a plain decimal string between ``-limit`` and ``limit``, or null for any other input.

    Works on the digits directly, because casting to double could round a value just past a boundary onto it.
    """
    integer_part = (
        f"try_cast(substring_index(trim(LEADING '-' FROM {column}), '.', 1) AS int)"
    )
    has_fraction = f"int({column} RLIKE '[.]0*[1-9]')"
    return F.expr(
        f"""CASE WHEN {column} RLIKE r'{_PLAIN_DECIMAL}' AND {integer_part} <= {limit} - {has_fraction}
                 THEN if(startswith({column}, '-'), -{integer_part} - {has_fraction}, {integer_part}) END"""
    )


def normalize_text(column: str) -> Column:
    """Trim spaces and convert to lowercase. Unicode forms are not normalised."""
    return F.expr(f"lower(trim({column}))")
