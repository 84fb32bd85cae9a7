"""Time-based holdout split for model evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame


def first_held_out_day(df: DataFrame, day_expr: str, holdout_days: int) -> int:
    """Return the first epoch day of the ``holdout_days`` period that ends on the maximum ``day_expr`` in ``df``."""
    latest_day = df.selectExpr(f"max({day_expr})").first()[0]
    return (latest_day or 0) - holdout_days + 1
