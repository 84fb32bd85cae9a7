"""Top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies a row number limit within each input partition before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a hot key's rows are never all shuffled to one task.
    """
    ranked_df = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(f"{rank_column} <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")
