"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import all_not_null
from playmart.session import (
    get_broadcast_threshold,
    get_hot_key_threshold,
    get_shuffle_partitions,
)

# Expected number of sampled rows for a key at the threshold, enough to estimate its row count within 15%.
_SAMPLED_ROWS = 200
_MIN_TASK_COUNT = 16


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``: its file size, or a conservative overestimate after a join.

    The estimate does not account for ``explode``, so materialize exploded data before joining it.
    """
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect keys at or above the hot key threshold."""
    return min(1.0, _SAMPLED_ROWS / get_hot_key_threshold(spark))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the non-null keys with more rows in ``df`` than the per-task average, or None if there are none.

    Column ``_parts`` is the number of tasks to spread each key over. There are fewer hot keys than
    tasks, so the result can always be broadcast. Counts are estimated from a sample; they affect
    only partitioning, never results.
    """
    spark = df.sparkSession
    num_tasks = max(get_shuffle_partitions(spark), _MIN_TASK_COUNT)
    threshold = get_hot_key_threshold(spark)
    fraction = sample_fraction(spark)
    key_counts = (
        df.select(*keys)
        .where(all_not_null(*keys))
        .sample(fraction, seed=0)
        .groupingSets([list(keys), []], *keys)
        .agg(F.expr("count(*) AS _rows"), F.expr("grouping_id() > 0 AS _is_total"))
        .where(f"_rows > {threshold * fraction}")
        .orderBy(F.desc("_is_total"), F.desc("_rows"))
        .limit(num_tasks)
        .toArrow()
    )
    total, *top_counts = key_counts["_rows"].to_pylist() or [0]
    num_hot_keys = sum(count * num_tasks > total for count in top_counts)
    if not num_hot_keys:
        return None
    parts_expr = f"CAST(ceil(4 * {num_tasks} * _rows / {total}) AS int) AS _parts"
    return spark.createDataFrame(key_counts.slice(1, num_hot_keys)).selectExpr(
        *keys, parts_expr
    )


def skew_join(
    large: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join (inner, left, left_semi or left_anti) to a ``lookup`` with few rows per key, salting hot keys.

    ``lookup`` is broadcast if it is small enough. Otherwise both sides are shuffled: each hot key is salted
    across several tasks and its matching lookup rows are replicated to them. Other keys are unaffected.
    Detecting hot keys scans ``large``, or ``probe`` if given: a cheaper DataFrame with the same keys.
    Null keys are not salted, so avoid passing many of them to a left or anti join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    if fits_broadcast(lookup):
        return large.join(F.broadcast(lookup), list(on), how)
    return _salted_join(
        large,
        lookup,
        list(on),
        how,
        find_hot_keys(large if probe is None else probe, on),
    )


def shuffled_join(large: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an inner :func:`skew_join` without broadcasting, for an aggregated ``lookup`` with an unreliable size estimate."""
    return _salted_join(
        large, lookup, list(on), "inner", find_hot_keys(large, on), "merge"
    )


def prepare_iterative_join(
    large: DataFrame, reference_lookup: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return an inner :func:`skew_join` function for use in loops, detecting hot keys only once.

    Each lookup must have the same unique keys as ``reference_lookup``. Lookups are never broadcast, since every
    iteration would send one through the driver. Small ones use a shuffle hash join, which avoids sorting ``large``.
    """
    hot_keys = find_hot_keys(large, on)
    join_hint = "shuffle_hash" if fits_broadcast(reference_lookup) else "merge"
    return lambda lookup: _salted_join(
        large, lookup, list(on), "inner", hot_keys, join_hint
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an inner :func:`skew_join` that handles hot keys on either or both sides."""
    on = list(on)
    if fits_broadcast(right):
        return left.join(F.broadcast(right), on)
    if fits_broadcast(left):
        return F.broadcast(left).join(right, on)
    left_hot_keys = find_hot_keys(left, on)
    right_hot_keys = find_hot_keys(right, on)
    salt_cols = []
    if left_hot_keys is not None:
        left, right = _add_salt(left, right, on, left_hot_keys, "_left_salt")
        salt_cols.append("_left_salt")
    if right_hot_keys is not None:
        right, left = _add_salt(right, left, on, right_hot_keys, "_right_salt")
        salt_cols.append("_right_salt")
    return left.join(right, on + salt_cols).drop(*salt_cols)


def _salted_join(
    large: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str,
    hot_keys: DataFrame | None,
    join_hint: str | None = None,
) -> DataFrame:
    if hot_keys is not None:
        large, lookup = _add_salt(large, lookup, on, hot_keys, "_salt")
        on = [*on, "_salt"]
    return large.join(lookup.hint(join_hint) if join_hint else lookup, on, how).drop(
        "_salt"
    )


def _add_salt(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: list[str],
    hot_keys: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot key rows of ``skewed_df``, and replicate the matching rows of ``other_df`` for every salt value.

    The salt is derived from the input partition id. This spreads even identical rows and, unlike a random
    salt, is deterministic when a failed task is retried.
    """

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), on, "left")
            .withColumn(salt_col, F.expr(salt_expr))
            .drop("_parts")
        )

    return (
        with_salt(skewed_df, "spark_partition_id() % coalesce(_parts, 1)"),
        with_salt(other_df, "explode(sequence(0, coalesce(_parts, 1) - 1))"),
    )
