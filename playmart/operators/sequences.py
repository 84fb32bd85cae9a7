"""Row numbers, running aggregates and lead/lag, without shuffling a whole table or group to one task.

A window function sorts each group in a single task, which is fine for non-skewed groups. A whole
table, or a hot group, is instead split into sorted ranges that are processed in parallel; one summary
row per range provides the offsets or boundary values that the other ranges need.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playmart.functions.values import collection_literal
from playmart.operators.skew import (
    find_hot_keys,
    many_to_many_join,
    sample_fraction,
    shuffled_join,
)
from playmart.session import get_hot_key_threshold, get_shuffle_partitions
from playmart.sources.scratch import checkpoint

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33

# Each running aggregate, and the SQL that merges its value within a range with that of the preceding ranges.
_RUNNING_AGGREGATES = {
    "sum": (F.sum, "coalesce(_own + _earlier, _own, _earlier)"),
    "min": (F.min, "least(_own, _earlier)"),
    "max": (F.max, "greatest(_own, _earlier)"),
}


def sorted_ranges(
    df: DataFrame, order_by: Order, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` into ``num_partitions`` similarly sized partitions (by default, based on data size).

    Unlike ``orderBy``, this breaks ties by input partition id, so many rows with the same sort key can still be split.
    """
    partition_args = [num_partitions, *order_by] if num_partitions else order_by
    tagged_df = df.withColumn("_source", F.spark_partition_id())
    return (
        tagged_df.repartitionByRange(*partition_args, "_source")
        .drop("_source")
        .sortWithinPartitions(*order_by)
    )


@dataclass(frozen=True)
class RangeBounds:
    """Range partition bounds: split points (``cuts``) on a non-null numeric ``value`` that increases with the sort order.

    Without explicit bounds, Spark samples its own by recomputing the input, including any upstream joins.
    """

    value: Column
    cuts: Sequence[float]

    def sorted_ranges(self, df: DataFrame, order_by: Order) -> DataFrame:
        return (
            self._dealt(self.numbered(df, "_range"))
            .drop("_range")
            .sortWithinPartitions(*order_by)
        )

    def joined_ranges(
        self, df: DataFrame, lookup: DataFrame, on: Sequence[str], alike: str
    ) -> DataFrame:
        """Inner join with one output partition per range of ``df``, shuffling ``df`` only once.

        Rows of ``lookup`` are replicated to every range that contains their key hash. The actual keys
        are compared within each range, so a hot key is spread over all ranges in which it occurs.
        Rows are sorted by the ``alike`` column before the shuffle so that repeated values compress well.
        """
        if not self.cuts:
            return many_to_many_join(df, lookup, on).repartition(1)
        ranged_df = self.numbered(df, "_range")
        key_hash = F.xxhash64(*on).alias("_hash")
        ranges_by_hash = (
            ranged_df.select(key_hash, "_range")
            .groupBy("_hash")
            .agg(F.collect_set("_range").alias("_ranges"))
        )
        matched_lookup = shuffled_join(
            lookup.select("*", key_hash), ranges_by_hash, ["_hash"]
        )
        replicated_lookup = matched_lookup.select(
            *lookup.columns, F.explode("_ranges").alias("_range")
        )
        # Spark optimizes away a sort below a join unless a partition-dependent expression follows it.
        sorted_df = ranged_df.sortWithinPartitions(alike).where(
            "spark_partition_id() >= 0"
        )
        joined_df = self._dealt(sorted_df).join(
            self._dealt(replicated_lookup).hint("merge"), ["_range", *on]
        )
        return joined_df.where(
            "assert_true(_range = spark_partition_id(), 'a row left its range') IS NULL"
        ).drop("_range")

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's range id as ``output_col``."""
        if not self.cuts:
            return df.withColumn(output_col, F.lit(0))
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="_value",
            outputCol=output_col,
        )
        ranged_df = bucketizer.transform(
            df.withColumn("_value", self.value.cast("double"))
        )
        return ranged_df.withColumn(output_col, F.col(output_col).cast("int")).drop(
            "_value"
        )

    def _dealt(self, ranged_df: DataFrame) -> DataFrame:
        return ranged_df.repartitionById(len(self.cuts) + 1, "_range")


def compute_split_points(df: DataFrame, value_expr: str) -> list[float] | None:
    """Return split points for similarly sized ranges, one per task, or None if a single value would overfill a range."""
    spark = df.sparkSession
    max_ranges = get_shuffle_partitions(spark)
    fraction = sample_fraction(spark)
    probabilities = F.expr(
        f"array({', '.join(f'{i / (4 * max_ranges)}D' for i in range(4 * max_ranges + 1))})"
    )
    sample_df = df.selectExpr(
        f"if(rand(0) < {fraction}D, CAST({value_expr} AS double), NULL) AS value"
    )
    row_count, quantiles = sample_df.agg(
        F.count("*"), F.percentile_approx("value", probabilities, 100 * max_ranges)
    ).first()
    num_ranges = min(max_ranges, math.ceil(row_count / get_hot_key_threshold(spark)))
    if num_ranges > 1 and any(
        low == high for low, high in zip(quantiles, quantiles[4:])
    ):
        return None
    return [quantiles[4 * max_ranges * i // num_ranges] for i in range(1, num_ranges)]


def with_row_number(
    df: DataFrame,
    order_by: Order,
    output_col: str,
    seed: int = 1,
    step: int = 1,
    borders: RangeBounds | None = None,
) -> DataFrame:
    """Add a global row number (seed, seed + step, ...) ordered by ``order_by``, without gaps.

    The result is range-partitioned and sorted by the row number, so it can be written without another
    shuffle. Ties in ``order_by`` are broken arbitrarily.
    """
    ranged_df = (
        borders.sorted_ranges(df, order_by) if borders else sorted_ranges(df, order_by)
    )
    return number_sorted_rows(ranged_df, output_col, seed, step)


def number_sorted_rows(
    ranged_df: DataFrame, output_col: str, seed: int = 1, step: int = 1
) -> DataFrame:
    """Like :func:`with_row_number`, for input that is already range-partitioned and sorted."""
    ranged_df = _checkpoint_ranges(ranged_df)
    (offset,) = _compute_range_offsets(ranged_df, ["1"])
    return (
        ranged_df.withColumn(output_col, offset)
        .withColumn(
            output_col,
            F.expr(
                f"{seed} + {step} * ({output_col} + _position % {_ROWS_PER_PARTITION})"
            ),
        )
        .drop("_range", "_position")
    )


def with_running_sums(
    df: DataFrame, order_by: Order, sum_exprs: dict[str, str]
) -> DataFrame:
    """Add global running sums ordered by ``order_by``. ``sum_exprs`` maps output columns to non-null integer expressions."""
    ranged_df = _checkpoint_ranges(sorted_ranges(df, order_by))
    window = _cumulative_window(Window.partitionBy("_range").orderBy("_position"), 0)
    running_sums = {
        output_col: offset + F.sum(F.expr(expr)).over(window)
        for (output_col, expr), offset in zip(
            sum_exprs.items(),
            _compute_range_offsets(ranged_df, list(sum_exprs.values())),
        )
    }
    return (
        _repartition_by_range_id(ranged_df)
        .withColumns(running_sums)
        .drop("_range", "_position")
    )


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by ``keys``, for window operations that tolerate skew.

    Non-skewed and hot groups stay in separate DataFrames across chained operations, until :meth:`rows`
    unions them. The non-skewed groups are therefore shuffled only once, however long the chain is.
    """

    keys: list[str]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], *, copies_matter: bool = True
    ) -> SkewAwareGroups:
        """Split out the hot groups. If ``copies_matter`` is false, deduplicate their rows before any shuffle."""
        keys, hot_keys = list(keys), find_hot_keys(df, keys)
        if hot_keys is None:
            return cls(keys, df, None)
        non_skewed_df = df.join(F.broadcast(hot_keys), keys, "left_anti").select(
            *df.columns
        )
        hot_df = df.join(F.broadcast(hot_keys), keys, "left_semi").select(*df.columns)
        return cls(keys, non_skewed_df, hot_df if copies_matter else hot_df.distinct())

    def rows(self) -> DataFrame:
        return self.ordinary if self.hot is None else self.ordinary.union(self.hot)

    def where(self, condition: str) -> SkewAwareGroups:
        hot_df = None if self.hot is None else self.hot.where(condition)
        return SkewAwareGroups(self.keys, self.ordinary.where(condition), hot_df)

    def with_next(
        self, order_by: Order, value: Column | str, output_col: str
    ) -> SkewAwareGroups:
        """Add ``value`` from the group's next row (lead), ordered by ``order_by``; null on the last row."""
        return self._with_neighbour(order_by, value, output_col, 1)

    def with_previous(
        self, order_by: Order, value: Column | str, output_col: str
    ) -> SkewAwareGroups:
        """Add ``value`` from the group's previous row (lag), ordered by ``order_by``; null on the first row."""
        return self._with_neighbour(order_by, value, output_col, -1)

    def with_running(
        self, order_by: Order, aggregate: str, value: Column | str, output_col: str
    ) -> SkewAwareGroups:
        """Add the running 'sum', 'min' or 'max' of ``value`` within each group, including the current row."""
        agg_fn, merge_expr = _RUNNING_AGGREGATES[aggregate]

        def transform_hot(ranged_df: DataFrame) -> DataFrame:
            preceding_aggs = (
                ranged_df.groupBy(*self.keys, "_range")
                .agg(agg_fn(value).alias("_earlier"))
                .withColumn(
                    "_earlier",
                    agg_fn("_earlier").over(
                        _cumulative_window(self._window("_range"), -1)
                    ),
                )
            )
            return (
                _repartition_by_range_id(ranged_df)
                .withColumn(
                    "_own",
                    agg_fn(value).over(_cumulative_window(self._range_window(), 0)),
                )
                .join(F.broadcast(preceding_aggs), [*self.keys, "_range"])
                .withColumn(output_col, F.expr(merge_expr))
            )

        return self._add(
            order_by,
            output_col,
            agg_fn(value).over(_cumulative_window(self._window(*order_by), 0)),
            transform_hot,
        )

    def with_row_number(self, order_by: Order, output_col: str) -> SkewAwareGroups:
        """Number each group's rows from 1."""
        return self.with_running(order_by, "sum", F.lit(1), output_col)

    def _with_neighbour(
        self, order_by: Order, value: Column | str, output_col: str, direction: int
    ) -> SkewAwareGroups:
        def transform_hot(ranged_df: DataFrame) -> DataFrame:
            signed_position = F.col("_position") * direction
            boundaries = (
                ranged_df.groupBy(*self.keys, "_range")
                .agg(
                    F.min_by(value, signed_position).alias("_entry"),
                    F.max_by("_position", signed_position).alias("_exit"),
                )
                .withColumn(
                    "_across", F.lead("_entry", direction).over(self._window("_range"))
                )
            )
            return (
                _repartition_by_range_id(ranged_df)
                .withColumn(
                    output_col, F.lead(value, direction).over(self._range_window())
                )
                .join(F.broadcast(boundaries), [*self.keys, "_range"])
                .withColumn(
                    output_col, F.expr(f"if(_position = _exit, _across, {output_col})")
                )
            )

        return self._add(
            order_by,
            output_col,
            F.lead(value, direction).over(self._window(*order_by)),
            transform_hot,
        )

    def _add(
        self,
        order_by: Order,
        output_col: str,
        window_expr: Column,
        transform_hot: Callable[[DataFrame], DataFrame],
    ) -> SkewAwareGroups:
        """Add a column using ``window_expr`` for non-skewed groups and ``transform_hot`` for the sorted ranges of hot ones.

        Ranges are sorted by key first, so there are no more (key, range) pairs than hot keys plus
        shuffle partitions. This bounds the size of the summaries that ``transform_hot`` broadcasts.
        """
        non_skewed_df = self.ordinary.withColumn(output_col, window_expr)
        if self.hot is None:
            return SkewAwareGroups(self.keys, non_skewed_df, None)
        hot_df = transform_hot(
            _checkpoint_ranges(
                sorted_ranges(
                    self.hot,
                    [*self.keys, *order_by],
                    get_shuffle_partitions(self.hot.sparkSession),
                )
            )
        )
        return SkewAwareGroups(
            self.keys, non_skewed_df, hot_df.select(*non_skewed_df.columns)
        )

    def _window(self, *order_by: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*order_by)

    def _range_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_range").orderBy("_position")


def _repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    """Put each range in its own partition. A window's hash shuffle would send several to one task and leave others idle."""
    return ranged_df.repartitionById(max(ranged_df.rdd.getNumPartitions(), 1), "_range")


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _compute_range_offsets(ranged_df: DataFrame, exprs: list[str]) -> list[Column]:
    """Return the sum of each expression over all preceding ranges. Collects one row per range to the driver."""
    totals = F.array(*[F.expr(f"sum({expr})") for expr in exprs])
    range_totals = dict(ranged_df.groupBy("_range").agg(totals).collect())

    def build_offset_column(index: int) -> Column:
        sums = [
            range_totals[range_id][index] if range_id in range_totals else 0
            for range_id in range(max(range_totals, default=0))
        ]
        return F.get(
            collection_literal(list(accumulate(sums, initial=0)), "array<bigint>"),
            "_range",
        )

    return [build_offset_column(index) for index in range(len(exprs))]


def _checkpoint_ranges(ranged_df: DataFrame) -> DataFrame:
    """Add a ``_range`` id and an ascending ``_position`` to sorted ranges, then checkpoint them.

    Spark derives range bounds from a sample; the checkpoint keeps them stable for all downstream reads
    and task retries.
    """
    return checkpoint(
        ranged_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _position",
        )
    )
