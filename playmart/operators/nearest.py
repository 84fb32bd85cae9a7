"""Nearest-value and fuzzy text joins that avoid comparing all pairs within a join key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.functions.values import collection_literal
from playmart.operators.sequences import SkewAwareGroups
from playmart.operators.skew import many_to_many_join, skew_join
from playmart.sources.scratch import materialize

_LARGE_GROUP_SEGMENTS = 6


def with_nearest_points(
    df: DataFrame, points: DataFrame, keys: Sequence[str], on: str, output_column: str
) -> DataFrame:
    """Add an array of the nearest points with the same key: one at or below each row's ``on``, and one at or above.

    ``on`` must not be null, and ``points`` must be unique by ``keys`` and ``on``. This is an as-of join in
    both directions, implemented by sorting the distinct lookup values together with the points.
    """
    point = F.struct(
        on, *[column for column in points.columns if column not in (*keys, on)]
    )
    lookup_values = df.select(*keys, on).distinct()
    combined_df = materialize(
        points.select(*keys, on, point.alias("_point")).unionByName(lookup_values, True)
    )
    is_lookup = F.isnull("_point")
    nearest_points = (
        SkewAwareGroups.of(combined_df, keys)
        .with_running([F.asc(on), is_lookup], "max", "_point", "_below")
        .with_running([F.desc(on), is_lookup], "min", "_point", "_above")
        .rows()
        .where(is_lookup)
        .selectExpr(
            *keys, on, f"array_compact(array(_below, _above)) AS {output_column}"
        )
    )
    return skew_join(df, materialize(nearest_points), [*keys, on])


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    text_columns: tuple[str, str],
    max_edits: int,
    hot_key_threshold: int = 1000,
) -> DataFrame:
    """Return distinct pairs with equal ``keys`` and ``text_columns`` within ``max_edits``, adding ``edit_distance``.

    When a string is split into segments, k edits affect at most k of them. Similar strings therefore share a
    signature of the remaining segments, and only those pairs are fully compared (based on Li, Deng, Wang and Feng,
    "Pass-Join", VLDB 2011). One intact segment is usually selective enough. When more than ``hot_key_threshold``
    rows share it, as in 'Track 1234', they are matched on many short segments instead. The threshold affects
    performance, not the result.
    """
    join_keys = [*keys, "_signature"]

    def build_signatures(
        left_df: DataFrame, right_df: DataFrame, num_intact: int
    ) -> list[DataFrame]:
        return run_concurrently(
            left.sparkSession,
            lambda: materialize(
                _with_signatures(
                    left_df, text_columns[0], max_edits, num_intact, slack=max_edits
                )
            ),
            lambda: materialize(
                _with_signatures(
                    right_df, text_columns[1], max_edits, num_intact, slack=0
                )
            ),
        )

    left_signatures, right_signatures = build_signatures(left, right, num_intact=1)
    hot_keys = materialize(
        right_signatures.groupBy(*join_keys)
        .count()
        .where(f"count > {hot_key_threshold}")
        .select(*join_keys)
    )
    if hot_keys.isEmpty():
        pairs = many_to_many_join(left_signatures, right_signatures, join_keys)
    else:
        hot_key_dfs = [
            materialize(
                skew_join(side, hot_keys, join_keys, "left_semi")
                .drop("_signature")
                .distinct()
            )
            for side in (left_signatures, right_signatures)
        ]
        pairs = many_to_many_join(
            left_signatures,
            skew_join(right_signatures, hot_keys, join_keys, "left_anti"),
            join_keys,
        )
        pairs = pairs.unionByName(
            many_to_many_join(
                *build_signatures(*hot_key_dfs, num_intact=_LARGE_GROUP_SEGMENTS),
                join_keys,
            )
        )
    return (
        pairs.drop("_signature")
        .withColumn("edit_distance", F.levenshtein(*text_columns, max_edits))
        .where("edit_distance >= 0")
        .distinct()
    )


def _with_signatures(
    df: DataFrame, text_column: str, num_edited: int, num_intact: int, slack: int
) -> DataFrame:
    """Emit one row per combination of ``num_edited`` skipped segments, with a hash of the remaining text.

    ``slack`` is the total number of characters by which the skipped segments may have grown or shrunk, so
    the signatures cover every string that could have been edited into this one.
    """
    num_segments = num_edited + num_intact
    edit_patterns = [
        {"_gaps": gaps, "_shifts": list(accumulate(length_deltas, initial=0))}
        for gaps in combinations(range(num_segments), num_edited)
        for length_deltas in product(range(-slack, slack + 1), repeat=num_edited)
        # Adjacent gaps act as a single gap, so only the last one needs to vary in length.
        if sum(map(abs, length_deltas)) <= slack
        and not any(delta for gap, delta in zip(gaps, length_deltas) if gap + 1 in gaps)
    ]
    starts = ["0"] + [
        f"_length * (_gaps[{gap}] + 1) div {num_segments}" for gap in range(num_edited)
    ]
    ends = [
        f"_length * _gaps[{gap}] div {num_segments}" for gap in range(num_edited)
    ] + ["_length"]
    substrings_sql = ", ".join(
        f"substr({text_column}, int({start} + _shifts[{index}] + 1), int({end} - {start}))"
        for index, (start, end) in enumerate(zip(starts, ends))
    )
    return (
        df.select(
            "*",
            F.inline(
                collection_literal(
                    edit_patterns,
                    "array<struct<_gaps: array<int>, _shifts: array<int>>>",
                )
            ),
        )
        .withColumn(
            "_length", F.expr(f"bigint(length({text_column})) - _shifts[{num_edited}]")
        )
        .where("_length >= 0")
        .selectExpr(
            *df.columns,
            f"xxhash64(_length, _gaps, concat({substrings_sql})) AS _signature",
        )
    )
