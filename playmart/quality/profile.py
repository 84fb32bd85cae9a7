"""Column profiling for staging tables and gap detection for the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import collection_literal, all_not_null
from playmart.operators.merging import union_all
from playmart.operators.sequences import SkewAwareGroups
from playmart.schemas import STAGE_EVENTS, STAGE_SONGS, Table

# Columns whose types widen losslessly to a common type are profiled together.
_TYPE_FAMILIES = (("string",), ("int", "bigint"), ("double",))


def profile_staging(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Profile every column of both staging tables."""
    return profile_columns(events, STAGE_EVENTS).union(
        profile_columns(catalogue, STAGE_SONGS)
    )


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Compute each column's null count, exact distinct count, top frequency, empty-string count and max length.

    Every column is read once. Values are pre-aggregated before the shuffle, so frequent values do not cause skew.
    """

    def count_values(family: tuple[str, ...]) -> DataFrame:
        column_names = [
            name for name, data_type in table.columns.items() if data_type in family
        ]
        is_text = "string" in family
        counts = (
            df.unpivot([], column_names, "column_name", "value")
            .groupBy("column_name", "value")
            .count()
        )
        zero_counts = df.sparkSession.range(1, numPartitions=1).select(
            F.explode(collection_literal(column_names, "array<string>")).alias(
                "column_name"
            ),
            F.expr("0L AS count"),
        )
        return union_all([counts, zero_counts]).selectExpr(
            "column_name",
            "count",
            "value IS NOT NULL AS is_filled",
            f"{is_text} AS is_text",
            f"length({'value' if is_text else 'NULL'}) AS length",
        )

    families = [
        family for family in _TYPE_FAMILIES if set(family) & set(table.columns.values())
    ]
    return (
        union_all(map(count_values, families))
        .groupBy(F.lit(table.name).alias("table_name"), "column_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(is_filled, 0, count)) AS null_count"),
            F.expr("count_if(is_filled) AS distinct_count"),
            F.expr("max(if(is_filled, count, 0)) AS top_count"),
            F.expr(
                "sum(if(length = 0, count, 0)) FILTER (WHERE is_text) AS empty_count"
            ),
            F.expr("max(length) AS max_length"),
        )
    )


def item_gaps(events: DataFrame) -> DataFrame:
    """Find ranges of missing item numbers between the events received for each session."""
    items = events.where(
        all_not_null("se_userid", "se_sessionid", "se_iteminsession")
    ).selectExpr(
        "se_userid AS user_id",
        "se_sessionid AS session_id",
        "bigint(se_iteminsession) AS item",
    )
    return (
        SkewAwareGroups.of(items, ["user_id", "session_id"], copies_matter=False)
        .with_next(["item"], "item", "next_item")
        .rows()
        .where("next_item > item + 1")
        .selectExpr(
            "user_id",
            "session_id",
            "int(item + 1) AS first_missing",
            "int(next_item - 1) AS last_missing",
            "next_item - item - 1 AS missing_count",
        )
    )
