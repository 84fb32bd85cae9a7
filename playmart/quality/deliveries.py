"""Feed delivery checks: schema drift, late arrivals, duplicates and change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.times import event_date
from playmart.functions.values import all_not_null
from playmart.operators.sequences import SkewAwareGroups
from playmart.plans.star import ARRIVAL_ORDER, filter_songs_with_ids
from playmart.schemas import STAGE_EVENTS, Table
from playmart.sources.feeds import Feed
from playmart.sources.scratch import materialize

DISTINCT_EVENTS = Table(
    "distinct_events",
    STAGE_EVENTS.columns | {"staged_copies": "bigint", "delivered_copies": "bigint"},
)

_VERSIONED_COLUMNS = (
    "ss_title",
    "ss_artist_id",
    "ss_artist_name",
    "ss_year",
    "ss_duration",
)

# Map a variant's type to its JSON type name. All unlisted types are numeric.
_JSON_TYPE_SQL = """coalesce(
    try_element_at(
        map('VOID', 'null', 'STRING', 'string', 'BOOLEAN', 'boolean', 'OBJECT', 'object', 'ARRAY', 'array'),
        substring_index(coalesce(schema_of_variant(value), 'VOID'), '<', 1)),
    'number')"""


def key_drift(lines: DataFrame, feed: Feed) -> DataFrame:
    """Report each top-level key and JSON type, when it was first seen and whether it maps to a column."""
    json_map_sql = "try_cast(try_parse_json(raw_line) AS map<string, variant>)"
    return (
        lines.selectExpr(
            "file_path", "arrived_at", f"explode({json_map_sql}) AS (json_key, value)"
        )
        .groupBy("json_key", F.expr(f"{_JSON_TYPE_SQL} AS json_type"))
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT file_path) AS file_count"),
            F.expr("min(arrived_at) AS first_seen"),
        )
        .withColumn("is_mapped", F.col("json_key").isin(feed.read_keys))
    )


def summarize_lateness(delivered_events: DataFrame) -> DataFrame:
    """Count events by event date and days late, with the cumulative share received for each date."""
    date_window = Window.partitionBy("event_date")
    return (
        delivered_events.where(all_not_null("se_ts"))
        .withColumn("event_date", event_date("se_ts"))
        .groupBy(
            "event_date",
            F.expr("datediff(CAST(arrived_at AS date), event_date) AS days_late"),
        )
        .agg(F.expr("count(*) AS event_count"))
        .withColumn(
            "arrived_share",
            F.sum("event_count").over(date_window.orderBy("days_late"))
            / F.sum("event_count").over(date_window),
        )
    )


def build_song_history(delivered_songs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each song with validity periods, ignoring unchanged redeliveries.

    The song dimension keeps only the latest version, so use this to find a song's title when a play was matched.
    """
    version_sql = f"struct({', '.join(_VERSIONED_COLUMNS)})"
    records = filter_songs_with_ids(delivered_songs).selectExpr(
        "ss_song_id", *ARRIVAL_ORDER, f"{version_sql} AS version"
    )
    versions = (
        SkewAwareGroups.of(materialize(records), ["ss_song_id"])
        .with_previous(ARRIVAL_ORDER, "version", "replaced")
        .where("version IS DISTINCT FROM replaced")
        .with_row_number(ARRIVAL_ORDER, "version_no")
        .with_next(ARRIVAL_ORDER, "arrived_at", "valid_to")
    )
    return versions.rows().selectExpr(
        "ss_song_id",
        "int(version_no) AS version_no",
        "version.*",
        "arrived_at AS valid_from",
        "valid_to",
    )


def deduplicate_events(
    staged_events: DataFrame, delivered_events: DataFrame
) -> DataFrame:
    """Return one row per distinct event, with its number of occurrences in each source."""
    columns = list(STAGE_EVENTS.columns)
    return (
        staged_events.selectExpr(*columns, "true AS staged")
        .union(delivered_events.selectExpr(*columns, "false"))
        .groupBy(*columns)
        .agg(
            F.expr("count_if(staged) AS staged_copies"),
            F.expr("count_if(NOT staged) AS delivered_copies"),
        )
    )
