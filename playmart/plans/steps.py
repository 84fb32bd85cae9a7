"""Individual warehouse job steps, each runnable on a dataset for inspection or benchmarking."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import times
from playmart.operators.constraints import drop_incomplete
from playmart.operators.skew import skew_join
from playmart.plans import setup, staging, star
from playmart.plans.queries import PLAIN_LOAD_TIME
from playmart.schemas import (
    ARTISTS,
    SONGPLAY,
    SONGS,
    STAGE_EVENTS,
    STAGE_SONGS,
    TIME_TABLE,
    USERS,
    WAREHOUSE_TABLES,
)
from playmart.session import get_shuffle_partitions
from playmart.sources.dataset import (
    read_delivered_events,
    read_delivered_songs,
    read_catalogue,
    read_event_lines,
    read_events,
    read_song_lines,
    read_staging,
)
from playmart.sources.feeds import SONG_FEED, parse_valid_records, read_event_mapping
from playmart.sources.lines import read_lines
from playmart.sources.replay import restore_feed, write_mapping_file
from playmart.sources.scratch import checkpoint, materialize
from playmart.sources.warehouse import Warehouse, materialize_as_table


def json_load_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event log's JSON files using a path-mapping file, without persisting the result."""
    feed = read_event_mapping(spark, write_mapping_file(spark))
    lines = read_lines(spark, restore_feed(read_event_lines(spark, data_dir)))
    return parse_valid_records(lines, feed).select(*STAGE_EVENTS.columns)


def json_load_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalogue's JSON files by key name, without persisting the result."""
    lines = read_lines(spark, restore_feed(read_song_lines(spark, data_dir)))
    return parse_valid_records(lines, SONG_FEED).select(*STAGE_SONGS.columns)


def json_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric fields of each valid log line, quoted or unquoted, cast to their declared types."""
    numeric_columns = [
        name
        for name, data_type in STAGE_EVENTS.columns.items()
        if data_type != "string"
    ]
    return read_delivered_events(spark, data_dir).select(
        "file_path", "line_no", *numeric_columns
    )


def namespace_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage events in a new namespace and count them per page with Spark SQL."""
    warehouse = Warehouse.scratch(spark)
    warehouse.append(STAGE_EVENTS, read_events(spark, data_dir))
    table_name = warehouse.name_of(STAGE_EVENTS)
    return spark.sql(
        f"SELECT se_page, count(*) AS event_count FROM {table_name} GROUP BY se_page"
    )


def tables_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the seven warehouse tables, import the staging data and describe each table."""
    return setup.describe_tables(_create_staged_warehouse(spark, data_dir))


def tables_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a staged warehouse's tables and report each one's prior row count and whether it still exists."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    row_counts = checkpoint(
        setup.describe_tables(warehouse).selectExpr(
            "table_name", "row_count AS dropped_rows"
        )
    )
    setup.drop_tables(warehouse)
    remaining_tables = [
        table.name for table in WAREHOUSE_TABLES if warehouse.exists(table)
    ]
    return row_counts.withColumn("is_left", F.col("table_name").isin(remaining_tables))


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the next delivery's records to the staged catalogue and return the resulting table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.append(STAGE_SONGS, read_catalogue(spark, data_dir))
    warehouse.append(
        STAGE_SONGS, read_delivered_songs(spark, data_dir).select(*STAGE_SONGS.columns)
    )
    return warehouse.read(STAGE_SONGS)


def write_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staged events sorted by timestamp to enable file skipping for time-range queries."""
    return materialize_as_table(
        read_events(spark, data_dir),
        dataclasses.replace(STAGE_EVENTS, sort_by=("se_ts",)),
    )


def write_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table bucketed by ID, so that joins on the ID avoid a shuffle."""
    table = dataclasses.replace(SONGPLAY, buckets=get_shuffle_partitions(spark))
    return materialize_as_table(surrogate_key(spark, data_dir), table)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays with their surrogate keys, before they are written to the fact table."""
    return star.numbered_matches(*read_staging(spark, data_dir))


def join_events_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join events to all catalogue rows with the same artist name and title, including incomplete rows."""
    matches = star.match_events(*read_staging(spark, data_dir))
    return matches.select(*STAGE_EVENTS.columns, *STAGE_SONGS.columns)


def join_plays_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each play with attributes from the song dimension."""
    events, catalogue = read_staging(spark, data_dir)
    joined = star.join_dimensions(
        star.build_plays(events, catalogue), {SONGS: star.songs(catalogue)}
    )
    return joined.select("p_start_time", "p_user_id", "p_song_id", *SONGS.values)


def join_replicated_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to the song, artist and time dimensions, broadcasting each if it is small enough.

    Songs and artists are joined to the catalogue before events are, so neither join shuffles the plays. Plays are
    matched once and materialized, since the time dimension is both derived from them and joined to them.
    """
    events, catalogue = read_staging(spark, data_dir)
    dim_columns = ("s_title", "a_name")
    matched = star.build_plays(
        events, star.enrich_recordings(catalogue, dim_columns), dim_columns
    )
    plays = materialize(matched.select("p_start_time", "p_user_id", *dim_columns))
    joined = star.join_dimensions(plays, {TIME_TABLE: star.build_time_dim(plays)})
    return joined.select(
        "p_start_time", "p_user_id", "s_title", "a_name", *TIME_TABLE.values
    )


def load_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncorrected transform's candidate fact rows, all with the same load timestamp."""
    load_time = times.load_timestamp(PLAIN_LOAD_TIME)
    return star.project_plays(*read_staging(spark, data_dir), load_time).select(
        *SONGPLAY.values
    )


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event's epoch milliseconds to a UTC timestamp."""
    return read_events(spark, data_dir).select(
        "se_ts", times.event_time("se_ts").alias("event_time")
    )


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour of the day."""
    return _count_events_by("hour", spark, data_dir)


def extract_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day of the month."""
    return _count_events_by("day", spark, data_dir)


def extract_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per ISO week."""
    return _count_events_by("week", spark, data_dir)


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per month of the year."""
    return _count_events_by("month", spark, data_dir)


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per calendar year."""
    return _count_events_by("year", spark, data_dir)


def extract_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per weekday (0 = Sunday, 6 = Saturday)."""
    return _count_events_by("weekday", spark, data_dir)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate rows for the user dimension, excluding anonymous events."""
    return drop_incomplete(star.project_users(read_events(spark, data_dir)), USERS)


def latest_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest record, with the timestamp, session and item number used for ordering."""
    return star.latest_records(star.extract_user_records(read_events(spark, data_dir)))


def dedupe_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalogue to one row per song and one set of attributes per artist."""
    catalogue = read_catalogue(spark, data_dir)
    artists = star.build_artist_dim(catalogue).withColumnRenamed(
        "a_artist_id", "s_artist_id"
    )
    return skew_join(star.songs(catalogue), artists, ["s_artist_id"]).select(
        *SONGS.columns, *ARTISTS.values
    )


def time_from_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from plays, without writing it to the warehouse."""
    return star.build_time_dim(
        star.build_weighted_plays(*read_staging(spark, data_dir))
    )


def _create_staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    setup.create_tables(warehouse)
    staging.import_staging(warehouse, *read_staging(spark, data_dir))
    return warehouse


def _count_events_by(field: str, spark: SparkSession, data_dir: str) -> DataFrame:
    grouped = event_time(spark, data_dir).groupBy(
        times.calendar_field(field, "event_time")
    )
    return grouped.agg(F.expr("count(*) AS event_count"))
