"""Readers for the Parquet dataset: staged events, the staged catalogue, and the next delivery's raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import EVENT_LINES, SONG_LINES, STAGE_EVENTS, STAGE_SONGS, Table
from playmart.sources.feeds import EVENT_FEED, SONG_FEED, parse_valid_records


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, STAGE_EVENTS)


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, STAGE_SONGS)


def read_staging(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the event and catalogue staging tables."""
    return read_events(spark, data_dir), read_catalogue(spark, data_dir)


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, EVENT_LINES)


def read_song_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, SONG_LINES)


def read_delivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next delivery's valid event lines as typed records."""
    return parse_valid_records(read_event_lines(spark, data_dir), EVENT_FEED)


def read_delivered_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next delivery's valid catalogue lines as typed records."""
    return parse_valid_records(read_song_lines(spark, data_dir), SONG_FEED)


def _read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.name}.parquet")
