"""Entry points that run each approximate report on a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.sketches import estimates
from playmart.sources.dataset import read_events
from playmart.sources.warehouse import materialize_as_table


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's distinct listeners per month and in total, using only stored daily sketches.

    The sketches are mergeable, so any other period can be queried without rescanning the event log.
    """
    sketches = estimates.build_daily_listener_sketches(read_events(spark, data_dir))
    return estimates.estimate_listeners_by_period(
        materialize_as_table(sketches, estimates.ARTIST_SKETCHES)
    )


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with at least 0.2% of all listens in a single pass, without reading the catalogue."""
    return estimates.frequent_titles(read_events(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of session duration per week."""
    return estimates.session_quantiles(read_events(spark, data_dir))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with similar artist sets. A few pairs may be missed, but reported values are exact."""
    return estimates.similar_listeners(read_events(spark, data_dir))
