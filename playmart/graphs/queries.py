"""Entry points that run the graph jobs on a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.graphs import artists
from playmart.plans import star
from playmart.sources.dataset import read_catalogue, read_events, read_staging


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every artist id to a cluster of ids linked by shared names, to identify merge candidates."""
    return artists.identity_clusters(read_catalogue(spark, data_dir))


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over artist transitions within sessions. The scores sum to 1."""
    return artists.listening_rank(read_events(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists who share listeners, as a proxy for the genres missing from the catalogue."""
    events, catalogue = read_staging(spark, data_dir)
    return artists.scenes(
        star.build_weighted_plays(events, catalogue), star.build_artist_dim(catalogue)
    )
