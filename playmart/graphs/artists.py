"""Artist graph analyses based on shared names, listening transitions and shared listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import normalize_text
from playmart.functions.values import all_not_null
from playmart.graphs.communities import item_communities
from playmart.graphs.components import connected_components
from playmart.graphs.pagerank import pagerank
from playmart.operators.skew import skew_join
from playmart.reports.sessions import with_next_listen
from playmart.sources.scratch import materialize


def identity_clusters(catalogue: DataFrame) -> DataFrame:
    """Cluster artist ids that are linked by shared names, ignoring case and surrounding spaces."""
    names = catalogue.where(all_not_null("ss_artist_id")).select(
        F.expr("ss_artist_id AS node"),
        F.nullif(normalize_text("ss_artist_name"), F.lit("")).alias("group"),
    )
    clusters = materialize(connected_components(names).toDF("artist_id", "cluster_id"))
    sizes = clusters.groupBy("cluster_id").agg(F.expr("count(*) AS cluster_size"))
    return skew_join(clusters, sizes, ["cluster_id"]).select(
        "artist_id", "cluster_id", "cluster_size"
    )


def listening_rank(events: DataFrame) -> DataFrame:
    """Compute artist PageRank, weighting edges by the number of artist transitions within sessions."""
    transitions = with_next_listen(events).selectExpr(
        "se_artist AS source", "nullif(next.se_artist, se_artist) AS target"
    )
    edges = transitions.groupBy("source", "target").agg(F.expr("count(*) AS weight"))
    return pagerank(edges).toDF("se_artist", "score")


def scene_labels(plays: DataFrame) -> DataFrame:
    """Return each played artist's community label (``scene``) and their ``affinity`` to it.

    User-artist edges are weighted by the number of distinct songs played, so repeat plays count once.
    """
    edges = plays.groupBy(
        F.expr("p_user_id AS user"), F.expr("p_artist_id AS item")
    ).agg(F.expr("count(DISTINCT p_song_id) AS weight"))
    return item_communities(materialize(edges)).toDF("artist_id", "scene", "affinity")


def scenes(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Detect communities of artists who share listeners, each identified by its minimum artist id.

    ``affinity`` is the share of an artist's edge weight that comes from listeners in the same community: high
    for a community's core artists, low for universally popular ones.
    """
    labels = scene_labels(plays)
    communities = labels.groupBy("scene").agg(
        F.expr("min(artist_id) AS community_id"), F.expr("count(*) AS community_size")
    )
    return (
        skew_join(labels, communities, ["scene"])
        .join(
            artists.selectExpr("a_artist_id AS artist_id", "a_name AS artist_name"),
            "artist_id",
        )
        .select(
            "artist_id", "artist_name", "community_id", "community_size", "affinity"
        )
    )
