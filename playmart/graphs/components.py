"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of iterations grows
logarithmically with path length, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.skew import skew_join
from playmart.sources.scratch import materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, given (``node``, ``group``) rows.

    Nodes are connected transitively through shared groups. A null group creates no edges. Each node in a
    group is linked only to the group's minimum node, rather than pairwise.
    """
    grouped = memberships.where("group IS NOT NULL")
    edges = materialize(_edges_to_min_node(materialize(grouped.distinct())))
    while not _is_star_forest(edges):
        large_star_edges = _edges_to_min_node(
            _neighbourhoods(edges, both_ways=True), "node > group"
        )
        edges = materialize(
            _edges_to_min_node(
                _neighbourhoods(materialize(large_star_edges), both_ways=False)
            )
        )
    self_loops = memberships.selectExpr("node", "node AS least")
    return (
        self_loops.union(edges).groupBy("node").agg(F.expr("min(least) AS component"))
    )


def _edges_to_min_node(memberships: DataFrame, condition: str = "true") -> DataFrame:
    """Build edges from the nodes that match ``condition`` to their group's minimum node (``least``)."""
    min_nodes = memberships.groupBy("group").agg(F.expr("min(node) AS least"))
    edges = skew_join(memberships.where(condition), min_nodes, ["group"])
    return edges.where("node != least").select("node", "least").distinct()


def _neighbourhoods(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Build one group per node, containing the node and its smaller neighbours (all neighbours if ``both_ways``)."""
    pairs = ["node, node", "least, node"] + (
        ["least, least", "node, least"] if both_ways else []
    )
    return edges.selectExpr(f"stack({len(pairs)}, {', '.join(pairs)}) AS (node, group)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to at most one root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, true, least, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1 AS is_open"))
        .where("is_open")
        .isEmpty()
    )
