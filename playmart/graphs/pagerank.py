"""Weighted PageRank with a proven error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.skew import prepare_iterative_join, shuffled_join, skew_join
from playmart.sources.scratch import materialize

# Iterations between checkpoints. Iterations within one query plan reuse the shuffle of the edges.
_CHECKPOINT_INTERVAL = 5


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score``. Scores sum to 1, each with a relative error within ``tolerance``.

    Takes (``source``, ``target``, ``weight``) rows without self-loops. A row with a null target only
    declares its source node. The random walk teleports from dangling nodes (those without outgoing edges).

    Up to scaling, the exact scores solve ``score = flow(score) + jump`` for any constant teleport term ``jump``.
    The solution is monotonic in each node's teleport term, so if the terms implied by the current scores agree
    to within the tolerance, every score is within the tolerance too. This is the convergence criterion.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and the tolerance positive"
        )
    edges = materialize(edges)
    names = (
        edges.selectExpr("explode(array(source, target)) AS name")
        .where("name IS NOT NULL")
        .distinct()
    )
    # Every iteration shuffles the nodes, so use numeric ids instead of names to reduce shuffle size.
    nodes = materialize(
        names.selectExpr("name", "monotonically_increasing_id() AS node")
    )
    scores = nodes.selectExpr("node", "1D AS score")
    join_scores = prepare_iterative_join(
        materialize(_build_transitions(edges, nodes, damping)), scores, ["node"]
    )

    jump = 1 - damping
    while True:
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = (
                join_scores(scores.select("node", "score"))
                .groupBy("target")
                .agg(
                    F.expr("sum(share * score) AS flow"),
                    F.expr("max(if(node = target, score, NULL)) AS tested"),
                )
                .selectExpr(
                    "target AS node",
                    f"flow + {jump}D AS score",
                    "tested",
                    "tested - flow AS jump",
                )
            )
        scores = materialize(scores)
        min_jump, max_jump, jump, total = scores.selectExpr(
            "min(jump)", "max(jump)", "avg(jump)", "sum(tested)"
        ).first()
        if total is None or max_jump - min_jump <= tolerance * min_jump:
            named_scores = scores.join(nodes.hint("merge"), "node")
            return named_scores.select(
                F.expr("name AS node"), (F.col("tested") / F.lit(total)).alias("score")
            )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Build damped transition probabilities by node id. Zero-weight self-loops keep every node in the result."""
    valid_edges = edges.where("target IS NOT NULL")
    out_weights = valid_edges.groupBy("source").agg(F.expr("sum(weight) AS total"))
    sources = out_weights.join(
        nodes.withColumnRenamed("name", "source").hint("merge"), "source"
    )
    targets = nodes.selectExpr("name AS target", "node AS target_node")
    indexed_edges = skew_join(
        shuffled_join(valid_edges, sources, ["source"]),
        targets,
        ["target"],
        probe=valid_edges,
    )
    self_loops = nodes.selectExpr("node", "node AS target", "0D AS share")
    return self_loops.union(
        indexed_edges.selectExpr("node", "target_node", f"{damping}D * weight / total")
    )
