"""Community detection on a bipartite graph using modularity-based label propagation.

See Barber and Clark, "Detecting network communities by propagating labels under constraints", 2009. Users
and items alternately adopt the label with the highest modularity gain. No item-item pairs are generated, and a
universally popular item attracts no users, since its edge weights are just what the null model predicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.skew import prepare_iterative_join, skew_join
from playmart.sources.scratch import materialize


def item_communities(edges: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Assign each ``item`` a community ``label``, given one row per (``user``, ``item``) with an integer ``weight``.

    ``affinity`` is the share of the item's weight that comes from users in its own community. Iteration stops
    when modularity improves by less than ``min_gain``. Modularity cannot exceed 1, so termination is guaranteed.
    The result is deterministic.
    """
    if min_gain <= 0:
        raise ValueError("the least gain must be positive")
    degrees = {
        side: materialize(edges.groupBy(side).agg(F.expr("sum(weight) AS degree")))
        for side in ("user", "item")
    }
    for side, degree in degrees.items():
        edges = skew_join(
            edges, degree.withColumnRenamed("degree", f"{side}_degree"), [side]
        )
    edges = materialize(edges)
    join_labels = {
        side: prepare_iterative_join(edges, degree, [side])
        for side, degree in degrees.items()
    }
    total_weight = degrees["item"].selectExpr("sum(degree)").first()[0] or 1

    def propagate_labels(side: str, other_side: str, labels: DataFrame) -> DataFrame:
        votes = (
            join_labels[other_side](labels.select(other_side, "label"))
            .groupBy(side, F.expr(f"{side}_degree AS degree"), "label")
            .agg(F.expr("sum(weight) AS votes"))
        )
        expected_shares = labels.groupBy("label").agg(
            F.expr(f"sum(degree) / {total_weight} AS chance")
        )
        return materialize(
            skew_join(votes, expected_shares, ["label"])
            .groupBy(side, "degree")
            .agg(
                F.expr(
                    "max(struct(votes - degree * chance AS gain, label, votes)) AS best"
                )
            )
            .selectExpr(side, "degree", "best.*")
        )

    items = degrees["item"].withColumn("label", F.xxhash64("item"))
    modularity = 0.0
    while True:
        items = propagate_labels(
            "item", "user", propagate_labels("user", "item", items)
        )
        prev_modularity = modularity
        modularity = (items.selectExpr("sum(gain)").first()[0] or 0) / total_weight
        if modularity - prev_modularity < min_gain:
            return items.selectExpr("item", "label", "votes / degree AS affinity")
