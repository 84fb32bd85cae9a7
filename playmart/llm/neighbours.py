"""Approximate maximum inner product search (MIPS) using low-dimensional random projections.

See Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional Euclidean Space with a
Tiny Index", VLDB 2014. Under m Gaussian projections, a squared distance is multiplied by a chi-square variable
with m degrees of freedom. Candidates are therefore verified in order of projected distance, until that distance is
improbably large for any vector closer than the current k-th best. Adding a dimension that gives all vectors the
same norm reduces inner product search to nearest-neighbour search (Bachrach et al., RecSys 2014).

Vectors are hash-partitioned into shards, each with its own kd-tree, and queries into blocks. Tasks search one
(block, shard) pair at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from playmart.llm.arrays import flatten_list_array
from playmart.llm.kdtree import KdTree
from playmart.llm.tasks import ship_code
from playmart.operators.ranking import top_per_group
from playmart.session import get_shuffle_partitions
from playmart.sources.scratch import materialize

# Prevents rounding errors from stopping a search partway through duplicates of the nearest vector.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. Each true neighbour is found with a probability of at least ``confidence``."""

    k: int = 20
    projections: int = 12
    confidence: float = 0.98
    shard_vectors: int = 16_000
    block_queries: int = 1_000
    seed: int = 0


def nearest_by_inner_product(
    queries: DataFrame, vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's top ``config.k`` vectors as ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller id. Rows with a
    null id are skipped, as are vectors that are null, all zero, or contain a null or non-finite value. Duplicate ids
    resolve to the smallest embedding. A query is compared only with vectors of the same dimension and a different id.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    queries = materialize(_usable(queries))
    vectors = materialize(_usable(vectors))
    num_blocks = queries.count() // config.block_queries + 1
    num_shards = vectors.count() // config.shard_vectors + 1
    num_tasks = min(
        num_blocks * num_shards,
        max(get_shuffle_partitions(spark), num_blocks, num_shards),
    )

    def group_by_tile(df: DataFrame, block: Column, shard: Column) -> GroupedData:
        assignments = df.select("*", block.alias("block"), shard.alias("shard"))
        assignments = assignments.withColumn(
            "task",
            F.expr(f"CAST((block * {num_shards}L + shard) % {num_tasks} AS int)"),
        )
        return assignments.repartitionById(num_tasks, "task").groupBy(
            "task", "block", "shard"
        )

    def search_tile(query_block: pa.Table, vector_shard: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for dim in set(query_block["length"].unique().to_pylist()) & set(
            vector_shard["length"].unique().to_pylist()
        ):
            index = ProjectedIndex(*_to_ids_and_matrix(vector_shard, dim), config)
            for query_id, query in zip(*_to_ids_and_matrix(query_block, dim)):
                ids, scores, _ = index.nearest(query, query_id)
                results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    query_tiles = group_by_tile(
        queries, _assign_shard(num_blocks), _explode_shard_ids(num_shards)
    )
    vector_tiles = group_by_tile(
        vectors, _explode_shard_ids(num_blocks), _assign_shard(num_shards)
    )
    candidates = query_tiles.cogroup(vector_tiles).applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    ranked = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], config.k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class ProjectedIndex:
    """Indexes one shard's vectors with a kd-tree over their random projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, config: SearchConfig
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._k = config.k
        self._cutoff = chi_square_quantile(config.confidence, config.projections)
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._scale = norms.max()
        unit_vectors = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._gaussian = np.random.default_rng(config.seed).standard_normal(
            (unit_vectors.shape[1], config.projections)
        )
        self._tree = KdTree((unit_vectors @ self._gaussian).astype(np.float32))

    def nearest(
        self, query: np.ndarray, query_id: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top-k ids excluding ``query_id``, their scores, and the number of vectors verified."""
        norm = np.hypot.reduce(query, initial=0)
        projected_query = (query / norm @ self._gaussian[:-1]).astype(np.float32)
        top_rows = np.empty(0, np.intp)
        scores = np.empty(0)
        kth_score = -np.inf
        num_verified = 0
        for rows, projected_distance in self._tree.nearest_first(
            projected_query, 4 * self._k
        ):
            # Unlike a matrix product, einsum rounds identically for duplicate vectors.
            products = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
            num_verified += len(rows)
            candidates = np.flatnonzero(products >= kth_score)
            candidates = candidates[self._ids[rows[candidates]] != query_id]
            if len(candidates):
                top_rows = np.concatenate([top_rows, rows[candidates]])
                scores = np.concatenate([scores, products[candidates]])
                order = np.lexsort((self._ids[top_rows], -scores))[: self._k]
                top_rows, scores = top_rows[order], scores[order]
                kth_score = scores[-1] if len(top_rows) == self._k else kth_score
            if projected_distance > self._cutoff * (
                2 - 2 * kth_score / norm / self._scale + _ROUNDING_TOLERANCE
            ):
                break
        return (
            self._ids[top_rows],
            np.cumsum(self._vectors[top_rows] * query, axis=1)[:, -1],
            num_verified,
        )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the quantile per Wilson and Hilferty (1931), accurate to 0.2% for the upper quantiles used here."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def _usable(vectors: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"
    return (
        vectors.where(f"vec_id IS NOT NULL AND {is_valid}")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("length", F.size("embedding"))
    )


def _to_ids_and_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    table = table.filter(table["length"].to_numpy() == dim).sort_by("vec_id")
    return table["vec_id"].to_numpy(), flatten_list_array(table["embedding"])[0].astype(
        np.float64
    ).reshape(-1, dim)


def _assign_shard(num_shards: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(num_shards))


def _explode_shard_ids(num_shards: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
