"""Tests for approximate nearest neighbour search against a brute-force baseline."""

from __future__ import annotations

import math

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.kdtree import KdTree
from playmart.llm.neighbours import (
    ProjectedIndex,
    SearchConfig,
    chi_square_quantile,
    nearest_by_inner_product,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import read_column_by_key, with_clashing_columns


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "vec_id bigint, embedding array<float>")
    )


def recall_at_k(rows: list, vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k after asserting that the results are complete, exactly scored and ranked in order."""
    scores = vectors[query_ids] @ vectors.T
    scores[range(len(query_ids)), query_ids] = -np.inf
    true_pairs = {
        (query_id, vec_id)
        for query_id, query_scores in zip(query_ids, scores)
        for vec_id in np.argsort(-query_scores)[:k]
    }
    assert sorted(row[:2] for row in rows) == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert [row.score for row in rows] == pytest.approx(
        [vectors[row.query_id] @ vectors[row.vec_id] for row in rows]
    )
    return len(true_pairs & {(row.query_id, row.vec_id) for row in rows}) / len(
        true_pairs
    )


@pytest.mark.parametrize("count", [1, 33, 1000])
def test_kdtree_yields_each_point_once_in_distance_order(count):
    rng = np.random.default_rng(count)
    points = rng.integers(0, 6, (count, 4)).astype(float)
    query = rng.random(4)
    indices = np.concatenate(
        [batch for batch, _ in KdTree(points, leaf_size=8).nearest_first(query, 5)]
    )
    assert sorted(indices) == list(range(count))
    assert (np.diff(((points[indices] - query) ** 2).sum(axis=1)) >= -1e-12).all()


def test_chi_square_quantile_matches_known_value():
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, rel=0.002)


def test_search_terminates_early_on_clustered_data():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(100, 64)), 50, axis=0) + 0.2 * rng.normal(
        size=(5000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, _, num_verified = ProjectedIndex(
        np.arange(5000), vectors, SearchConfig(k=10)
    ).nearest(vectors[0], 0)
    assert ids.tolist() == np.argsort(-vectors @ vectors[0])[1:11].tolist()
    assert num_verified < 200


def test_high_recall_across_shards_and_blocks_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(3000, 32)) * rng.lognormal(0, 0.3, (3000, 1)))
        .astype(np.float32)
        .astype(float)
    )
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    config = SearchConfig(10, shard_vectors=800, block_queries=40)
    neighbours_df = nearest_by_inner_product(
        embeddings_df.where("vec_id % 30 = 0"), embeddings_df, config
    )
    assert recall_at_k(neighbours_df.collect(), vectors, range(0, 3000, 30), 10) >= 0.95


def test_ties_are_broken_by_smallest_id(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(
        spark,
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist()),
    )
    neighbours_df = nearest_by_inner_product(
        embeddings_df.where("vec_id = 6"),
        embeddings_df,
        SearchConfig(4, shard_vectors=400),
    )
    assert_same_rows(
        neighbours_df.select("rank", "vec_id"), enumerate([0, 3, 9, 12], 1)
    )


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [5.0, 5.0]),
        (3, [1.0, 1.0, 1.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 4)]
    )
    assert_same_rows(
        nearest_by_inner_product(embeddings_df, embeddings_df),
        [(1, 1, 2, -2.0), (2, 1, 1, -2.0)],
    )
    assert nearest_by_inner_product(
        embeddings_df, make_embeddings_df(spark, [])
    ).isEmpty()
    assert nearest_by_inner_product(
        make_embeddings_df(spark, []), embeddings_df
    ).isEmpty()


def test_nearest_neighbours_report_has_high_recall(compiled, sample_dir):
    embeddings_by_id = read_column_by_key(
        sample_dir, "embeddings", "vec_id", "embedding"
    )
    vectors = np.array(
        [embeddings_by_id[vec_id] for vec_id in range(len(embeddings_by_id))]
    )
    rows = queries.nearest_neighbours(compiled, sample_dir).collect()
    assert recall_at_k(rows, vectors, range(0, len(vectors), 20), 20) >= 0.95
