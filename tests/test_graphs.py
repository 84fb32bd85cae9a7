"""Tests for the graph jobs against exact solutions and synthetic graphs with known structure."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest

from playmart.graphs import queries
from playmart.graphs.communities import item_communities
from playmart.graphs.components import connected_components
from playmart.graphs.pagerank import pagerank
from tests import brute_force, made_up
from tests.compare import run_sql, assert_same_rows


def test_connected_components_handles_long_chain_and_large_group(spark):
    nodes = random.Random(0).sample(range(1000), 600)
    chain = [
        (node, group_id)
        for group_id, pair in enumerate(pairwise(nodes[:200]))
        for node in pair
    ]
    memberships = (
        chain
        + [(node, -1) for node in nodes[200:590]]
        + [(node, None) for node in nodes[580:]]
    )
    components_df = connected_components(
        made_up.make_df_from_tuples(spark, "node int, group int", memberships)
    )
    assert_same_rows(components_df, brute_force.components(memberships).items())


def test_artists_are_clustered_by_normalized_name(any_data):
    spark, data_dir = any_data
    names = run_sql(
        data_dir,
        "SELECT ss_artist_id, ss_artist_name FROM stage_songs WHERE ss_artist_id IS NOT NULL",
    )
    clusters = brute_force.components(
        (artist, brute_force.normalize_text(name or "") or None)
        for artist, name in names
    )
    sizes = Counter(clusters.values())
    expected = [
        (artist, cluster, sizes[cluster]) for artist, cluster in clusters.items()
    ]
    assert_same_rows(queries.artist_identity_clusters(spark, data_dir), expected)


def test_pagerank_converges_with_rank_sink_dangling_node_and_isolated_node(spark):
    edges = [(1, 2), (2, 1), (3, 1), (3, 4), (3, 4), (5, 3), (6, 5)]
    weighted_edges = [(*edge, weight) for edge, weight in Counter(edges).items()] + [
        (7, None, 1)
    ]
    scores_df = pagerank(
        made_up.make_df_from_tuples(
            spark, "source int, target int, weight bigint", weighted_edges
        )
    )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.pagerank(range(1, 8), edges), rel=0.001
    )


def test_artist_pagerank_matches_exact_scores_within_tolerance(any_data):
    spark, data_dir = any_data
    listens = run_sql(
        data_dir,
        """SELECT (se_userid, se_sessionid), se_artist FROM session_events
           WHERE se_artist IS NOT NULL AND se_song IS NOT NULL
           ORDER BY se_userid, se_sessionid, se_ts, se_iteminsession NULLS LAST, se_artist, se_song""",
    )
    edges = [
        (src, dst)
        for (session, src), (next_session, dst) in pairwise(listens)
        if session == next_session and src != dst
    ]
    expected = brute_force.pagerank((artist for _, artist in listens), edges)
    scores = dict(queries.artist_pagerank(spark, data_dir).collect())
    assert scores == pytest.approx(expected, rel=0.001)
    assert sum(scores.values()) == pytest.approx(1 if listens else 0)


def test_detects_planted_communities_despite_hub_item(spark):
    rng = random.Random(0)
    edges = [
        (user, user % 4 * 100 + item, 2)
        for user in range(160)
        for item in rng.sample(range(8), 6)
    ]
    edges += [(user, (user + 1) % 4 * 100 + rng.randrange(8), 1) for user in range(160)]
    edges += [(user, 999, 5) for user in range(160)]
    communities_df = item_communities(
        made_up.make_df_from_tuples(spark, "user int, item int, weight bigint", edges)
    ).where("item != 999")
    labels = {(row.item // 100, row.label) for row in communities_df.collect()}
    assert len(labels) == len({label for _, label in labels}) == 4


def test_every_played_artist_is_in_one_community(any_data):
    spark, data_dir = any_data
    rows = queries.artist_communities(spark, data_dir).collect()
    assert_same_rows(
        [(row.artist_id,) for row in rows],
        run_sql(data_dir, "SELECT DISTINCT ss_artist_id FROM plays"),
    )
    sizes = Counter(row.community_id for row in rows)
    assert all(
        row.community_size == sizes[row.community_id]
        and row.community_id <= row.artist_id
        for row in rows
    )
    assert all(0 < row.affinity <= 1 for row in rows)
