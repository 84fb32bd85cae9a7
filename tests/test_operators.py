"""Compare the generic operators with brute-force results on random data with a hot key."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.operators.cooccurrence import cosine_neighbours
from playmart.operators.minhash import candidate_pairs, similar_sets
from playmart.operators.nearest import edit_distance_join
from playmart.operators.sequences import (
    SkewAwareGroups,
    compute_split_points,
    with_row_number,
    with_running_sums,
)
from playmart.operators.skew import (
    find_hot_keys,
    many_to_many_join,
    prepare_iterative_join,
    skew_join,
)
from playmart.session import HOT_KEY_ROWS_CONF
from tests import brute_force, made_up
from tests.compare import assert_same_rows, get_physical_plan, get_operator_row_counts

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def uncoalesced(spark):
    """Return a session with auto-broadcast and partition coalescing disabled, so partition sizes reveal skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(HOT_KEY_ROWS_CONF, "500")
    return session


@pytest.fixture(scope="module")
def skewed(uncoalesced):
    """Return a DataFrame where half the rows have key 0 and a few have a null key or value."""
    return uncoalesced.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id",
        "if(id % 2 = 0, 0, nullif(id % 199, 7)) AS key",
        "nullif(id * 31 % 11, 3) AS value",
    )


@pytest.fixture(scope="module")
def lookup(uncoalesced):
    return uncoalesced.range(0, 300).selectExpr(
        "nullif(id div 2, 5) AS key", "id AS partner"
    )


def get_max_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    assert [row.key for row in find_hot_keys(skewed, ["key"]).collect()] == [0]
    assert find_hot_keys(skewed, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(skewed, lookup, how):
    assert_same_rows(
        skew_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(skewed, lookup):
    assert get_max_partition_share(skewed.join(lookup, "key")) > 0.5
    assert get_max_partition_share(skew_join(skewed, lookup, ["key"])) < 0.2
    assert (
        get_max_partition_share(prepare_iterative_join(skewed, lookup, ["key"])(lookup))
        < 0.2
    )


def test_many_to_many_join_handles_skew_on_both_sides(skewed):
    left = skewed.where("id % 3 = 0")
    right = skewed.where("id % 3 = 1").selectExpr("key", "id AS partner")
    agg_exprs = ("count(*)", "sum(id * partner)")
    joined = many_to_many_join(left, right, ["key"])
    assert_same_rows(
        joined.selectExpr(*agg_exprs), left.join(right, "key").selectExpr(*agg_exprs)
    )
    assert get_max_partition_share(joined) < 0.2


def test_lookup_is_broadcast_only_within_threshold(spark):
    def get_join_plan(num_lookup_rows: int) -> str:
        return get_physical_plan(
            skew_join(
                spark.range(3_000_000), spark.range(num_lookup_rows), ["id"], "left"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(1000)
    assert "BroadcastHashJoin" not in get_join_plan(2_000_000)


def test_iterative_join_does_not_broadcast_small_lookup(spark):
    lookup = spark.range(10)
    joined = prepare_iterative_join(
        spark.range(1000).selectExpr("id % 10 AS id"), lookup, ["id"]
    )(lookup)
    assert len(joined.collect()) == 1000
    assert "Broadcast" not in get_physical_plan(joined)


def test_row_numbers_respect_sort_order_seed_and_step(skewed):
    numbered = with_row_number(skewed, [F.desc("id")], "number", seed=100, step=5)
    assert_same_rows(
        numbered.select("id", "number"),
        [(NUM_ROWS - 1 - i, 100 + 5 * i) for i in range(NUM_ROWS)],
    )


def test_row_numbering_distributes_duplicates_across_partitions(skewed):
    numbered = with_row_number(skewed.select("key"), ["key"], "number")
    assert_same_rows(numbered.select("number"), zip(range(1, NUM_ROWS + 1)))
    assert get_max_partition_share(numbered) < 0.2


def test_split_points_divide_rows_evenly_unless_column_is_skewed(skewed):
    assert compute_split_points(skewed, "id") == pytest.approx(
        list(range(500, NUM_ROWS, 500)), abs=300
    )
    assert compute_split_points(skewed, "key") is None
    assert compute_split_points(skewed.limit(0), "id") == []


def test_running_sums_match_global_window(skewed):
    actual = with_running_sums(skewed, ["id"], {"place": "1", "total": "id"}).select(
        "id", "place", "total"
    )
    assert_same_rows(actual, [(i, i + 1, i * (i + 1) // 2) for i in range(NUM_ROWS)])


def test_skew_aware_lead_and_lag_match_window_functions(skewed):
    order_by = [F.desc_nulls_first("value"), "id"]
    actual = (
        SkewAwareGroups.of(skewed, ["key"])
        .with_next(order_by, "value", "next")
        .with_previous(order_by, "id", "previous")
        .rows()
    )
    window = Window.partitionBy("key").orderBy(*order_by)
    assert_same_rows(
        actual,
        skewed.select("*", F.lead("value").over(window), F.lag("id").over(window)),
    )
    assert get_max_partition_share(actual.where("next >= 0 AND previous >= 0")) < 0.2


def test_hot_group_keeps_duplicates_unless_deduplication_is_allowed(strained):
    duplicates_df = strained.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id div 1000000 AS key", "id div 1000000 AS value"
    )
    numbered = (
        SkewAwareGroups.of(duplicates_df, ["key"])
        .with_row_number(["value"], "number")
        .rows()
    )
    assert_same_rows(numbered.select("number"), zip(range(1, NUM_ROWS + 1)))
    assert (
        SkewAwareGroups.of(duplicates_df, ["key"], copies_matter=False).rows().count()
        == 1
    )


@pytest.mark.parametrize("aggregate", ["sum", "min", "max"])
def test_skew_aware_running_aggregate_matches_window_function(skewed, aggregate):
    df = skewed.withColumn(
        "value", F.expr("if(id BETWEEN 1000 AND 3000, NULL, value * (id - 2000))")
    )
    expected = df.withColumn(
        "running", F.expr(f"{aggregate}(value) OVER (PARTITION BY key ORDER BY id)")
    )
    assert_same_rows(
        SkewAwareGroups.of(df, ["key"])
        .with_running(["id"], aggregate, "value", "running")
        .rows(),
        expected,
    )


@pytest.mark.parametrize(
    "crowd", [0, 3, 1000], ids=["all crowded", "some crowded", "none crowded"]
)
@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_max_edits(spark, max_edits, crowd):
    rng = random.Random(max_edits)
    left, right = (
        {
            (rng.randrange(2), "".join(rng.choices("abé🌙", k=rng.randrange(9))))
            for _ in range(250)
        }
        for _ in range(2)
    )
    for texts in (left, right):
        texts.update((0, f"Untitled track {rng.randrange(1500)}") for _ in range(40))
    dfs = [
        made_up.make_df_from_tuples(spark, f"key int, {name} string", rows)
        for name, rows in {"a": left, "b": right}.items()
    ]
    distances = [
        (key, a, b, brute_force.edit_distance(a, b))
        for key, a in left
        for right_key, b in right
        if key == right_key
    ]
    actual = edit_distance_join(*dfs, ["key"], ("a", "b"), max_edits, crowd)
    assert_same_rows(actual, [pair for pair in distances if pair[-1] <= max_edits])


@pytest.mark.parametrize(
    "giant_size", [2, 12, 1000], ids=["many giants", "some giants", "no giants"]
)
def test_cosine_neighbours_are_independent_of_large_group_threshold(spark, giant_size):
    rng = random.Random(1)
    sizes = [55, 50, 40, 30, 20] + [rng.randrange(1, 8) for _ in range(120)]
    memberships = [
        (group, item)
        for group, size in enumerate(sizes)
        for item in rng.choices(range(70), k=size)
    ]
    groups = defaultdict(set)
    for group, item in memberships:
        groups[item].add(group)

    expected = []
    for item, item_groups in groups.items():
        overlaps = {
            other: len(item_groups & groups[other])
            for other in groups
            if other != item and len(item_groups & groups[other]) > 1
        }
        top_neighbours = sorted(
            overlaps,
            key=lambda other: (
                -Fraction(overlaps[other] ** 2, len(groups[other])),
                other,
            ),
        )[:4]
        expected += [
            (
                item,
                rank,
                other,
                overlaps[other],
                overlaps[other] / math.sqrt(len(item_groups) * len(groups[other])),
            )
            for rank, other in enumerate(top_neighbours, 1)
        ]
    actual = cosine_neighbours(
        made_up.make_df_from_tuples(spark, "group int, item int", memberships),
        4,
        giant_size,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("giants", [64, 200])
def test_cosine_neighbours_are_exact_and_scale_linearly_for_large_groups(spark, giants):
    def verify_and_count_operator_rows(size: int) -> int:
        large_groups_df = spark.range(giants * size).selectExpr(
            f"id div {size} AS group", f"id % {size} AS item"
        )
        pair_groups_df = spark.range(size).selectExpr(
            "-1 - id div 2 AS group", "id AS item"
        )
        actual = cosine_neighbours(large_groups_df.union(pair_groups_df), 2)
        total_rows = sum(row_count for _, row_count in get_operator_row_counts(actual))
        expected = [(item, 1, item ^ 1, giants + 1) for item in range(size)]
        expected += [(item, 2, 2 if item < 2 else 0, giants) for item in range(size)]
        assert_same_rows([row[:4] for row in actual.collect()], expected)
        return total_rows

    assert verify_and_count_operator_rows(2000) < 2.1 * verify_and_count_operator_rows(
        1000
    )


@pytest.mark.parametrize("common", [2, 4])
def test_candidate_pairs_scale_linearly_when_all_sets_share_members(spark, common):
    def count_candidates(num_sets: int) -> int:
        """Count candidates when each set has the common members plus eight shared with exactly one other set."""
        sets = spark.range(num_sets).selectExpr(
            "id AS set", f"explode(sequence(-{common}, 7)) AS member"
        )
        members = sets.withColumn(
            "member", F.expr("if(member < 0, member, set div 2 * 8 + member)")
        )
        pairs = candidate_pairs(members, 0.4, 10, miss_rate=0.005).collect()
        assert (
            sum(pair.set_a // 2 == pair.set_b // 2 for pair in pairs) == num_sets // 2
        )
        return len(pairs)

    assert count_candidates(2000) <= 2 * count_candidates(1000)


def test_similar_sets_maintain_recall_with_oversized_buckets(strained):
    rng = random.Random(3)
    sets = {
        set_id: {*range(6), *rng.sample(range(6, 300), rng.randrange(4, 8))}
        for set_id in range(500)
    }
    memberships = [
        (set_id, member) for set_id, members in sets.items() for member in members
    ]
    actual = similar_sets(
        made_up.make_df_from_tuples(strained, "set int, member int", memberships),
        0.4,
        10,
    )
    actual = set(map(tuple, actual.collect()))
    expected = brute_force.find_similar_pairs(sets, 0.4, 10)
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 1000


def test_similar_sets_have_no_false_positives_and_high_recall(strained):
    rng = random.Random(2)
    sets = {
        set_id: {0, *rng.sample(range(set_id % 5 * 30, set_id % 5 * 30 + 22), 12)}
        for set_id in range(120)
    }
    sets |= {
        200: set(range(12_000)),
        201: set(range(1000, 13_000)),
        202: {1, 2},
        203: {1, 2},
    }
    memberships = [
        (set_id, member) for set_id, members in sets.items() for member in members
    ]
    actual = similar_sets(
        made_up.make_df_from_tuples(
            strained, "set int, member int", memberships + memberships[:50]
        ),
        0.4,
        10,
    )

    actual, expected = set(
        map(tuple, actual.collect())
    ), brute_force.find_similar_pairs(sets, 0.4, 10)
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 100
    assert (200, 201) in {pair[:2] for pair in actual}
