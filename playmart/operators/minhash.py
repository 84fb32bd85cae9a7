"""Set similarity join using MinHash LSH for candidate generation, followed by exact verification."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.operators.sequences import SkewAwareGroups
from playmart.operators.skew import many_to_many_join, skew_join
from playmart.session import get_shuffle_partitions
from playmart.sources.scratch import materialize

_HASHES_PER_BAND = 4
# Aggregating bands in blocks avoids most hash table lookups.
_BANDS_PER_BLOCK = 6
_MEMBERS_PER_TASK = 5000
# Buckets up to this size are self-joined without being split by prefix member.
_LARGE_BUCKET_SIZE = 16


def similar_sets(
    memberships: DataFrame, threshold: float, min_size: int, miss_rate: float = 0.005
) -> DataFrame:
    """Return pairs of sets with at least ``min_size`` members each and Jaccard similarity of at least ``threshold``.

    Takes (``set``, ``member``) rows, which may contain duplicates, and returns ``set_a`` < ``set_b``, ``shared``
    and ``similarity``. All reported values are exact. The false negative rate is ``miss_rate`` at the threshold
    and much lower for more similar pairs. No set is ever collected into a single row or task.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    members = materialize(memberships.select("set", "member").distinct())
    candidates = materialize(candidate_pairs(members, threshold, min_size, miss_rate))
    smaller_set_members = many_to_many_join(
        candidates, members.toDF("set_a", "member"), ["set_a"]
    )
    return (
        skew_join(
            smaller_set_members, members.toDF("set_b", "member"), ["set_b", "member"]
        )
        .groupBy("set_a", "size_a", "set_b", "size_b")
        .agg(F.expr("count(*) AS shared"))
        .selectExpr(
            "least(set_a, set_b) AS set_a",
            "greatest(set_a, set_b) AS set_b",
            "shared",
            "shared / (size_a + size_b - shared) AS similarity",
        )
        .where(f"similarity >= {threshold}D")
    )


def candidate_pairs(
    members: DataFrame, threshold: float, min_size: int, miss_rate: float
) -> DataFrame:
    """Generate candidate set pairs and their sizes from deduplicated ``members``, with the smaller set first.

    Members common to nearly all sets put a constant fraction of the sets in one bucket. Large buckets therefore also
    use prefix filtering: two sets must share one of their rarest members, which holds for any similar pair.
    """
    set_sizes = (
        members.groupBy("set")
        .agg(F.expr("count(*) AS size"))
        .where(f"size >= {min_size}")
    )
    members_with_size = materialize(skew_join(members, set_sizes, ["set"]))
    buckets, prefixes = run_concurrently(
        members.sparkSession,
        lambda: materialize(
            _build_lsh_buckets(members_with_size, threshold, min_size, miss_rate)
        ),
        lambda: materialize(_shared_prefixes(members_with_size, threshold)),
    )
    smaller_set_flags = prefixes.groupBy("set").agg(
        F.expr("any(as_smaller) AS as_smaller")
    )
    bucket_sizes = buckets.groupBy("bucket").count().where("count > 1")
    shared_buckets = materialize(
        skew_join(buckets, bucket_sizes, ["bucket"]).join(smaller_set_flags, "set")
    )
    large_buckets = many_to_many_join(
        prefixes,
        shared_buckets.where(f"count > {_LARGE_BUCKET_SIZE}").drop("as_smaller"),
        ["set"],
    )
    large_buckets = large_buckets.withColumn(
        "bucket", F.xxhash64("bucket", "member")
    ).drop("member")
    bucketed_sets = materialize(
        shared_buckets.where(f"count <= {_LARGE_BUCKET_SIZE}").unionByName(
            large_buckets
        )
    )
    smaller_sets = bucketed_sets.where("as_smaller").selectExpr(
        "set AS set_a", "size AS size_a", "bucket"
    )
    return (
        many_to_many_join(
            smaller_sets,
            bucketed_sets.selectExpr("set AS set_b", "size AS size_b", "bucket"),
            ["bucket"],
        )
        .where(
            f"struct(size_a, set_a) < struct(size_b, set_b) AND size_a / size_b >= {threshold}D"
        )
        .drop("bucket")
        .distinct()
    )


def _shared_prefixes(members: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix: enough of its rarest members to overlap the prefix of every similar set.

    ``as_smaller`` marks the shorter prefix that suffices for the smaller set of a pair, which must share a larger
    fraction of its members (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008).
    Members that occur in only one set are excluded.
    """
    member_frequencies = members.groupBy("member").agg(F.expr("count(*) AS holders"))
    members_with_frequency = materialize(
        skew_join(members, member_frequencies, ["member"])
    )
    ranked_members = (
        SkewAwareGroups.of(members_with_frequency, ["set"])
        .with_row_number(["holders", "member"], "rank")
        .rows()
    )

    def build_prefix_filter(min_overlap_ratio: float) -> str:
        return f"size - rank + 1 >= size * {min_overlap_ratio}D - 1e-9"

    return ranked_members.where(
        f"holders > 1 AND {build_prefix_filter(threshold)}"
    ).selectExpr(
        "set",
        "member",
        f"{build_prefix_filter(2 * threshold / (1 + threshold))} AS as_smaller",
    )


def _build_lsh_buckets(
    members: DataFrame, threshold: float, min_size: int, miss_rate: float
) -> DataFrame:
    """Assign each set to one bucket per band, keyed by the members with the band's minimum hashes.

    A member common to nearly all sets would be the minimum of every hash for a constant fraction of them,
    so its bucket would grow with the data. When similar sets must share several members, these single-member
    buckets are dropped and the number of bands is increased to compensate.
    """
    min_overlap = math.ceil(threshold * min_size)
    collision_probability = threshold**_HASHES_PER_BAND
    if min_overlap > 1:
        collision_probability *= 1 - min_overlap ** (1 - _HASHES_PER_BAND)
    num_blocks = math.ceil(
        math.log(miss_rate) / math.log1p(-collision_probability) / _BANDS_PER_BLOCK
    )

    def build_band_expr(band: int) -> str:
        seeds = range(band * _HASHES_PER_BAND, (band + 1) * _HASHES_PER_BAND)
        return f"array({', '.join(f'min_by(member, xxhash64(draw ^ {seed}))' for seed in seeds)})"

    salt = F.expr(f"pmod(member, size div {_MEMBERS_PER_TASK} + 1)")
    return (
        members.withColumn("member", F.xxhash64("member"))
        .repartition(get_shuffle_partitions(members.sparkSession), "set", salt)
        .selectExpr("*", f"explode(sequence(1, {num_blocks})) AS block")
        .withColumn("draw", F.xxhash64("member", "block"))
        .groupBy("set", "size", "block")
        .agg(
            F.expr(
                f"array({', '.join(map(build_band_expr, range(_BANDS_PER_BLOCK)))}) AS bands"
            )
        )
        .selectExpr("*", "posexplode(bands) AS (band, winners)")
        .where("array_min(winners) < array_max(winners)" if min_overlap > 1 else "true")
        .selectExpr("set", "size", "xxhash64(block, band, winners) AS bucket")
    )
