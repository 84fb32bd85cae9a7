"""Spark job that groups near-duplicate documents using their MinHash signatures.

1. Link identical shingle sets and keep only the smallest id of each, so exact duplicates skip the later stages.
2. Use each bucket's smallest id as its leader, and merge buckets with the same leader into a candidate group. Every
   candidate pair then belongs to some group, and the pairs are never enumerated.
3. Compare each candidate group in blocks of bounded size that all include the leader. Blocks emit only connectivity.
4. In groups with multiple blocks, compare documents outside the largest component with all other blocks. This loses
   no links, and is cheap when a large group is a single cluster of duplicates or only shares some boilerplate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from playmart.concurrency import run_concurrently
from playmart.graphs.components import connected_components
from playmart.llm.near_duplicates.comparison import find_similar_groups
from playmart.llm.near_duplicates.signatures import SimilarityConfig
from playmart.llm.tasks import make_scalar_udf, utf8
from playmart.operators.ranking import first_per_key
from playmart.operators.sieve import split_by_key_filter
from playmart.operators.skew import skew_join
from playmart.sources.scratch import materialize

# A document occupies one slot in a block per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 2000


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 500,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest transitively linked id) and ``kept`` per row.

    Texts that are null or have no words have no shingles and are never linked. Rows with a null id are not linked
    either; they are kept with a null component. Rows that share an id are treated as one document, linked through any
    of its texts. Other columns are ignored. ``block_size`` is the number of documents one task compares at once.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))

    def compute_sketch(text: bytes) -> tuple[int, bytes, np.ndarray]:
        shingles = similarity.shingles(text)
        return len(shingles), xxh3_128_digest(shingles), similarity.buckets(shingles)

    sketch_udf = make_scalar_udf(
        spark,
        compute_sketch,
        "struct<n_shingles: long, digest: binary, buckets: array<long>>",
    )
    sketches = materialize(
        texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    unique_sets = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("buckets").alias("buckets"),
        )
    )
    candidate_groups, exact_links = run_concurrently(
        spark,
        lambda: _CandidateGroups.of(unique_sets, texts, similarity, block_size),
        lambda: _link_exact_duplicates(valid_sketches, unique_sets),
    )
    components = materialize(
        _components(exact_links.union(candidate_groups.links_within_blocks()))
    )
    cross_block_links = candidate_groups.links_across_blocks(components)
    if cross_block_links is not None and not cross_block_links.isEmpty():
        components = materialize(_components(components.union(cross_block_links)))
    return (
        sketches.join(components, "doc_id", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the unmodified rows with the smallest id in each group, deduplicated by id and text."""
    groups = near_duplicate_groups(docs, similarity).where("doc_id IS NOT NULL")
    affected_ids = materialize(
        groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    candidates, non_candidates = split_by_key_filter(docs, affected_ids, "doc_id")
    unaffected_docs = non_candidates.unionByName(
        candidates.join(affected_ids, "doc_id", "left_anti")
    )
    duplicate_ids = affected_ids.where("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    rows = candidates.select("doc_id", "text", F.struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left_semi"
    )
    return unaffected_docs.union(
        first_per_key(rows, ["doc_id", "text"], [F.to_json("row")]).select("row.*")
    )


@dataclass(frozen=True)
class _CandidateGroups:
    """Candidate documents grouped by bucket leader.

    ``members`` has columns (leader, doc_id, places), where ``places`` is the document's slot count. ``large`` holds
    the number of ``blocks`` for each leader whose group needs more than one.
    """

    members: DataFrame
    large: DataFrame
    texts: DataFrame
    similarity: SimilarityConfig
    block_size: int

    @classmethod
    def of(
        cls,
        unique_sets: DataFrame,
        texts: DataFrame,
        similarity: SimilarityConfig,
        block_size: int,
    ) -> _CandidateGroups:
        num_slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT).alias("places")
        doc_buckets = unique_sets.select(
            "doc_id", num_slots, F.explode("buckets").alias("bucket")
        )
        leaders = doc_buckets.groupBy("bucket").agg(
            F.min("doc_id").alias("leader"), F.count("*").alias("size")
        )
        leaders = materialize(leaders.where("size > 1").drop("size"))
        candidates, _ = split_by_key_filter(doc_buckets, leaders, "bucket")
        members = materialize(
            skew_join(candidates, leaders, ["bucket"], probe=doc_buckets)
            .drop("bucket")
            .distinct()
        )
        large_groups = (
            members.groupBy("leader")
            .agg(_block_count(block_size).alias("blocks"))
            .where("blocks > 1")
        )
        member_texts = (
            split_by_key_filter(texts, members, "doc_id")[0]
            .join(members, "doc_id", "left_semi")
            .distinct()
        )
        large_groups, member_texts = run_concurrently(
            unique_sets.sparkSession,
            lambda: materialize(large_groups),
            lambda: materialize(member_texts),
        )
        return cls(members, large_groups, member_texts, similarity, block_size)

    def links_within_blocks(self) -> DataFrame:
        num_blocks = F.coalesce("blocks", F.lit(1))
        block_ids = F.when(
            F.col("doc_id") == F.col("leader"), _all_block_ids(num_blocks)
        ).otherwise(F.array(_assign_block(num_blocks)))
        assignments = skew_join(
            self.members, self.large, ["leader"], "left"
        ).withColumn("block", F.explode(block_ids))
        return self._compare(
            assignments.selectExpr("leader", "block", "doc_id", "doc_id AS label")
        )

    def links_across_blocks(self, components: DataFrame) -> DataFrame | None:
        """Return links between the ``components`` found so far, or None if no candidate group can contain any."""
        if self.large.isEmpty():
            return None
        members = skew_join(self.members, self.large, ["leader"]).join(
            components, "doc_id", "left"
        )
        members = materialize(
            members.withColumn("label", F.coalesce("component_id", "doc_id"))
        )
        sizes = members.groupBy("leader", "label").count()
        largest = sizes.groupBy("leader").agg(
            F.expr("max((count, label)).label AS main"), F.expr("count(*) AS labels")
        )
        disconnected_groups = materialize(largest.where("labels > 1").drop("labels"))
        if disconnected_groups.isEmpty():
            return None
        members = skew_join(members, disconnected_groups, ["leader"])
        members = materialize(
            members.join(self._too_distinct(members), "doc_id", "left_anti")
        )
        unmerged_docs = members.where("label != main")
        block_counts = materialize(
            unmerged_docs.groupBy("leader").agg(
                _block_count(self.block_size).alias("stray_blocks")
            )
        )

        def assign_tiles(
            df: DataFrame, row_block: Column, column_block: Column
        ) -> DataFrame:
            assignments = skew_join(df, block_counts, ["leader"]).select(
                "*", row_block.alias("row"), column_block.alias("column")
            )
            return assignments.selectExpr(
                "leader", "`row` * blocks + `column` AS block", "doc_id", "label"
            )

        unmerged_tiles = assign_tiles(
            unmerged_docs,
            _assign_block(F.col("stray_blocks")),
            F.explode(_all_block_ids(F.col("blocks"))),
        )
        member_tiles = assign_tiles(
            members,
            F.explode(_all_block_ids(F.col("stray_blocks"))),
            _assign_block(F.col("blocks")),
        )
        return (
            None
            if block_counts.isEmpty()
            else self._compare(unmerged_tiles.union(member_tiles))
        )

    def _too_distinct(self, members: DataFrame) -> DataFrame:
        """Return the ids of documents with too many unique shingles to match any of the other ``members``."""
        similarity = self.similarity
        threshold = self.similarity.fraction
        shingles_udf = make_scalar_udf(
            members.sparkSession,
            lambda text: similarity.shingles(text).view(np.int64),
            "array<long>",
        )
        shingle_sets = self.texts.join(members, "doc_id", "left_semi").select(
            "doc_id", shingles_udf("text").alias("shingles")
        )
        doc_shingles = shingle_sets.selectExpr(
            "doc_id", "size(shingles) AS size", "explode_outer(shingles) AS shingle"
        )
        doc_freqs = doc_shingles.groupBy("shingle").agg(
            F.expr("min(doc_id) AS doc_id"),
            F.expr("min(size) AS size"),
            F.expr("count(*) AS n"),
        )
        unique_counts = doc_freqs.where("n = 1").groupBy("doc_id", "size").count()
        dissimilar_docs = unique_counts.where(
            f"(size - count) * {threshold.denominator} < size * {threshold.numerator}L"
        )
        multi_text_ids = self.texts.groupBy("doc_id").count().where("count > 1")
        return dissimilar_docs.select("doc_id").join(
            multi_text_ids, "doc_id", "left_anti"
        )

    def _compare(self, assignments: DataFrame) -> DataFrame:
        """Link each ``label`` to the smallest label it is connected to within its block."""
        similarity = self.similarity

        def compare_block(block: pa.Table) -> pa.Table:
            labels = block["label"].to_numpy()
            links = [np.empty((2, 0), np.int64)]
            shingle_sets = [similarity.shingles(text.as_py()) for text in block["text"]]
            for group in find_similar_groups(shingle_sets, similarity.fraction):
                group_labels = np.unique(labels[group])
                links.append(
                    np.stack(np.broadcast_arrays(group_labels[1:], group_labels[0]))
                )
            return pa.table(
                list(np.concatenate(links, axis=1)), ["doc_id", "component_id"]
            )

        blocks = (
            assignments.join(self.texts, "doc_id")
            .drop("doc_id")
            .groupBy("leader", "block")
        )
        return materialize(
            blocks.applyInArrow(compare_block, "doc_id long, component_id long")
        )


def _link_exact_duplicates(sketches: DataFrame, unique_sets: DataFrame) -> DataFrame:
    """Link each document to the smallest id with an identical shingle set."""
    duplicated_sets = materialize(
        unique_sets.where("copies > 1").selectExpr("digest", "doc_id AS component_id")
    )
    return materialize(
        skew_join(
            sketches.select("digest", "doc_id"), duplicated_sets, ["digest"]
        ).drop("digest")
    )


def _components(links: DataFrame) -> DataFrame:
    endpoints = links.selectExpr(
        "explode(array(doc_id, component_id)) AS node", "component_id AS `group`"
    )
    return connected_components(endpoints).selectExpr(
        "node AS doc_id", "component AS component_id"
    )


def _block_count(block_size: int) -> Column:
    return F.least(F.ceil(F.sum("places") / block_size), F.count("*"))


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("leader", "doc_id"), num_blocks)


def _all_block_ids(num_blocks: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), num_blocks - 1)
