"""Detect and remove training documents that overlap with benchmark items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.phrase_index import PhraseIndex, text_hash
from playmart.operators.sieve import split_by_key_filter
from playmart.sources.scratch import materialize


def contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    width: int = 13,
    slop: int = 0,
    one_in: int = 20,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``passages`` and ``contaminated`` per indexed row.

    A word counts as a hit if it is in a passage matching ``width`` consecutive words of a benchmark item. A document
    is contaminated if at least ``1 / one_in`` of its words are hits. Rows with null or duplicate ids are evaluated
    independently. Texts that are null or have no words never match, on either side; items with null ids still match.
    """
    passage = F.struct("start", "end", "item_id", "exact")
    matches = (
        index.search(benchmark, width, slop)
        .groupBy("segment", "border")
        .agg(F.collect_set(passage).alias("found"))
    )
    return (
        index.documents.join(matches, ["segment", "border"], "left")
        .withColumn("passages", F.sort_array(F.coalesce("found", F.array())))
        .withColumn("n_hit", _count_covered_words(F.col("passages")))
        .withColumn(
            "contaminated", F.expr(f"n_hit > 0 AND {one_in} * n_hit >= n_words")
        )
        .select("doc_id", "text_hash", "n_words", "n_hit", "passages", "contaminated")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    slop: int = 0,
    one_in: int = 20,
) -> DataFrame:
    """Return the uncontaminated rows unchanged, including those that share an id with a contaminated row."""
    report = contamination(PhraseIndex.build(docs), benchmark, width, slop, one_in)
    rejected = materialize(
        report.where("contaminated")
        .select(F.struct("doc_id", "text_hash").alias("key"))
        .distinct()
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash")
    )
    candidates, clean_docs = split_by_key_filter(
        docs, rejected.select("key.doc_id"), "doc_id"
    )
    return clean_docs.union(
        candidates.join(rejected, join_key == rejected["key"], "left_anti")
    )


def _count_covered_words(passages: Column) -> Column:
    """Count the words covered by at least one passage. Passages must be sorted by start."""

    def merge_passage(acc: Column, passage: Column) -> Column:
        max_end = F.greatest(acc.reach, passage.end)
        word_count = acc.words + max_end - F.greatest(acc.reach, passage.start)
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    return F.aggregate(
        passages,
        F.expr("named_struct('words', 0L, 'reach', 0L)"),
        merge_passage,
        lambda acc: acc.words,
    )
