"""A positional inverted index of a corpus, stored as a table for batch phrase search.

The index is partitioned by document: a segment covers a few megabytes of text and has one row of positions per term.
Building it therefore requires no shuffle, and posting lists stay short even for frequent terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.postings import Segment, build_inverted_index, extract_phrases
from playmart.llm.tasks import ship_code, text_bytes, text_chunks, utf8
from playmart.sources.scratch import materialize

_INDEX_SCHEMA = pa.schema(
    [("segment", pa.int64()), ("term", pa.binary()), ("gaps", pa.binary())]
    + [(name, pa.int64()) for name in ("border", "doc_id", "text_hash", "n_words")]
)


@dataclass(frozen=True)
class PhraseIndex:
    """``rows`` holds posting lists and document metadata (rows with a null term). Write it out to save the index."""

    rows: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, segment_bytes: int = 8 << 20) -> PhraseIndex:
        """Index all words in all rows. A word is a run of alphanumeric or non-ASCII characters, with A-Z lowercased."""
        ship_code(docs.sparkSession)
        texts_df = docs.select(
            F.col("doc_id").cast("long"),
            utf8("text").alias("text"),
            text_hash().alias("text_hash"),
        )
        index_df = texts_df.mapInArrow(
            partial(_build_segments, size=segment_bytes),
            from_arrow_schema(_INDEX_SCHEMA),
        )
        return cls(materialize(index_df, compression="zstd"))

    @property
    def postings(self) -> DataFrame:
        return self.rows.where("term IS NOT NULL").select("segment", "term", "gaps")

    @property
    def documents(self) -> DataFrame:
        """One row per indexed document, uniquely keyed by ``segment`` and ``border`` even with null or duplicate ids."""
        return self.rows.where("border IS NOT NULL").select(
            "segment", "border", "doc_id", "text_hash", "n_words"
        )

    def search(
        self, items: DataFrame, width: int, slop: int = 0, block_bytes: int = 4 << 20
    ) -> DataFrame:
        """Find passages matching ``width`` consecutive words of an item (``item_id``, ``text``), or all of a shorter one.

        Words must appear in order, with at most ``slop`` other words between them in total. Overlapping or adjacent
        matches of the same item are merged. Each output row has the document's ``segment`` and ``border``, the
        ``item_id``, the ``start`` and ``end`` word offsets, and an ``exact`` flag. Items are broadcast in blocks of
        about ``block_bytes``, one block at a time.
        """
        texts_df = items.select("item_id", utf8("text").alias("text")).distinct()
        n_blocks = text_bytes(texts_df) // block_bytes + 1
        blocks = [
            texts_df.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == i)
            for i in range(n_blocks)
        ]
        return reduce(
            DataFrame.union,
            [self._search_block(block, width, slop) for block in blocks],
        )

    def _search_block(self, items: DataFrame, width: int, slop: int) -> DataFrame:
        spark = items.sparkSession
        items_table = items.toArrow()
        ship_code(spark)
        vocabulary, phrases = extract_phrases(items_table["text"].to_pylist(), width)
        phrases_broadcast = spark.sparkContext.broadcast(
            (phrases, items_table["item_id"])
        )
        query_terms_df = spark.createDataFrame(
            pa.table({"term": vocabulary, "number": np.arange(len(vocabulary))})
        )

        def search_segment(key: tuple[pa.Scalar, ...], postings: pa.Table) -> pa.Table:
            (phrases, item_ids), postings = phrases_broadcast.value, postings.sort_by(
                "number"
            )
            matches = Segment(
                postings["number"].to_numpy(), postings["gaps"], phrases.vocabulary_size
            ).passages(phrases, slop)
            matched_ids = item_ids.take(matches.pop("item"))
            return pa.table(
                {
                    "segment": pa.repeat(key[0], len(matched_ids)),
                    "item_id": matched_ids,
                    **matches,
                }
            )

        item_id_type = items.schema["item_id"].dataType.simpleString()
        output_schema = f"segment long, border long, item_id {item_id_type}, start long, end long, exact boolean"
        postings_df = self.postings.join(F.broadcast(query_terms_df), "term").drop(
            "term"
        )
        passages_df = materialize(
            postings_df.groupBy("segment").applyInArrow(search_segment, output_schema)
        )
        phrases_broadcast.destroy()
        return passages_df


def text_hash() -> Column:
    """Hash the ``text`` column to distinguish documents that share an id."""
    return F.xxhash64(utf8("text"))


def _build_segments(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for segment_id, chunk in enumerate(
        text_chunks(batches, size), TaskContext.get().partitionId() << 32
    ):
        terms, gaps, doc_offsets = build_inverted_index(chunk["text"].to_pylist())
        yield _rows(segment_id, term=terms, gaps=gaps)
        n_words = np.diff(doc_offsets) - 1
        yield _rows(
            segment_id,
            border=doc_offsets[:-1],
            doc_id=chunk["doc_id"],
            text_hash=chunk["text_hash"],
            n_words=n_words,
        )


def _rows(segment_id: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    columns["segment"] = np.full(n_rows, segment_id)
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _INDEX_SCHEMA
        ],
        _INDEX_SCHEMA,
    )
