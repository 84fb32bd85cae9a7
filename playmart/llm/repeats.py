"""Deduplicate passages that also occur in an earlier document, using fixed-size blocks as anchors.

Each text is split into blocks of half a window, so any duplicate window contains at least one complete block of its
source. The blocks are indexed and probed with every rolling half-window, and only the hits need further work: each
hit is extended to the full windows that contain it, those windows are matched by fingerprint, and overlapping
matches are merged into maximal duplicate ranges. Extending by key instead of comparing pairs keeps the cost linear
in the number of copies of a passage.

The texts are shuffled once, into shards. Shards and key buckets then exchange packed, deduplicated keys in two round
trips. Each shard sends a key at most once, which avoids hot keys, and nothing is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from playmart.llm import fingerprints
from playmart.llm.arrays import (
    to_list_array,
    pack_lists,
    distinct,
    find_matches,
    unpack_lists,
    merge_ranges,
    expand_ranges,
    run_starts,
)
from playmart.llm.tasks import ship_code, text_bytes, utf8
from playmart.session import get_shuffle_partitions

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_REPEATS = "array<struct<start: long, end: long, source_id: long>>"


def remove_repeats(
    docs: DataFrame, window: int = 50, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the remaining ``text``, and ``repeats``: word index ranges, each
    with the earliest document that contains its first window. Words are split on ASCII whitespace and compared
    exactly, against the original input. There is one output row per input row. Rows with the same id are not
    deduplicated against each other, and rows with a null id are neither modified nor used as a source. Null text is
    treated as empty, and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_code(spark)
    steps = _DeduplicationSteps(
        window,
        parts=max(text_bytes(docs) // shard_bytes + 1, get_shuffle_partitions(spark)),
    )
    texts_df = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    texts_df = texts_df.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(steps.parts)).cast("int")
    )

    def repartition_and_group(df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(steps.parts, partition_col).groupBy(partition_col)

    def apply_per_partition(
        df: DataFrame, partition_col: str, step: Callable, schema: str
    ) -> DataFrame:
        return repartition_and_group(df, partition_col).applyInArrow(
            lambda table: step(table), schema
        )

    def cogroup_with_texts(df: DataFrame, step: Callable, schema: str) -> DataFrame:
        cogrouped = repartition_and_group(texts_df, "shard").cogroup(
            repartition_and_group(df, "shard")
        )
        return cogrouped.applyInArrow(lambda left, right: step(left, right), schema)

    anchors_df = apply_per_partition(
        texts_df,
        "shard",
        steps.list_anchors,
        "shard int, bucket int, are_blocks boolean, keys binary",
    )
    hits_df = apply_per_partition(
        anchors_df, "bucket", steps.probe, "shard int, keys binary"
    )
    windows_df = cogroup_with_texts(
        hits_df,
        steps.extend,
        "shard int, bucket int, keys binary, least_ids binary, are_shared binary",
    )
    matches_df = apply_per_partition(
        windows_df, "bucket", steps.match, "shard int, keys binary, source_ids binary"
    )
    deduplicated_df = cogroup_with_texts(
        matches_df,
        steps.cut,
        f"doc_id long, n_words long, n_removed long, text binary, repeats {_REPEATS}",
    )
    return deduplicated_df.withColumn("text", F.col("text").cast("string"))


class _ShardWords:
    """Word fingerprints of a shard's documents, flattened into one array. Positions are indices into that array."""

    def __init__(self, docs: pa.Table) -> None:
        words_by_doc = [
            fingerprints.of_words(text.as_py().split()) for text in docs["text"]
        ]
        self.fingerprints = np.concatenate(words_by_doc)
        self.counts = np.array([len(doc_words) for doc_words in words_by_doc])
        self.starts = np.cumsum(self.counts) - self.counts
        self._ids = docs["doc_id"].fill_null(0).to_numpy()
        self._usable = self.counts * docs["doc_id"].is_valid().to_numpy()

    def room(self, width: int, min_words: int) -> np.ndarray:
        """Count each document's ``width``-word windows, or 0 if it has a null id or fewer than ``min_words`` words."""
        return np.where(self._usable >= min_words, self._usable - width + 1, 0)

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        return self.starts.searchsorted(positions, "right") - 1

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ids[self.documents_at(positions)]

    def fit(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return whether the ``width``-word window at each position is within one document with a non-null id."""
        return (
            positions + width
            <= (self.starts + self._usable)[self.documents_at(positions)]
        )


@dataclass(frozen=True)
class _DeduplicationSteps:
    """Alternating per-shard and per-bucket steps. ``parts`` is both the shard count and the bucket count."""

    window: int
    parts: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def list_anchors(self, docs: pa.Table) -> pa.Table:
        """Emit a shard's distinct block keys and probe keys. A block's indexed position is not used as a probe."""
        words = _ShardWords(docs)
        keys = self._anchor_keys(words)
        position_counts = words.room(self.block, self.window)
        block_counts = -(-position_counts // self.block)
        block_starts = np.repeat(
            words.starts, block_counts
        ) + self.block * expand_ranges(np.zeros_like(block_counts), block_counts)
        block_keys, first_indices = np.unique(keys[block_starts], return_index=True)
        is_probe = np.zeros(len(keys), bool)
        is_probe[expand_ranges(words.starts, position_counts)] = True
        is_probe[block_starts[first_indices]] = False

        def pack_keys(anchor_keys: np.ndarray, are_blocks: bool) -> pa.Table:
            constant_columns = {"shard": docs["shard"][0], "are_blocks": are_blocks}
            return _pack_shuffle_rows(
                "bucket",
                anchor_keys >> 32,
                constant_columns,
                keys=anchor_keys.astype(np.uint32),
            )

        return pa.concat_tables(
            [
                pack_keys(block_keys, are_blocks=True),
                pack_keys(distinct(keys[is_probe]), are_blocks=False),
            ]
        )

    def probe(self, anchors: pa.Table) -> pa.Table:
        """Return each shard's keys that match an indexed block and occur more than once."""
        anchors = anchors.sort_by("shard")
        keys, lengths = unpack_lists(anchors["keys"], np.uint32)
        hits, block_indices = find_matches(
            keys, among=keys[np.repeat(anchors["are_blocks"].to_numpy(), lengths)]
        )
        hits = hits[np.bincount(block_indices)[block_indices] > 1]
        full_keys = keys[hits].astype(np.uint64) | np.uint64(
            anchors["bucket"][0].as_py() << 32
        )
        return _pack_shuffle_rows(
            "shard",
            np.repeat(anchors["shard"].to_numpy(), lengths)[hits],
            {},
            keys=full_keys,
        )

    def extend(self, docs: pa.Table, hits: pa.Table) -> pa.Table:
        """Emit the distinct windows starting at most one block before a hit, each with its minimum id in the shard."""
        words = _ShardWords(docs)
        anchor_keys = self._anchor_keys(words)
        hit_positions, _ = find_matches(
            anchor_keys, among=unpack_lists(hits["keys"], np.uint64)[0]
        )
        min_starts = np.maximum(hit_positions - self.block + 1, 0)
        first_indices, ends = merge_ranges(min_starts, hit_positions + 1)
        starts = expand_ranges(
            min_starts[first_indices], ends - min_starts[first_indices]
        )
        starts = starts[words.fit(starts, self.window)]
        keys = fingerprints.fingerprint_windows(words.fingerprints, self.window)[starts]
        # Mix the anchor key into the bucket, so the bucket adds hash bits beyond the window key and reduces collisions.
        buckets = (
            fingerprints.combine_fingerprints(keys, anchor_keys[starts]) >> 32
        ) % self.parts
        order = np.lexsort((keys, buckets))
        keys = keys[order]
        buckets = buckets[order]
        doc_ids = words.ids_at(starts)[order]
        group_starts = run_starts(buckets, keys)
        min_ids = np.minimum.reduceat(doc_ids, group_starts)
        is_shared = np.maximum.reduceat(doc_ids, group_starts) > min_ids
        constant_columns = {"shard": docs["shard"][0]}
        return _pack_shuffle_rows(
            "bucket",
            buckets[group_starts],
            constant_columns,
            keys=keys[group_starts],
            least_ids=min_ids,
            are_shared=is_shared,
        )

    def match(self, windows: pa.Table) -> pa.Table:
        """Return each shard's duplicate windows, with the id of the earliest document that contains each one."""
        windows = windows.sort_by("shard")
        keys, lengths = unpack_lists(windows["keys"], np.uint64)
        min_ids = unpack_lists(windows["least_ids"], np.int64)[0]
        is_shared = unpack_lists(windows["are_shared"], bool)[0]
        _, first_indices = find_matches(keys, among=keys)
        source_ids = min_ids.copy()
        np.minimum.at(source_ids, first_indices, min_ids)
        source_ids = source_ids[first_indices]
        is_duplicate = is_shared | (min_ids > source_ids)
        shard_ids = np.repeat(windows["shard"].to_numpy(), lengths)
        return _pack_shuffle_rows(
            "shard",
            shard_ids[is_duplicate],
            {},
            keys=keys[is_duplicate],
            source_ids=source_ids[is_duplicate],
        )

    def cut(self, docs: pa.Table, matches: pa.Table) -> pa.Table:
        """Merge the matched windows into duplicate ranges and remove them from the texts."""
        words = _ShardWords(docs)
        window_keys = fingerprints.fingerprint_windows(words.fingerprints, self.window)
        positions, match_indices = find_matches(
            window_keys, among=unpack_lists(matches["keys"], np.uint64)[0]
        )
        source_ids = unpack_lists(matches["source_ids"], np.int64)[0][match_indices]
        is_duplicate = words.fit(positions, self.window) & (
            source_ids < words.ids_at(positions)
        )
        positions, source_ids, doc_indices = (
            positions[is_duplicate],
            source_ids[is_duplicate],
            words.documents_at(positions[is_duplicate]),
        )
        # Offsetting by the document index leaves a gap, so ranges are never merged across documents.
        first_indices, ends = merge_ranges(
            positions + doc_indices, positions + doc_indices + self.window
        )
        doc_indices = doc_indices[first_indices]
        starts, ends = (
            positions[first_indices] - words.starts[doc_indices],
            ends - doc_indices - words.starts[doc_indices],
        )
        repeats = pa.StructArray.from_arrays(
            [starts, ends, source_ids[first_indices]], ["start", "end", "source_id"]
        )
        offsets = doc_indices.searchsorted(np.arange(len(docs) + 1))
        texts = [
            _remove_word_ranges(text.as_py(), starts[low:high], ends[low:high])
            for text, low, high in zip(docs["text"], offsets, offsets[1:])
        ]
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(doc_indices, ends - starts, len(docs)).astype(
                    np.int64
                ),
                "text": texts,
                "repeats": to_list_array(repeats, offsets[:-1]),
            }
        )

    def _anchor_keys(self, words: _ShardWords) -> np.ndarray:
        """Key each rolling block by bucket plus 32 hash bits. Collisions add work but never cause a false removal."""
        rolling_hashes = fingerprints.fingerprint_windows(
            words.fingerprints, self.block
        )
        return (
            (rolling_hashes >> 32) * self.parts >> 32
        ) << 32 | rolling_hashes & 0xFFFFFFFF


def _pack_shuffle_rows(
    partition_col: str,
    partition_ids: np.ndarray,
    constant_columns: dict,
    **payloads: np.ndarray,
) -> pa.Table:
    """Pack ``payloads`` into one row per target partition. ``partition_ids`` must be sorted."""
    starts = run_starts(partition_ids)
    columns = {
        name: pa.repeat(value, len(starts)) for name, value in constant_columns.items()
    }
    columns |= {name: pack_lists(values, starts) for name, values in payloads.items()}
    return pa.table({partition_col: partition_ids[starts].astype(np.int32), **columns})


def _remove_word_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given word ranges and their trailing whitespace, preserving the layout of the remaining text."""
    if not len(starts):
        return text
    word_boundaries = np.flatnonzero(
        np.diff(_IS_SPACE[np.frombuffer(text, np.uint8)], prepend=True)
    )
    offsets = np.append(word_boundaries[::2], len(text))
    return b"".join(
        text[start:end]
        for start, end in zip([0, *offsets[ends]], [*offsets[starts], len(text)])
    )
