"""Write and read a tokenized corpus as compact binary files, sorted by ascending ``doc_id``.

Token ids are replaced by their frequency rank in the corpus, so the 256 most frequent take a single byte. The
output folder contains these files, all little-endian:

- ``ranks.u32``: the token id for each rank. It is written last, so a folder without it is incomplete.
- ``part-<start>.tok``: the header defined below; an index entry per document with its id (int64), a non-null flag
  (uint8), and token and byte counts (uint32 each); then each document's :mod:`~playmart.llm.stream_vbyte` control and
  data bytes. ``start`` is the total token count of all preceding files, so each file can be read independently.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import stream_vbyte
from playmart.llm.arrays import pack_lists, unpack_lists
from playmart.llm.byte_pairs import CachedWordTokenizer, worker_tokenizer
from playmart.llm.tasks import as_text, even_slices, ship_code, text_chunks, utf8
from playmart.operators.sequences import RangeBounds
from playmart.session import get_shuffle_partitions
from playmart.sources.folders import Folder, escape_glob
from playmart.sources.scratch import materialized

RANKS_FILE = "ranks.u32"
_MAGIC = b"TOKRANK1"
_HEADER = struct.Struct("<8sQQ")  # magic, start offset, document count
_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("has_id", "u1"), ("n_tokens", "<u4"), ("n_bytes", "<u4")]
)
_TEXT_AT_ONCE, _TOKENS_AT_ONCE = 4 << 20, 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    file_tokens: int = 1 << 23,
) -> None:
    """Tokenize each full text, append ``end_id``, and write files of about ``file_tokens`` tokens to an empty folder.

    Every row is written, and null or empty text is encoded as just ``end_id``. Rows with a null id sort first, rows
    with the same id are ordered by content, and frequency ties are broken by token id. Other columns are ignored.
    Executors write through Arrow, so the folder must be on a file system that both Arrow and Hadoop can access.
    """
    spark = docs.sparkSession
    target = Folder.at(docs.sparkSession, folder)
    if target.count("*"):
        raise FileExistsError(f"{target} is not empty")
    ship_code(spark)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    width = np.min_scalar_type(max(CachedWordTokenizer(definition).size - 1, end_id))
    tokenize = partial(
        _tokenize,
        definition=spark.sparkContext.broadcast(definition),
        end_id=end_id,
        width=width,
    )
    texts_df = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    with materialized(
        texts_df.mapInArrow(tokenize, "doc_id long, n_tokens long, ids binary"), "zstd"
    ) as tokenized_df:
        by_rank, total_tokens = _ids_by_frequency(tokenized_df, width)
        ranged_df, starts = _assign_ranges(
            tokenized_df,
            max(total_tokens // file_tokens + 1, get_shuffle_partitions(spark)),
        )
        rank_and_pack = partial(
            _rank_and_pack, by_rank=spark.sparkContext.broadcast(by_rank), width=width
        )
        write_range = partial(
            _write_range, uri=target.make().uri, starts=starts, file_tokens=file_tokens
        )
        (
            ranged_df.mapInArrow(rank_and_pack, ranged_df.schema)
            .repartitionById(len(starts), "range")
            .sortWithinPartitions("doc_id", "n_tokens", "ids")
            .mapInArrow(write_range, "file string")
            .write.save(format="noop", mode="append")
        )
    target.write_file(RANKS_FILE, by_rank.tobytes())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are packed as little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """
    ship_code(spark)
    folder = escape_glob(folder)
    rank_rows = (
        spark.read.load(f"{folder}/{RANKS_FILE}", "binaryFile")
        .select("content")
        .collect()
    )
    by_rank = spark.sparkContext.broadcast(
        np.frombuffer(b"".join(row.content for row in rank_rows), "<u4")
    )

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from unpack_file(memoryview(content.as_buffer()), by_rank.value)

    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="part-*.tok"
    ).select("content")
    return files_df.mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary"
    )


def unpack_file(
    content: bytes | memoryview, by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Decode one token file into batches of documents. A training loop can call this without Spark."""
    magic, start, n_docs = _HEADER.unpack_from(content)
    if magic != _MAGIC:
        raise ValueError("not a token file")
    entries = np.frombuffer(content, _ENTRY, n_docs, _HEADER.size)
    lengths = entries["n_tokens"].astype(np.int64)
    starts = start + np.cumsum(lengths) - lengths
    offsets = list(
        accumulate(entries["n_bytes"].tolist(), initial=_HEADER.size + entries.nbytes)
    )
    if offsets[-1] != len(content):
        raise ValueError(
            f"a token file has {len(content)} bytes instead of {offsets[-1]}"
        )
    for row_slice in even_slices(lengths, _TOKENS_AT_ONCE):
        ranks = (
            stream_vbyte.decode(content[offsets[i] : offsets[i + 1]], lengths[i])
            for i in range(n_docs)[row_slice]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"][row_slice].copy(),
                    mask=entries["has_id"][row_slice] == 0,
                ),
                "start": starts[row_slice],
                "n_tokens": lengths[row_slice],
                "ids": [by_rank.take(doc_ranks).tobytes() for doc_ranks in ranks],
            }
        )


def _tokenize(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    width: np.dtype,
) -> Iterator[pa.RecordBatch]:
    tokenizer = worker_tokenizer(definition.value)
    end_token = np.array([end_id], width)
    for chunk in text_chunks(batches, _TEXT_AT_ONCE):
        encoded = tokenizer.encode(
            [as_text(text) for text in chunk["text"].to_pylist()]
        )
        lengths = np.array([len(ids) + 1 for ids in encoded])
        ids = np.concatenate(
            [part for doc_tokens in encoded for part in (doc_tokens, end_token)]
        ).astype(width)
        packed = pack_lists(ids, np.cumsum(lengths) - lengths)
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_tokens": lengths, "ids": packed}
        )


def _ids_by_frequency(
    tokenized_df: DataFrame, width: np.dtype
) -> tuple[np.ndarray, int]:
    """Return observed token ids by descending frequency, and the total token count. Pre-aggregates each batch."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in even_slices(
                batch["n_tokens"].to_numpy(), 4 * _TOKENS_AT_ONCE
            ):
                counts = np.bincount(unpack_lists(batch["ids"][row_slice], width)[0])
                yield pa.record_batch(
                    {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
                )

    token_counts = (
        tokenized_df.mapInArrow(count_tokens, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    sorted_counts = token_counts.sort_by([("n", "descending"), ("id", "ascending")])
    return sorted_counts["id"].to_numpy().astype("<u4"), int(
        sorted_counts["n"].to_numpy().sum()
    )


def _assign_ranges(
    tokenized_df: DataFrame, n_ranges: int
) -> tuple[DataFrame, list[int]]:
    """Assign rows to range partitions by ``doc_id`` and compute the starting token offset of each range.

    The bounds are fixed here instead of being sampled by the shuffle, so a retried task writes identical files.
    """
    quantiles = tokenized_df.approxQuantile(
        "doc_id", [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges
    )
    bounds = RangeBounds(
        F.coalesce(F.col("doc_id").cast("double"), F.lit(-np.inf)),
        sorted(set(quantiles)),
    )
    ranged_df = bounds.numbered(tokenized_df, "range")
    tokens_per_range = dict(ranged_df.groupBy("range").sum("n_tokens").collect())
    return ranged_df, list(
        accumulate(
            (tokens_per_range.get(range_id, 0) for range_id in range(len(bounds.cuts))),
            initial=0,
        )
    )


def _rank_and_pack(
    batches: Iterable[pa.RecordBatch], by_rank: Broadcast, width: np.dtype
) -> Iterator[pa.RecordBatch]:
    rank_by_id = np.zeros(int(by_rank.value.max(initial=0)) + 1, np.uint32)
    rank_by_id[by_rank.value] = np.arange(len(by_rank.value))
    for batch in batches:
        packed = [
            stream_vbyte.encode(rank_by_id.take(np.frombuffer(ids.as_buffer(), width)))
            for ids in batch["ids"]
        ]
        yield batch.set_column(
            batch.schema.get_field_index("ids"), "ids", pa.array(packed, pa.binary())
        )


def _write_range(
    batches: Iterable[pa.RecordBatch], uri: str, starts: list[int], file_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Write the sorted documents of one range. Each file is committed atomically and named by its token offset."""
    fs, path = FileSystem.from_uri(uri)
    tokens_written = 0
    for documents in _files(batches, 2 * file_tokens):
        start = starts[documents["range"][0].as_py()] + tokens_written
        payloads = documents["ids"].to_pylist()
        entries = np.zeros(len(documents), _ENTRY)
        entries["doc_id"] = documents["doc_id"].fill_null(0).to_numpy()
        entries["has_id"] = documents["doc_id"].is_valid().to_numpy()
        entries["n_tokens"] = documents["n_tokens"].to_numpy()
        entries["n_bytes"] = list(map(len, payloads))
        temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        name = f"part-{start:016d}.tok"
        with fs.open_output_stream(temp_path) as file:
            file.write(
                b"".join(
                    [
                        _HEADER.pack(_MAGIC, start, len(entries)),
                        entries.tobytes(),
                        *payloads,
                    ]
                )
            )
        fs.move(temp_path, f"{path}/{name}")
        tokens_written += int(entries["n_tokens"].sum())
        yield pa.record_batch({"file": [name]})


def _files(
    batches: Iterable[pa.RecordBatch], tokens_per_file: int
) -> Iterator[pa.Table]:
    """Group documents into files by ``start offset // tokens_per_file``, regardless of input batch boundaries."""
    pending: list[pa.RecordBatch] = []
    token_offset = current_file_index = 0
    for batch in batches:
        lengths = batch["n_tokens"].to_numpy()
        file_indices, start_rows = np.unique(
            (token_offset + np.cumsum(lengths) - lengths) // tokens_per_file,
            return_index=True,
        )
        for file_index, start_row, end_row in zip(
            file_indices, start_rows, [*start_rows[1:], len(batch)]
        ):
            if file_index != current_file_index:
                yield pa.Table.from_batches(pending)
                pending, current_file_index = [], file_index
            pending.append(batch[start_row:end_row])
        token_offset += int(lengths.sum())
    if pending:
        yield pa.Table.from_batches(pending)
