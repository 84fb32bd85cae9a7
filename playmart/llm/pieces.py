"""Encode text to SentencePiece token ids and decode them, matching the output of the sentencepiece library.

The library is used only for its protobuf model schema. The model is read on the driver and broadcast, so executors
need no copy of the file. No shuffle is required.
"""

from __future__ import annotations

import gc
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from playmart.llm.backtracking import BacktrackingEncoder
from playmart.llm.memo import WordTokenCache
from playmart.llm.tasks import as_text, make_chunked_udf, utf8

_SPACE = "▁"
_Kind = ModelProto.SentencePiece
# With errors="surrogateescape", Python decodes each invalid UTF-8 byte to one of these surrogates.
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """An encoder and decoder for a SentencePiece BPE model with byte fallback and no normalization."""

    def __init__(self, model: bytes) -> None:
        spec = parse_model(model)
        self.end_id = spec.trainer_spec.eos_id
        self._prefix = " " if spec.normalizer_spec.add_dummy_prefix else ""
        self._kinds = np.array([entry.type for entry in spec.pieces], np.int8)
        surfaces = [_piece_to_bytes(entry, spec.trainer_spec) for entry in spec.pieces]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        normal_ids, byte_ids = (
            np.flatnonzero(self._kinds == kind).tolist()
            for kind in (_Kind.NORMAL, _Kind.BYTE)
        )
        self._piece_ids = {
            surfaces[piece_id].decode(): array("i", [piece_id]).tobytes()
            for piece_id in normal_ids
        }
        self._byte_ids = {
            surfaces[piece_id][0]: array("i", [piece_id]).tobytes()
            for piece_id in byte_ids
        }
        self._encoder = BacktrackingEncoder(
            {
                surfaces[piece_id].decode(): spec.pieces[piece_id].score
                for piece_id in normal_ids
            }
        )
        # Safe split points, indexed by (previous byte, next byte): character boundaries that no piece can span.
        self._is_seam = np.tile(np.arange(256) & 0xC0 != 0x80, (256, 1))
        for pair in {
            pair for piece_id in normal_ids for pair in pairwise(surfaces[piece_id])
        }:
            self._is_seam[pair] = False
        self._memo = WordTokenCache(self._encode_word)

    def encode(self, texts: Iterable[str], add_end: bool = True) -> list[np.ndarray]:
        """Return each text's token ids. Split at boundaries that no piece can span, and encode repeated parts once."""
        prepared_texts = [
            self._prefix + text.replace(_SPACE, " ") if text else "" for text in texts
        ]
        encoded = self._memo.encode(
            prepared_texts,
            lambda data: np.append(True, self._is_seam[data[:-1], data[1:]]),
        )
        return (
            [np.append(ids, np.int32(self.end_id)) for ids in encoded]
            if add_end
            else encoded
        )

    def decode(self, ids: Iterable[int]) -> str:
        """Decode ids to text, omitting control tokens and replacing each invalid UTF-8 byte piece with U+FFFD."""
        ids = np.asarray(ids, np.int32)
        is_control = self._kinds[ids] == _Kind.CONTROL
        text = "".join(map(self._joined, np.split(ids, np.flatnonzero(is_control))))
        starts_with_normal_piece = self._kinds[ids[~is_control][:1]].tolist() == [
            _Kind.NORMAL
        ]
        return (
            text.removeprefix(" ")
            if self._prefix and starts_with_normal_piece
            else text
        )

    def _joined(self, ids: np.ndarray) -> str:
        _, offsets, content = self._surfaces.take(ids).buffers()
        data = content.to_pybytes()[: np.frombuffer(offsets, np.int64)[len(ids)]]
        try:
            return data.decode()
        except UnicodeDecodeError:
            return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))

    def _encode_word(self, word: str) -> bytes:
        get_piece_id = self._piece_ids.get
        get_byte_id = self._byte_ids.get
        pieces = self._encoder.encode(word)
        return b"".join(
            [
                get_piece_id(piece) or b"".join(map(get_byte_id, piece.encode()))
                for piece in pieces
            ]
        )


def encode_pieces(docs: DataFrame, model_file: str, add_end: bool = True) -> DataFrame:
    """Add ``ids``: the token ids of each full text, plus EOS if ``add_end``. Null or empty text has no other tokens.

    Like the functions below, this keeps every row, processes rows independently, and overwrites its output column.
    """

    def encode_batch(codec: PieceCodec, texts: list[bytes]) -> list[np.ndarray]:
        return codec.encode(map(as_text, texts), add_end)

    return docs.withColumn(
        "ids",
        _make_codec_udf(docs, model_file, encode_batch, "array<int>")(utf8("text")),
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``: the text for each row's ``ids``. Nulls produce no text; out-of-vocabulary ids raise an error."""
    decode_udf = _make_codec_udf(
        df,
        model_file,
        lambda codec, id_lists: list(map(codec.decode, id_lists)),
        "string",
    )
    return df.withColumn(
        "decoded", decode_udf(F.array_compact(F.coalesce("ids", F.array())))
    )


def encode_and_decode(
    docs: DataFrame, model_file: str, add_end: bool = True
) -> DataFrame:
    """Add ``ids`` and ``decoded`` in a single pass, to check what a tokenization round trip preserves."""

    def round_trip(
        codec: PieceCodec, texts: list[bytes]
    ) -> list[tuple[np.ndarray, str]]:
        return [
            (ids, codec.decode(ids))
            for ids in codec.encode(map(as_text, texts), add_end)
        ]

    result_col = _make_codec_udf(
        docs, model_file, round_trip, "struct<ids: array<int>, decoded: string>"
    )(utf8("text"))
    return docs.withColumn("ids", result_col).withColumns(
        {"ids": F.col("ids.ids"), "decoded": F.col("ids.decoded")}
    )


def parse_model(model: bytes) -> ModelProto:
    """Parse a serialized model, rejecting features that would make the output differ from the library's."""
    spec = ModelProto.FromString(model)
    trainer = spec.trainer_spec
    normalizer = spec.normalizer_spec
    unsupported = {
        "another algorithm than merging": trainer.model_type != TrainerSpec.BPE,
        "no byte fallback": not trainer.byte_fallback,
        "normalization": normalizer.precompiled_charsmap
        or spec.denormalizer_spec.precompiled_charsmap,
        "other handling of spaces": normalizer.remove_extra_whitespaces
        or not normalizer.escape_whitespaces,
        "user-defined or unused pieces": any(
            entry.type in (_Kind.USER_DEFINED, _Kind.UNUSED) for entry in spec.pieces
        ),
        "spaces that end words": trainer.treat_whitespace_as_suffix,
    }
    if violations := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(
            f"cannot use a SentencePiece model with {', '.join(violations)}"
        )
    return spec


def _piece_to_bytes(entry: _Kind, trainer: TrainerSpec) -> bytes:
    if entry.type == _Kind.BYTE:
        return bytes([int(entry.piece.strip("<>"), 16)])
    special_surfaces = {_Kind.CONTROL: "", _Kind.UNKNOWN: trainer.unk_surface}
    return special_surfaces.get(entry.type, entry.piece.replace(_SPACE, " ")).encode()


def _make_codec_udf(
    df: DataFrame,
    model_file: str,
    batch_fn: Callable[[PieceCodec, list], list],
    return_type: str,
) -> Callable[[Column], Column]:
    model = Path(model_file).read_bytes()
    parse_model(model)
    model_broadcast = df.sparkSession.sparkContext.broadcast(model)

    def process_chunks(chunks: Iterator[list]) -> Iterator[list]:
        codec = PieceCodec(model_broadcast.value)
        for values in chunks:
            yield batch_fn(codec, values)
        # The codec and its caches form a reference cycle, so force a GC to free them before the worker's next task.
        del codec
        gc.collect()

    return make_chunked_udf(df.sparkSession, process_chunks, return_type)
