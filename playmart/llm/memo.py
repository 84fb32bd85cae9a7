"""Word-by-word tokenization that calls the Python tokenizer only on cache misses."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm import fingerprints
from playmart.llm.arrays import pack_lists, unpack_lists

# Overhead per cache entry: a hash, a row index, a usage count and two offsets.
_BYTES_PER_ENTRY = 24


class WordTokenCache:
    """Caches each word's token ids as the packed 32-bit integers returned by ``encode_word``.

    Entries are stored in flat arrays, using a quarter of the memory of a dict. Words are looked up by hash and then
    compared, so collisions only affect speed. When the cache is full, it keeps the most frequently used half.
    """

    def __init__(
        self, encode_word: Callable[[str], bytes], max_bytes: int = 24 << 20
    ) -> None:
        self._ids_of = encode_word
        self._max_bytes = max_bytes
        # Row 0 is a sentinel: the empty word with the maximum hash, which keeps every binary search in bounds.
        self._words = self._ids = pa.array([b""])
        self._uses = np.zeros(1, np.int32)
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._rows = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            array.nbytes
            for array in (self._words, self._ids, self._uses, self._hashes, self._rows)
        )

    def encode(
        self, texts: Sequence[str], find_word_starts: Callable[[np.ndarray], np.ndarray]
    ) -> list[np.ndarray]:
        """Return each text's token ids. ``find_word_starts`` returns a mask of the UTF-8 bytes that start a word."""
        if not any(texts):
            return [np.empty(0, np.int32)] * len(texts)
        data, sizes = unpack_lists(pa.array(texts, pa.binary()), np.uint8)
        is_start = find_word_starts(data)
        text_ends = np.cumsum(sizes)
        is_start[(text_ends - sizes)[sizes > 0]] = True
        starts = np.flatnonzero(is_start)
        words = pack_lists(data, starts).dictionary_encode()
        _, offsets, token_ids = (
            self._look_up(words.dictionary)
            .cast(pa.large_binary())
            .take(words.indices)
            .buffers()
        )
        if self.nbytes > self._max_bytes:
            self._forget_rare_words()
        token_ends = (
            np.frombuffer(offsets, np.int64)[starts.searchsorted(text_ends)] // 4
        )
        return np.split(np.frombuffer(token_ids, np.int32), token_ends)[:-1]

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids for an array of distinct words, encoding and caching any misses."""
        word_array = words.to_numpy(zero_copy_only=False)
        hashes = fingerprints.of_words(word_array)
        order = hashes.argsort()
        positions = np.empty(len(words), np.intp)
        positions[order] = self._hashes.searchsorted(hashes[order])
        rows = self._rows[positions]
        misses = order[
            pc.not_equal(self._words.take(rows), words).to_numpy(zero_copy_only=False)[
                order
            ]
        ]
        encoded = pa.array(
            [self._ids_of(word.decode()) for word in word_array[misses]], pa.binary()
        )
        rows[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays(
            [self._words, words.take(misses)], pa.system_memory_pool()
        )
        self._ids = pa.concat_arrays([self._ids, encoded], pa.system_memory_pool())
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[rows] += 1
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._rows = np.insert(self._rows, positions[misses], rows[misses])
        return self._ids.take(rows)

    def _forget_rare_words(self) -> None:
        """Evict the least frequently used words, and halve the usage counts so stale entries eventually age out."""
        sizes = (
            pc.binary_length(self._words).to_numpy()
            + pc.binary_length(self._ids).to_numpy()
            + _BYTES_PER_ENTRY
        )
        usage_order = (-self._uses).argsort()
        keep = np.empty(len(sizes), bool)
        keep[usage_order] = np.cumsum(sizes[usage_order]) <= self._max_bytes // 2
        keep[0] = True
        self._words, self._ids, self._uses = (
            self._words.filter(keep),
            self._ids.filter(keep),
            self._uses[keep] // 2,
        )
        keep_hash = keep[self._rows]
        new_row_indices = np.cumsum(keep, dtype=np.int32) - 1
        self._hashes, self._rows = (
            self._hashes[keep_hash],
            new_row_indices[self._rows[keep_hash]],
        )
