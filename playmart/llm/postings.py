"""Build the posting lists of one index segment and intersect them to find phrases."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playmart.llm.arrays import (
    pack_lists,
    distinct,
    unpack_lists,
    merge_ranges,
    expand_ranges,
    run_starts,
)
from playmart.llm.tasks import even_slices

# Sentinel term that precedes every document and cannot occur in normalized text. Its postings mark document starts.
DOC_SEPARATOR = b"\x00"
NO_TERM = -1
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# Pairs of integers are packed into one 64-bit sort key, with the position in the low 32 bits.
_HIGH, _LOW = 32, (1 << 32) - 1
_TEXT_CHUNK_BYTES = 1 << 19


class Phrases(NamedTuple):
    """Rows of term ids, padded with ``NO_TERM``, and each row's item index. Term 0 is the document separator."""

    terms: np.ndarray
    items: np.ndarray
    vocabulary_size: int


def extract_terms(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def extract_phrases(texts: Sequence[bytes], width: int) -> tuple[list[bytes], Phrases]:
    """Return the vocabulary and each text's distinct ``width``-word n-grams. A shorter text is padded to one n-gram."""
    vocabulary, ngrams = {DOC_SEPARATOR: 0}, []
    for text in texts:
        term_ids = [
            vocabulary.setdefault(term, len(vocabulary)) for term in extract_terms(text)
        ]
        padded = np.array(term_ids + [NO_TERM] * (width - len(term_ids)), np.int32)
        rows = np.unique(
            np.lib.stride_tricks.sliding_window_view(padded, width), axis=0
        )
        ngrams.append(rows if term_ids else rows[:0])
    items = np.repeat(np.arange(len(texts)), [len(rows) for rows in ngrams])
    return list(vocabulary), Phrases(
        np.concatenate([np.empty((0, width), np.int32), *ngrams]),
        items,
        len(vocabulary),
    )


def build_inverted_index(
    texts: Sequence[bytes],
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the terms, their delta-encoded positions, and the document separator positions plus the end offset."""
    encoded = _tokenize_texts(texts).dictionary_encode()
    terms = encoded.dictionary
    term_ids = encoded.indices.to_numpy()
    lengths = np.bincount(term_ids)
    starts = np.cumsum(lengths) - lengths
    positions = _positions_by_term(term_ids)
    gaps = np.diff(positions, prepend=positions[:1])
    gaps[starts] = positions[starts]
    return (
        terms,
        pack_lists(gaps, starts),
        np.append(positions[: len(texts)].astype(np.int64), len(positions)),
    )


def _tokenize_texts(texts: Sequence[bytes]) -> pa.BinaryArray:
    """Return a flat array of tokens with a separator before each text. Tokenizes in chunks to limit memory use."""
    chunks = []
    for batch in even_slices(
        np.array([len(text) + 1 for text in texts]), _TEXT_CHUNK_BYTES
    ):
        joined = b"".join(
            b"%b %b " % (DOC_SEPARATOR, text.translate(_NORMALIZATION_TABLE))
            for text in texts[batch]
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(joined, np.uint8) != 32, prepend=False)
        )
        lengths = boundaries[1::2] - boundaries[::2]
        chunks.append(
            pack_lists(
                np.frombuffer(joined.translate(None, b" "), np.uint8),
                np.cumsum(lengths) - lengths,
            )
        )
    return pa.concat_arrays(chunks)


def _positions_by_term(term_ids: np.ndarray) -> np.ndarray:
    postings = term_ids.astype(np.int64)
    postings <<= _HIGH
    postings |= np.arange(len(term_ids), dtype=np.uint32)
    postings.sort()
    return postings.astype("<u4")


class Segment:
    """The posting lists of the query terms, merged into one array sorted by term and position."""

    def __init__(
        self, term_ids: np.ndarray, packed_gaps: pa.ChunkedArray, vocabulary_size: int
    ) -> None:
        """``term_ids`` must be sorted in ascending order."""
        gaps, lengths = unpack_lists(packed_gaps, "<u4")
        prefix_sums = np.cumsum(gaps, dtype=np.int64)
        preceding_sums = np.append(0, prefix_sums[np.cumsum(lengths)[:-1] - 1])
        postings = prefix_sums + np.repeat(
            (term_ids.astype(np.int64) << _HIGH) - preceding_sums, lengths
        )
        self._postings = np.append(postings, np.iinfo(np.int64).max)
        # The extra last entry gives NO_TERM (index -1) the highest frequency, so padding is never the rarest term.
        self._lengths = np.append(
            np.zeros(vocabulary_size, np.int64), len(self._postings)
        )
        self._lengths[term_ids] = lengths
        self._starts = np.cumsum(self._lengths) - self._lengths

    def passages(self, phrases: Phrases, slop: int) -> dict[str, np.ndarray]:
        """Return the merged spans matched by each item's phrases, and whether all matches in each span are exact."""
        min_term_freq = self._lengths[phrases.terms].min(axis=1)
        candidates = np.flatnonzero(min_term_freq)
        results = [np.empty((3, 0), np.int64)]
        for batch in even_slices(min_term_freq[candidates] * (slop + 1), 1 << 20):
            phrase_idx, start, end = self._matches(
                phrases.terms[candidates[batch]], slop
            )
            phrase_idx = candidates[batch][phrase_idx]
            item_key = phrases.items[phrase_idx] << _HIGH
            skipped = end - start - (phrases.terms[phrase_idx] != NO_TERM).sum(axis=1)
            results.append(_merge_passages(item_key | start, item_key | end, skipped))
        start, end, skipped = _merge_passages(*np.concatenate(results, axis=1))
        doc_offset = self._postings[self._postings.searchsorted(start & _LOW) - 1]
        rel_start = (start & _LOW) - doc_offset - 1
        rel_end = (end & _LOW) - doc_offset - 1
        return {
            "border": doc_offset,
            "item": start >> _HIGH,
            "start": rel_start,
            "end": rel_end,
            "exact": skipped == 0,
        }

    def _matches(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find occurrences of each phrase with its words in order and at most ``slop`` intervening words in total.

        Candidate starts are the rarest term's positions minus its offset in the phrase. The other posting lists
        filter them, rarest first, so frequent terms are only looked up for the few remaining candidates.
        """
        freq_order = self._lengths[phrases].argsort(axis=1)
        anchors = phrases[np.arange(len(phrases)), freq_order[:, 0]]
        phrase_idx = np.repeat(np.arange(len(phrases)), self._lengths[anchors])
        max_start = (
            self._postings[expand_ranges(self._starts[anchors], self._lengths[anchors])]
            & _LOW
        ) - freq_order[phrase_idx, 0]
        candidates = distinct(
            (
                phrase_idx[:, None] << _HIGH
                | np.maximum(max_start[:, None] - np.arange(slop + 1), 0)
            ).ravel()
        )
        phrase_idx = candidates >> _HIGH
        start = candidates & _LOW
        for offsets in freq_order.T[1:]:
            term_id = phrases[phrase_idx, offsets[phrase_idx]]
            expected_pos = start + offsets[phrase_idx]
            is_match = (term_id == NO_TERM) | (
                self._next(term_id, expected_pos) <= expected_pos + slop
            )
            phrase_idx = phrase_idx[is_match]
            start = start[is_match]
        end = start
        is_match = self._next(phrases[phrase_idx, 0], start) == start
        for offset, term_ids in enumerate(phrases.T):
            end = np.where(
                term_ids[phrase_idx] == NO_TERM,
                end,
                self._next(term_ids[phrase_idx], end) + 1,
            )
            is_match &= end <= start + offset + 1 + slop
        is_match &= self._next(np.zeros_like(start), start) >= end
        return phrase_idx[is_match], start[is_match], end[is_match]

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or an out-of-range sentinel if there is none."""
        base = np.maximum(term_ids, 0).astype(np.int64) << _HIGH
        return np.minimum(
            self._postings[self._postings.searchsorted(base + positions)] - base,
            _LOW - 1,
        )


def _merge_passages(
    starts: np.ndarray, ends: np.ndarray, skipped: np.ndarray
) -> np.ndarray:
    order = starts.argsort()
    first_idx, merged_ends = merge_ranges(starts[order], ends[order])
    return np.stack(
        [
            starts[order][first_idx],
            merged_ends,
            np.maximum.reduceat(skipped[order], first_idx),
        ]
    )
