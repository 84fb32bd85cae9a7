"""Exact Jaccard comparison within a block of candidates that fits in one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from playmart.llm.arrays import run_starts

_SHINGLE_BATCH_SIZE = 4096


def find_similar_groups(
    shingle_sets: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield the indices of each group of two or more sets connected by Jaccard similarity >= ``threshold``."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    set_ids, shingle_ids = _shared_shingles(shingle_sets, sizes)
    # Prune sets whose overlap with all other sets combined is below the threshold; no single set can match them.
    shared_counts = np.bincount(set_ids, minlength=len(shingle_sets))
    is_candidate = (shared_counts > 0) & (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )
    candidates = np.flatnonzero(is_candidate)
    keep = is_candidate[set_ids]
    overlaps = _count_pairwise_overlaps(
        (np.cumsum(is_candidate) - 1)[set_ids[keep]], shingle_ids[keep], len(candidates)
    )
    union_sizes = sizes[candidates, None] + sizes[candidates] - overlaps
    adjacency = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    np.fill_diagonal(adjacency, False)
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        component = frontier = np.arange(len(candidates)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~component
            component = component | frontier
        unvisited &= ~component
        yield candidates[component]


def _shared_shingles(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of set ids and shingle ids for shingles in multiple sets, sorted by shingle id."""
    shingles = np.concatenate(shingle_sets)
    order = shingles.argsort()
    doc_freqs = np.diff(run_starts(shingles[order]), append=len(shingles))
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    return set_ids, np.repeat(
        np.arange(np.count_nonzero(doc_freqs > 1)), doc_freqs[doc_freqs > 1]
    )


def _count_pairwise_overlaps(
    rows: np.ndarray, columns: np.ndarray, num_rows: int
) -> np.ndarray:
    """Count the columns shared by each pair of rows, multiplying the binary matrix by its transpose in batches."""
    overlaps = np.zeros((num_rows, num_rows), np.int64)
    starts = run_starts(columns // _SHINGLE_BATCH_SIZE)
    for start, end in zip(starts, [*starts[1:], len(columns)]):
        batch = np.zeros((num_rows, columns[end - 1] - columns[start] + 1), np.float32)
        batch[rows[start:end], columns[start:end] - columns[start]] = 1
        overlaps += (batch @ batch.T).astype(np.int64)
    return overlaps
