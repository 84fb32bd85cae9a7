"""Compute shingle sets, circulant MinHash signatures and LSH bucket keys.

See Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation", ICML 2022. An initial permutation
randomizes the set. Signature value k is then its minimum under a second permutation, circularly shifted by k.
Both permutations are over the 32-bit integers and are computed rather than stored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from playmart.llm import fingerprints
from playmart.llm.arrays import distinct

# Sized so that the shingles-by-shifts matrix fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``threshold``. Each band has ``band_rows`` signature values. The number of bands is chosen so that a pair exactly
    at the threshold is missed with probability at most ``miss_rate``; more similar pairs are missed far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @cached_property
    def fraction(self) -> Fraction:
        """The threshold's decimal value as a fraction, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(str(self.threshold)).limit_denominator(10**6)

    @cached_property
    def bands(self) -> int:
        band_miss_rate = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted fingerprints of a text's distinct shingles.

        A text shorter than ``shingle_words`` forms a single shingle. Words are split on ASCII whitespace, and only
        A to Z are lowercased.
        """
        word_hashes = fingerprints.of_words(text.lower().split())
        return distinct(
            fingerprints.fingerprint_windows(
                word_hashes, max(1, min(self.shingle_words, len(word_hashes)))
            )
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        initial_perm, circulant_perm = self._permutations
        permuted = _permute((shingles >> 32).astype(np.uint32), initial_perm)
        shifts = np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint32)
        min_hashes = np.full(len(shifts), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(permuted), _SHINGLE_BATCH_SIZE):
            shifted = permuted[start : start + _SHINGLE_BATCH_SIZE, None] - shifts
            np.minimum(
                min_hashes,
                _permute(shifted, circulant_perm).min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit bucket key per band. Each band has its own hash multipliers, so bands do not share keys."""
        return (
            (self.signature(shingles).reshape(self.bands, -1) * self._band_factors)
            .sum(axis=1)
            .view(np.int64)
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        return (
            np.random.default_rng([self.seed, 0]).integers(
                1 << 30, 1 << 32, (2, 2), np.uint32
            )
            | 1
        )

    @cached_property
    def _band_factors(self) -> np.ndarray:
        return (
            np.random.default_rng([self.seed, 1]).integers(
                0, 1 << 64, (self.bands, self.band_rows), np.uint64
            )
            | 1
        )


def _permute(values: np.ndarray, odd_factors: np.ndarray) -> np.ndarray:
    """Permute 32-bit integers in place. Each of the three steps is invertible."""
    values *= odd_factors[0]
    values ^= values >> 16
    values *= odd_factors[1]
    return values
