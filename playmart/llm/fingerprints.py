"""64-bit fingerprints of words and word n-grams."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The odd number nearest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_BITS = np.uint64(32)


def of_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def combine_fingerprints(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two fingerprints in order. The mixing is non-linear, so repeated patterns cannot cancel out."""
    mixed = first * _MULTIPLIER
    mixed ^= mixed >> _HALF_BITS
    mixed += second
    mixed *= _MULTIPLIER
    return mixed


def fingerprint_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint each sliding window of ``width`` words, doubling the window width on each pass."""
    num_windows = len(word_hashes) - width + 1
    if width == 1 or num_windows <= 0:
        return word_hashes[: max(num_windows, 0)]
    if width % 2:
        return combine_fingerprints(
            fingerprint_windows(word_hashes, width - 1)[:num_windows],
            word_hashes[-num_windows:],
        )
    half_windows = fingerprint_windows(word_hashes, width // 2)
    return combine_fingerprints(half_windows[:num_windows], half_windows[-num_windows:])
