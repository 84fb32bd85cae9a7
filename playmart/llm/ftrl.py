"""Sparse logistic regression trained with FTRL-Proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches", KDD 2013.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Features(NamedTuple):
    """A sparse vector of unique feature indices and their values."""

    indices: np.ndarray
    values: np.ndarray


def probability(log_odds: float) -> float:
    return 0.5 * (1 + math.tanh(log_odds / 2))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    Rare features therefore get large updates and common features get small ones. A weight stays exactly zero until
    its accumulated gradient exceeds ``l1``, which keeps the model sparse. The defaults assume examples with
    roughly unit norm.
    """

    alpha: float = 50.0
    beta: float = 0.05
    l1: float = 0.7
    l2: float = 0.001
    epochs: int = 6

    def fit(self, examples: Sequence[tuple[Features, int]], size: int) -> Features:
        """Fit ``size`` weights to examples labelled 0 or 1, shuffled with a fixed seed. Return the non-zero weights."""
        z = np.zeros(size, np.float32)
        squared_grad_sums = np.zeros(size, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                (indices, values), label = examples[i]
                prev_z = z[indices]
                prev_sums = squared_grad_sums[indices]
                weights = self._weights(prev_z, prev_sums)
                gradient = (probability(weights @ values) - label) * values
                squared_grad_sums[indices] = new_sums = prev_sums + gradient * gradient
                z[indices] = (
                    prev_z
                    + gradient
                    - (np.sqrt(new_sums) - np.sqrt(prev_sums)) / self.alpha * weights
                )
        nonzero = np.flatnonzero((z > self.l1) | (z < -self.l1))
        return Features(nonzero, self._weights(z[nonzero], squared_grad_sums[nonzero]))

    def _weights(self, z: np.ndarray, squared_grad_sums: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )
