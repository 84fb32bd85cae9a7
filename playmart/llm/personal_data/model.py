"""Estimate labeler accuracies from vote pattern counts and use them to train a span classifier.

See Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm", 1979, and
Ratner et al., "Data Programming: Creating Large Training Sets, Quickly", NeurIPS 2016.
"""

from __future__ import annotations

import numpy as np

# Log-odds when all labelers abstain: about one in nine such candidates is PII.
PRIOR_LOG_ODDS = -2.1
ASSUMED_ACCURACY = 0.85
# Pseudo-count of the accuracy prior: a constant plus a fraction of the votes cast, to keep its influence at any scale.
_ASSUMED_VOTES, _ASSUMED_SHARE = 10, 0.25
# Strength of the L2 penalty toward the accuracy-derived weights, relative to the number of candidates.
_RIDGE = 0.02
# Sample weight of each augmented copy of a candidate with one labeler masked.
_DROPOUT = 0.05
_TOLERANCE = 1e-9


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def posterior(
    votes: np.ndarray, accuracies: np.ndarray, prior: float = PRIOR_LOG_ODDS
) -> np.ndarray:
    """Return the probability of PII for each row of votes, assuming labeler errors are independent."""
    return sigmoid(prior + votes @ _logit(accuracies))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: float = PRIOR_LOG_ODDS
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation over vote pattern counts.

    Accuracies are floored at 0.5, so a labeler can get zero weight but its votes are never inverted.
    """
    vote_counts = counts @ (votes != 0)
    pseudo_counts = _ASSUMED_VOTES + _ASSUMED_SHARE * vote_counts
    accuracies = np.full(votes.shape[1], ASSUMED_ACCURACY)
    delta = 1.0
    while delta > _TOLERANCE:
        probs = posterior(votes, accuracies, prior)
        expected_correct = (counts * probs) @ (votes > 0) + (counts * (1 - probs)) @ (
            votes < 0
        )
        updated = np.maximum(
            (expected_correct + ASSUMED_ACCURACY * pseudo_counts)
            / (vote_counts + pseudo_counts),
            0.5,
        )
        accuracies, delta = updated, np.abs(updated - accuracies).max()
    return accuracies


def fit_classifier(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray, accuracies: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on soft labels. Return weights for the intercept, each vote and each binary feature.

    The data is augmented by masking each labeler in turn. Otherwise the classifier would only reproduce the
    weighted vote, and never learn to use the features when a labeler misses a case.
    """
    dropout_masks = np.vstack([np.ones(len(accuracies)), 1 - np.eye(len(accuracies))])
    inputs = np.vstack(
        [
            np.column_stack([np.ones(len(votes)), votes * mask, features])
            for mask in dropout_masks
        ]
    )
    labels = np.tile(posterior(votes, accuracies), len(dropout_masks))
    sample_weights = np.outer(
        [1, *[_DROPOUT] * len(accuracies)], counts / (counts.sum() + _ASSUMED_VOTES)
    ).ravel()
    prior_mean = np.concatenate(
        [[PRIOR_LOG_ODDS], _logit(accuracies), np.zeros(features.shape[1])]
    )
    # Using an upper bound on the Hessian guarantees that every step lowers the loss (Böhning and Lindsay, 1988).
    hessian_bound = inputs.T @ (inputs * sample_weights[:, None]) / 4 + _RIDGE * np.eye(
        len(prior_mean)
    )
    weights, delta = np.zeros_like(prior_mean), 1.0
    while delta > _TOLERANCE:
        gradient = inputs.T @ (
            sample_weights * (sigmoid(inputs @ weights) - labels)
        ) + _RIDGE * (weights - prior_mean)
        step = np.linalg.solve(hessian_bound, gradient)
        weights = weights - step
        delta = np.abs(step).max()
    return weights


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
