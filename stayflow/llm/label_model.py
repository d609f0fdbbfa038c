"""Estimate labeler accuracies without ground truth, using expectation-maximisation.

Each non-abstaining labeler is correct with its own probability, independently of the others (Dawid
and Skene, 1979). The class prior is uniform, so a rare class is judged on its votes alone.
"""

from __future__ import annotations

import numpy as np

from stayflow.llm.logistic import sigmoid

# Prior pseudo-counts: each labeler starts with 17 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 17, 20
# Labelers are designed to be better than random, but none is assumed to be perfect.
_ACCURACY_RANGE = (0.55, 0.99)


def fit_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit an accuracy per labeler column of ``votes`` (1, -1, 0 = abstain), weighted by ``counts``."""
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(500):
        p_positive = posterior(votes, accuracies)[:, None]
        correct_votes = (
            counts @ ((votes > 0) * p_positive + (votes < 0) * (1 - p_positive))
            + _PRIOR_RIGHT
        )
        accuracies, previous = (
            np.clip(correct_votes / total_votes, *_ACCURACY_RANGE),
            accuracies,
        )
        if np.abs(accuracies - previous).max() < 1e-7:
            break
    return accuracies


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each row's true label is positive."""
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
