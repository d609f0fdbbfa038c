"""A linear support vector machine on naive Bayes features (Wang and Manning, 2012).

Each indicator is scaled by its log-count ratio between the classes, and each row is L2-normalised.
The hinge loss is minimised by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from stayflow.llm.arrays import lengths_to_offsets, segment_sums
from stayflow.llm.logistic import fit_logistic, sigmoid

_CALIBRATION_FOLDS = 3
# Default slope for an uncalibrated model: a margin of 1 maps to a probability of 88%.
_PRIOR_SLOPE = 2.0
_MAX_EPOCHS = 50
_TOLERANCE = 0.05


@dataclass(frozen=True)
class Nbsvm:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = _PRIOR_SLOPE
    intercept: float = 0.0

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        values = self.ratios[features]
        norms = np.sqrt(segment_sums(values * values, offsets))
        dot_products = segment_sums(values * self.weights[features], offsets)
        return dot_products / np.where(norms > 0, norms, 1) + self.bias

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.margins(features, offsets) + self.intercept)


def fit_calibrated(
    rows: Sequence[np.ndarray], labels: np.ndarray, num_features: int, cost: float
) -> Nbsvm:
    """Fit on all rows and calibrate probabilities by Platt scaling on out-of-fold margins."""
    model = fit(rows, labels, num_features, cost)
    positives = labels.sum()
    negatives = (~labels).sum()
    if min(positives, negatives) < _CALIBRATION_FOLDS:
        return model
    folds = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % _CALIBRATION_FOLDS
    margins = np.empty(len(rows))
    for fold in range(_CALIBRATION_FOLDS):
        train_rows = [rows[i] for i in np.flatnonzero(folds != fold)]
        holdout_rows = [rows[i] for i in np.flatnonzero(folds == fold)]
        margins[folds == fold] = fit(
            train_rows, labels[folds != fold], num_features, cost
        ).margins(
            np.concatenate(holdout_rows),
            lengths_to_offsets([len(row) for row in holdout_rows]),
        )
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    ones = np.ones(len(rows))
    slope, intercept = fit_logistic(np.column_stack([margins, ones]), targets, ones)
    return replace(model, slope=slope, intercept=intercept)


def fit(
    rows: Sequence[np.ndarray], labels: np.ndarray, num_features: int, cost: float
) -> Nbsvm:
    """Fit an uncalibrated model to boolean labels.

    Each row holds one example's distinct feature indices, all below ``num_features``.
    """
    ratios = log_count_ratios(rows, labels, num_features)
    values = [(scaled := ratios[row]) / (np.linalg.norm(scaled) or 1) for row in rows]
    return Nbsvm(
        ratios, *dual_coordinate_descent(rows, values, labels, num_features, cost)
    )


def log_count_ratios(
    rows: Sequence[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's log ratio of positive to negative frequency; 0 for unseen features."""
    counts = np.zeros((2, num_features), np.float32)
    for row, label in zip(rows, labels):
        counts[int(label), row] += 1
    class_sizes = np.maximum(np.bincount(labels, minlength=2), 1).astype(np.float32)
    # Smoothing frequencies rather than counts keeps rare features neutral under class imbalance.
    negative_freq, positive_freq = counts / class_sizes[:, None] + 1 / class_sizes.min()
    return np.log(positive_freq / negative_freq)


def dual_coordinate_descent(
    rows: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    labels: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = _TOLERANCE,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimising half their squared norm plus ``cost`` * hinge loss."""
    weights, bias = np.zeros(num_features, np.float32), 0.0
    duals = np.zeros(len(rows))
    signs = np.where(labels, 1.0, -1.0).tolist()
    hessian_diag = [float(value @ value) + 1 for value in values]
    shuffle = np.random.default_rng(0).permutation

    def run_epoch(indices: np.ndarray) -> float:
        nonlocal bias
        max_violation = 0.0
        for i in shuffle(indices):
            gradient = signs[i] * (float(weights[rows[i]] @ values[i]) + bias) - 1
            if step := float(
                min(max(duals[i] - gradient / hessian_diag[i], 0), cost) - duals[i]
            ):
                duals[i] += step
                weights[rows[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
        return max_violation

    for _ in range(_MAX_EPOCHS):
        if run_epoch(np.arange(len(rows))) < tolerance:
            break
        # Few examples are support vectors, so converging on them is cheaper than a full epoch.
        for _ in range(_MAX_EPOCHS):
            if run_epoch(np.flatnonzero((duals > 0) & (duals < cost))) < tolerance / 2:
                break
    return weights, bias
