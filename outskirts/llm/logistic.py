"""Calibrated logistic regression on a bounded sample."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_L2_PENALTY = 3.0
_CALIBRATION_PENALTY = 0.1
_MIN_SPREAD = 0.02
_MAX_ITERATIONS = 30
_ROWS_PER_BATCH = 1024


class LinearScore(NamedTuple):
    """Linear model that predicts log-odds from a feature view."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_calibrated(
    features: np.ndarray, labels: np.ndarray, n_labeled: int
) -> LinearScore:
    """Fit on all rows, then apply Platt scaling using the first ``n_labeled``, which have ground-truth labels.

    Calibration requires out-of-sample scores. A single Newton step from the fitted model approximates each row's
    leave-one-out score, so no holdout set is needed.
    """
    design = np.ones((len(features), features.shape[1] + 1))
    standardized = design[:, :-1]
    mean = features.mean(axis=0, dtype=float)
    np.subtract(features, mean, out=standardized)
    std = np.maximum(
        np.sqrt(np.einsum("ij,ij->j", standardized, standardized) / len(features)),
        _MIN_SPREAD,
    )
    standardized /= std
    weights, covariance = _fit_newton(design, labels, _L2_PENALTY)

    design, labels = design[:n_labeled], labels[:n_labeled]
    probs = sigmoid(design @ weights)
    leverage = np.concatenate(
        [((batch @ covariance) * batch).sum(axis=1) for batch in _parts(design)]
    )
    loo_scores = design @ weights + leverage * (probs - labels) / (
        1 - leverage * probs * (1 - probs)
    )
    positives = labels.sum()
    negatives = n_labeled - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    (slope, intercept), _ = _fit_newton(
        np.column_stack([loo_scores, np.ones(n_labeled)]), targets, _CALIBRATION_PENALTY
    )
    if slope <= 0:
        # The features have no out-of-sample predictive power, so fall back to the prior.
        return LinearScore(np.zeros(len(mean)), prior_log_odds(labels))
    scaled_weights = slope * weights[:-1] / std
    return LinearScore(
        scaled_weights, float(slope * weights[-1] + intercept - mean @ scaled_weights)
    )


def _fit_newton(
    design: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize L2-regularized log loss with Newton's method and return the weights and inverse Hessian.

    The last column of ``design`` is the intercept.
    """
    penalties = np.append(np.full(design.shape[1] - 1, penalty), 1e-3)

    def loss(weights: np.ndarray) -> float:
        scores = design @ weights
        return (
            np.logaddexp(0, scores) - targets * scores
        ).sum() + penalties @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design @ weights)
        weighted = map(
            np.multiply, _parts(design), _parts(np.sqrt(probs * (1 - probs))[:, None])
        )
        # Avoid ``solve``: OpenBLAS's threaded LU can deadlock in a process that has forked, such as the Spark client.
        covariance = np.linalg.pinv(
            sum(batch.T @ batch for batch in weighted) + np.diag(penalties),
            hermitian=True,
        )
        step = covariance @ (design.T @ (probs - targets) + penalties * weights)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-3:
            break
    return weights, covariance


def _parts(matrix: np.ndarray) -> list[np.ndarray]:
    return np.split(matrix, range(_ROWS_PER_BATCH, len(matrix), _ROWS_PER_BATCH))
