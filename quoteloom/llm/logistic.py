"""Logistic regression on a bounded sample collected to the driver."""

from collections.abc import Sequence

import numpy as np

_SPARSE_ITERATIONS = 300
_NEWTON_ITERATIONS = 50


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_sparse_logistic(
    features: Sequence[Sequence[int]],
    labels: Sequence[bool],
    num_buckets: int,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept to examples given as sets of feature indices, each normalized to unit length.

    Uses Nesterov's accelerated gradient to minimize the mean log loss plus ``l2_penalty / 2`` times the squared weights.
    """
    weights = np.zeros(num_buckets + 1)
    lookahead = np.zeros(num_buckets + 1)
    row_sizes = np.array([len(indices) + 1 for indices in features], np.int64)
    row_ids = np.repeat(np.arange(len(row_sizes)), row_sizes)
    feature_ids = np.array(
        [index for indices in features for index in (*indices, num_buckets)], np.int64
    )
    values = np.where(
        feature_ids == num_buckets, 1.0, np.maximum(row_sizes - 1, 1)[row_ids] ** -0.5
    )
    # Including the intercept, an example's squared norm is 2, so the curvature of the loss is at most 0.5.
    learning_rate = 1 / (0.5 + l2_penalty)
    for step in range(_SPARSE_ITERATIONS):
        errors = sigmoid(
            np.bincount(row_ids, lookahead[feature_ids] * values, len(row_sizes))
        ) - np.asarray(labels, float)
        gradient = (
            np.bincount(feature_ids, errors[row_ids] * values, num_buckets + 1)
            / max(len(row_sizes), 1)
            + l2_penalty * lookahead
        )
        weights, prev_weights = lookahead - learning_rate * gradient, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:-1], float(weights[-1])


def fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.05
) -> tuple[float, float]:
    """Fit the slope and intercept that map a score to a probability. The L2 penalty keeps both finite."""
    design_matrix = np.column_stack([scores, np.ones(len(scores))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_ITERATIONS):
        probabilities = sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - labels) + l2_penalty * weights
        )
        weights -= step / max(1, np.abs(step).max())
    return float(weights[0]), float(weights[1])
