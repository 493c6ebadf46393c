"""Small numerical helpers for fitting models on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))


def maximize_rprop(
    gradient_fn: Callable[[np.ndarray], np.ndarray], x0: np.ndarray, num_steps: int
) -> np.ndarray:
    """Maximize with Rprop, starting at ``x0``. Each weight's step size grows until its gradient changes sign."""
    weights = x0.astype(float)
    step_sizes = np.full(len(x0), 0.1)
    prev_direction = np.zeros(len(x0))
    for _ in range(num_steps):
        direction = np.sign(gradient_fn(weights))
        sign_product = direction * prev_direction
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        prev_direction = np.where(sign_product < 0, 0.0, direction)
        weights += step_sizes * prev_direction
    return weights


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    counts: np.ndarray | int = 1,
    prior: np.ndarray | float = 0.0,
    num_steps: int = 30,
) -> np.ndarray:
    """Fit a logistic regression by Newton's method, with an L2 ``penalty`` centred on the ``prior`` weights.

    ``counts`` holds frequency weights: the number of examples each row represents.
    """
    weights = np.zeros(features.shape[1]) + prior
    for _ in range(num_steps):
        probs = sigmoid(features @ weights)
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + penalty * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian,
            features.T @ (counts * (labels - probs)) - penalty * (weights - prior),
        )
    return weights
