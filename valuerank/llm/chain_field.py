"""A linear-chain conditional random field (CRF) with binary tags (Lafferty, McCallum and Pereira, 2001).

With tags 0 and 1, a sequence's score reduces to a weight for each feature of every token tagged 1, plus a
transition weight (``coupling``) for every adjacent pair both tagged 1. Sequences are batched by concatenating them
into one chain with zero coupling at sequence boundaries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from valuerank.llm.fitting import maximize_rprop

# Clip scores to this magnitude to avoid overflow in exp. Probabilities are effectively 0 or 1 at this limit.
_MAX_SCORE = 40.0


@dataclass(frozen=True)
class LinearChainCRF:
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, features: np.ndarray, has_prev: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of tag 1.

        ``features`` holds indices into the weights, with one row per feature template and one column per token.
        ``has_prev`` indicates whether a token is in the same sequence as the previous token.
        """
        return forward_backward(
            self.bias + self.weights[features].sum(axis=0, dtype=float),
            self.coupling * has_prev,
        )[0]


def fit_linear_chain_crf(
    features: np.ndarray,
    has_prev: np.ndarray,
    tags: np.ndarray,
    size: int,
    penalty: float = 0.3,
    num_steps: int = 60,
) -> LinearChainCRF:
    """Maximize the L2-regularized conditional log-likelihood of ``tags``. Feature indices must be below ``size``."""
    active_features = np.flatnonzero(np.bincount(features.ravel(), minlength=size))
    index_map = np.zeros(size, np.intp)
    index_map[active_features] = np.arange(len(active_features))
    compact_features = index_map[features]
    num_positive_pairs = np.count_nonzero(tags[1:] & tags[:-1] & has_prev[1:])

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        bias = params[0]
        coupling = params[1]
        weights = params[2:]
        marginals, pair_marginals = forward_backward(
            bias + weights[compact_features].sum(axis=0), coupling * has_prev
        )
        residuals = tags - marginals
        feature_grad = sum(
            np.bincount(indices, residuals, len(active_features))
            for indices in compact_features
        )
        coupling_grad = num_positive_pairs - pair_marginals[has_prev].sum()
        return (
            np.concatenate([[residuals.sum(), coupling_grad], feature_grad])
            - penalty * params
        )

    fitted_params = maximize_rprop(
        compute_gradient, np.zeros(len(active_features) + 2), num_steps
    )
    weights = np.zeros(size, np.float32)
    weights[active_features] = fitted_params[2:]
    return LinearChainCRF(weights, float(fitted_params[0]), float(fitted_params[1]))


def forward_backward(
    scores: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``P(tag[t] = 1)`` and ``P(tag[t - 1] = tag[t] = 1)``. ``couplings[t]`` links tokens t - 1 and t."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transitions = np.exp(couplings)
    forward = _filtered_odds(odds, transitions)
    backward = _filtered_odds(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
    smoothed = forward * backward / odds
    marginals = smoothed / (1 + smoothed)
    prev_conditional_odds = np.roll(forward, 1) * transitions
    return marginals, marginals * prev_conditional_odds / (1 + prev_conditional_odds)


def _filtered_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Evaluate ``f[t] = odds[t] * (1 + transitions[t] * f[t - 1]) / (1 + f[t - 1])``, starting from 0.

    Each step is a 2x2 matrix. The chain is split into blocks and the matrix products are vectorized across
    blocks, so the Python loops take only O(sqrt(n)) iterations for a chain of length n.
    """
    block_size = math.isqrt(len(odds)) // 4 + 1
    padding = -len(odds) % block_size
    odds_by_step, transitions_by_step = (
        np.pad(x, (0, padding)).reshape(-1, block_size).T.copy()
        for x in (odds, transitions)
    )
    num_blocks = odds_by_step.shape[1]
    alpha0 = np.tile([[1.0], [0.0]], num_blocks)
    alpha1 = np.tile([[0.0], [1.0]], num_blocks)
    for emission, transition in zip(odds_by_step, transitions_by_step, strict=True):
        alpha0, alpha1 = alpha0 + alpha1, emission * (alpha0 + transition * alpha1)
        alpha0, alpha1 = alpha0 / alpha0[0], alpha1 / alpha0[0]

    boundary_odds = [0.0]
    for a, b, c, d in np.vstack([alpha0, alpha1]).T.tolist():
        boundary_odds.append((c + d * boundary_odds[-1]) / (a + b * boundary_odds[-1]))

    filtered = np.empty_like(odds_by_step)
    current = np.array(boundary_odds[:-1])
    for step, (emission, transition) in enumerate(
        zip(odds_by_step, transitions_by_step, strict=True)
    ):
        filtered[step] = current = emission * (1 + transition * current) / (1 + current)
    return filtered.T.ravel()[: len(odds)]
