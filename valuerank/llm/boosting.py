"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from valuerank.llm.fitting import sigmoid


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row, in heap order: node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes right when its ``feature`` value exceeds ``threshold``, which is infinite at an unsplit node.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1. Traversal is level by level, vectorized over samples and trees."""
        trees = np.arange(len(self.leaf))
        num_internal_nodes = self.feature.shape[1]
        node = np.zeros((len(features), len(trees)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(features, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[trees, node])
        return sigmoid(
            self.base + self.leaf[trees, node - num_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class GradientBoosting:
    """Tree ensemble trainer using Newton steps on the logistic loss and histogram splits over quantile bins."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    penalty: float = 0.5
    feature_share: float = 0.5
    seed: int = 0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit a tree ensemble. With no training rows, the ensemble predicts 0.5."""
        num_internal_nodes = 2**self.depth - 1
        num_features = features.shape[1]
        ensemble = TreeEnsemble(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            np.zeros((self.trees, num_internal_nodes), np.intp),
            np.full((self.trees, num_internal_nodes), np.inf),
            np.zeros((self.trees, num_internal_nodes + 1)),
        )
        if not len(labels):
            return ensemble
        bin_edges = np.array([self._bin_edges(values) for values in features.T])
        binned = np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(bin_edges, features.T, strict=True)
            ]
        )
        rng = np.random.default_rng(self.seed)
        rows = np.arange(len(labels))
        log_odds = np.full(len(labels), ensemble.base)
        for tree in range(self.trees):
            probs = sigmoid(log_odds)
            derivatives = labels - probs, probs * (1 - probs)
            sampled_features = rng.permutation(num_features)[
                : max(round(self.feature_share * num_features), 1)
            ]
            node = np.zeros(len(labels), np.intp)
            for level in range(self.depth):
                best_index, split_bin = self._best_splits(
                    binned[sampled_features], node, 2**level, derivatives
                )
                feature = sampled_features[best_index]
                nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
                ensemble.feature[tree, nodes], ensemble.threshold[tree, nodes] = (
                    feature,
                    bin_edges[feature, split_bin],
                )
                node = 2 * node + (binned[feature[node], rows] > split_bin[node])
            residual, hessian = (
                np.bincount(node, derivative, num_internal_nodes + 1)
                for derivative in derivatives
            )
            ensemble.leaf[tree] = (
                self.learning_rate * residual / (hessian + self.penalty)
            )
            log_odds += ensemble.leaf[tree, node]
        return ensemble

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return each bin's upper edge, midway between two observed values. The last bins are unbounded above."""
        distinct = np.append(np.unique(values), np.inf)
        quantiles = np.quantile(
            values, np.arange(1, self.bins + 1) / self.bins, method="lower"
        )
        lower_indices = np.searchsorted(distinct, quantiles)
        return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2

    def _best_splits(
        self,
        binned: np.ndarray,
        node: np.ndarray,
        num_nodes: int,
        derivatives: tuple[np.ndarray, np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the last bin of the left child for each node in a level."""
        flat_bins = binned + node * self.bins

        def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
            histograms = [
                np.bincount(bins, weights, num_nodes * self.bins).reshape(
                    num_nodes, self.bins
                )
                for bins in flat_bins
            ]
            return np.stack(histograms, axis=1).cumsum(axis=2)

        def score_node(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
            return residual**2 / (hessian + self.penalty)

        left = np.array(
            [build_cumulative_histograms(derivative) for derivative in derivatives]
        )
        total = left[..., -1:]
        gain = (
            score_node(*left) + score_node(*(total - left)) - score_node(*total)
        ).reshape(num_nodes, -1)
        feature, split_bin = np.divmod(gain.argmax(axis=1), self.bins)
        return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, self.bins - 1)
