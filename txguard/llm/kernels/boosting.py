"""Gradient-boosted decision trees with logistic loss, for small integer features."""

from dataclasses import dataclass

import numpy as np

from txguard.llm.kernels.support_vectors import logistic

N_LEVELS = 64
"""Feature values range from 0 to 63, so each value has its own histogram bin."""


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order: node ``i`` routes to ``2i + 1`` above its split threshold, else to ``2i``."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        n_leaves = self.leaves.shape[1]
        row_indices = np.arange(len(samples))
        total = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.limits, self.leaves
        ):
            nodes = np.ones(len(samples), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    samples[row_indices, features[nodes]] > thresholds[nodes]
                )
            total += leaves[nodes - n_leaves]
        return total


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 6,
    learning_rate: float = 0.4,
    l2_reg: float = 1.0,
) -> BoostedTrees:
    """Fit the ensemble, growing each tree level by level from gradient and Hessian histograms."""
    n_features = samples.shape[1]
    features, thresholds = np.zeros((2, n_trees, 1 << depth), np.int64)
    leaves = np.zeros((n_trees, 1 << depth))
    margins = np.zeros(len(samples))
    bins = samples + N_LEVELS * np.arange(n_features)
    for tree in range(n_trees):
        probabilities = logistic(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        bin_weights = np.repeat(gradients, n_features), np.repeat(hessians, n_features)
        nodes = np.zeros(len(samples), np.int64)
        for n_nodes in (1 << level for level in range(depth)):
            flat_bins, shape = (
                bins + N_LEVELS * n_features * nodes[:, None]
            ).ravel(), (n_nodes, n_features, N_LEVELS)
            grad_sum, hess_sum = (
                np.bincount(flat_bins, w, np.prod(shape)).reshape(shape).cumsum(2)
                for w in bin_weights
            )
            gains = grad_sum**2 / (hess_sum + l2_reg)
            gains += (grad_sum[..., -1:] - grad_sum) ** 2 / (
                hess_sum[..., -1:] - hess_sum + l2_reg
            )
            feature, threshold = np.divmod(
                gains.reshape(n_nodes, -1).argmax(axis=1), N_LEVELS
            )
            (
                features[tree, n_nodes : 2 * n_nodes],
                thresholds[tree, n_nodes : 2 * n_nodes],
            ) = (feature, threshold)
            nodes = 2 * nodes + (
                samples[np.arange(len(samples)), feature[nodes]] > threshold[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, w, 1 << depth) for w in (gradients, hessians)
        )
        leaves[tree] = -learning_rate * grad_sum / (hess_sum + l2_reg)
        margins += leaves[tree, nodes]
    return BoostedTrees(features, thresholds, leaves)
