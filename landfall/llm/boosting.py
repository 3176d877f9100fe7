"""Gradient-boosted trees for binary classification (Friedman 2001), small enough to serialize with a task.

A model is fitted in one process on a bounded sample, and then scores all rows on the executors.
"""

from dataclasses import dataclass, replace

import numpy as np

BINS = 32
LEARNING_RATE = 0.3
# Added to each leaf's Hessian sum, which shrinks leaves with few examples toward zero.
L2_REGULARIZATION = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def base_log_odds(labels: np.ndarray) -> float:
    """Return the prior log odds of the positive class, with add-one smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row of each array. Node n has children 2n + 1 and 2n + 2."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, examples: np.ndarray) -> np.ndarray:
        trees, num_internal_nodes = self.features.shape
        tree = np.arange(trees)
        row = np.arange(len(examples))[:, None]
        node = np.zeros((len(examples), trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    examples[row, self.features[tree, node]]
                    > self.thresholds[tree, node]
                )
            )
        return self.bias + self.leaves[tree, node - num_internal_nodes].sum(axis=1)

    def calibrated(self, examples: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return the model calibrated on held-out examples using Platt scaling (Platt 1999)."""
        num_positive = labels.sum()
        num_negative = len(labels) - labels.sum()
        if not num_positive or not num_negative:
            return self
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        inputs = np.column_stack([self.log_odds(examples), np.ones(len(labels))])
        coefficients = np.zeros(2)
        for _ in range(25):
            predicted = sigmoid(inputs @ coefficients)
            hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + 1e-3 * np.eye(
                2
            )
            coefficients += np.linalg.solve(hessian, inputs.T @ (targets - predicted))
        slope, intercept = coefficients
        return replace(
            self, bias=slope * self.bias + intercept, leaves=slope * self.leaves
        )


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node of one level, as its feature and the last bin of the left child."""
    num_features = bins.shape[1]
    histogram_indices = (
        (node[:, None] * num_features + np.arange(num_features)) * BINS + bins
    ).ravel()
    left_residual, left_hessian = (
        np.bincount(
            histogram_indices,
            np.repeat(values, num_features),
            num_nodes * num_features * BINS,
        )
        .reshape(num_nodes, num_features, BINS)
        .cumsum(axis=2)
        for values in (residual, hessian)
    )
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gain = left_residual**2 / (
        left_hessian + L2_REGULARIZATION
    ) + right_residual**2 / (right_hessian + L2_REGULARIZATION)
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), BINS)


def fit_trees(
    examples: np.ndarray, labels: np.ndarray, trees: int, depth: int
) -> BoostedTrees:
    """Minimise logistic loss with Newton steps on binned features. With no examples, the model always predicts 0.5."""
    splits_shape = (trees, 2**depth - 1)
    model = BoostedTrees(
        base_log_odds(labels),
        np.zeros(splits_shape, np.int64),
        np.zeros(splits_shape),
        np.zeros((trees, 2**depth)),
    )
    if not len(labels):
        return model
    edges = np.stack([_bin_edges(values) for values in examples.T])
    bins = np.column_stack(
        [np.searchsorted(bounds, values) for bounds, values in zip(edges, examples.T)]
    )
    log_odds = np.full(len(labels), model.bias)
    row = np.arange(len(labels))
    for tree in range(trees):
        predicted = sigmoid(log_odds)
        residual = labels - predicted
        hessian = predicted * (1 - predicted)
        node = np.zeros(len(labels), np.int64)
        for num_nodes in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                bins, node, num_nodes, residual, hessian
            )
            model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (bins[row, feature[node]] > split_bin[node])
        step = np.bincount(node, residual, 2**depth) / (
            np.bincount(node, hessian, 2**depth) + L2_REGULARIZATION
        )
        model.leaves[tree] = LEARNING_RATE * step
        log_odds += model.leaves[tree, node]
    return model


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of `BINS` bins, at midpoints between distinct values. The last bin is unbounded."""
    distinct = np.unique(values)
    midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, BINS).round().astype(int)]
