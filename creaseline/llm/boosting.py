"""Gradient-boosted trees with log loss (Friedman, 2001), for a sample that fits in one task.

MLlib runs a job for every level of every tree. On a bounded sample, those hundreds of jobs take
more driver time and memory than training the whole model in a single task.
"""

from dataclasses import dataclass

import numpy as np

MAX_DEPTH = 3
LEARNING_RATE = 0.2
MIN_LEAF_ROWS = 2

_EPSILON = 1e-9


@dataclass(frozen=True)
class RegressionTree:
    """A complete binary tree in heap order. Values above a node's threshold go to its right."""

    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        nodes = np.zeros(len(features), np.int64)
        for _ in range(len(self.columns).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (features[rows, self.columns[nodes]] > self.thresholds[nodes])
            )
        return self.leaves[nodes - len(self.columns)]


def predict_proba(trees: list[RegressionTree], features: np.ndarray) -> np.ndarray:
    """Return each row's probability of label 1. The tree outputs sum to half the log odds."""
    return (1 + np.tanh(sum(tree.predict(features) for tree in trees))) / 2


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, num_trees: int
) -> list[RegressionTree]:
    """Fit one tree to the 0/1 `labels` mapped to -1/+1, then the rest to the negative gradient."""
    signed_labels = 2.0 * labels - 1
    margins = np.zeros(len(labels))
    trees = [fit_tree(features, signed_labels)]
    while len(trees) < num_trees:
        margins += trees[-1].predict(features)
        trees.append(
            fit_tree(features, LEARNING_RATE * 2 * (signed_labels - np.tanh(margins)))
        )
    return trees


def fit_tree(
    features: np.ndarray, targets: np.ndarray, depth: int = MAX_DEPTH
) -> RegressionTree:
    """Fit a greedy least-squares tree. If no split reduces a node's error, all its rows go left."""
    num_internal = 2**depth - 1
    columns = np.zeros(num_internal, np.int64)
    thresholds = np.zeros(num_internal)
    nodes = np.zeros(len(targets), np.int64)
    for node in range(num_internal):
        node_rows = np.flatnonzero(nodes == node)
        columns[node], thresholds[node] = _find_best_split(
            features[node_rows], targets[node_rows]
        )
        nodes[node_rows] = (
            2 * node + 1 + (features[node_rows, columns[node]] > thresholds[node])
        )
    sums, counts = (
        np.bincount(nodes - num_internal, weights, num_internal + 1)
        for weights in (targets, None)
    )
    return RegressionTree(columns, thresholds, sums / np.maximum(counts, 1))


def _find_best_split(features: np.ndarray, targets: np.ndarray) -> tuple[int, float]:
    """Return the feature index and midpoint threshold that minimize the squared error."""
    n = len(targets)
    n_left = np.arange(MIN_LEAF_ROWS, n - MIN_LEAF_ROWS + 1)
    if not len(n_left):
        return 0, np.inf
    order = np.argsort(features.T, kind="stable")
    values = np.take_along_axis(features.T, order, axis=1)
    residual_sums = np.cumsum((targets - targets.mean())[order], axis=1)[:, n_left - 1]
    gains = (
        residual_sums**2
        * n
        / (n_left * (n - n_left))
        * (values[:, n_left - 1] < values[:, n_left])
    )
    column, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    if gains[column, split_idx] <= _EPSILON:
        return 0, np.inf
    return column, values[column, n_left[split_idx] - 1 : n_left[split_idx] + 1].mean()
