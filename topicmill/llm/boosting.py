"""Gradient-boosted trees and isotonic calibration for a small, dense feature matrix.

The matrix is at most a few megabytes. MLlib would launch a Spark job for every level of every tree,
and its models can't be applied in the same Python pass that computes the features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

N_BINS = 64


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order: node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample."""
        node = np.zeros(len(samples), np.int64)
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node
                + 1
                + (
                    samples[np.arange(len(samples)), self.features[node]]
                    > self.thresholds[node]
                )
            )
        return self.leaves[node - len(self.features)]


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble that estimates the log-odds of the positive class."""

    intercept: float
    trees: list[Tree]

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds for each sample."""
        return sum(
            (tree.predict(samples) for tree in self.trees),
            np.full(len(samples), self.intercept),
        )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.15,
    l2_reg: float = 3.0,
) -> BoostedTrees:
    """Fit boosted trees on the logistic loss using Newton steps and histogram-based split finding."""
    bin_edges = np.array([_compute_bin_edges(values) for values in samples.T])
    bins = np.column_stack(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, samples.T)]
    )
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(samples), intercept)
    trees = []
    for _ in range(n_trees):
        prob = (1 + np.tanh(log_odds / 2)) / 2
        tree = _grow_tree(
            bins,
            bin_edges,
            learning_rate * (labels - prob),
            prob * (1 - prob),
            depth,
            l2_reg,
        )
        log_odds += tree.predict(samples)
        trees.append(tree)
    return BoostedTrees(intercept, trees)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Sample bin edges evenly from the midpoints between distinct values. The last edge is infinite and never splits."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), N_BINS - 1))
        .round()
        .astype(int)
    ]
    return np.pad(edges, (0, N_BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    neg_grad: np.ndarray,
    hessian: np.ndarray,
    depth: int,
    l2_reg: float,
) -> Tree:
    """Grow a tree level by level from the negative gradient and Hessian of the loss."""
    n_features = bins.shape[1]
    node = np.zeros(len(bins), np.int64)
    features, thresholds = [], []
    for level in range(depth):
        shape = (2**level, n_features, N_BINS)
        histogram_idx = (
            (node[:, None] * n_features + np.arange(n_features)) * N_BINS + bins
        ).ravel()
        left_grad, left_hessian = (
            np.bincount(histogram_idx, values.repeat(n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (neg_grad, hessian)
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hessian = left_hessian[..., -1:] - left_hessian
        gain = left_grad**2 / (left_hessian + l2_reg) + right_grad**2 / (
            right_hessian + l2_reg
        )
        feature, split_bin = np.divmod(
            gain.reshape(shape[0], -1).argmax(axis=1), N_BINS
        )
        features.append(feature)
        thresholds.append(bin_edges[feature, split_bin])
        node = 2 * node + (bins[np.arange(len(bins)), feature[node]] > split_bin[node])
    leaves = np.bincount(node, neg_grad, 2**depth) / (
        np.bincount(node, hessian, 2**depth) + l2_reg
    )
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaves)


@dataclass(frozen=True)
class Calibration:
    """A monotonically increasing, piecewise linear mapping from scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    def predict(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each score, or 0 if fitted on empty data."""
        return (
            np.interp(scores, self.scores, self.probabilities)
            if len(self.scores)
            else np.zeros(len(scores))
        )


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Calibration:
    """Fit a weighted isotonic regression of labels on scores using the pool adjacent violators algorithm (PAVA)."""
    _, score_idx = np.unique(scores, return_inverse=True)
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [np.bincount(score_idx, weights * values) for values in (1, labels, scores)]
    ):
        while pools and pools[-1][1] / pools[-1][0] >= pool[1] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    weight_sum, label_sum, score_sum = np.reshape(pools, (-1, 3)).T
    return Calibration(score_sum / weight_sum, label_sum / weight_sum)
