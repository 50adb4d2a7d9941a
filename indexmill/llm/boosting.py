"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

import json
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    ``shrinkage`` is the L2 penalty on leaf values, and ``bins`` is the maximum number of bins per feature.
    ``feature_share`` is the fraction of features sampled per tree, so predictions do not rely on a single feature.
    """

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    min_leaf_rows: int = 3
    shrinkage: float = 1.0
    min_gain: float = 0.1
    feature_share: float = 0.5
    seed: int = 0


class Forest(NamedTuple):
    """An ensemble of complete binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes to the right child if its feature exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray
    base: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorized over rows and trees, one level at a time."""
        n_trees, n_internal = self.feature.shape
        tree_idx = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(features, self.feature[tree_idx, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree_idx, node])
        return _sigmoid(
            self.base + self.leaf_value[tree_idx, node - n_internal].sum(axis=1)
        )

    def to_json(self) -> str:
        return json.dumps(
            {name: np.asarray(value).tolist() for name, value in self._asdict().items()}
        )

    @classmethod
    def from_json(cls, text: str) -> Forest:
        return cls(
            **{name: np.asarray(value) for name, value in json.loads(text).items()}
        )


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit boosted trees to 0/1 ``labels``, minimizing logistic loss with one Newton step per tree.

    If only one class is present, the model always predicts it. With no training rows, it predicts class 1.
    """
    n_leaves = 2**settings.depth
    positive_rate = np.clip(labels.mean() if len(labels) else 1, 1e-6, 1 - 1e-6)
    forest = Forest(
        feature=np.zeros((settings.trees, n_leaves - 1), np.int64),
        threshold=np.full((settings.trees, n_leaves - 1), np.inf),
        leaf_value=np.zeros((settings.trees, n_leaves)),
        base=float(np.log(positive_rate / (1 - positive_rate))),
    )
    if len(np.unique(labels)) < 2:
        return forest

    bin_edges = np.array(
        [_compute_bin_edges(column, settings.bins) for column in features.T]
    )
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    row_idx = np.arange(len(labels))
    margin = np.full(len(labels), forest.base)
    rng = np.random.default_rng(settings.seed)
    for tree_idx in range(settings.trees):
        sampled_features = rng.permutation(len(binned))[
            : ceil(settings.feature_share * len(binned))
        ]
        probability = _sigmoid(margin)
        gradient = probability - labels
        hessian = probability * (1 - probability)
        node = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(settings.depth):
            best_idx, split_bin = _find_best_splits(
                binned[sampled_features], node, n_nodes, gradient, hessian, settings
            )
            split_feature = sampled_features[best_idx]
            forest.feature[tree_idx, n_nodes - 1 : 2 * n_nodes - 1] = split_feature
            forest.threshold[tree_idx, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                split_feature, split_bin
            ]
            node = 2 * node + (binned[split_feature[node], row_idx] > split_bin[node])
        newton_step = -np.bincount(node, gradient, n_leaves) / (
            np.bincount(node, hessian, n_leaves) + settings.shrinkage
        )
        forest.leaf_value[tree_idx] = settings.learning_rate * newton_step
        margin += forest.leaf_value[tree_idx, node]
    return forest


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edge of each bin. The last edge is infinite.

    Most edges are quantiles. The rest are midpoints of the widest gaps between values, so that a
    split between two clusters leaves a margin on both sides.
    """
    sorted_values = np.sort(values).astype(np.float64)
    gap_idx = np.argsort(np.diff(sorted_values))[::-1][: n_bins // 4]
    quantile_idx = (
        np.arange(1, n_bins - len(gap_idx))
        * (len(sorted_values) - 1)
        // (n_bins - len(gap_idx))
    )
    lower_idx = np.sort(np.concatenate([gap_idx, quantile_idx]))
    return np.append(
        (sorted_values[lower_idx] + sorted_values[lower_idx + 1]) / 2, np.inf
    )


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's highest bin for each node in a tree level."""

    def gain(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.shrinkage)

    histogram_idx = binned + node * settings.bins
    histograms = [
        [
            np.bincount(column, weights, n_nodes * settings.bins)
            for column in histogram_idx
        ]
        for weights in (gradient, hessian, None)
    ]
    left = (
        np.reshape(histograms, (3, len(binned), n_nodes, settings.bins))
        .swapaxes(1, 2)
        .cumsum(axis=-1)
    )
    total = left[..., -1:]
    right = total - left
    gains = np.where(
        np.minimum(left[2], right[2]) >= settings.min_leaf_rows,
        gain(left) + gain(right) - gain(total),
        0,
    )
    split_feature, split_bin = np.divmod(
        gains.reshape(n_nodes, -1).argmax(axis=1), settings.bins
    )
    return split_feature, np.where(
        gains.max(axis=(1, 2)) > settings.min_gain, split_bin, settings.bins - 1
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margin / 2))
