"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_LEAF_ROWS = 2


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row.

    Node ``i`` routes values above its threshold to child ``2i + 2`` and all others to child ``2i + 1``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        learning_rate: float,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss. With no training rows, the model always predicts 0.5."""
        num_rows, num_features = features.shape
        bias = float(np.log((labels.sum() + 1) / (num_rows - labels.sum() + 1)))
        split_shape = (trees, 2**depth - 1)
        model = cls(
            np.zeros(split_shape, np.int64),
            np.full(split_shape, np.inf),
            np.zeros((trees, 2**depth)),
            bias,
        )
        if not num_rows:
            return model
        bin_edges = np.stack([_compute_bin_edges(column) for column in features.T])
        binned = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ]
        )
        margin = np.full(num_rows, bias)
        rng = np.random.default_rng(0)
        for tree in range(trees):
            prob = _sigmoid(margin)
            gradient, hessian, node = (
                labels - prob,
                prob * (1 - prob),
                np.zeros(num_rows, np.int64),
            )
            # Subsample half of the features per tree so the model does not over-rely on any one of them.
            sampled_features = rng.permutation(num_features)[: -(-num_features // 2)]
            for level in range(depth):
                best_idx, split_bin = _find_best_splits(
                    binned[sampled_features], node, 2**level, gradient, hessian
                )
                feature = sampled_features[best_idx]
                nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
                model.feature[tree, nodes], model.threshold[tree, nodes] = (
                    feature,
                    bin_edges[feature, split_bin],
                )
                node = 2 * node + (
                    binned[feature[node], np.arange(num_rows)] > split_bin[node]
                )
            grad_sum, hess_sum = (
                np.bincount(node, values, 2**depth) for values in (gradient, hessian)
            )
            model.leaf[tree] = (
                learning_rate * grad_sum / (hess_sum + _L2_REGULARIZATION)
            )
            margin += model.leaf[tree, node]
        return model

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorised over all rows and trees, level by level."""
        num_trees, num_splits = self.feature.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(features), num_trees), np.int64)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(features, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return _sigmoid(self.bias + self.leaf[tree, node - num_splits].sum(axis=1))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges: midpoints between observed values, at quantiles and in the widest gaps."""
    distinct = np.unique(column)
    quantiles = np.searchsorted(
        distinct,
        np.quantile(column, np.linspace(0, 1, 3 * _NUM_BINS // 4), method="lower"),
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: _NUM_BINS // 4]
    lower = np.setdiff1d(np.concatenate([quantiles, widest_gaps]), [len(distinct) - 1])
    return np.pad(
        (distinct[lower] + distinct[lower + 1]) / 2,
        (0, _NUM_BINS - len(lower)),
        constant_values=np.inf,
    )


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level.

    If no split has positive gain, the final bin is returned so that all rows go left.
    """
    bin_ids = [node * _NUM_BINS + column for column in binned]
    left = [
        np.stack(
            [
                np.bincount(ids, weights, num_nodes * _NUM_BINS).reshape(
                    num_nodes, _NUM_BINS
                )
                for ids in bin_ids
            ],
            1,
        ).cumsum(2)
        for weights in (gradient, hessian, None)
    ]
    right = [cumulative[..., -1:] - cumulative for cumulative in left]
    score = sum(
        grad_sum**2 / (hess_sum + _L2_REGULARIZATION)
        for grad_sum, hess_sum, _ in (left, right)
    )
    gain = np.where(
        np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS, score - score[..., -1:], 0
    ).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), _NUM_BINS)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, _NUM_BINS - 1)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
