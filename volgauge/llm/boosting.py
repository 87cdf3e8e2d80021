"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -margins))


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size and regularisation."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    min_leaf_rows: int = 5
    penalty: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row; node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Nodes that do not split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, inputs: np.ndarray, labels: np.ndarray, settings: BoostingSettings
    ) -> "BoostedTrees":
        """Fit by Newton boosting on log loss. With no training rows, the model always predicts 0.5."""
        edges = _bin_edges(inputs, settings.bins)
        binned = np.stack(
            [
                np.searchsorted(col_edges, col)
                for col_edges, col in zip(edges, inputs.T, strict=True)
            ]
        )
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins, trees = np.full(len(labels), prior), []
        for _ in range(settings.trees):
            probs = sigmoid(margins)
            features, bins, leaves, leaf_indices = _grow_tree(
                binned, probs - labels, probs * (1 - probs), settings
            )
            margins += leaves[leaf_indices]
            trees.append((features, edges[features, bins], leaves))
        return cls(prior, *map(np.stack, zip(*trees, strict=True)))

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability. Each tree level is vectorised over all rows and trees."""
        trees = np.arange(len(self.leaves))
        internal_node_count = self.features.shape[1]
        nodes = np.zeros((len(inputs), len(trees)), np.int64)
        for _ in range(internal_node_count.bit_length()):
            values = np.take_along_axis(inputs, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.prior + self.leaves[trees, nodes - internal_node_count].sum(axis=1)
        )


def _bin_edges(inputs: np.ndarray, bin_count: int) -> np.ndarray:
    """Compute upper edges of quantile bins, each halfway to the next observed value. The last edge is infinite."""
    edges = np.full((inputs.shape[1], bin_count), np.inf)
    if len(inputs):
        for col_edges, col in zip(edges, np.sort(inputs.T), strict=True):
            quantiles = col[np.arange(1, bin_count) * len(col) // bin_count]
            next_values = np.append(col, np.inf)[
                np.searchsorted(col, quantiles, "right")
            ]
            col_edges[:-1] = (quantiles + next_values) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level. Return the split features, split bins, leaf values and each row's leaf index."""
    row_indices = np.arange(binned.shape[1])
    nodes, level_splits = np.zeros_like(row_indices), []
    for level in range(settings.depth):
        flat_bin_ids = nodes * settings.bins + binned
        histograms = [
            [
                np.bincount(ids, weights, settings.bins << level).reshape(
                    -1, settings.bins
                )
                for ids in flat_bin_ids
            ]
            for weights in (gradients, hessians, None)
        ]
        features, bins = _find_best_splits(
            np.array(histograms, float).swapaxes(1, 2), settings
        )
        level_splits.append((features, bins))
        nodes = 2 * nodes + (binned[features[nodes], row_indices] > bins[nodes])
    gradient_sum, hessian_sum = (
        np.bincount(nodes, weights, 1 << settings.depth)
        for weights in (gradients, hessians)
    )
    leaves = -settings.learning_rate * gradient_sum / (hessian_sum + settings.penalty)
    return *map(np.concatenate, zip(*level_splits, strict=True)), leaves, nodes


def _find_best_splits(
    histograms: np.ndarray, settings: BoostingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Find each node's best feature and bin from gradient, Hessian and count histograms by (node, feature, bin)."""

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.penalty)

    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    valid = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gains = np.where(
        valid, score_node(left) + score_node(right) - score_node(parent), 0.0
    ).reshape(len(valid), -1)
    features, bins = np.divmod(gains.argmax(axis=1), settings.bins)
    return features, np.where(gains.max(axis=1) > 0, bins, settings.bins - 1)
