"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size, tree depth and regularization."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row of each array, with their nodes in breadth-first order.

    Node ``n`` routes a sample to ``2n + 2`` if its feature exceeds the threshold, else to
    ``2n + 1``. A node that does not split has an infinite threshold.
    """

    base_logit: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        n_trees, n_splits = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(
            self.base_logit + self.leaves[tree, node - n_splits].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Fit an ensemble by Newton boosting on log loss. With no samples, it always predicts 0.5."""
    shape = (params.trees, 2**params.depth - 1)
    ensemble = TreeEnsemble(
        base_logit=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros(shape, np.intp),
        thresholds=np.full(shape, np.inf),
        leaves=np.zeros((params.trees, 2**params.depth)),
    )
    if not len(samples):
        return ensemble
    quantiles = np.quantile(samples, np.arange(1, params.bins) / params.bins, axis=0)
    bin_edges = np.vstack([quantiles, np.full(samples.shape[1], np.inf)]).T
    binned = np.stack([np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)])

    logits = np.full(len(samples), ensemble.base_logit)
    sample_ids = np.arange(len(samples))
    rng = np.random.default_rng(0)
    for tree in range(params.trees):
        predicted = _sigmoid(logits)
        gradient, hessian = predicted - labels, predicted * (1 - predicted)
        # Subsample half the features per tree, so no prediction depends on a single threshold.
        subset = rng.permutation(len(binned))[: (len(binned) + 1) // 2]
        node = np.zeros(len(samples), np.intp)
        for width in 2 ** np.arange(params.depth):
            best, split_bin = _find_best_splits(
                binned[subset], node, width, gradient, hessian, params
            )
            feature = subset[best]
            level = slice(width - 1, 2 * width - 1)
            ensemble.features[tree, level] = feature
            ensemble.thresholds[tree, level] = bin_edges[feature, split_bin]
            node = 2 * node + (binned[feature[node], sample_ids] > split_bin[node])
        grad_sum, hess_sum = (
            np.bincount(node, stat, shape[1] + 1) for stat in (gradient, hessian)
        )
        ensemble.leaves[tree] = (
            -params.learning_rate * grad_sum / (hess_sum + params.l2)
        )
        logits += ensemble.leaves[tree, node]
    return ensemble


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    width: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    bin_ids = node * params.bins + binned

    def cumulative_hist(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.stack(
            [np.bincount(ids, weights, width * params.bins) for ids in bin_ids]
        )
        return (
            histograms.reshape(len(binned), width, params.bins)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    grad = cumulative_hist(gradient)
    hess = cumulative_hist(hessian)
    count = cumulative_hist(None)
    left_score = grad**2 / (hess + params.l2)
    right_score = (grad[..., -1:] - grad) ** 2 / (hess[..., -1:] - hess + params.l2)
    valid = np.minimum(count, count[..., -1:] - count) >= params.min_leaf_rows
    gains = np.where(valid, left_score + right_score - left_score[..., -1:], 0).reshape(
        width, -1
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, params.bins - 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
