"""Gradient-boosted decision trees for binary classification, trained on a bounded sample and evaluated as plain SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for ensemble size and regularization."""

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    bins: int = 64
    ridge: float = 1.0
    min_gain: float = 1.0


@dataclass(frozen=True)
class Split:
    """An internal tree node. Rows with `feature` <= `threshold` go to `low`, the rest to `high`. Leaves are floats."""

    feature: str
    threshold: float
    low: "Split | float"
    high: "Split | float"


def tree_sql(tree: Split | float) -> str:
    """Compile a tree to a SQL expression over the feature columns."""
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"if({tree.feature} <= {tree.threshold!r}D, {tree_sql(tree.low)}, {tree_sql(tree.high)})"


def _split_thresholds(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, subsampled by quantile if there are `n_bins` or more."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    return midpoints[
        np.unique(np.minimum(np.searchsorted(midpoints, quantiles), len(midpoints) - 1))
    ]


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    config: BoostingConfig,
) -> list[Split | float]:
    """Fit trees whose outputs sum to the log-odds of the label, using Newton steps on the logistic loss.

    The first tree is a constant prior: the smoothed log-odds of the sample, or 0 if the sample is empty.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return [prior]
    thresholds = [_split_thresholds(column, config.bins) for column in features.T]
    binned = np.stack(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(thresholds, features.T)
        ]
    )
    margins = np.full(len(labels), prior)

    def grow_tree(
        rows: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
    ) -> Split | float:
        grad_sum = gradients.sum()
        hess_sum = hessians.sum()
        if depth:
            bins = binned[:, rows]
            low_grad = np.cumsum(
                [np.bincount(column, gradients, config.bins) for column in bins], axis=1
            )
            low_hess = np.cumsum(
                [np.bincount(column, hessians, config.bins) for column in bins], axis=1
            )
            gains = low_grad**2 / (low_hess + config.ridge) - grad_sum**2 / (
                hess_sum + config.ridge
            )
            gains += (grad_sum - low_grad) ** 2 / (hess_sum - low_hess + config.ridge)
            feature, split_bin = np.unravel_index(np.argmax(gains), gains.shape)
            if gains[feature, split_bin] > config.min_gain and split_bin < len(
                thresholds[feature]
            ):
                is_low = bins[feature] <= split_bin
                low, high = (
                    grow_tree(rows[mask], gradients[mask], hessians[mask], depth - 1)
                    for mask in (is_low, ~is_low)
                )
                return Split(
                    feature_names[feature],
                    float(thresholds[feature][split_bin]),
                    low,
                    high,
                )
        leaf_value = float(-config.learning_rate * grad_sum / (hess_sum + config.ridge))
        margins[rows] += leaf_value
        return leaf_value

    trees = [prior]
    for _ in range(config.trees):
        probs = 1 / (1 + np.exp(-margins))
        trees.append(
            grow_tree(
                np.arange(len(labels)),
                probs - labels,
                probs * (1 - probs),
                config.depth,
            )
        )
    return trees
