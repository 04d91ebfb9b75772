"""Gradient-boosted trees with logistic loss, fitted on a bounded sample."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from aislewatch.llm.arrays import sigmoid

NUM_BINS = 64
L2_PENALTY = 1.0
MIN_GAIN = 1e-3

# (feature index, whether the feature must exceed the threshold, threshold)
Condition = tuple[int, bool, float]


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are plain floats."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values and ``bias`` sum to the log-odds of the positive class."""

    bias: float
    trees: tuple[Split | float, ...]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row."""
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.full(len(features), self.bias),
        )

    def paths(self) -> Iterator[tuple[Condition, ...]]:
        """Yield the conditions on the decision path to each non-root node."""
        stack = [(tree, ()) for tree in self.trees]
        while stack:
            node, path = stack.pop()
            if path:
                yield path
            if isinstance(node, Split):
                stack.append((node.low, (*path, (node.feature, False, node.threshold))))
                stack.append((node.high, (*path, (node.feature, True, node.threshold))))


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the positive-class log-odds, smoothed to be finite for single-class input and zero for empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float,
    share: float = 0.7,
    seed: int = 0,
) -> BoostedTrees:
    """Fit histogram-based trees by Newton boosting, subsampling a ``share`` of the rows and features per tree."""
    bias = prior_log_odds(labels)
    if len(np.unique(labels)) < 2:
        return BoostedTrees(bias, ())
    rng = np.random.default_rng(seed)
    bin_edges = [_compute_bin_edges(column) for column in features.T]
    bins = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, features.T, strict=True)
        ]
    )
    margins = np.full(len(labels), bias)
    fitted_trees = []

    def build_tree(rows: np.ndarray, max_depth: int) -> Split | float:
        best_split = (
            _find_best_split(
                bins[np.ix_(rows, feature_indices)], residuals[rows], hessians[rows]
            )
            if max_depth
            else None
        )
        if best_split is None:
            return float(
                rate * residuals[rows].sum() / (hessians[rows].sum() + L2_PENALTY)
            )
        feature = int(feature_indices[best_split[0]])
        is_low = bins[rows, feature] <= best_split[1]
        low_rows, high_rows = rows[is_low], rows[~is_low]
        threshold = (
            features[low_rows, feature].max() + features[high_rows, feature].min()
        ) / 2
        return Split(
            feature,
            float(threshold),
            build_tree(low_rows, max_depth - 1),
            build_tree(high_rows, max_depth - 1),
        )

    for _ in range(trees):
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        feature_indices = rng.permutation(features.shape[1])[
            : int(np.ceil(share * features.shape[1]))
        ]
        fitted_trees.append(
            build_tree(np.flatnonzero(rng.random(len(labels)) < share), depth)
        )
        margins += _predict_tree(fitted_trees[-1], features)
    return BoostedTrees(bias, tuple(fitted_trees))


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(node, Split):
        return node
    is_high = features[:, node.feature] > node.threshold
    return np.where(
        is_high, _predict_tree(node.high, features), _predict_tree(node.low, features)
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile bin edges for dense ranges with equal-width bin edges for sparse ranges."""
    fractions = np.linspace(0, 1, NUM_BINS // 2, endpoint=False)
    return np.unique(
        [np.quantile(values, fractions), values.min() + fractions * np.ptp(values)]
    )


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, int] | None:
    """Return the column and last low-side bin of the highest-gain split, or None if no gain exceeds ``MIN_GAIN``."""
    num_cols = bins.shape[1]
    flat_bins = (bins + NUM_BINS * np.arange(num_cols)).ravel()

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(flat_bins, np.repeat(weights, num_cols), NUM_BINS * num_cols)
            .reshape(num_cols, NUM_BINS)
            .cumsum(axis=1)
        )

    low_residual = cumulative_histogram(residuals)
    low_hessian = cumulative_histogram(hessians)
    total_residual = residuals.sum()
    total_hessian = hessians.sum()
    gains = (
        low_residual**2 / (low_hessian + L2_PENALTY)
        + (total_residual - low_residual) ** 2
        / (total_hessian - low_hessian + L2_PENALTY)
        - total_residual**2 / (total_hessian + L2_PENALTY)
    )
    return divmod(int(gains.argmax()), NUM_BINS) if gains.max() > MIN_GAIN else None
