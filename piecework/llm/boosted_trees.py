"""Gradient-boosted trees for binary classification, with monotonic constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from piecework.llm.arrays import sigmoid

_NUM_BINS = 128
_L2_REGULARIZATION = 1.0
_MIN_LEAF_ROWS = 3
_MIN_SPLIT_WEIGHT = 0.1
# Subsample features per tree so that no prediction depends on a single threshold.
_FEATURE_FRACTION = 0.6


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as flat node arrays.

    A row moves from a node to ``children[node]``, or to ``children[node] + 1`` if its value for
    ``features[node]`` exceeds ``thresholds[node]``. Leaves point to themselves, so traversal can
    be vectorized over all rows and trees for a fixed ``depth`` steps.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int
    prior: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(rows, self.features[nodes], axis=1)
            nodes = self.children[nodes] + (values > self.thresholds[nodes])
        return sigmoid(self.prior + self.values[nodes].sum(axis=1))


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
    seed: int = 42,
) -> BoostedTrees:
    """Fit an ensemble by Newton boosting on the logistic loss, splitting at feature quantiles.

    ``monotone_constraints`` has one entry per feature: 1 makes the probability non-decreasing in
    that feature, -1 makes it non-increasing, and 0 leaves it unconstrained. With single-class
    training data the model always predicts that class; with no data it always predicts 1.
    """
    positive_rate = labels.mean() if len(labels) else 1.0
    if not 0 < positive_rate < 1:
        empty = np.zeros(0, np.int64)
        return BoostedTrees(
            empty, empty, empty, empty, empty, 0, np.inf if positive_rate else -np.inf
        )
    prior = float(np.log(positive_rate / (1 - positive_rate)))
    builder = _TreeBuilder(
        rows, labels, np.asarray(monotone_constraints), prior, learning_rate
    )
    rng = np.random.default_rng(seed)
    num_features = len(monotone_constraints)
    feature_masks = (
        rng.permutation(num_features) < _FEATURE_FRACTION * num_features
        for _ in range(trees)
    )
    roots = np.array(
        [builder.add_tree(depth, feature_mask) for feature_mask in feature_masks]
    )
    return BoostedTrees(roots, *map(np.array, zip(*builder.nodes)), depth, prior)


def _cuts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate split thresholds and their weights.

    Thresholds are the midpoints of gaps between distinct values, taken at the quantiles and at
    the widest gaps. A split's gain is weighted by its gap width, because a threshold that barely
    clears the positive training rows would reject unseen positives just beyond them.
    """
    unique_values = np.unique(values)
    quantiles = np.quantile(values, np.linspace(0, 1, _NUM_BINS // 2), method="lower")
    widest_gaps = np.argsort(np.diff(unique_values), kind="stable")[
        1 - _NUM_BINS // 2 :
    ]
    gap_indices = np.union1d(np.searchsorted(unique_values, quantiles), widest_gaps)
    gap_indices = gap_indices[gap_indices < len(unique_values) - 1]
    lower = unique_values[gap_indices]
    upper = unique_values[gap_indices + 1]
    weights = np.clip((upper - lower) / values.std(), _MIN_SPLIT_WEIGHT, 1)
    return (lower + upper) / 2, np.pad(weights, (0, _NUM_BINS - len(gap_indices)))


class _TreeBuilder:
    def __init__(
        self,
        rows: np.ndarray,
        labels: np.ndarray,
        monotone_constraints: np.ndarray,
        prior: float,
        learning_rate: float,
    ):
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self._labels = labels
        self._directions = monotone_constraints
        self._rate = learning_rate
        self._cuts, self._weights = zip(*map(_cuts, rows.T))
        self._bins = np.array(
            [np.searchsorted(c, column) for c, column in zip(self._cuts, rows.T)]
        )
        self._margins = np.full(len(labels), prior)
        self._usable = np.ones(len(monotone_constraints), bool)

    def add_tree(self, depth: int, feature_mask: np.ndarray) -> int:
        self._usable = feature_mask
        probs = sigmoid(self._margins)
        grad_stats = [self._labels - probs, probs * (1 - probs), np.ones(len(probs))]
        root = len(self.nodes)
        self.nodes.append(None)
        self._grow(
            root, np.arange(len(probs)), np.array(grad_stats), depth, (-np.inf, np.inf)
        )
        return root

    def _grow(
        self,
        node: int,
        row_indices: np.ndarray,
        grad_stats: np.ndarray,
        depth: int,
        bounds: tuple,
    ) -> None:
        """Build the subtree at ``node``, clipping leaves to ``bounds`` to enforce monotonicity."""
        split = self._best_split(row_indices, grad_stats, bounds) if depth else None
        if split is None:
            leaf_value = self._rate * _newton_step(grad_stats.sum(axis=1), bounds)[0]
            self.nodes[node] = (0, np.inf, node, leaf_value)
            self._margins[row_indices] += leaf_value
            return
        feature, split_bin, midpoint = split
        left_child = len(self.nodes)
        self.nodes[node] = (feature, self._cuts[feature][split_bin], left_child, 0.0)
        self.nodes += [None, None]
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        bounds_by_constraint = {
            1: (lower, upper),
            0: (bounds, bounds),
            -1: (upper, lower),
        }
        child_bounds = bounds_by_constraint[self._directions[feature]]
        goes_right = self._bins[feature, row_indices] > split_bin
        for side, mask in enumerate((~goes_right, goes_right)):
            self._grow(
                left_child + side,
                row_indices[mask],
                grad_stats[:, mask],
                depth - 1,
                child_bounds[side],
            )

    def _best_split(
        self, row_indices: np.ndarray, grad_stats: np.ndarray, bounds: tuple
    ) -> tuple[int, int, float] | None:
        bins = self._bins[:, row_indices]
        left = np.cumsum(
            [[np.bincount(b, s, _NUM_BINS) for b in bins] for s in grad_stats], axis=2
        )
        right = left[:, :, -1:] - left
        (left_step, left_gain), (right_step, right_gain) = _newton_step(
            left, bounds
        ), _newton_step(right, bounds)
        is_valid = self._usable[:, None] & (
            np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS
        )
        is_valid &= self._directions[:, None] * (right_step - left_step) >= 0
        gains = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0)
        feature, split_bin = np.unravel_index(
            np.argmax(gains * self._weights), gains.shape
        )
        if gains[feature, split_bin] <= 1e-6:
            return None
        return (
            feature,
            split_bin,
            (left_step[feature, split_bin] + right_step[feature, split_bin]) / 2,
        )


def _newton_step(grad_sums: np.ndarray, bounds: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Return the clipped Newton step and its gain, given summed negative gradients and Hessians."""
    neg_gradient = grad_sums[0]
    hessian = grad_sums[1] + _L2_REGULARIZATION
    step = np.clip(neg_gradient / hessian, *bounds)
    return step, neg_gradient * step - hessian * step**2 / 2
