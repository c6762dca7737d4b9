"""Regression trees for a single daily time series, trained within one Spark task.

Spark ML fits one large model across many tasks. The country jobs instead need thousands of models on
a few hundred rows each, and a minimum split size that Spark ML does not support. Spark therefore
distributes countries, hyperparameters and folds, and each task grows its trees with vectorised NumPy.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LEAF = -1
# Gains this small are rounding noise.
_MIN_GAIN = 1e-12
_TIE_FACTOR = 1 - 1e-7
# The fastest mode of ``take``, for indices that are known to be in range.
_UNCHECKED_INDEX_MODE = "wrap"


class Trees(NamedTuple):
    """Node arrays for multiple trees. Roots come first, and a right child directly follows its left sibling."""

    value: np.ndarray
    rows: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return each tree's predictions for ``x``, as an array of shape (trees, rows)."""
        node = np.repeat(np.flatnonzero(self.depth == 0)[:, None], len(x), axis=1)
        row_offsets = np.arange(len(x)) * x.shape[1]
        while (is_internal := (left := self.left.take(node)) != _LEAF).any():
            goes_right = x.take(
                row_offsets + self.feature.take(node)
            ) > self.threshold.take(node)
            node = np.where(is_internal, left + goes_right, node)
        return self.value[node]

    def pruned(self, max_depth: int, min_split: int) -> "Trees":
        """Return the trees pruned to stricter depth and split size limits. A ``max_depth`` of 0 is unlimited."""
        should_prune = (self.rows < min_split) | (self.depth >= (max_depth or np.inf))
        return self._replace(left=np.where(should_prune, _LEAF, self.left))


class TreeGrower:
    """Grows trees with exact least-squares splits on a matrix of shape (rows, features)."""

    def __init__(self, x: np.ndarray):
        self._x = x
        self._bits = len(x).bit_length()
        ranks = np.array([np.unique(column, return_inverse=True)[1] for column in x.T])
        self._rank_and_row = ranks << self._bits | np.arange(len(x))

    def grow(
        self,
        targets: np.ndarray,
        weights: np.ndarray,
        feature_sampler: Callable[[int], np.ndarray],
        max_depth: int = 0,
        min_split: int = 2,
        min_leaf: int = 1,
        min_gain: np.ndarray | float = 0.0,
    ) -> Trees:
        """Grow one tree per row of ``weights``, building all trees together level by level.

        ``weights`` holds each tree's sample counts or boolean sample mask. ``feature_sampler`` takes a
        node count and returns candidate feature indices, either one row per node or one shared row.
        ``targets`` and ``min_gain`` may be shared or given per tree.
        """
        min_gains = np.broadcast_to(np.maximum(min_gain, _MIN_GAIN), len(weights))
        # A split's gain is computed from the sum of the weighted residuals in its left child.
        targets = np.broadcast_to(targets, weights.shape).ravel()
        weighted_residuals = np.empty(weights.size)
        # State of the current level: each node's tree index and size, and the row indices grouped by node.
        tree = np.arange(len(weights))
        sizes = np.count_nonzero(weights, axis=1)
        rows = np.nonzero(weights)[1]
        levels, total_nodes = [], 0
        while num_nodes := len(tree):
            starts = sizes.cumsum() - sizes
            flat_indices = (tree * len(self._x)).repeat(sizes) + rows
            target = targets.take(flat_indices)
            weight = weights.take(flat_indices).astype(float)
            value = np.add.reduceat(weight * target, starts) / np.add.reduceat(
                weight, starts
            )
            feature = np.zeros(num_nodes, int)
            threshold = np.zeros(num_nodes)
            left = np.full(num_nodes, _LEAF)
            levels.append(
                (
                    value,
                    sizes,
                    np.full(num_nodes, len(levels)),
                    feature,
                    threshold,
                    left,
                )
            )
            total_nodes += num_nodes
            residual = target - value.repeat(sizes)
            can_split = np.add.reduceat(weight * residual**2, starts) >= min_gains[tree]
            can_split &= sizes >= max(min_split, 2 * min_leaf)
            if 0 < max_depth < len(levels) or not can_split.any():
                break
            weighted_residuals[flat_indices] = weight * residual
            rows = rows[can_split.repeat(sizes)]
            tree = tree[can_split]
            sizes = sizes[can_split]
            gain, feature[can_split], threshold[can_split], left_sizes, rows = (
                self._best_splits(
                    tree,
                    sizes,
                    rows,
                    feature_sampler(len(tree)),
                    weighted_residuals,
                    weights,
                    min_leaf,
                )
            )
            should_split = gain >= min_gains[tree]
            left[np.flatnonzero(can_split)[should_split]] = total_nodes + 2 * np.arange(
                should_split.sum()
            )
            rows = rows[should_split.repeat(sizes)]
            tree = tree[should_split].repeat(2)
            sizes = np.column_stack([left_sizes, sizes - left_sizes])[
                should_split
            ].ravel()
        return Trees(*map(np.concatenate, zip(*levels)))

    def _sorted_keys(
        self, sizes: np.ndarray, rows: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return bit-packed (node, rank, row) keys, sorted to order each node's rows by each candidate feature."""
        key_type = np.int32 if len(sizes) << 2 * self._bits < 1 << 31 else np.int64
        rank_and_row = self._rank_and_row.astype(key_type)
        if len(features) == 1:
            keys = rank_and_row[features[0]].take(
                rows, axis=1, mode=_UNCHECKED_INDEX_MODE
            )
        else:
            keys = rank_and_row.take(
                (features.T * len(self._x)).repeat(sizes, axis=1) + rows
            )
        keys |= (np.arange(len(sizes), dtype=key_type) << 2 * self._bits).repeat(sizes)
        keys.sort(axis=1)
        return keys

    def _best_splits(
        self, tree, sizes, rows, features, residuals, weights, min_leaf
    ) -> tuple[np.ndarray, ...]:
        """Find each node's best split from the weighted ``residuals``.

        Return the gains, features, thresholds, left child sizes, and row indices with each left child's first.
        """
        keys = self._sorted_keys(sizes, rows, features)
        row_mask = (1 << self._bits) - 1
        flat_indices = keys & row_mask
        flat_indices += (tree * len(self._x)).astype(keys.dtype).repeat(sizes)
        starts = sizes.cumsum() - sizes
        positions = np.arange(len(rows))
        num_left = positions + 1 - starts.repeat(sizes)
        num_right = sizes.repeat(sizes) - num_left
        meets_min_leaf = np.minimum(num_left, num_right) >= min_leaf
        if weights.dtype != bool:
            cum_weights = weights.take(flat_indices).cumsum(axis=1)
            ends = cum_weights[0, starts + sizes - 1]
            num_left = cum_weights - np.append(0, ends[:-1]).repeat(sizes)
            num_right = ends.repeat(sizes) - cum_weights
        # A node's weighted residuals sum to zero, so a single cumulative sum resets at every node boundary.
        gains = residuals.take(flat_indices, mode=_UNCHECKED_INDEX_MODE)
        np.square(gains.cumsum(axis=1, out=gains), out=gains)
        gains *= (
            meets_min_leaf
            * (num_left + num_right)
            / np.maximum(num_left * num_right, 1)
        )
        # Exclude splits between rows with the same feature value.
        gains.ravel()[:-1] *= (keys.ravel()[:-1] ^ keys.ravel()[1:]) > row_mask

        gain_by_position = gains.max(axis=0)
        best_gain = np.maximum.reduceat(gain_by_position, starts)
        # Ties are common in small nodes. Take the first split within tolerance so rounding error does not decide.
        tied_positions = np.flatnonzero(
            gain_by_position >= (best_gain * _TIE_FACTOR).repeat(sizes)
        )
        split_position = tied_positions[tied_positions.searchsorted(starts)]
        best_candidate = (
            gains.take(split_position, axis=1) >= best_gain * _TIE_FACTOR
        ).argmax(axis=0)
        feature = np.take_along_axis(features, best_candidate[:, None], axis=1)[:, 0]
        rows = (
            keys.take((best_candidate * len(rows)).repeat(sizes) + positions) & row_mask
        )
        lower = self._x[rows[split_position], feature]
        upper = self._x[rows[split_position + 1], feature]
        midpoint = lower / 2 + upper / 2
        return (
            best_gain,
            feature,
            np.where(midpoint < upper, midpoint, lower),
            split_position + 1 - starts,
            rows,
        )


def sample_subsets(
    rng: np.random.Generator, num_subsets: int, population: int, subset_size: int
) -> np.ndarray:
    """Return ``num_subsets`` random subsets of ``range(population)``, each in random order."""
    return rng.random((num_subsets, population)).argsort(axis=1)[:, :subset_size]
