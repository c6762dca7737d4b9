"""Hyperparameter grids that share training work across parameter combinations.

A grid lists the values of each hyperparameter. ``parts`` splits it into sub-grids that are each fitted
in one task, and ``predictions`` yields every combination in a sub-grid with its holdout predictions.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

from newsgauge.models.country_forests import ForestSettings
from newsgauge.models.trees import TreeGrower, sample_subsets


def _split_grid(grid: "Grid", param_names: Sequence[str]) -> list["Grid"]:
    combinations = product(*(getattr(grid, name) for name in param_names))
    return [
        grid._replace(**{name: (value,) for name, value in zip(param_names, values)})
        for values in combinations
    ]


class ForestGrid(NamedTuple):
    """Random forest hyperparameter grid, with 1,260 combinations by default. A ``max_depth`` of 0 is unlimited."""

    trees: tuple[int, ...] = (150, 200, 250, 300, 350)
    max_depth: tuple[int, ...] = (0, 1, 2, 3, 4, 5, 10)
    min_split: tuple[int, ...] = (10, 20, 30)
    min_leaf: tuple[int, ...] = (4, 5, 6, 7)
    feature_rule: tuple[str, ...] = ("all", "sqrt", "log2")

    def parts(self) -> list["ForestGrid"]:
        """Split the grid by feature rule and leaf size, the only parameters that affect a node's best split."""
        return _split_grid(self, ("feature_rule", "min_leaf"))

    def predictions(
        self, x: np.ndarray, y: np.ndarray, x_holdout: np.ndarray, seed: int
    ) -> Iterator[tuple]:
        """Yield each parameter combination with its holdout predictions.

        Only the largest forest is fitted. The others are derived by pruning it and taking its first trees.
        """
        (min_leaf,), (rule,) = self.min_leaf, self.feature_rule
        depth_limit = 0 if 0 in self.max_depth else max(self.max_depth)
        forest = ForestSettings(
            max(self.trees), depth_limit, min(self.min_split), min_leaf, rule
        ).grow(x, y, seed)
        for max_depth, min_split in product(self.max_depth, self.min_split):
            tree_predictions = forest.pruned(max_depth, min_split).predict(x_holdout)
            for num_trees in self.trees:
                yield (
                    num_trees,
                    max_depth,
                    min_split,
                    min_leaf,
                    rule,
                ), tree_predictions[:num_trees].mean(axis=0)


class BoostingGrid(NamedTuple):
    """Hyperparameter grid for gradient-boosted trees with squared loss, with 1,728 combinations by default.

    ``rows_pct`` and ``features_pct`` are per-tree subsampling rates. ``min_gain_tenths`` is the minimum
    reduction in the sum of squared errors required to split, in tenths.
    """

    trees: tuple[int, ...] = (100, 200, 300)
    max_depth: tuple[int, ...] = (3, 5, 7, 10)
    rate_pct: tuple[int, ...] = (1, 10, 20, 30)
    rows_pct: tuple[int, ...] = (60, 80, 100)
    features_pct: tuple[int, ...] = (60, 80, 100)
    min_gain_tenths: tuple[int, ...] = (0, 1, 2, 3)

    def parts(self) -> list["BoostingGrid"]:
        """Split the grid by depth and feature fraction so trees can share arrays, slowest sub-grids first."""
        return sorted(_split_grid(self, ("max_depth", "features_pct")), reverse=True)

    def predictions(
        self, x: np.ndarray, y: np.ndarray, x_holdout: np.ndarray, seed: int
    ) -> Iterator[tuple]:
        """Yield each parameter combination with its holdout predictions.

        All models are boosted together. Those with fewer trees are snapshots of earlier boosting rounds.
        """
        (max_depth,), (features_pct,) = self.max_depth, self.features_pct
        model_params = list(product(self.rate_pct, self.rows_pct, self.min_gain_tenths))
        rate_pct, rows_pct, min_gain_tenths = np.array(model_params).T
        num_rows, num_features = x.shape
        sample_mask = (
            np.arange(num_rows) < np.maximum(1, num_rows * rows_pct // 100)[:, None]
        )
        rng = np.random.default_rng(seed)
        grower = TreeGrower(x)
        x_all = np.vstack([x, x_holdout])
        y_pred = np.full((len(model_params), len(x_all)), y.mean())
        for num_trees in range(1, max(self.trees) + 1):
            # All models share the random draws, so a combination's score does not depend on the rest of the grid.
            sampled_features = sample_subsets(
                rng, 1, num_features, max(1, num_features * features_pct // 100)
            )
            new_trees = grower.grow(
                y - y_pred[:, :num_rows],
                sample_mask[:, rng.permutation(num_rows)],
                lambda _: sampled_features,
                max_depth,
                min_gain=min_gain_tenths / 10,
            )
            y_pred += rate_pct[:, None] / 100 * new_trees.predict(x_all)
            if num_trees in self.trees:
                for (rate, subsample, gain), holdout_pred in zip(
                    model_params, y_pred[:, num_rows:].copy()
                ):
                    yield (
                        num_trees,
                        max_depth,
                        rate,
                        subsample,
                        features_pct,
                        gain,
                    ), holdout_pred


Grid = ForestGrid | BoostingGrid
