"""Test the task-local decision tree implementation against a brute-force recursive reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsgauge.models.country_forests import ForestSettings
from newsgauge.models.grids import BoostingGrid, ForestGrid
from newsgauge.models.trees import TreeGrower


def sample(seed: int, num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate regression data with three features: continuous, discrete (many ties) and constant."""
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [rng.normal(size=num_rows), rng.integers(3, size=num_rows), np.ones(num_rows)]
    )
    return x, x[:, 0] + x[:, 1] + rng.normal(size=num_rows)


def fit_reference_tree(
    x, y, weights, max_depth, min_split=2, min_leaf=1, min_gain=0.0
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return each row's fitted value."""

    def weighted_sse(mask):
        return (
            weights[mask] * (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        ).sum()

    splits = [
        column <= threshold for column in x.T for threshold in np.unique(column)[:-1]
    ]
    splits = [left for left in splits if min(left.sum(), (~left).sum()) >= min_leaf]
    fitted = np.full(len(y), np.average(y, weights=weights))
    if max_depth and splits and len(y) >= min_split:
        left = min(splits, key=lambda left: weighted_sse(left) + weighted_sse(~left))
        if (
            weighted_sse(slice(None)) - weighted_sse(left) - weighted_sse(~left)
            >= min_gain
        ):
            for mask in (left, ~left):
                fitted[mask] = fit_reference_tree(
                    x[mask],
                    y[mask],
                    weights[mask],
                    max_depth - 1,
                    min_split,
                    min_leaf,
                    min_gain,
                )
    return fitted


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    rows=st.integers(1, 40),
    max_depth=st.integers(0, 4),
    limits=st.tuples(
        st.integers(2, 12), st.integers(1, 4), st.sampled_from([0.0, 1.5])
    ),
    bootstrap=st.booleans(),
)
def test_trees_match_reference_implementation(seed, rows, max_depth, limits, bootstrap):
    x, y = sample(seed, rows)
    weights = np.random.default_rng(seed).multinomial(
        rows, np.full(rows, 1 / rows), size=3
    )
    weights = weights if bootstrap else weights > 0
    trees = TreeGrower(x).grow(
        y,
        weights,
        lambda num_nodes: np.tile([2, 0, 1], (num_nodes, 1)),
        max_depth,
        *limits,
    )
    for y_pred, tree_weights in zip(trees.predict(x), weights.astype(float)):
        in_bag = tree_weights > 0
        expected = fit_reference_tree(
            x[in_bag], y[in_bag], tree_weights[in_bag], max_depth or 99, *limits
        )
        assert y_pred[in_bag] == pytest.approx(expected)


def test_fully_grown_tree_fits_large_training_set_exactly():
    x, y = sample(1, 10_000)
    tree = TreeGrower(x).grow(
        y, np.ones((1, len(y)), bool), lambda _: np.array([[0, 1, 2]])
    )
    assert tree.predict(x)[0] == pytest.approx(y, abs=1e-5)


def test_forest_respects_max_depth_and_min_leaf_and_split_sizes():
    forest = ForestSettings(50, 4, 30, 6).grow(*sample(2, 200), seed=1)
    assert forest.depth.max() == 4
    assert forest.rows.min() >= 6
    assert forest.rows[forest.left >= 0].min() >= 30


def test_pruning_matches_growing_with_stricter_limits():
    x, y = sample(3, 150)
    pruned_forest = ForestSettings(20, 0, 10, 4).grow(x[:, :1], y, 1).pruned(3, 30)
    constrained_forest = ForestSettings(20, 3, 30, 4).grow(x[:, :1], y, 1)
    assert pruned_forest.predict(x[:, :1]) == pytest.approx(
        constrained_forest.predict(x[:, :1])
    )


def test_boosting_matches_reference_implementation():
    x, y = sample(4, 40)
    grid = BoostingGrid((2, 5), (2,), (10, 30), (100,), (100,), (0, 30))
    for (
        num_trees,
        max_depth,
        learning_rate_pct,
        _,
        _,
        min_gain_tenths,
    ), y_pred in grid.predictions(x, y, x, seed=1):
        expected = np.full(len(y), y.mean())
        for _ in range(num_trees):
            expected += (
                learning_rate_pct
                / 100
                * fit_reference_tree(
                    x,
                    y - expected,
                    np.ones(len(y)),
                    max_depth,
                    min_gain=min_gain_tenths / 10,
                )
            )
        assert y_pred == pytest.approx(expected)


@pytest.mark.parametrize("grid, size", [(ForestGrid(), 1260), (BoostingGrid(), 1728)])
def test_subgrid_sizes_sum_to_full_grid_size(grid, size):
    assert (
        sum(
            np.prod([len(values) for values in subgrid])
            for subgrid in set(grid.parts())
        )
        == size
    )
