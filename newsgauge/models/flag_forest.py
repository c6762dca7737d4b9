"""Random forest regression on sparse binary flags, trained with one Spark aggregation per tree level.

Spark ML's random forest densifies every row and scans all of its flags, although only a few per
thousand are set. A split on a binary flag depends only on the sums over the rows that set it and over
the whole node, so this implementation scans only the set flags. Each task computes partial sums for
all trees at once, Spark merges them, and only the best splits are collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    first,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from newsgauge.functions.measures import TOLERANCE
from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.operators.sizing import repartition_if_small
from newsgauge.settings import SEED

# Sentinel flag that no row sets. Marks nodes that do not split, and the row holding a node's totals.
_NO_FLAG = -1
# Fraction of the flags sampled as split candidates at each node.
_FEATURE_SUBSET_FRACTION = 1 / 3
# Lookup table of bootstrap weights: 2**10 equally likely values approximating Poisson(1).
_DRAW_BITS = 10
_POISSON_COUNTS = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(10)]),
    (np.arange(1 << _DRAW_BITS) + 0.5) / (1 << _DRAW_BITS),
)
_ROW_BATCH_SIZE = 5000


def _explode_flags(flag_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-row flag lists into parallel arrays of row indices and flags."""
    return (
        pc.list_parent_indices(flag_lists).to_numpy(),
        flag_lists.flatten().to_numpy(),
    )


@dataclass(frozen=True)
class FlagForest:
    """A forest stored as arrays of shape (trees, nodes).

    The root is node 1. A row moves from node n to 2n + 1 if it sets n's split flag, otherwise to 2n.
    """

    split_flags: np.ndarray
    values: np.ndarray
    gains: np.ndarray

    def nodes_reached(self, flag_lists: pa.Array, depth: int) -> np.ndarray:
        """Return the node each row reaches at ``depth``, as an array of shape (rows, trees)."""
        row_indices, flags = _explode_flags(flag_lists)
        used_flags, flag_columns = np.unique(self.split_flags, return_inverse=True)
        is_set = np.zeros((len(flag_lists), len(used_flags)), bool)
        is_used = np.isin(flags, used_flags)
        is_set[row_indices[is_used], np.searchsorted(used_flags, flags[is_used])] = True
        row_offsets = np.arange(len(flag_lists))[:, None] * len(used_flags)
        tree_offsets = np.arange(len(self.values)) * self.values.shape[1]
        nodes = np.ones((len(flag_lists), len(self.values)), np.int64)
        for _ in range(depth):
            nodes += nodes + is_set.take(
                row_offsets + flag_columns.take(tree_offsets + nodes)
            )
        return nodes

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``y_pred``, the mean tree prediction for each row's ``flags``, without a shuffle."""
        depth = self.values.shape[1].bit_length() - 2
        # Skip trees with an empty bootstrap sample, which have no values.
        fitted_trees = np.flatnonzero(np.isfinite(self.values[:, 2]))

        @arrow_udf("double")
        def sum_predictions(flag_lists: pa.Array) -> pa.Array:
            totals = np.zeros(len(flag_lists))
            for start in range(0, len(flag_lists), _ROW_BATCH_SIZE):
                batch_slice = slice(start, start + _ROW_BATCH_SIZE)
                leaves = self.nodes_reached(flag_lists[batch_slice], depth)
                totals[batch_slice] = sum(
                    self.values[tree].take(leaves[:, tree]) for tree in fitted_trees
                )
            return pc.if_else(flag_lists.is_valid(), totals, None)

        return df.withColumn(
            "y_pred", try_divide(sum_predictions("flags"), lit(len(fitted_trees)))
        )

    def importances(self, flag_count: int) -> list[float]:
        """Return each flag's fraction of the total reduction in squared error; all 0 if no tree splits."""
        is_split = self.split_flags != _NO_FLAG
        total_gains = np.bincount(
            self.split_flags[is_split], self.gains[is_split], flag_count
        )
        return (total_gains / (total_gains.sum() or 1)).tolist()


def prepare_training_rows(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``flags`` (the set flag indices), ``y_real`` and a ``row_id`` that seeds bootstrap sampling.

    ``row_id`` is a hash of the unique ``key``, so the forest does not depend on the input partitioning.
    """
    return checkpoint_frame(
        repartition_if_small(
            df.select("flags", "y_real", xxhash64(key).alias("row_id"))
        )
    )


def _compute_partial_split_stats(
    bagged_df: DataFrame, forest: FlagForest, level: int
) -> DataFrame:
    """Compute per-task sums for each ``tree``, ``node`` and set ``flag`` at the given level.

    ``weight`` is the sum of the bootstrap weights and ``total`` is the weighted sum of the targets.
    """
    num_trees = len(forest.values)
    num_nodes = 1 << level

    def accumulate_batch(batch: pa.RecordBatch, sums: dict[int, np.ndarray]) -> None:
        hashes = (
            batch["draws"].flatten().to_numpy().view(np.uint32).reshape(-1, num_trees)
        )
        node_indices = (
            forest.nodes_reached(batch["flags"], level)
            + (np.arange(num_trees) - 1) * num_nodes
        )
        # Pack weight and total into a complex number to accumulate both in one pass.
        stats = (
            _POISSON_COUNTS.take(hashes >> 32 - _DRAW_BITS)
            * (1 + 1j * batch["y_real"].to_numpy())[:, None]
        )
        np.add.at(sums[_NO_FLAG], node_indices.ravel(), stats.ravel())
        row_indices, flags = _explode_flags(batch["flags"])
        order = np.argsort(flags, kind="stable")
        unique_flags, starts = np.unique(flags[order], return_index=True)
        for flag, flag_rows in zip(
            unique_flags.tolist(), np.split(row_indices[order], starts[1:])
        ):
            np.add.at(
                sums[flag],
                node_indices.take(flag_rows, axis=0).ravel(),
                stats.take(flag_rows, axis=0).ravel(),
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(num_trees * num_nodes, complex))
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                accumulate_batch(batch[start : start + _ROW_BATCH_SIZE], sums)
        flags = np.array(list(sums), np.int32)
        stats = np.array(list(sums.values())).reshape(-1, num_trees, num_nodes)
        for offset in range(num_nodes):
            flag_indices, tree = np.nonzero(stats[:, :, offset])
            node_stats = stats[flag_indices, tree, offset]
            node = np.full(len(tree), num_nodes + offset, np.int32)
            keys = {
                "tree": tree.astype(np.int32),
                "node": node,
                "flag": flags[flag_indices],
            }
            yield pa.record_batch(
                {
                    **keys,
                    "weight": node_stats.real.astype(np.int64),
                    "total": node_stats.imag,
                }
            )

    return bagged_df.mapInArrow(
        aggregate_partition, "tree int, node int, flag int, weight bigint, total double"
    )


def _best_splits(partial_stats: DataFrame, seed: int) -> DataFrame:
    """Return each non-empty node's best split flag, its gain, and the target means without and with the flag."""
    flag = col("flag")
    weight = col("weight")
    total = col("total")
    # The hash is uniform over the signed 32-bit integers.
    is_candidate = F.hash(lit(seed), "tree", "node", "flag") < int(
        (_FEATURE_SUBSET_FRACTION - 0.5) * 2**32
    )
    candidates = partial_stats.filter((flag == _NO_FLAG) | is_candidate)
    sums = candidates.groupBy("tree", "node", "flag").agg(
        F.sum(weight).alias("weight"), F.sum(total).alias("total")
    )
    # A node has at most one row per flag, and its totals row (_NO_FLAG) sorts first.
    node_window = Window.partitionBy("tree", "node").orderBy("flag")
    unset_weight = first(weight).over(node_window) - weight
    unset_total = first(total).over(node_window) - total
    split_stats = sums.withColumns(
        {
            "mean_with": total / weight,
            "mean_without": coalesce(
                try_divide(unset_total, unset_weight), total / weight
            ),
            "balance": weight.cast("double") * unset_weight / (weight + unset_weight),
        }
    )
    mean_diff = F.abs(col("mean_with") - col("mean_without"))
    valid_splits = split_stats.filter((flag == _NO_FLAG) | (mean_diff > TOLERANCE))
    # Compare gains in single precision so that rounding errors from summation order do not break ties.
    gain = col("balance") * mean_diff * mean_diff
    split = struct(
        gain.cast("float").alias("rounded"),
        "flag",
        gain.alias("gain"),
        "mean_without",
        "mean_with",
    )
    best = valid_splits.groupBy("tree", "node").agg(F.max(split).alias("best"))
    return best.select("tree", "node", "best.*").drop("rounded")


def fit_flag_forest(
    df: DataFrame, trees: int = 100, max_depth: int = 5, seed: int = SEED
) -> FlagForest:
    """Fit a forest to the output of ``prepare_training_rows``.

    A node with no valid split among its candidate flags retries with a new sample at the next level.
    """
    shape = (trees, 2 << max_depth)
    forest = FlagForest(
        np.full(shape, _NO_FLAG), np.full(shape, np.nan), np.zeros(shape)
    )
    hashes = ", ".join(f"hash({seed:d}, row_id, {tree})" for tree in range(trees))
    bags = df.dropna(subset=["flags"]).selectExpr(
        "flags", "zeroifnull(y_real) AS y_real", f"array({hashes}) AS draws"
    )
    for level in range(max_depth):
        # Collects only one row per node at this level.
        for tree, node, flag, gain, *means in _best_splits(
            _compute_partial_split_stats(bags, forest, level), seed
        ).collect():
            forest.split_flags[tree, node], forest.gains[tree, node] = flag, gain
            forest.values[tree, 2 * node : 2 * node + 2] = means
    return forest
