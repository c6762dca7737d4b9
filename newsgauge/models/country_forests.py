"""Train and apply one random forest regressor per country in a single Spark stage."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from newsgauge.models.per_series import apply_per_series, to_feature_matrix
from newsgauge.models.trees import TreeGrower, Trees, sample_subsets
from newsgauge.settings import SEED

# Each strategy maps the total feature count to the number of features considered per split.
FEATURE_SUBSET_STRATEGIES = {
    "all": float,
    "onethird": lambda count: math.ceil(count / 3),
    "sqrt": math.sqrt,
    "log2": math.log2,
}


class ForestSettings(NamedTuple):
    """Random forest hyperparameters. ``max_depth=0`` is unlimited; ``min_split`` and ``min_leaf`` are row counts."""

    trees: int = 100
    max_depth: int = 0
    min_split: int = 2
    min_leaf: int = 1
    feature_rule: str = "all"

    def grow(self, x: np.ndarray, y: np.ndarray, seed: int) -> Trees:
        """Fit the forest, training each tree on its own bootstrap sample."""
        rng = np.random.default_rng(seed)
        n_rows, n_features = x.shape
        features_per_split = max(
            1, int(FEATURE_SUBSET_STRATEGIES[self.feature_rule](n_features))
        )
        return TreeGrower(x).grow(
            y,
            rng.multinomial(n_rows, np.full(n_rows, 1 / n_rows), size=self.trees),
            lambda n_nodes: sample_subsets(
                rng, n_nodes, n_features, features_per_split
            ),
            self.max_depth,
            self.min_split,
            self.min_leaf,
        )


def predict_per_country(
    df: DataFrame,
    date_col: str,
    feature_cols: Sequence[str],
    settings: ForestSettings,
    seed: int = SEED,
    lag_col: str | None = None,
) -> DataFrame:
    """Fit each country's forest to ``y_real`` on its 'train' rows and add ``y_pred`` to all its rows.

    If ``lag_col`` is set, forecast recursively: each 'future' row after the first uses the previous
    day's prediction for that feature. If a country's fit fails, its rows are kept with a null
    ``y_pred`` and the error in ``failure``, so other countries are unaffected.
    """
    feature_cols = list(feature_cols)

    def fit_predict(series: pa.Table) -> pa.Table:
        split = series["split"].to_numpy()
        x = to_feature_matrix(series, feature_cols)
        train = series.filter(split == "train")
        forest = settings.grow(
            x[split == "train"], to_feature_matrix(train, ["y_real"])[:, 0], seed
        )
        y_train = train["y_real"].to_numpy()

        def predict(inputs: np.ndarray) -> np.ndarray:
            return (
                forest.predict(inputs).mean(axis=0).clip(y_train.min(), y_train.max())
            )

        y_pred = predict(x)
        if lag_col:
            lag_values = series[lag_col].to_numpy().copy()
            for step in np.flatnonzero(split == "future")[1:]:
                lag_values[step] = x[step, feature_cols.index(lag_col)] = y_pred[
                    step - 1
                ]
                y_pred[step] = predict(x[[step]])[0]
            series = series.set_column(
                series.column_names.index(lag_col), lag_col, [lag_values]
            )
        return series.append_column("y_pred", [y_pred])

    def try_fit_predict(series: pa.Table) -> pa.Table:
        try:
            with np.errstate(over="raise", invalid="raise"):
                series, failure = fit_predict(series), None
        except (ArithmeticError, ValueError) as error:
            series, failure = series.append_column(
                "y_pred", pa.nulls(len(series), pa.float64())
            ), repr(error)
        return series.append_column(
            "failure", pa.repeat(pa.scalar(failure, pa.string()), len(series))
        )

    schema = (
        StructType(df.schema.fields.copy())
        .add("y_pred", "double")
        .add("failure", "string")
    )
    return apply_per_series(df, date_col, try_fit_predict, schema)
