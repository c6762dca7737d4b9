"""Cross-validated grid search on a daily time series, with one task per sub-grid and fold."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    ntile,
    sort_array,
)

from newsgauge.functions.arrays import constant_array
from newsgauge.models.grids import Grid
from newsgauge.models.per_series import to_feature_matrix
from newsgauge.operators.metrics import regression_metrics
from newsgauge.operators.series import (
    SERIES_KEY,
    ordered_series_window,
    drop_short_series,
)
from newsgauge.settings import SEED


def _score_folds(
    df: DataFrame,
    date_col: str,
    feature_cols: Sequence[str],
    grid: Grid,
    tasks: Sequence[tuple[Grid, int]],
    seed: int,
) -> DataFrame:
    """For each (sub-grid, fold) in ``tasks``, fit every combination on the other folds and score it on that fold."""
    param_names = grid._fields

    def fit_and_predict(series: pa.Table) -> pa.Table:
        series = series.sort_by(date_col)
        subgrid, fold = tasks[series["task"][0].as_py()]
        x = to_feature_matrix(series, feature_cols)
        y = to_feature_matrix(series, ["y_real"])[:, 0]
        is_holdout = series["fold"].to_numpy() == fold
        param_sets, predictions = zip(
            *subgrid.predictions(x[~is_holdout], y[~is_holdout], x[is_holdout], seed)
        )
        param_columns = {
            name: pa.array(
                values, pa.string() if isinstance(values[0], str) else pa.int32()
            )
            for name, values in zip(param_names, zip(*param_sets))
        }
        return pa.table(
            {
                SERIES_KEY: pa.repeat(series[SERIES_KEY][0], len(param_sets)),
                **param_columns,
                "fold": np.full(len(param_sets), fold, np.int32),
                "y_pred": list(predictions),
                "y_real": [y[is_holdout]] * len(param_sets),
            }
        )

    fields = [
        f"{name} {'string' if isinstance(values[0], str) else 'int'}"
        for name, values in zip(param_names, grid)
    ]
    schema = f"{SERIES_KEY} string, {', '.join(fields)}, fold int, y_pred array<double>, y_real array<double>"
    task = explode(constant_array(range(len(tasks)), "int")).alias("task")
    replicated_df = df.select(
        SERIES_KEY, date_col, *feature_cols, "y_real", "fold", task
    )
    results = (
        replicated_df.repartitionById(max(1, len(tasks)), "task")
        .groupBy("task", SERIES_KEY)
        .applyInArrow(fit_and_predict, schema)
    )
    keys = [SERIES_KEY, *param_names, "fold"]
    return regression_metrics(
        results.select(*keys, inline(arrays_zip("y_pred", "y_real"))), keys
    )


def _fold_mean(metric_col: str) -> Column:
    """Average a metric over folds, summing in sorted order so that equivalent models tie in every run."""
    return aggregate(
        sort_array(collect_list(metric_col)), lit(0.0), lambda acc, x: acc + x
    ) / count("*")


def cross_validate(
    df: DataFrame,
    date_col: str,
    feature_cols: Sequence[str],
    grid: Grid,
    k: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Return ``cv_mse`` and ``cv_mae`` per series and parameter combination, using k-fold cross-validation.

    Folds are consecutive date ranges of the 'train' split, and earlier folds get any remaining rows.
    Series with fewer than ``k`` training rows are dropped.
    """
    train_df = drop_short_series(df.filter("split = 'train'"), k - 1)
    folds_df = train_df.withColumn(
        "fold", ntile(k).over(ordered_series_window(date_col))
    )
    scores = _score_folds(
        folds_df,
        date_col,
        feature_cols,
        grid,
        list(product(grid.parts(), range(1, k + 1))),
        seed,
    )
    return scores.groupBy(SERIES_KEY, *grid._fields).agg(
        _fold_mean("mse").alias("cv_mse"), _fold_mean("mae").alias("cv_mae")
    )


def refit_and_test(
    df: DataFrame,
    date_col: str,
    feature_cols: Sequence[str],
    grid: Grid,
    selected: Sequence[Grid],
    seed: int = SEED,
) -> DataFrame:
    """Refit each ``selected`` single-combination sub-grid on the 'train' split and score it on the 'test' split."""
    folds_df = df.withColumn("fold", (col("split") == "test").cast("int"))
    return _score_folds(
        folds_df,
        date_col,
        feature_cols,
        grid,
        [(subgrid, 1) for subgrid in sorted(set(selected))],
        seed,
    ).drop("fold")
