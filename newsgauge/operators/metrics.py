"""Regression metrics as aggregate expressions, so that any number of models can be evaluated in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when


def metric_aggregates(condition: Column | None = None) -> dict[str, Column]:
    """Return the aggregates ``rows``, ``mse``, ``rmse``, ``mae`` and ``r2`` for ``y_pred`` against ``y_real``.

    Only rows that have both values and satisfy ``condition`` are included. R2 is null when the
    actual values are constant.
    """
    predicted = col("y_pred")
    actual = when(
        (
            predicted.isNotNull()
            if condition is None
            else predicted.isNotNull() & condition
        ),
        col("y_real"),
    )
    error = predicted - actual
    mse = avg(error * error)
    return {
        "rows": count(actual),
        "mse": mse,
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "r2": when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))),
    }


def regression_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``metric_aggregates`` for each group."""
    return df.groupBy(*keys).agg(
        *(metric.alias(name) for name, metric in metric_aggregates().items())
    )
