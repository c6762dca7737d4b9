"""Helpers for fitting a small model to each country's time series in parallel."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.types import StructType

from newsgauge.operators.series import SERIES_KEY

# There are a few hundred countries at most, so more tasks than this would be empty.
_MAX_TASKS = 512
_TASKS_PER_CORE = 2
_MODEL_DECIMALS = 9


def apply_per_series(
    df: DataFrame,
    date_col: str,
    fit: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``fit`` to each series, sorted by date. A series has at most one row per calendar day."""
    # Series are small but slow to fit, and adaptive query execution would coalesce them into one task.
    num_tasks = min(
        _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism, _MAX_TASKS
    )
    partitioned_df = df.withColumn(
        "_task", pmod(F.hash(SERIES_KEY), num_tasks)
    ).repartitionById(num_tasks, "_task")
    groups = partitioned_df.groupBy("_task", SERIES_KEY)
    return groups.applyInArrow(
        lambda series: fit(series.drop_columns("_task").sort_by(date_col)), schema
    )


def to_feature_matrix(series: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert the columns to an array of shape (rows, columns), raising ``ValueError`` on non-finite values.

    The last digits of a distributed sum depend on summation order. Values are rounded so that this
    floating-point noise cannot affect split selection, which keeps predictions reproducible.
    """
    values = np.column_stack(
        [series[name].to_numpy().astype(float) for name in columns]
    )
    if not np.isfinite(values).all():
        raise ValueError("model inputs must be finite")
    return values.round(_MODEL_DECIMALS)
