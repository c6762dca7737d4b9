"""Operators on daily time series: DataFrames with at most one row per ``country`` and day.

Series length is bounded by the date range regardless of feed size, so a window partitioned by
country is safe here. Offsets count rows, not days: a day without news has no row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    first,
    lag,
    last,
    lit,
    ln,
    map_from_arrays,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from newsgauge.functions.measures import TOLERANCE, time_split_label

SERIES_KEY = "country"
# Two-sided 95% critical value of the standard normal distribution.
_Z_95 = 1.96


def series_window() -> WindowSpec:
    """Return a window over all rows of a series."""
    return Window.partitionBy(SERIES_KEY)


def ordered_series_window(date_col: str) -> WindowSpec:
    """Return a window over a series, ordered by ``date_col``."""
    return series_window().orderBy(date_col)


def rolling_mean(
    value_col: str,
    window: WindowSpec,
    window_size: int,
    skip: int = 0,
    partial: bool = False,
) -> Column:
    """Return the mean of ``window_size`` values ending ``skip`` rows before the current row.

    The result is null if any value is missing; with ``partial``, one non-null value is enough.
    """
    rolling_window = window.rowsBetween(1 - window_size - skip, -skip)
    mean = avg(value_col).over(rolling_window)
    return (
        mean
        if partial
        else when(count(value_col).over(rolling_window) == window_size, mean)
    )


def backfill(value_col: str, date_col: str) -> Column:
    """Fill nulls with the next non-null value in the series."""
    reverse_window = (
        series_window()
        .orderBy(desc(date_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return last(value_col, ignorenulls=True).over(reverse_window)


def zero_tiny_values(df: DataFrame) -> DataFrame:
    """Set values within ``TOLERANCE`` of zero to zero in every double column, removing rounding noise."""
    return df.selectExpr(
        *(
            (
                f"IF(abs(`{name}`) <= {TOLERANCE}, 0D, `{name}`) AS `{name}`"
                if dtype == "double"
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )


def drop_short_series(df: DataFrame, length_threshold: int) -> DataFrame:
    """Keep only the series with more than ``length_threshold`` rows."""
    length = count("*").over(series_window())
    return (
        df.withColumn("_length", length)
        .filter(col("_length") > length_threshold)
        .drop("_length")
    )


def with_time_split(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``split``: 'test' for the latest 20% of each series, rounded up, otherwise 'train'."""
    position = row_number().over(ordered_series_window(date_col)) - 1
    return df.withColumn(
        "split", time_split_label(position, count("*").over(series_window()))
    )


def with_remaining_row_count(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``rows_left``: the number of following rows in the series, 0 on its last row."""
    remaining = count("*").over(series_window()) - row_number().over(
        ordered_series_window(date_col)
    )
    return df.withColumn("rows_left", remaining.cast("int"))


def build_future_rows(df: DataFrame, date_col: str, horizon: int) -> DataFrame:
    """Repeat each series' last row for the next ``horizon`` days, numbered in ``step_no``."""
    last_rows = (
        with_remaining_row_count(df, date_col).filter("rows_left = 0").drop("rows_left")
    )
    future_rows = last_rows.withColumn(
        "step_no", explode(sequence(lit(1), lit(horizon)))
    )
    return future_rows.withColumn(date_col, date_add(date_col, "step_no"))


def with_log_differences(df: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Add ``log_value``, its first difference ``log_diff``, and the series' ``first_log``.

    The logarithm is null unless the value exceeds ``TOLERANCE``.
    """
    window = ordered_series_window(date_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumn(
        "log_value", when(col(value_col) > TOLERANCE, ln(value_col))
    ).withColumns(
        {
            "log_diff": col("log_value") - lag("log_value").over(window),
            "first_log": first("log_value", ignorenulls=True).over(full_window),
        }
    )


def running_sum(value_col: str, date_col: str) -> Column:
    """Return the series' cumulative sum including the current row, or 0 if all values so far are null."""
    running_window = ordered_series_window(date_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return coalesce(F.sum(value_col).over(running_window), lit(0.0))


def significance_bound(sample_size_col: str) -> Column:
    """Return the 95% significance threshold for the magnitude of a correlation at the given sample size."""
    return _Z_95 / sqrt(sample_size_col)


def autocorrelation(
    df: DataFrame, date_col: str, value_col: str, lags: Sequence[int]
) -> DataFrame:
    """Compute each series' autocorrelation at the given lags, after dropping nulls.

    Series that are constant, or no longer than the largest lag, are omitted.
    """
    full_window = series_window()
    window = ordered_series_window(date_col)
    centred = df.dropna(subset=value_col).select(
        SERIES_KEY,
        date_col,
        (col(value_col) - avg(value_col).over(full_window)).alias("deviation"),
        count("*").over(full_window).alias("point_count"),
        (F.max(value_col).over(full_window) - F.min(value_col).over(full_window)).alias(
            "spread"
        ),
    )
    eligible = centred.filter(
        (col("point_count") > max(lags)) & (col("spread") > TOLERANCE)
    )
    lag_map = map_from_arrays(
        lit(list(lags)), array(*(lag("deviation", k).over(window) for k in lags))
    )
    pairs = eligible.withColumn("earlier", lag_map).select(
        SERIES_KEY,
        "point_count",
        "deviation",
        explode("earlier").alias("lag_no", "partner"),
    )
    deviation = col("deviation")
    return pairs.groupBy(SERIES_KEY, "lag_no", "point_count").agg(
        try_divide(
            F.sum(deviation * col("partner")), F.sum(deviation * deviation)
        ).alias("autocorrelation")
    )
