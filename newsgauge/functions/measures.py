"""Numeric expressions: missing values, weighted means and alert thresholds."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    nanvl,
    shiftrightunsigned,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

# Differences within this tolerance are floating-point noise caused by summation order.
TOLERANCE = 1e-9


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so that they do not propagate into aggregates."""
    # x % inf is x for finite x and NaN otherwise; this evaluates an expensive ``value`` only once.
    return nanvl(try_mod(value, lit(math.inf)), lit(None))


def zero_if_tiny(value: Column) -> Column:
    """Replace values within ``TOLERANCE`` of zero with exactly zero."""
    return when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two sums, rounding near-zero results to zero. Return null if the denominator is zero."""
    return zero_if_tiny(try_divide(numerator, denominator))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Aggregate ``value_col`` into a mean weighted by ``weight_col``, or null if the weights sum to 0."""
    return safe_divide(F.sum(col(value_col) * col(weight_col)), F.sum(weight_col))


def alert_threshold(
    value: Column | str, depth: float, window: WindowSpec | None = None
) -> Column:
    """Compute ``mean - depth * (mean - min)`` as an aggregate, or over ``window`` if given."""
    mean, minimum = (
        agg.over(window) if window else agg for agg in (avg(value), F.min(value))
    )
    return mean - depth * (mean - minimum)


def is_below(value_col: str, threshold_col: str) -> Column:
    """Check whether the value is more than ``TOLERANCE`` below the threshold, so a constant series never alerts."""
    return col(threshold_col) - col(value_col) > TOLERANCE


def time_split_label(row_index: Column, row_count: Column) -> Column:
    """Label the last 20% of rows (rounded up) 'test' and the rest 'train'. ``row_index`` is zero-based."""
    return when((row_count - row_index - 1) * 5 < row_count, "test").otherwise("train")


def deterministic_uniform(seed: int, *key_cols: str) -> Column:
    """Hash the row's key to a uniform value in [0, 1), independent of partitioning and task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(1 << 53)
