"""Exact column profiling. Counts are pre-aggregated before the shuffle, so frequent values cause no skew."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched, combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from newsgauge.functions.measures import zero_if_tiny
from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.operators.sequences import with_exclusive_prefix_sum
from newsgauge.operators.sizing import create_small_frame

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
_COLUMNS_PER_SCAN = 8


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``value_count`` for columns of the same type, including nulls."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("value_count")
    )


def _with_null_percent(profile: DataFrame) -> DataFrame:
    return profile.withColumn(
        "null_percent", try_divide(col("null_rows") * 100.0, col("total_rows"))
    )


def _add_placeholder_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a null placeholder row per column, so that a column without values still forms a group."""
    placeholders = create_small_frame(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``total_rows``, ``null_rows`` (null or empty) and ``null_percent`` for each string column."""
    null_count_exprs = [
        expr(f"count_if(coalesce(`{name}`, '') = '')").alias(name) for name in columns
    ]
    totals = df.agg(F.count("*").alias("total_rows"), *null_count_exprs)
    counts = totals.unpivot("total_rows", list(columns), "column_name", "null_rows")
    return _with_null_percent(counts.select("column_name", "total_rows", "null_rows"))


def null_and_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``null_counts`` metrics and exact ``distinct_values`` for columns of any type.

    Nulls and empty strings together count as one distinct value.
    """
    string_df = df.selectExpr(
        *(f"nullif(CAST(`{name}` AS string), '') AS `{name}`" for name in columns)
    )
    # Each scan reads only its own columns, which increases parallelism and reduces the values counted per task.
    counts = reduce(
        DataFrame.union,
        (
            value_counts(string_df, names)
            for names in batched(columns, _COLUMNS_PER_SCAN)
        ),
    )
    row_count = zeroifnull("value_count")
    profile = (
        _add_placeholder_rows(counts, columns)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(when(col("value").isNull(), row_count).otherwise(0)).alias(
                "null_rows"
            ),
            F.count("value_count").alias("distinct_values"),
        )
    )
    return _with_null_percent(profile).select(
        "column_name", "total_rows", "null_rows", "null_percent", "distinct_values"
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles of double columns.

    Spark's exact ``percentile`` collects all distinct values of a column in one task. Here they stay
    range-partitioned, and a prefix sum of the counts gives each value's positions in sort order.
    """
    value = col("value")
    count = col("value_count")
    counts = value_counts(df, columns).filter(value.isNotNull())
    ranked_df = with_exclusive_prefix_sum(
        counts, ["column_name", "value"], "value_count", "start"
    )
    totals = ranked_df.groupBy("column_name").agg(
        F.min("start").alias("origin"),
        F.sum(count).alias("size"),
        (F.sum(value * count) / F.sum(count)).alias("mean"),
    )
    # Safe to broadcast: one row per profiled column.
    joined_df = ranked_df.join(broadcast(totals), "column_name")
    start = col("start") - col("origin")
    size = col("size")

    def value_at(position):
        return F.max(when((start <= position) & (position < start + count), value))

    def quantile(probability):
        position = probability * (size - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    raw_sum_of_squares = F.sum(count * F.pow(value - col("mean"), 2))
    sum_of_squares = when(F.min(value) == F.max(value), 0.0).otherwise(
        raw_sum_of_squares
    )
    return (
        _add_placeholder_rows(joined_df, columns)
        .groupBy("column_name")
        .agg(
            zeroifnull(F.max(size)).alias("value_count"),
            F.max("mean").alias("mean_value"),
            sqrt(try_divide(sum_of_squares, F.max(size) - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            *(
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )


def approximate_quartiles(
    df: DataFrame, key: str, columns: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Estimate quartiles per key and double column, with a relative rank error of at most 1/``accuracy``."""
    probs = list(QUARTILES.values())
    sketches = [
        struct(
            F.count(name).alias("size"),
            percentile_approx(name, probs, accuracy).alias("at"),
        ).alias(name)
        for name in columns
    ]
    summaries = (
        df.groupBy(key)
        .agg(*sketches)
        .unpivot(key, list(columns), "column_name", "summary")
    )
    return summaries.filter("summary.size > 0").select(
        key,
        "column_name",
        col("summary.size").alias("value_count"),
        *(col("summary.at")[index].alias(name) for index, name in enumerate(QUARTILES)),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of non-null columns in a single aggregation.

    The correlation is null if either column is constant.
    """
    moments = df.selectExpr(
        "count(*) AS row_count",
        *(f"min({name}) < max({name}) AS varies_{name}" for name in columns),
        *(
            f"covar_pop({a}, {b}) AS covar_{a}_{b}"
            for a, b in combinations_with_replacement(sorted(columns), 2)
        ),
    )

    def build_pair_expr(a: str, b: str) -> str:
        pearson = f"try_divide(covar_{min(a, b)}_{max(a, b)}, sqrt(covar_{a}_{a} * covar_{b}_{b}))"
        clipped = (
            f"IF(varies_{a} AND varies_{b}, greatest(-1D, least(1D, {pearson})), NULL)"
        )
        return f"struct('{a}' AS column_a, '{b}' AS column_b, {clipped} AS correlation)"

    pair_exprs = ", ".join(build_pair_expr(a, b) for a, b in product(columns, columns))
    return moments.selectExpr(f"inline(array({pair_exprs}))", "row_count")


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute equal-width histograms of double columns with ``bins[column]`` bins each, including empty bins.

    The maximum value falls in the last bin. A constant column gets a range of width 1 around its value.
    """
    counts = checkpoint_frame(
        value_counts(df, list(bins)).filter(col("value").isNotNull())
    )
    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bins_by_column = map_from_arrays(lit(list(bins)), lit(list(bins.values())))
    ranges = counts.groupBy("column_name").agg(
        (F.min("value") - margin).alias("low"),
        ((F.max("value") + margin) - (F.min("value") - margin)).alias("span"),
        bins_by_column[col("column_name")].alias("bins"),
    )
    low = col("low")
    span = col("span")
    num_bins = col("bins")
    bin_index = least(floor((col("value") - low) * num_bins / span), num_bins - 1).cast(
        "int"
    )
    # Safe to broadcast: one row per histogram.
    binned_counts = (
        counts.join(broadcast(ranges), "column_name")
        .withColumn("bin_no", bin_index)
        .drop("value")
    )
    empty_bins = ranges.withColumn(
        "bin_no", explode(sequence(lit(0), num_bins - 1))
    ).withColumn("value_count", lit(0))
    return (
        binned_counts.unionByName(empty_bins)
        .groupBy(
            "column_name",
            "bin_no",
            zero_if_tiny(low + col("bin_no") * span / num_bins).alias("lower_edge"),
            zero_if_tiny(low + (col("bin_no") + 1) * span / num_bins).alias(
                "upper_edge"
            ),
        )
        .agg(F.sum("value_count").alias("value_count"))
    )
