"""Tests that compare operators with brute-force results, especially on skewed keys and heavily duplicated rows."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, spark_partition_id

from newsgauge.operators import sizing
from newsgauge.operators.batches import split_into_batches
from newsgauge.operators.profiling import histograms, numeric_summary
from newsgauge.operators.sequences import (
    with_lookback_columns,
    add_row_index,
    with_group_row_number,
    with_exclusive_prefix_sum,
)
from newsgauge.operators.series import backfill, ordered_series_window, rolling_mean
from newsgauge.operators.sizing import (
    broadcast_if_small,
    broadcast_aggregate_if_small,
    create_small_frame,
)
from tests.support import assert_rows, physical_plan, rows_of


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 6,000 rows, half of which share the same value."""
    return spark.range(6000, numPartitions=16).select(
        expr("IF(id % 2 = 0, 777, id)").alias("value")
    )


def test_row_index_is_ordered_and_spreads_duplicates_across_partitions(
    skewed, spark_conf
):
    # AQE would coalesce range partitions this small, hiding the original partition boundaries.
    with spark_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df, row_count = add_row_index(skewed, [desc("value")], "place")
    values = sorted((value for (value,) in skewed.collect()), reverse=True)
    assert row_count == 6000
    assert_rows(indexed_df.select("place", "value"), enumerate(values))
    max_partition_rows = (
        indexed_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < row_count / 4


def test_rows_are_numbered_within_groups(skewed):
    numbered_df = with_group_row_number(
        skewed.withColumn("low", col("value") < 1000), "low", ["value"], "place"
    )
    values = sorted(value for (value,) in skewed.collect())
    groups = {
        is_low: [value for value in values if (value < 1000) == is_low]
        for is_low in (True, False)
    }
    assert_rows(
        numbered_df,
        [
            (value, is_low, row_no)
            for is_low in groups
            for row_no, value in enumerate(groups[is_low], 1)
        ],
    )


def test_exclusive_prefix_sum_accumulates_across_partitions(spark):
    prefix_sum_df = with_exclusive_prefix_sum(spark.range(500), ["id"], "id", "before")
    assert_rows(prefix_sum_df, [(i, sum(range(i))) for i in range(500)])


@pytest.mark.parametrize("block_rows", [7, 8, 1000])
def test_lookback_columns_are_independent_of_block_size(spark, block_rows):
    lagged_df = with_lookback_columns(
        spark.range(50),
        "id",
        7,
        lambda window: {"back": lag("id", 7).over(window)},
        block_rows,
    )
    assert_rows(lagged_df, [(i, i - 7 if i >= 7 else None) for i in range(50)])


def test_quartiles_are_exact(skewed):
    values = np.array([value for (value,) in skewed.collect()], float)
    expected = [
        values.mean(),
        values.std(ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    ]
    summary_df = numeric_summary(skewed.select(col("value").cast("double")), ["value"])
    assert_rows(summary_df, [("value", 6000, *map(float, expected))])


def test_numeric_summary_handles_single_value_and_all_null_columns(spark):
    summary_df = numeric_summary(
        create_small_frame(spark, [(0.1, None)], "one double, none double"),
        ["one", "none"],
    )
    assert_rows(
        summary_df, [("one", 1, 0.1, None, *[0.1] * 5), ("none", 0, *[None] * 7)]
    )


def test_histogram_bin_edges(spark):
    df = create_small_frame(
        spark,
        [(0.0, 3.0, None), (4.0, 3.0, None)],
        "ends double, same double, none double",
    )
    assert_rows(
        histograms(df, {"ends": 4, "same": 2, "none": 2}),
        [
            ("ends", bin_no, float(bin_no), bin_no + 1.0, count)
            for bin_no, count in enumerate([1, 0, 0, 1])
        ]
        + [("same", 0, 2.5, 3.0, 0), ("same", 1, 3.0, 3.5, 2)],
    )


def test_rolling_mean_and_backfill_use_row_based_windows(spark):
    values = [None, 2.0, 4.0, None, 6.0]
    rows = [
        ("AA", date(2024, 1, 1) + timedelta(3 * step), value)
        for step, value in enumerate(values)
    ]
    window = ordered_series_window("day")
    result_df = create_small_frame(
        spark, rows, "country string, day date, x double"
    ).select(
        rolling_mean("x", window, 2),
        rolling_mean("x", window, 2, partial=True),
        rolling_mean("x", window, 2, skip=1),
        backfill("x", "day"),
        "day",
    )
    assert list(zip(*result_df.orderBy("day").collect()))[:4] == [
        (None, None, 3.0, None, None),
        (None, 2.0, 3.0, 4.0, 6.0),
        (None, None, None, 3.0, None),
        (2.0, 2.0, 4.0, 6.0, 6.0),
    ]


def test_batches_are_ordered_and_preserve_row_count(skewed):
    batches = [
        [value for (value,) in rows_of(batch)]
        for batch in split_into_batches(skewed, "value", 3)
    ]
    assert sum(map(len, batches)) == 6000
    assert all(
        max(earlier) < min(later) for earlier, later in zip(batches, batches[1:])
    )


def test_join_side_is_broadcast_only_within_size_limit(spark, spark_conf, monkeypatch):
    left_df = spark.range(10_000)
    right_df = spark.range(100_000)
    counts_df = right_df.groupBy((col("id") % 3).alias("id")).count()
    with spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in physical_plan(
            left_df.join(broadcast_if_small(right_df), "id")
        )
        monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 10_000)
        assert "Broadcast" not in physical_plan(
            left_df.join(broadcast_if_small(right_df), "id")
        )
        assert "Broadcast" in physical_plan(
            left_df.join(broadcast_aggregate_if_small(counts_df), "id")
        )
        assert "Broadcast" not in physical_plan(
            left_df.join(broadcast_aggregate_if_small(right_df), "id")
        )
