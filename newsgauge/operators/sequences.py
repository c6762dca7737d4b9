"""Global row numbers, running totals and lags without a single-partition window.

The table is range-partitioned and sorted. Only one total per partition is collected to the driver;
their prefix sums give each partition its starting offset, so it can be processed independently.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from newsgauge.functions.arrays import constant_array
from newsgauge.operators.reuse import cached, checkpoint_frame
from newsgauge.operators.sizing import broadcast_aggregate_if_small

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1
BLOCK_ROWS = 8192


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID ``_range`` and the ``_position`` within it."""
    # The source partition ID breaks ties, so that a heavily skewed sort key can span many partitions.
    with cached(df.withColumn("_source", spark_partition_id())) as cached_df:
        sorted_df = (
            cached_df.repartitionByRange(*order_by, "_source")
            .sortWithinPartitions(*order_by)
            .drop("_source")
        )
        position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        # Range boundaries are sampled, so checkpoint to fix them before anything is counted.
        return checkpoint_frame(
            sorted_df.withColumns(
                {"_range": spark_partition_id(), "_position": position}
            )
        )


def _compute_partition_offsets(
    sorted_df: DataFrame, value: Column
) -> tuple[Column, int]:
    """Return the sum of ``value`` over the partitions preceding each row's own, and the grand total."""
    totals = dict(sorted_df.groupBy("_range").agg(F.sum(value)).collect())
    offsets = [
        0,
        *accumulate(
            totals.get(partition_id, 0)
            for partition_id in range(max(totals, default=0) + 1)
        ),
    ]
    return constant_array(offsets, "bigint")[col("_range")], offsets[-1]


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Return the DataFrame with a consecutive 0-based index in ``output_col``, and its row count."""
    sorted_df = _range_partition_and_sort(df, order_by)
    offset, row_count = _compute_partition_offsets(sorted_df, lit(1))
    return (
        sorted_df.withColumn(output_col, offset + col("_position")).drop(
            "_range", "_position"
        ),
        row_count,
    )


def with_group_row_number(
    df: DataFrame, key: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per non-null ``key``, for groups that may be too large for a single task."""
    indexed, _ = add_row_index(df, [key, *order_by], output_col)
    offsets = broadcast_aggregate_if_small(
        indexed.groupBy(key).agg(F.min(output_col).alias("_first"))
    )
    return indexed.join(offsets, key).select(
        *df.columns, (col(output_col) - col("_first") + 1).alias(output_col)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the sum of the integer column ``value_col`` over all preceding rows."""
    sorted_df = _range_partition_and_sort(df, order_by)
    offset, _ = _compute_partition_offsets(sorted_df, col(value_col))
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = offset + F.sum(value_col).over(running_window) - col(value_col)
    return sorted_df.withColumn(output_col, prefix_sum).drop("_range", "_position")


def with_lookback_columns(
    df: DataFrame,
    index_col: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window columns that read at most ``lookback`` preceding rows of an indexed table.

    The window is partitioned into fixed-size blocks. Each block also gets a copy of the ``lookback``
    rows before it, so the result matches that of a single global window.
    """
    if lookback > block_rows:
        raise ValueError(
            f"a reach of {lookback} rows needs blocks of at least that size"
        )
    own_block = expr(f"`{index_col}` div {block_rows}")
    last_block = expr(f"(`{index_col}` + {lookback}) div {block_rows}")
    blocks = df.withColumn("_block", explode(sequence(own_block, last_block)))
    windowed = blocks.withColumns(
        dict(build_columns(Window.partitionBy("_block").orderBy(index_col)))
    )
    return windowed.filter(col("_block") == own_block).drop("_block")
