"""Size-based broadcast and repartitioning helpers."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsgauge.operators.reuse import materialise

BROADCAST_LIMIT_BYTES = 16 << 20
_SPLIT_BYTES = 32 << 20
_MIN_TASK_BYTES = 64 << 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, derived from input file sizes, without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_small_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python worker to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast limit."""
    return estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the broadcast limit.

    Larger inputs fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(df) if is_broadcastable(df) else df


def broadcast_aggregate_if_small(df: DataFrame) -> DataFrame:
    """Apply ``broadcast_if_small`` to an aggregate that is likely small despite a large input.

    Catalyst overestimates such aggregates, so one over the limit is materialised to shared storage and measured.
    """
    return broadcast_if_small(
        df if is_broadcastable(df) else materialise(df, "summary")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input with fewer splits than cores to parallelise expensive per-row work.

    Large inputs, and those with at least one file per core, are already parallel and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(cores, size_bytes // _MIN_TASK_BYTES)
    needs_repartition = (
        num_partitions > 1
        and size_bytes < cores * _SPLIT_BYTES
        and len(df.inputFiles()) < cores
    )
    return df.repartition(num_partitions) if needs_repartition else df
