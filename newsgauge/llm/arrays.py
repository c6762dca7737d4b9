"""NumPy helpers for ragged arrays, 64-bit hashes and summing arrays across DataFrame partitions."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from newsgauge.llm.batches import map_arrow_partitions

_SUM_BLOCK_SIZE = 8192
_TASKS_PER_SUM = 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each run delimited by ``offsets``, which must end at ``len(values)``. Empty runs sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run, given a boolean mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.append(starts, len(is_run_start))[1:]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row where any column differs from the previous row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from the runs of ``values`` delimited by ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of the runs of ``values`` delimited by ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def sum_partition_arrays(
    df: DataFrame,
    partition_fn: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of a fixed ``shape`` that ``partition_fn`` computes from each partition's batches.

    The arrays are summed block by block in a shuffle, so only the total is collected to the driver.
    Large arrays are first pre-aggregated over groups of partitions to limit each reducer's fan-in.
    """
    size = math.prod(shape)
    offsets = np.append(np.arange(0, size, _SUM_BLOCK_SIZE), size)

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.asarray(partition_fn(batches), np.float64).ravel()
        if partial_sum.any():
            yield pa.record_batch(
                [offsets[:-1], to_list_array(offsets, partial_sum)],
                names=["start", "part"],
            )

    blocks = map_arrow_partitions(df, emit_blocks, "start bigint, part array<double>")
    sum_expr = vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("part")
    if size > _SUM_BLOCK_SIZE:
        grouped = blocks.withColumn(
            "group", floor(spark_partition_id() / _TASKS_PER_SUM)
        )
        blocks = grouped.groupBy("start", "group").agg(sum_expr)
    sums = blocks.groupBy("start").agg(sum_expr).toArrow()
    total = np.zeros(size)
    for start, block in zip(sums["start"].to_pylist(), sums["part"]):
        total[start : start + len(block)] = block.values
    return total.reshape(shape)
