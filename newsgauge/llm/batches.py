"""Helpers for passing rows to Python workers as Arrow batches, sized to bound per-task memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsgauge.operators.sizing import repartition_if_small

SLICE_BYTES = 1 << 20
ARROW_BATCH_BYTES = 3 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of ``text``. Individual texts are never split."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // size
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        ):
            if end > start:
                yield batch[start:end]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, weight: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` to a total ``weight`` of about ``limit``, keeping each key in one batch."""
    pending, pending_weight, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        is_group_start = np.append(keys[0] != last_key, keys[1:] != keys[:-1])
        cumulative_weights = pending_weight + np.append(
            0, np.cumsum(batch[weight].to_numpy(), dtype=np.int64)
        )
        boundaries = np.flatnonzero(is_group_start)
        boundary_weights = cumulative_weights[boundaries]
        start = 0
        emitted_weight = 0
        while (
            index := np.searchsorted(boundary_weights, emitted_weight + limit)
        ) < len(boundaries):
            yield pa.concat_batches([*pending, batch[start : boundaries[index]]])
            pending = []
            start = boundaries[index]
            emitted_weight = boundary_weights[index]
        pending.append(batch[start:])
        pending_weight = cumulative_weights[-1] - emitted_weight
        last_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)


def map_arrow_partitions(
    frame: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` while keeping off-heap memory usage low.

    Spark's default batches hold tens of megabytes of text and are copied several times on the way to
    a Python worker, so this sets a low limit on the session unless one is already configured. Workers
    are reused across tasks, so unused Arrow memory is released when each task finishes.
    """
    if frame.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        frame.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return frame.mapInArrow(run_and_release, schema)


def map_batches(
    frame: DataFrame,
    columns_of: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    rebatch: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Apply ``columns_of`` to each batch produced by ``rebatch``. It must return columns matching ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            yield pa.record_batch(list(columns_of(batch)), schema=arrow_schema)

    return map_arrow_partitions(frame, process_partition, spark_schema)


def map_texts(
    frame: DataFrame,
    columns_of: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``map_batches`` over slices of about ``size`` bytes of ``text``."""
    return map_batches(
        repartition_if_small(frame),
        columns_of,
        schema,
        lambda batches: slice_text_batches(batches, size),
    )
