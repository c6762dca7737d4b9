"""Checkpointing, materialisation and caching helpers that avoid recomputation."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from newsgauge.sources.storage import new_work_folder, shared_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RELEASING = Counter()
_SWITCHING = threading.Lock()


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, where it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup on query completion for as long as any thread is inside this context."""
    with _SWITCHING:
        overrides_conf = (
            spark in _RELEASING or spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        )
        if overrides_conf:
            _RELEASING[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if overrides_conf:
            with _SWITCHING:
                _RELEASING[spark] -= 1
                if not _RELEASING[spark]:
                    del _RELEASING[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def materialise(frame: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to Parquet in the shared folder and read it back.

    Unlike a checkpoint, Parquet is compressed, supports column pruning and provides size statistics
    for join planning. This truncates the lineage, so upstream shuffle files are cleaned up immediately.
    """
    spark = frame.sparkSession
    path = new_work_folder(spark, label)
    with _shuffle_cleanup_enabled(spark):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the ``with`` block. Lost cache blocks are recomputed."""
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()


def select_without_pushdown(
    frame: DataFrame, keep_cols: list[str], computed_cols: Mapping[str, Column]
) -> DataFrame:
    """Select ``keep_cols`` and ``computed_cols``, evaluating each computed column once per row.

    Catalyst pushes a filter on a computed column below the projection, evaluating the expression twice
    and doubling the cost of parsing. Wrapping the columns in a generator blocks this predicate pushdown.
    """
    fields = struct(*(column.alias(name) for name, column in computed_cols.items()))
    return frame.select(*keep_cols, inline(array(fields)))
