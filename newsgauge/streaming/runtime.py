"""Shared streaming utilities: the inbox reader, explicit schemas and the micro-batch runner.

An inbox is a folder of incoming Parquet files. A job processes the new files and exits, which
suits daily feeds: a scheduler starts the job, and it resumes from its checkpoint.
A job keeps its checkpoint and its tables in one folder, because they are only valid together.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

EVENT_STREAM_SCHEMA = (
    "globaleventid bigint, sqldate string, goldsteinscale string, nummentions string, avgtone string, "
    "actiongeo_countrycode string, dateadded string, landed_at timestamp_ntz"
)
ARTICLE_STREAM_SCHEMA = (
    "article_date string, themes string, locations string, tone string, cameoeventids string, "
    "landed_at timestamp_ntz"
)
DOWNLOAD_STREAM_SCHEMA = (
    "download_id bigint, url string, fetched_at timestamp_ntz, content binary"
)
BATCH_BYTES = 64 << 30

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MIN_STATE_STORES = 4
_CORES_PER_STATE_STORE = 16
_STREAM_START_LOCK = threading.Lock()


def read_inbox_stream(
    spark: SparkSession, inbox: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an inbox and its subfolders as a Parquet stream, regardless of file age.

    A backlog is split into micro-batches of about ``batch_bytes``, so a failure reprocesses only one of them.
    """
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
    )
    return reader.parquet(inbox, recursiveFileLookup=True)


@contextmanager
def _limit_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """Lower the shuffle partition count during stream startup, when the query copies the session config.

    Each partition has a state store that commits files in every micro-batch, so the thousands of
    partitions that suit a large batch job would only slow down a stream with little state.
    """
    with _STREAM_START_LOCK:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
        num_state_stores = max(
            _MIN_STATE_STORES,
            spark.sparkContext.defaultParallelism // _CORES_PER_STATE_STORE,
        )
        spark.conf.set(_SHUFFLE_PARTITIONS, num_state_stores)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def for_each_batch(
    stream: DataFrame,
    job_folder: str,
    process_batch: Callable[[DataFrame, int], None],
    small_state: bool = False,
) -> None:
    """Pass a stream's new and updated rows to ``process_batch`` until all available input is processed.

    ``process_batch`` must be idempotent, since a batch can be retried. Set ``small_state`` when the
    stream shuffles only partial sums for a bounded number of keys.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{job_folder}/checkpoint"
    )
    with (
        _limit_shuffle_partitions(stream.sparkSession)
        if small_state
        else _STREAM_START_LOCK
    ):
        query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
