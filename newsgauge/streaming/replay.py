"""Backfill a streaming job by replaying stored tables in arrival order."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from newsgauge.operators.batches import batch_number
from newsgauge.sources.lake import input_path
from newsgauge.sources.storage import exists, make_folder, move, new_work_folder
from newsgauge.streaming.runtime import (
    ARTICLE_STREAM_SCHEMA,
    DOWNLOAD_STREAM_SCHEMA,
    EVENT_STREAM_SCHEMA,
)


class Feed(NamedTuple):
    """A stored table that can be replayed as a stream, with its schema and arrival timestamp column."""

    table: str
    schema: str
    arrival: str


EVENTS = Feed("news_events", EVENT_STREAM_SCHEMA, "landed_at")
ARTICLES = Feed("news_articles", ARTICLE_STREAM_SCHEMA, "landed_at")
DOWNLOADS = Feed("feed_archives", DOWNLOAD_STREAM_SCHEMA, "fetched_at")


def replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataFrame],
    *feeds: Feed,
    deliveries: int = 3,
    **job_kwargs: object,
) -> DataFrame:
    """Deliver the feeds to new inboxes in batches, run the job after each batch, and return its final result.

    The job is called as ``job(spark, *inboxes, job_folder, **job_kwargs)``, and each call resumes
    from the previous call's checkpoint. Rows are copied once, without modification.
    """
    work_folder = new_work_folder(spark, "replay")
    inboxes = [f"{work_folder}/inbox/{feed.table}" for feed in feeds]
    for feed, inbox in zip(feeds, inboxes):
        df = spark.read.schema(feed.schema).parquet(input_path(data_dir, feed.table))
        delivery_col = batch_number(df, feed.arrival, deliveries)
        df.withColumn("delivery", delivery_col).write.parquet(
            f"{work_folder}/waiting/{feed.table}", partitionBy="delivery"
        )
        make_folder(spark, inbox)
    for delivery_id in range(deliveries):
        for feed, inbox in zip(feeds, inboxes):
            if exists(
                spark,
                staging_path := f"{work_folder}/waiting/{feed.table}/delivery={delivery_id}",
            ):
                move(spark, staging_path, f"{inbox}/{delivery_id}")
        result = job(spark, *inboxes, f"{work_folder}/job", **job_kwargs)
    return result
