"""Daily landing job: extract each feed's file for the previous UTC day as downloads arrive."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    desc,
    length,
    lit,
    replace,
    try_element_at,
    when,
)

from newsgauge.functions.links import base_name
from newsgauge.functions.parsing import read_date
from newsgauge.operators.ranking import first_per_key
from newsgauge.operators.reuse import materialise
from newsgauge.plans.ingest.backfill import latest_download_order
from newsgauge.sources.archives import inspect_archives, land_members
from newsgauge.sources.lake import replace_table
from newsgauge.sources.landing import landing_manifest
from newsgauge.streaming.replay import DOWNLOADS, replay
from newsgauge.streaming.runtime import (
    BATCH_BYTES,
    DOWNLOAD_STREAM_SCHEMA,
    for_each_batch,
    read_inbox_stream,
)

# File name suffix of each feed's daily archive.
FEED_SUFFIXES = {"events": ".export.CSV.zip", "articles": ".gkg.csv.zip"}


def file_date() -> Column:
    """Parse the date prefix of a daily ``file_name``."""
    return read_date("left(file_name, 8)")


def due_downloads(downloads: DataFrame) -> DataFrame:
    """Filter to feed archives dated the day before they were fetched, adding ``feed`` and ``file_name``."""
    archive_name = base_name("url")
    feed = coalesce(
        *(
            when(archive_name.endswith(suffix), feed)
            for feed, suffix in FEED_SUFFIXES.items()
        )
    )
    previous_day = date_sub(col("fetched_at").cast("date"), 1)
    matching_downloads = downloads.filter(
        feed.isNotNull()
        & archive_name.startswith(replace(previous_day.cast("string"), lit("-")))
    )
    return matching_downloads.withColumns(
        {
            "feed": feed,
            "file_name": F.left(archive_name, length(archive_name) - len(".zip")),
        }
    )


def _read_landed_files(spark: SparkSession, job_folder: str) -> DataFrame:
    manifests = (
        landing_manifest(spark, f"{job_folder}/{feed}")
        .read()
        .withColumn("feed", lit(feed))
        for feed in FEED_SUFFIXES
    )
    return reduce(lambda left, right: left.union(right), manifests)


def land_batch(downloads: DataFrame, batch_id: int, job_folder: str) -> DataFrame:
    """Land and return the files whose latest download is in this batch. A retry returns the same files."""
    matching_members = F.filter(
        "members", lambda member: member["file_name"] == col("file_name")
    )
    archives = inspect_archives(downloads).withColumn(
        "member", try_element_at(matching_members, lit(-1))
    )
    failure_reason = coalesce("problem", lit("the archive lacks the day's file")).alias(
        "problem"
    )
    failed_downloads = archives.filter("member IS NULL").select(
        "download_id", "url", "fetched_at", failure_reason
    )
    replace_table(failed_downloads, f"{job_folder}/failed/batch_id={batch_id}")

    existing_files = _read_landed_files(downloads.sparkSession, job_folder)
    incoming_files = archives.dropna(subset="member").select(
        "feed", "download_id", "fetched_at", "member.*"
    )
    candidates = incoming_files.withColumn("is_new", lit(True)).unionByName(
        existing_files, allowMissingColumns=True
    )
    latest_files = first_per_key(
        candidates, ["file_name"], [*latest_download_order(), desc("is_new")]
    )
    files_to_land = materialise(
        latest_files.filter("is_new").select(
            *existing_files.columns, file_date().alias("file_date")
        ),
        "landed-batch",
    )
    for feed in FEED_SUFFIXES:
        land_members(
            downloads, files_to_land.filter(col("feed") == feed), f"{job_folder}/{feed}"
        )
    return files_to_land


def land_new_downloads(
    spark: SparkSession, inbox: str, job_folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Land new inbox downloads that are due, and return the manifest of all landed files.

    Files go to ``events`` and ``articles`` in the job folder, and failed downloads to ``failed``.
    A file is written before it is added to the manifest, and never overwrites one from a later download.
    """
    downloads = due_downloads(
        read_inbox_stream(spark, inbox, DOWNLOAD_STREAM_SCHEMA, batch_bytes)
    )
    for_each_batch(
        downloads,
        job_folder,
        lambda batch, batch_id: land_batch(batch, batch_id, job_folder),
    )
    return _read_landed_files(spark, job_folder).select(
        "feed",
        "file_name",
        file_date().alias("file_date"),
        "download_id",
        "size_bytes",
        "content_md5",
    )


def land_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored downloads through the daily landing job and return the landed files."""
    return replay(spark, data_dir, land_new_downloads, DOWNLOADS)
