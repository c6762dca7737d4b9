"""Backfill jobs that extract or mirror the downloaded archives referenced by the listing pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    desc,
    inline,
    length,
    lit,
    md5,
    when,
)

from newsgauge.functions.links import base_name
from newsgauge.operators.ranking import first_per_key
from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.operators.sizing import broadcast_aggregate_if_small
from newsgauge.plans.ingest.listing import (
    ARTICLE_ARCHIVE,
    CSV_ARCHIVE,
    listed_archives,
    listed_checksums,
)
from newsgauge.sources.archives import copy_archives, inspect_archives, land_members
from newsgauge.sources.lake import input_path, replace_table
from newsgauge.sources.storage import new_work_folder

EVENT_FOLDER = "/events/"


def latest_download_order() -> list[Column]:
    """Return the sort order for deduplicating downloads, latest first."""
    return [desc("fetched_at"), desc("download_id")]


def _filter_listed_downloads(downloads: DataFrame, listed_urls: DataFrame) -> DataFrame:
    # Match URLs without the archive content, so the content is only joined against a list of IDs.
    download_ids = downloads.join(listed_urls, "url", "left_semi").select("download_id")
    return downloads.join(
        broadcast_aggregate_if_small(download_ids), "download_id", "left_semi"
    )


def _deduplicate_members(archives: DataFrame) -> DataFrame:
    """Keep one member per file name before writing, so the output does not depend on task order."""
    members = archives.select("download_id", "fetched_at", inline("members"))
    return first_per_key(
        members, ["file_name"], [*latest_download_order(), desc("member_no")]
    )


def backfill_events(
    spark: SparkSession,
    pages_path: str,
    downloads_path: str,
    landing_folder: str,
    quarantine_path: str,
) -> DataFrame:
    """Extract all listed event archives to ``landing_folder`` and return one row per extracted file.

    Corrupt downloads are skipped and recorded at ``quarantine_path`` with the failure reason.
    """
    downloads = spark.read.parquet(downloads_path)
    event_links = listed_archives(spark.read.parquet(pages_path)).filter(
        col("url").contains(EVENT_FOLDER)
    )
    archives = inspect_archives(
        _filter_listed_downloads(downloads, event_links.select("url").distinct())
    )
    replace_table(archives.dropna(subset="problem").drop("members"), quarantine_path)
    files = _deduplicate_members(archives)
    land_members(downloads, files, landing_folder)
    return files.select("file_name", "download_id", "size_bytes", "content_md5")


def backfill_articles(
    spark: SparkSession, pages_path: str, downloads_path: str, landing_folder: str
) -> DataFrame:
    """Extract the latest valid download of each listed article archive and return a status per archive.

    ``status`` is 'landed' on success, 'failed' if every download is corrupt, or 'absent' if there are none.
    """
    downloads = spark.read.parquet(downloads_path)
    urls = checkpoint_frame(
        listed_archives(spark.read.parquet(pages_path), ARTICLE_ARCHIVE)
        .select("url")
        .distinct()
    )
    archives = inspect_archives(_filter_listed_downloads(downloads, urls))
    latest_valid = first_per_key(
        archives.filter("problem IS NULL"), ["url"], latest_download_order()
    )
    land_members(downloads, _deduplicate_members(latest_valid), landing_folder)

    attempts = archives.groupBy("url").agg(
        count("*").alias("attempts"), count("problem").alias("broken")
    )
    failure_status = when(col("attempts") > 0, "failed").otherwise("absent")
    status = when(col("download_id").isNotNull(), "landed").otherwise(failure_status)
    total_bytes = aggregate(
        "members.size_bytes", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    report = urls.join(attempts, "url", "left").join(latest_valid, "url", "left")
    return report.select(
        "url",
        status.alias("status"),
        "attempts",
        "broken",
        "download_id",
        array_size("members").cast("bigint").alias("files"),
        total_bytes.alias("size_bytes"),
    ).fillna(0, ["attempts", "broken", "files", "size_bytes"])


def mirror_archives(
    spark: SparkSession, pages_path: str, downloads_path: str, mirror_folder: str
) -> DataFrame:
    """Copy the latest download of each listed CSV archive unchanged and verify it against the listed checksum.

    ``status`` is 'missing' if there is no copy, 'unverified' if no checksum is listed, and otherwise 'ok' or
    'mismatch'. Copies are retained even if their checksum does not match.
    """
    downloads = spark.read.parquet(downloads_path).dropna(subset="content")
    checksums = checkpoint_frame(
        listed_checksums(spark.read.parquet(pages_path), CSV_ARCHIVE)
    )
    size_bytes = length("content").cast("bigint")
    metadata_cols = {
        "actual_md5": md5("content"),
        "size_bytes": size_bytes,
        "file_name": base_name("url"),
    }
    download_metadata = (
        _filter_listed_downloads(downloads, checksums)
        .withColumns(metadata_cols)
        .drop("content")
    )
    latest_downloads = checkpoint_frame(
        first_per_key(download_metadata, ["url"], latest_download_order())
    )
    copy_archives(
        downloads,
        first_per_key(latest_downloads, ["file_name"], latest_download_order()),
        mirror_folder,
    )

    status = (
        when(col("actual_md5").isNull(), "missing")
        .when(col("listed_md5").isNull(), "unverified")
        .when(col("listed_md5") == col("actual_md5"), "ok")
        .otherwise("mismatch")
    )
    report = checksums.join(latest_downloads, "url", "left")
    return report.select(
        "url", "listed_md5", "actual_md5", "size_bytes", status.alias("status")
    )


def crawl_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the listing pages and downloads tables in ``data_dir``."""
    return input_path(data_dir, "index_pages"), input_path(data_dir, "feed_archives")


def events_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the event feed into a new landing folder and return one row per extracted file."""
    work_folder = new_work_folder(spark, "event-backfill")
    return backfill_events(
        spark, *crawl_paths(data_dir), f"{work_folder}/landing", f"{work_folder}/broken"
    )


def articles_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the article feed into a new landing folder and return one row per listed archive."""
    return backfill_articles(
        spark, *crawl_paths(data_dir), new_work_folder(spark, "article-backfill")
    )


def archive_mirror_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the listed CSV archives into a new folder and return the checksum status of each archive."""
    return mirror_archives(
        spark, *crawl_paths(data_dir), new_work_folder(spark, "mirror")
    )
