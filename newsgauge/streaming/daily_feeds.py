"""Daily pipeline from downloads to indicators: land due files, load them, and update the affected indicators.

In addition to the output of ``landing``, the job folder contains:

* ``bronze/events`` and ``bronze/articles``: valid lines, partitioned by file date;
* ``quarantine``: invalid lines from both feeds;
* ``file_sums``: per-file partial sums by country and day, so a file's contribution can be retracted exactly;
* ``indicators``: the stability index and economic tone for each country and day.

Every step overwrites a file's previous output, so an interrupted batch can safely be rerun.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc, unix_date

from newsgauge.functions.measures import safe_divide
from newsgauge.functions.parsing import has_text
from newsgauge.operators.reuse import materialise
from newsgauge.operators.sizing import broadcast_if_small
from newsgauge.plans.articles.labels import label_shares
from newsgauge.plans.articles.rows import low_polarity_articles
from newsgauge.plans.events.index import (
    index_sum_aggs,
    index_values,
    prepare_index_events,
)
from newsgauge.plans.events.rows import filter_watched_countries, watched_events
from newsgauge.plans.ingest.bronze import (
    load_article_lines,
    load_event_lines,
    select_quarantined_lines,
)
from newsgauge.sources.lake import input_path
from newsgauge.sources.merge_table import MergeTable
from newsgauge.sources.storage import new_work_folder
from newsgauge.streaming.landing import due_downloads, file_date, land_batch
from newsgauge.streaming.replay import DOWNLOADS, replay
from newsgauge.streaming.runtime import (
    BATCH_BYTES,
    DOWNLOAD_STREAM_SCHEMA,
    for_each_batch,
    read_inbox_stream,
)

_LOADERS = {"events": load_event_lines, "articles": load_article_lines}
_DAY = ["country", "series_date"]
_FILE_SUMS_SCHEMA = (
    "file_name string, country string, series_date date, event_count bigint, mentions bigint, goldstein_sum double, "
    "tone_sum double, articles bigint, scored_articles bigint, economic_sum double"
)
_INDICATOR_SCHEMA = (
    "country string, series_date date, event_count bigint, goldstein_wa double, tone_wa double, "
    "articles bigint, economic_tone double"
)


def _file_month() -> Column:
    return unix_date(trunc(file_date(), "month"))


def _replace_files(
    rows: DataFrame, files: DataFrame, path: str, partition: Column
) -> None:
    """Replace all existing rows from ``files`` with ``rows``, rewriting only those files' partitions."""

    def replace_rows(existing: DataFrame, replaced_files: DataFrame) -> DataFrame:
        return existing.join(
            broadcast_if_small(replaced_files), "file_name", "left_anti"
        ).unionByName(rows)

    MergeTable(
        rows.sparkSession, path, rows.schema.toNullable().toDDL(), partition
    ).merge(files, replace_rows)


def _load_bronze(files: DataFrame, feed: str, job_folder: str) -> DataFrame:
    """Write the valid lines of a feed's newly landed files to its bronze table and return all lines, valid or not."""
    spark = files.sparkSession
    files = files.filter(col("feed") == feed)
    lines = _LOADERS[feed](
        spark, f"{job_folder}/{feed}", new_work_folder(spark, "daily-lines"), files
    )
    valid_lines = (
        lines.filter("status = 'ok'")
        .drop("status", "line")
        .withColumn("file_date", file_date())
    )
    _replace_files(
        valid_lines, files, f"{job_folder}/bronze/{feed}", unix_date("file_date")
    )
    return lines


def file_sums(
    events: DataFrame,
    articles: DataFrame,
    watched_countries: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Aggregate bronze lines into partial sums by ``file_name``, country and day."""
    index_events = prepare_index_events(
        watched_events(events, watched_countries), keep=["file_name"]
    )
    event_sums = index_events.groupBy(
        "file_name", "country", col("event_date").alias("series_date")
    ).agg(*index_sum_aggs())
    filtered_articles = filter_watched_countries(
        low_polarity_articles(articles.filter(has_text("themes"))),
        "country",
        watched_countries,
    )
    article_sums = (
        label_shares(filtered_articles, labels, keep=["file_name"])
        .groupBy("file_name", "country", col("article_date").alias("series_date"))
        .agg(
            count("*").alias("articles"),
            count("economic_tone").alias("scored_articles"),
            F.sum("economic_tone").alias("economic_sum"),
        )
    )
    return event_sums.unionByName(article_sums, allowMissingColumns=True)


def _recompute_affected_days(
    existing_sums: DataFrame, new_sums: DataFrame, files: DataFrame
) -> DataFrame:
    """Recompute indicators for days in the existing or new sums of ``files``; days with no lines get zero counts."""
    files = broadcast_if_small(files)
    affected_days = (
        existing_sums.join(files, "file_name", "left_semi")
        .select(_DAY)
        .union(new_sums.select(_DAY))
        .distinct()
    )
    unchanged_sums = existing_sums.join(files, "file_name", "left_anti")
    totals = (
        unchanged_sums.unionByName(new_sums)
        .groupBy(_DAY)
        .agg(*(F.sum(name).alias(name) for name in new_sums.columns[3:]))
    )
    tone = safe_divide("economic_sum", "scored_articles").alias("economic_tone")
    indicators = affected_days.join(totals, _DAY, "left").select(
        *_DAY, "event_count", *index_values(), "articles", tone
    )
    return indicators.fillna(0, ["event_count", "articles"])


def run_daily_feeds(
    spark: SparkSession,
    inbox: str,
    job_folder: str,
    watched_path: str,
    labels_path: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Process new inbox downloads through landing and bronze, and return the updated indicator table.

    A redelivered file replaces only its own lines.
    """
    watched_countries = spark.read.parquet(watched_path)
    labels = spark.read.parquet(labels_path)
    indicators = MergeTable(spark, f"{job_folder}/indicators", _INDICATOR_SCHEMA)
    sums_path = f"{job_folder}/file_sums"

    def process_batch(downloads: DataFrame, batch_id: int) -> None:
        files = land_batch(downloads, batch_id, job_folder)
        if files.isEmpty():
            return
        events, articles = (_load_bronze(files, feed, job_folder) for feed in _LOADERS)
        invalid_lines = select_quarantined_lines(events).union(
            select_quarantined_lines(articles)
        )
        _replace_files(invalid_lines, files, f"{job_folder}/quarantine", _file_month())

        valid_lines = (lines.filter("status = 'ok'") for lines in (events, articles))
        sums = materialise(
            file_sums(*valid_lines, watched_countries, labels), "file-sums"
        )
        # Replace the stored sums last: they identify the days a redelivered file no longer contributes to.
        updates = _recompute_affected_days(
            MergeTable(spark, sums_path, _FILE_SUMS_SCHEMA).read(), sums, files
        )
        indicators.upsert(updates, _DAY, keep=col("event_count") + col("articles") > 0)
        _replace_files(sums, files, sums_path, _file_month())

    for_each_batch(
        due_downloads(
            read_inbox_stream(spark, inbox, DOWNLOAD_STREAM_SCHEMA, batch_bytes)
        ),
        job_folder,
        process_batch,
    )
    return indicators.read()


def daily_feeds_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored downloads through the daily pipeline and return both indicators by country and day."""
    watched_path = input_path(data_dir, "watched_countries")
    labels_path = input_path(data_dir, "theme_labels")
    return replay(
        spark,
        data_dir,
        run_daily_feeds,
        DOWNLOADS,
        watched_path=watched_path,
        labels_path=labels_path,
    )
