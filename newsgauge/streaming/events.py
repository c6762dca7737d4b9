"""Streaming jobs with unbounded per-event state, because a duplicate or a citation can arrive at any time.

No watermark can bound this state, so it is kept in the output table rather than in the state store.
The table is sorted by id, so a batch reads only the files near its ids and rewrites only those it changes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    bool_or,
    col,
    explode,
    lit,
    unix_date,
    when,
)

from newsgauge.functions.parsing import has_text, read_date
from newsgauge.plans.articles.rows import parse_articles
from newsgauge.plans.events.rows import event_versions
from newsgauge.sources.keyed_table import KeyedTable
from newsgauge.streaming.replay import ARTICLES, EVENTS, replay
from newsgauge.streaming.runtime import (
    ARTICLE_STREAM_SCHEMA,
    BATCH_BYTES,
    EVENT_STREAM_SCHEMA,
    for_each_batch,
    read_inbox_stream,
)

COVERAGE_DAYS = 7
_FIRST_DELIVERY_SCHEMA = "globaleventid bigint, landed_at timestamp_ntz, event_date date, country string, mentions int"
_COVERAGE_SCHEMA = "globaleventid bigint, day date, filed boolean, citations bigint, articles bigint, last_date date"


def keep_first_deliveries(
    spark: SparkSession, inbox: str, job_folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Deduplicate events by id, keeping the earliest landed version so redelivered files are not double-counted."""
    table = KeyedTable(
        spark, f"{job_folder}/events", _FIRST_DELIVERY_SCHEMA, "globaleventid"
    )
    dedup_order = [
        asc_nulls_last(name)
        for name in ("landed_at", "mentions", "event_date", "country")
    ]
    versions = event_versions(
        read_inbox_stream(spark, inbox, EVENT_STREAM_SCHEMA, batch_bytes)
    ).drop("goldstein", "tone")
    for_each_batch(
        versions, job_folder, lambda batch, _: table.upsert(batch, dedup_order)
    )
    return table.read()


def _aggregate_by_event_and_day(activity: DataFrame) -> DataFrame:
    grouped = activity.groupBy("globaleventid", "day")
    return grouped.agg(
        bool_or("filed").alias("filed"), F.sum("citations").alias("citations")
    )


def _merge_coverage(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge daily totals per event and recompute citations over each day's forward-looking coverage window."""
    daily_totals = _aggregate_by_event_and_day(stored.select(new.columns).union(new))
    # An event has at most one row per calendar day here, however often it is cited.
    window = (
        Window.partitionBy("globaleventid")
        .orderBy(unix_date("day"))
        .rangeBetween(0, COVERAGE_DAYS)
    )
    citation_date = when(col("citations") > 0, col("day"))
    return daily_totals.withColumns(
        {
            "articles": F.sum("citations").over(window),
            "last_date": F.max(citation_date).over(window),
        }
    )


def update_event_coverage(
    spark: SparkSession,
    event_inbox: str,
    article_inbox: str,
    job_folder: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count the articles that cite each event in the week after it appears in a feed file.

    Event records and citations share one table keyed by event and day, so either can arrive first.
    """
    table = KeyedTable(
        spark, f"{job_folder}/coverage", _COVERAGE_SCHEMA, "globaleventid"
    )
    events = read_inbox_stream(spark, event_inbox, EVENT_STREAM_SCHEMA, batch_bytes)
    citing_articles = read_inbox_stream(
        spark, article_inbox, ARTICLE_STREAM_SCHEMA, batch_bytes
    ).filter(has_text("cameoeventids"))
    articles = parse_articles(citing_articles)
    event_records = events.select(
        "globaleventid", read_date("dateadded"), lit(True), lit(0)
    )
    citations = articles.select(
        explode(array_distinct("event_ids")), "article_date", lit(False), lit(1)
    )
    activity = (
        event_records.union(citations)
        .toDF("globaleventid", "day", "filed", "citations")
        .dropna(subset="day")
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(_aggregate_by_event_and_day(batch), _merge_coverage, str(batch_id))

    for_each_batch(activity, job_folder, merge_batch)
    cited_events = table.read().filter("filed AND articles > 0")
    return cited_events.select(
        "globaleventid", col("day").alias("file_date"), "articles", "last_date"
    )


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full event feed and return the first delivery of each event."""
    return replay(spark, data_dir, keep_first_deliveries, EVENTS)


def stream_event_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds and return the events cited within a week of their file date."""
    return replay(spark, data_dir, update_event_coverage, EVENTS, ARTICLES)
