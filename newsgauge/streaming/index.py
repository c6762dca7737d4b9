"""Streaming jobs for the daily country index: live updates, publication of closed days, and alerts.

State is a few sums per watched country and day, so it stays small regardless of event volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, greatest, lit

from newsgauge.functions.measures import is_below
from newsgauge.operators.alerts import OBSERVED_DEPTH, country_thresholds
from newsgauge.operators.reuse import cached
from newsgauge.operators.sizing import broadcast_aggregate_if_small
from newsgauge.plans.events.index import (
    INDEX_KEY,
    index_rollup_aggs,
    index_sum_aggs,
    index_values,
    prepare_index_events,
)
from newsgauge.plans.events.rows import watched_events
from newsgauge.plans.serving.store import STABILITY
from newsgauge.settings import EVENTS_AFTER
from newsgauge.sources.lake import input_path, replace_table
from newsgauge.sources.merge_table import MergeTable
from newsgauge.sources.storage import child_names, make_folder, write_and_rename
from newsgauge.streaming.replay import EVENTS, replay
from newsgauge.streaming.runtime import (
    BATCH_BYTES,
    EVENT_STREAM_SCHEMA,
    for_each_batch,
    read_inbox_stream,
)

_INDEX_SCHEMA = "event_date date, country string, event_count bigint, goldstein_wa double, tone_wa double"
_ON_TIME_SCHEMA = (
    "event_date date, country string, event_count bigint, mentions bigint, goldstein_sum double, tone_sum double, "
    "last_landing date"
)
_ALERT_SCHEMA = "country string, event_date date, goldstein_wa double, threshold double"
_CLOSED_THROUGH_PREFIX = "through="


def _read_qualifying_events(
    spark: SparkSession,
    inbox: str,
    watched_path: str,
    after: date,
    batch_bytes: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    events = read_inbox_stream(spark, inbox, EVENT_STREAM_SCHEMA, batch_bytes)
    return prepare_index_events(
        watched_events(events, spark.read.parquet(watched_path), after), keep
    )


def _index_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select(*INDEX_KEY, "event_count", *index_values())


def update_live_index(
    spark: SparkSession,
    inbox: str,
    job_folder: str,
    watched_path: str,
    after: date = EVENTS_AFTER,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update the stored index with new inbox events. There is no watermark, so late events revise past days."""
    table = MergeTable(spark, f"{job_folder}/index", _INDEX_SCHEMA)
    index = _index_from_sums(
        _read_qualifying_events(spark, inbox, watched_path, after, batch_bytes)
        .groupBy(*INDEX_KEY)
        .agg(*index_sum_aggs())
    )
    for_each_batch(
        index,
        job_folder,
        lambda updates, _: table.upsert(updates, INDEX_KEY),
        small_state=True,
    )
    return table.read()


def _merge_on_time_sums(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new)
        .groupBy(*INDEX_KEY)
        .agg(*index_rollup_aggs(), F.max("last_landing").alias("last_landing"))
    )


def publish_closed_days(
    spark: SparkSession,
    inbox: str,
    job_folder: str,
    watched_path: str,
    after: date = EVENTS_AFTER,
    grace_days: int = 1,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append each country-day to ``closed`` once, after its grace period; route late events to ``late``.

    A day's file is due the next day, plus ``grace_days``. Time advances with landing timestamps,
    not the wall clock. Days close only after the whole inbox is processed, so the order of backlog
    batches does not matter. An event that landed on time but is delivered after its day was
    published also goes to ``late``, whereas a watermark would have silently dropped it.
    """
    sums_table = MergeTable(spark, f"{job_folder}/on_time", _ON_TIME_SCHEMA)
    closed_path = f"{job_folder}/closed"
    make_folder(spark, closed_path)
    cutoff_dates = [
        name.removeprefix(_CLOSED_THROUGH_PREFIX)
        for name in child_names(spark, closed_path)
        if name.startswith(_CLOSED_THROUGH_PREFIX)
    ]
    event_date = col("event_date")
    landing_date = col("landed_at").cast("date")
    published_through = max(map(date.fromisoformat, cutoff_dates), default=after)
    days_open = 2 + grace_days
    is_late = (datediff(landing_date, event_date) >= days_open) | (
        event_date <= published_through
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            replace_table(
                batch.filter(is_late), f"{job_folder}/late/batch_id={batch_id}"
            )
            on_time_sums = (
                batch.filter(~is_late).groupBy(*INDEX_KEY).agg(*index_sum_aggs())
            )
            last_landings = batch.groupBy(*INDEX_KEY).agg(
                F.max(landing_date).alias("last_landing")
            )
            sums_table.merge(
                on_time_sums.unionByName(last_landings, allowMissingColumns=True),
                _merge_on_time_sums,
                str(batch_id),
            )

    events = _read_qualifying_events(
        spark,
        inbox,
        watched_path,
        after,
        batch_bytes,
        keep=["globaleventid", "landed_at"],
    )
    for_each_batch(events, job_folder, process_batch)
    (cutoff_date,) = (
        sums_table.read()
        .agg(
            greatest(date_sub(F.max("last_landing"), days_open), lit(published_through))
        )
        .first()
    )
    if cutoff_date > published_through:
        sums_to_publish = sums_table.read().filter(
            (event_date > published_through)
            & (event_date <= cutoff_date)
            & (col("event_count") > 0)
        )
        write_and_rename(
            spark,
            f"{closed_path}/{_CLOSED_THROUGH_PREFIX}{cutoff_date}",
            _index_from_sums(sums_to_publish).write.parquet,
        )
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        closed_path, recursiveFileLookup=True
    )


def update_index_alerts(
    spark: SparkSession,
    inbox: str,
    job_folder: str,
    watched_path: str,
    history_path: str,
    after: date = EVENTS_AFTER,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain the table of country-days whose live index is below the country's historical threshold.

    An alert is removed when later events raise that day's index back above the threshold.
    """
    table = MergeTable(spark, f"{job_folder}/alerts", _ALERT_SCHEMA)
    history = spark.read.parquet(history_path).filter(
        col("indicator_name") == STABILITY
    )
    thresholds = broadcast_aggregate_if_small(
        country_thresholds(history, "y_real", OBSERVED_DEPTH)
    )

    def upsert_alerts(updates: DataFrame, _: int) -> None:
        candidates = updates.join(thresholds, "country", "left").select(
            *INDEX_KEY, "goldstein_wa", "threshold"
        )
        table.upsert(candidates, INDEX_KEY, keep=is_below("goldstein_wa", "threshold"))

    index = _index_from_sums(
        _read_qualifying_events(spark, inbox, watched_path, after, batch_bytes)
        .groupBy(*INDEX_KEY)
        .agg(*index_sum_aggs())
    )
    for_each_batch(index, job_folder, upsert_alerts, small_state=True)
    return table.read()


def stream_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full event feed and return the live index."""
    return replay(
        spark,
        data_dir,
        update_live_index,
        EVENTS,
        watched_path=input_path(data_dir, "watched_countries"),
    )


def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full event feed and return the closed country-days."""
    return replay(
        spark,
        data_dir,
        publish_closed_days,
        EVENTS,
        watched_path=input_path(data_dir, "watched_countries"),
    )


def stream_index_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full event feed and return the alerts that are still active."""
    watched_path = input_path(data_dir, "watched_countries")
    history_path = input_path(data_dir, "stored_predictions")
    return replay(
        spark,
        data_dir,
        update_index_alerts,
        EVENTS,
        watched_path=watched_path,
        history_path=history_path,
    )
