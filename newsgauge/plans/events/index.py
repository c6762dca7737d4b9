"""Silver-to-gold event aggregation: daily stability and tone per country, weighted by mentions.

Weighted means are carried as sums until the final step. Sums are partially aggregated before the shuffle,
which limits the cost of country skew, and are additive, which the incremental and streaming jobs rely on.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    count,
    flatten,
    size,
    trunc,
)

from newsgauge.functions.measures import safe_divide
from newsgauge.functions.parsing import read_number, read_whole_number
from newsgauge.operators.reuse import checkpoint_frame, select_without_pushdown
from newsgauge.plans.events.rows import watched_events
from newsgauge.plans.events.silver import build_event_silver
from newsgauge.settings import EVENTS_AFTER
from newsgauge.sources.applied_files import AppliedFiles
from newsgauge.sources.exports import read_csv, replace_csv
from newsgauge.sources.lake import input_path, read_input, read_table, replace_table
from newsgauge.sources.merge_table import MergeTable
from newsgauge.sources.storage import new_work_folder

INDEX_KEY = ("event_date", "country")
INDEX_SCHEMA = "event_date date, country string, goldstein_wa double, tone_wa double"
_SUMS = ("event_count", "mentions", "goldstein_sum", "tone_sum")
_RUNNING_INDEX_SCHEMA = (
    "event_date date, country string, event_count bigint, mentions bigint, "
    "goldstein_sum double, tone_sum double, months array<date>"
)


def prepare_index_events(silver_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select and cast the columns the index needs, dropping rows without valid mentions, score and tone."""
    measures = {
        "nummentions": read_whole_number("nummentions"),
        "goldsteinscale": read_number("goldsteinscale"),
        "avgtone": read_number("avgtone"),
    }
    renamed_df = silver_df.withColumnRenamed("actiongeo_countrycode", "country")
    return select_without_pushdown(
        renamed_df, ["event_date", *keep, "country"], measures
    ).dropna(subset=list(measures))


def index_sum_aggs() -> list[Column]:
    """Return the aggregate expressions over prepared events that ``index_values`` is computed from."""
    mentions = col("nummentions")
    sums = (
        count("*"),
        F.sum(mentions),
        *(F.sum(col(name) * mentions) for name in ("goldsteinscale", "avgtone")),
    )
    return [column.alias(name) for name, column in zip(_SUMS, sums)]


def index_rollup_aggs() -> list[Column]:
    """Return the aggregate expressions that roll up partial sums from ``index_sum_aggs``."""
    return [F.sum(name).alias(name) for name in _SUMS]


def index_values() -> list[Column]:
    """Derive ``goldstein_wa`` and ``tone_wa`` from ``index_sum_aggs``; both are null when mentions sum to 0."""
    return [
        safe_divide("goldstein_sum", "mentions").alias("goldstein_wa"),
        safe_divide("tone_sum", "mentions").alias("tone_wa"),
    ]


def daily_index(prepared_df: DataFrame) -> DataFrame:
    """Aggregate events to one row per date and country; late-arriving events count toward their event date."""
    return (
        prepared_df.groupBy(*INDEX_KEY)
        .agg(*index_sum_aggs())
        .select(*INDEX_KEY, *index_values())
    )


def index_of_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily index from the raw feed in ``data_dir`` without writing intermediate tables."""
    events_df = read_input(spark, data_dir, "news_events")
    watched_df = read_input(spark, data_dir, "watched_countries")
    return daily_index(prepare_index_events(watched_events(events_df, watched_df)))


def export_index(index_df: DataFrame, export_path: str) -> DataFrame:
    """Overwrite the index export with a single CSV file and read it back.

    The index has one row per watched country and day, so the file stays small regardless of feed size.
    Using repartition rather than coalesce keeps the upstream aggregation parallel.
    """
    return replace_csv(
        index_df.repartition(1).sortWithinPartitions(*INDEX_KEY), export_path
    )


def read_index_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Read the exported index using ``INDEX_SCHEMA``."""
    return read_csv(spark, export_path, INDEX_SCHEMA)


def build_gold_index(
    spark: SparkSession, silver_path: str, slim_path: str, export_path: str
) -> DataFrame:
    """Rebuild the prepared event table at ``slim_path`` and the daily index export from the silver table."""
    prepared_df = prepare_index_events(
        read_table(spark, silver_path), keep=["actor1countrycode"]
    )
    return export_index(daily_index(replace_table(prepared_df, slim_path)), export_path)


def _merge_index_sums(stored: DataFrame, batch: DataFrame) -> DataFrame:
    months = array_distinct(flatten(collect_list("months"))).alias("months")
    return (
        stored.unionByName(batch).groupBy(*INDEX_KEY).agg(*index_rollup_aggs(), months)
    )


def update_gold_index(
    spark: SparkSession,
    events_path: str,
    watched_path: str,
    index_path: str,
    cutoff_date: date = EVENTS_AFTER,
) -> DataFrame:
    """Incrementally merge new event files into the stored index, one batch per landing month.

    Processed files are tracked and each batch ID is committed with its rows, so every row is counted
    exactly once even if the job is interrupted or rerun, or a file arrives arbitrarily late.
    If previously processed files have been replaced, the index is rebuilt from scratch.
    """
    table = MergeTable(spark, index_path, _RUNNING_INDEX_SCHEMA)
    watched_df = spark.read.parquet(watched_path)

    def merge_events(events_df: DataFrame, load_id: str) -> None:
        prepared_df = prepare_index_events(
            watched_events(events_df, watched_df, cutoff_date), keep=["landed_at"]
        )
        grouped = prepared_df.groupBy(
            trunc(col("landed_at").cast("date"), "month").alias("month"), *INDEX_KEY
        )
        # Checkpoint so the backlog is scanned once; each merge then handles only country-day aggregates.
        backlog_df = checkpoint_frame(
            grouped.agg(*index_sum_aggs()).withColumn("months", array("month"))
        )
        for (month,) in sorted(backlog_df.select("month").distinct().collect()):
            table.merge(
                backlog_df.filter(col("month") == month).drop("month"),
                _merge_index_sums,
                f"{load_id}/{month}",
            )

    AppliedFiles(spark, f"{index_path}/_inputs").catch_up(
        events_path, merge_events, table.clear
    )
    batch_columns = [
        size("months").alias("batches"),
        array_max("months").alias("last_batch"),
    ]
    return table.read().select(*INDEX_KEY, *index_values(), "mentions", *batch_columns)


def events_gold_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table and daily index export from the raw feed, and read the export back."""
    work_dir = new_work_folder(spark, "gold-index")
    events_path = input_path(data_dir, "news_events")
    watched_path = input_path(data_dir, "watched_countries")
    build_event_silver(spark, events_path, watched_path, f"{work_dir}/silver")
    return build_gold_index(
        spark, f"{work_dir}/silver", f"{work_dir}/slim", f"{work_dir}/index"
    )


def gold_index_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily index incrementally from an empty table, one batch per landing month."""
    events_path = input_path(data_dir, "news_events")
    watched_path = input_path(data_dir, "watched_countries")
    return update_gold_index(
        spark, events_path, watched_path, new_work_folder(spark, "running-index")
    )
