"""Two strategies for deduplicating redelivered events: overwrite by file and upsert by event ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from newsgauge.functions.parsing import read_whole_number
from newsgauge.operators.batches import split_into_batches
from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.operators.sizing import broadcast_aggregate_if_small
from newsgauge.plans.events.rows import event_versions, latest_version_order
from newsgauge.sources.keyed_table import KeyedTable
from newsgauge.sources.lake import input_path, read_input
from newsgauge.sources.merge_table import MergeTable
from newsgauge.sources.storage import new_work_folder

_DELIVERY_KEY = ["dateadded", "landed_at"]
_CURRENT_SCHEMA = (
    "globaleventid bigint, landed_at timestamp_ntz, event_date date, country string, "
    "mentions int, goldstein double, tone double"
)


def _latest_deliveries_table(path: str, events_df: DataFrame) -> MergeTable:
    """Return the table of each file's latest delivery, partitioned by file date (0 for malformed dates)."""
    partition = when(
        col("dateadded").rlike(r"\A[0-9]{8}\z"), col("dateadded").try_cast("int")
    ).otherwise(0)
    return MergeTable(events_df.sparkSession, path, events_df.schema.toDDL(), partition)


def _keep_latest_deliveries(stored: DataFrame, new: DataFrame) -> DataFrame:
    combined_df = stored.withColumn("is_stored", lit(True)).unionByName(
        new.withColumn("is_stored", lit(False))
    )
    # Break ties on landing time in favor of the stored copy, so reloading a delivery is idempotent.
    latest_df = combined_df.groupBy("dateadded").agg(
        F.max(struct("landed_at", "is_stored")).alias("latest")
    )
    latest_keys_df = broadcast_aggregate_if_small(
        latest_df.select("dateadded", "latest.*")
    )
    return combined_df.join(latest_keys_df, [*_DELIVERY_KEY, "is_stored"], "left_semi")


def load_event_deliveries(
    spark: SparkSession, events_path: str, table_path: str
) -> DataFrame:
    """Load deliveries, overwriting each file's rows unless a later delivery is already stored.

    Only the partitions of the delivered files are read and written.
    """
    deliveries_df = spark.read.parquet(events_path)
    table = _latest_deliveries_table(table_path, deliveries_df)
    table.merge(deliveries_df, _keep_latest_deliveries)
    return table.read()


def overwrite_report(
    events_df: DataFrame, delivery_counts_df: DataFrame, stored: DataFrame
) -> DataFrame:
    """Report each file's stored totals, plus the rows replaced and event IDs withdrawn by redeliveries."""
    file_stats_df = delivery_counts_df.groupBy("dateadded").agg(
        F.max("landed_at").alias("landed_at"),
        count("*").alias("deliveries"),
        (F.sum("count") - max_by("count", "landed_at")).alias("replaced_rows"),
    )
    redelivered_df = broadcast_aggregate_if_small(
        file_stats_df.filter("deliveries > 1").select(
            "dateadded", col("landed_at").alias("latest")
        )
    )
    grouped = events_df.join(redelivered_df, "dateadded").groupBy(
        "dateadded", "latest", "globaleventid"
    )
    withdrawn_df = grouped.agg(F.max("landed_at").alias("last_seen")).filter(
        "last_seen < latest"
    )
    withdrawn_counts_df = withdrawn_df.groupBy("dateadded").agg(
        count("*").alias("withdrawn_ids")
    )
    stored_stats_df = stored.groupBy("dateadded").agg(
        count("*").alias("kept_rows"),
        F.sum(read_whole_number("nummentions")).alias("mentions"),
    )
    report_df = (
        file_stats_df.join(stored_stats_df, "dateadded")
        .join(withdrawn_counts_df, "dateadded", "left")
        .fillna(0, ["withdrawn_ids", "mentions"])
    )
    return report_df.select(
        *_DELIVERY_KEY,
        "deliveries",
        "kept_rows",
        "replaced_rows",
        "withdrawn_ids",
        "mentions"
    )


def upsert_events(
    spark: SparkSession, events_path: str, table_path: str, num_batches: int = 1
) -> DataFrame:
    """Upsert raw events into the table of current event versions, in ``num_batches`` batches.

    The latest version is kept regardless of its source, so batches can be reordered or replayed.
    """
    table = KeyedTable(spark, table_path, _CURRENT_SCHEMA, "globaleventid")
    for batch_df in split_into_batches(
        spark.read.parquet(events_path), "landed_at", num_batches
    ):
        table.upsert(event_versions(batch_df), latest_version_order())
    return table.read()


def events_file_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file's first delivery, then its redeliveries, and report the changes per file."""
    events_df = read_input(spark, data_dir, "news_events")
    table = _latest_deliveries_table(new_work_folder(spark, "event-files"), events_df)
    delivery_counts_df = checkpoint_frame(events_df.groupBy(_DELIVERY_KEY).count())
    first_deliveries_df = broadcast_aggregate_if_small(
        delivery_counts_df.groupBy("dateadded").agg(
            F.min("landed_at").alias("landed_at")
        )
    )
    table.merge(
        events_df.join(first_deliveries_df, _DELIVERY_KEY, "left_semi"),
        _keep_latest_deliveries,
    )
    table.merge(
        events_df.join(first_deliveries_df, _DELIVERY_KEY, "left_anti"),
        _keep_latest_deliveries,
    )
    return overwrite_report(events_df, delivery_counts_df, table.read())


def events_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into an empty table in two batches and return the latest version of each event."""
    return upsert_events(
        spark,
        input_path(data_dir, "news_events"),
        new_work_folder(spark, "current-events"),
        2,
    )
