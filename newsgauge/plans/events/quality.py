"""Data quality reports for the event feed: missing values, parse failures and file delivery metrics."""

from collections import Counter

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
)

from newsgauge.functions.parsing import (
    has_text,
    read_date,
    read_month,
    read_number,
    read_whole_number,
)
from newsgauge.operators.profiling import null_and_distinct_counts
from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.sources.lake import input_path, read_input, replace_table
from newsgauge.sources.schemas import (
    COORDINATE_COLUMNS,
    EVENT_COLUMNS,
    PLACES,
    require_columns,
)
from newsgauge.sources.storage import new_work_folder

_WHOLE_NUMBERS = (
    "event_year",
    "isrootevent",
    "quadclass",
    "nummentions",
    "numsources",
    "numarticles",
    *(f"{geo_prefix}_type" for geo_prefix in PLACES),
)
CONVERSIONS = {
    "sqldate": read_date,
    "dateadded": read_date,
    "monthyear": read_month,
    **dict.fromkeys(_WHOLE_NUMBERS, read_whole_number),
    **dict.fromkeys(
        ("fractiondate", "goldsteinscale", "avgtone", *COORDINATE_COLUMNS), read_number
    ),
}


def build_typed_events(
    spark: SparkSession, events_path: str, typed_path: str
) -> DataFrame:
    """Overwrite the typed event table and return empty, unparseable and valid counts per converted column.

    No rows are dropped: values that fail to parse become null. Raw values are counted during the
    write, so the feed is scanned only once.
    """
    events_df = spark.read.parquet(events_path)
    observation = Observation()
    require_columns(events_df, EVENT_COLUMNS, f"the event table at {events_path}")
    observed_df = events_df.observe(
        observation, *(count_if(has_text(name)).alias(name) for name in CONVERSIONS)
    )
    typed_df = replace_table(
        observed_df.withColumns(
            {name: parse(name) for name, parse in CONVERSIONS.items()}
        ),
        typed_path,
    )

    valid_counts_df = typed_df.agg(
        count("*").alias("total_rows"),
        *(count(name).alias(name) for name in CONVERSIONS),
    )
    non_empty_counts = Counter(observation.get)

    def build_column_stats(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            (col("total_rows") - non_empty_counts[name]).alias("empty_rows"),
            (non_empty_counts[name] - col(name)).alias("unreadable_rows"),
            col(name).alias("good_rows"),
        )

    return valid_counts_df.select(inline(array(*map(build_column_stats, CONVERSIONS))))


def delivery_report(events_df: DataFrame) -> DataFrame:
    """Report row counts, deliveries, delay and late-arriving events for each date in the feed's range."""
    dated_df = events_df.withColumn("file_date", read_date("dateadded"))
    lateness_df = dated_df.withColumn(
        "days_late", greatest(datediff("file_date", read_date("sqldate")), lit(0))
    )
    metrics = {
        "row_count": count("*"),
        "event_count": count_distinct("globaleventid"),
        "deliveries": count_distinct("landed_at"),
        "delay_days": datediff(F.min("landed_at").cast("date"), "file_date") - 1,
        "late_rows": count_if(col("days_late") > 0),
        "max_days_late": F.max("days_late"),
    }
    file_stats_df = checkpoint_frame(
        lateness_df.groupBy("file_date").agg(
            *(column.alias(name) for name, column in metrics.items())
        )
    )
    date_range_df = file_stats_df.agg(
        sequence(F.min("file_date"), F.max("file_date")).alias("days")
    )
    calendar_df = date_range_df.select(explode("days").alias("file_date"))
    return calendar_df.join(file_stats_df, "file_date", "left").fillna(
        0, [name for name in metrics if name != "delay_days"]
    )


def events_typed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event feed and count the empty, unparseable and valid values in each converted column."""
    return build_typed_events(
        spark,
        input_path(data_dir, "news_events"),
        new_work_folder(spark, "typed-events"),
    )


def event_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing-value rate and distinct count of each of the 58 feed columns."""
    return null_and_distinct_counts(
        read_input(spark, data_dir, "news_events"), EVENT_COLUMNS
    )


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing daily files, delayed or repeated deliveries, and late-arriving events."""
    return delivery_report(read_input(spark, data_dir, "news_events"))
