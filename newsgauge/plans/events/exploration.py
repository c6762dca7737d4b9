"""Exploratory analysis of the event feed: complete records, distributions and most frequent codes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, desc

from newsgauge.functions.measures import weighted_mean
from newsgauge.functions.parsing import (
    format_feed_date,
    has_text,
    read_number,
    read_whole_number,
)
from newsgauge.operators.profiling import (
    approximate_quartiles,
    correlation_matrix,
    histograms,
    numeric_summary,
    value_counts,
)
from newsgauge.operators.ranking import top_n_rows
from newsgauge.operators.sequences import with_group_row_number
from newsgauge.plans.events.rows import complete_events
from newsgauge.sources.lake import read_input

TOP_COUNT = 20
MEASURES = {
    "goldsteinscale": read_number,
    "nummentions": read_whole_number,
    "numsources": read_whole_number,
    "numarticles": read_whole_number,
    "avgtone": read_number,
}
HISTOGRAM_BINS = {"goldsteinscale": 20, "eventrootcode": 40, "avgtone": 20}
# Means that are equal when rounded to this many decimal places are treated as ties.
_RANKING_DECIMALS = 9


def _with_measures(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {name: parse(name).cast("double") for name, parse in MEASURES.items()}
    )


def events_complete(
    spark: SparkSession,
    data_dir: str,
    actor_country: str | None = None,
    event_date: date | None = None,
) -> DataFrame:
    """Return typed events with all 21 analysis columns populated, optionally filtered by actor country or date."""
    events = read_input(spark, data_dir, "news_events")
    if actor_country is not None:
        events = events.filter(col("actor1countrycode") == actor_country)
    if event_date is not None:
        events = events.filter(col("sqldate") == format_feed_date(event_date))
    return complete_events(events)


def event_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure's parsed values."""
    return numeric_summary(
        _with_measures(read_input(spark, data_dir, "news_events")), list(MEASURES)
    )


def approx_event_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of stability, tone and mentions per country in a single pass."""
    events_with_country = read_input(spark, data_dir, "news_events").filter(
        has_text("actiongeo_countrycode")
    )
    measures = _with_measures(events_with_country).withColumnRenamed(
        "actiongeo_countrycode", "country"
    )
    return approximate_quartiles(
        measures, "country", ["goldsteinscale", "avgtone", "nummentions"]
    )


def event_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the measures over complete events."""
    return correlation_matrix(events_complete(spark, data_dir), list(MEASURES))


def event_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of stability and root code for complete events, and of tone for all events."""
    events = read_input(spark, data_dir, "news_events")
    root_code = read_whole_number("eventrootcode").cast("double").alias("eventrootcode")
    complete_df = complete_events(events).select("goldsteinscale", root_code)
    tone_df = events.select(read_number("avgtone").alias("avgtone"))
    return histograms(
        complete_df.unionByName(tone_df, allowMissingColumns=True), HISTOGRAM_BINS
    )


def event_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete events for the top 20 actor countries, the top 20 event codes and every root code."""
    counts = value_counts(
        events_complete(spark, data_dir),
        ["actor1countrycode", "eventcode", "eventrootcode"],
    )
    ranked_df = with_group_row_number(
        counts, "column_name", [desc("value_count"), "value"], "code_rank"
    )
    return ranked_df.filter(
        (col("code_rank") <= TOP_COUNT) | (col("column_name") == "eventrootcode")
    ).select(
        "column_name",
        col("value").alias("code"),
        col("value_count").alias("event_count"),
        col("code_rank").cast("int"),
    )


def top_actor_countries_by_goldstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 actor countries with the highest mean stability score over complete events."""
    by_country = events_complete(spark, data_dir).groupBy("actor1countrycode")
    country_stats = by_country.agg(
        avg("goldsteinscale").alias("mean_goldstein"), count("*").alias("event_count")
    )
    order_cols = [
        F.round("mean_goldstein", _RANKING_DECIMALS).desc(),
        "actor1countrycode",
    ]
    return top_n_rows(country_stats, order_cols, TOP_COUNT, "country_rank")


def events_in_top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events, complete or not, whose code is one of the 20 most frequent among complete events."""
    events = read_input(spark, data_dir, "news_events")
    counts = complete_events(events).groupBy("eventcode").count()
    top_codes = top_n_rows(counts, [desc("count"), "eventcode"], TOP_COUNT, "code_rank")
    return events.join(broadcast(top_codes), "eventcode").select(
        "globaleventid", "sqldate", "eventcode", "code_rank"
    )


def instability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean stability score of complete events per actor country and day, weighted by article count."""
    by_country_day = events_complete(spark, data_dir).groupBy(
        "actor1countrycode", "event_date"
    )
    return by_country_day.agg(
        count("*").alias("event_count"),
        F.sum("numarticles").alias("articles"),
        weighted_mean("goldsteinscale", "numarticles").alias("instability"),
    )
