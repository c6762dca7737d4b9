"""Typed views of the raw event feed that several jobs share."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from newsgauge.functions.parsing import (
    format_feed_date,
    has_text,
    read_date,
    read_month,
    read_number,
    read_whole_number,
)
from newsgauge.operators.ranking import first_per_key
from newsgauge.operators.reuse import select_without_pushdown
from newsgauge.operators.sizing import broadcast_if_small
from newsgauge.settings import EVENTS_AFTER
from newsgauge.sources.schemas import COORDINATE_COLUMNS

STUDY_TEXTS = (
    "actor1name",
    "actor1countrycode",
    "eventcode",
    "eventbasecode",
    "eventrootcode",
)
STUDY_WHOLE_NUMBERS = (
    "quadclass",
    "isrootevent",
    "nummentions",
    "numsources",
    "numarticles",
)
STUDY_NUMBERS = ("goldsteinscale", "avgtone", *COORDINATE_COLUMNS)


def filter_watched_countries(
    df: DataFrame, country_column: str, watched_df: DataFrame
) -> DataFrame:
    """Keep rows whose ``country_column`` exactly matches a watched code, using a semi join to avoid fan-out."""
    codes_df = broadcast_if_small(
        watched_df.select(col("countrycode").alias("watched_code"))
    )
    return df.join(codes_df, col(country_column) == col("watched_code"), "left_semi")


def watched_events(
    events_df: DataFrame, watched_df: DataFrame, cutoff_date: date = EVENTS_AFTER
) -> DataFrame:
    """Filter to events in watched countries dated after ``cutoff_date``, adding only ``event_date``."""
    recent_df = events_df.filter(col("sqldate") > format_feed_date(cutoff_date))
    dated_df = select_without_pushdown(
        recent_df, ["*"], {"event_date": read_date("sqldate")}
    ).dropna(subset="event_date")
    return filter_watched_countries(dated_df, "actiongeo_countrycode", watched_df)


def complete_events(events_df: DataFrame) -> DataFrame:
    """Return typed events for exploratory analysis, dropping rows with missing or unparseable study columns."""
    required_columns = (
        *STUDY_TEXTS,
        "monthyear",
        "sqldate",
        *STUDY_WHOLE_NUMBERS,
        *STUDY_NUMBERS,
    )
    typed_columns = {
        "event_date": read_date("sqldate"),
        **{name: read_whole_number(name) for name in STUDY_WHOLE_NUMBERS},
        **{name: read_number(name) for name in STUDY_NUMBERS},
    }
    parsed_df = select_without_pushdown(
        events_df.filter(has_text(*required_columns)),
        ["globaleventid", "monthyear", *STUDY_TEXTS],
        typed_columns,
    )
    return parsed_df.dropna(subset=["globaleventid", *typed_columns]).select(
        "globaleventid",
        "event_date",
        read_month("monthyear").alias("month_start"),
        *STUDY_TEXTS,
        *STUDY_WHOLE_NUMBERS,
        *STUDY_NUMBERS,
    )


def event_versions(events_df: DataFrame) -> DataFrame:
    """Parse each raw row into an event version, setting unparseable values to null."""
    return events_df.select(
        "globaleventid",
        "landed_at",
        read_date("sqldate").alias("event_date"),
        col("actiongeo_countrycode").alias("country"),
        read_whole_number("nummentions").alias("mentions"),
        read_number("goldsteinscale").alias("goldstein"),
        read_number("avgtone").alias("tone"),
    )


def latest_version_order() -> Sequence[Column]:
    """Return a total ordering of event versions, latest first, so results do not depend on load order."""
    return [
        desc(name)
        for name in (
            "landed_at",
            "mentions",
            "event_date",
            "country",
            "goldstein",
            "tone",
        )
    ]


def current_events(events_df: DataFrame) -> DataFrame:
    """Return the latest version of each event."""
    return first_per_key(
        event_versions(events_df), ["globaleventid"], latest_version_order()
    )
