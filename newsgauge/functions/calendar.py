"""Calendar features: numeric date parts and their cyclic (sine/cosine) encodings."""

import math
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    dayofmonth,
    expr,
    lit,
    month,
    sin,
    unix_micros,
    weekofyear,
    year,
)

# Period used for the cyclic encoding of each date part.
PERIODS = {"day": 31, "week": 52, "month": 12, "year": 10, "weekday": 7}

CALENDAR_COLUMNS = ("day_of_month", "iso_week", "month_no", "year_no", "weekday_no")
CYCLIC_CALENDAR_COLUMNS = tuple(
    f"{part}_{trig_fn}" for part in PERIODS for trig_fn in ("sin", "cos")
)


def calendar_features(
    date_col: str, weekday: Callable[[str], Column] = F.weekday
) -> dict[str, Column]:
    """Build the ``CALENDAR_COLUMNS`` expressions. Monday is 0; pass ``F.dayofweek`` to count from Sunday as 1."""
    parts = (
        dayofmonth(date_col),
        weekofyear(date_col),
        month(date_col),
        year(date_col),
        weekday(date_col),
    )
    return dict(zip(CALENDAR_COLUMNS, parts))


def cyclic_calendar_features(
    date_col: str, weekday: Callable[[str], Column] = F.weekday
) -> dict[str, Column]:
    """Build the ``CYCLIC_CALENDAR_COLUMNS`` expressions: sine/cosine encodings that wrap around each period."""
    columns = {}
    for (name, period), part in zip(
        PERIODS.items(), calendar_features(date_col, weekday).values()
    ):
        angle = part * math.tau / period
        columns |= {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}
    return columns


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``, matching the feed timestamps."""
    return lit(day).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    return start_of_day(date(1970, 1, 1)) + unix_micros(timestamp) * expr(
        "INTERVAL 1 MICROSECOND"
    )
