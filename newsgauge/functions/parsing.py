"""Strict parsers for feed text. Values that do not match the feed's format become null.

Spark's casts alone are too lenient here (they accept ``NaN``, ``1f`` and ``0x1p3``) and raise
under ANSI mode, so each parser validates the format first and then uses a ``try_`` conversion.
A parser's ``text`` argument is a column name or any SQL expression.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from newsgauge.functions.measures import finite_or_null

_NUMBER = r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
# Year 0000 is not a valid calendar year.
_DATE = r"\A(?!0000)[0-9]{8}\z"


def _checked_cast(
    text: str, pattern: str, data_type: str, value: str | None = None
) -> str:
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({value or text} AS {data_type}) END"


def has_text(*columns: str) -> Column:
    """Build a predicate requiring all columns to be non-null and non-empty. Supports Parquet pushdown."""
    return expr(" AND ".join(f"{column} != ''" for column in columns))


def read_number(text: str) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    return finite_or_null(expr(_checked_cast(text, _NUMBER, "double")))


def read_whole_number(text: str, data_type: str = "int") -> Column:
    """Parse an integer, allowing a sign and surrounding spaces. Return null if it overflows ``data_type``."""
    return expr(_checked_cast(text, _INTEGER, data_type))


def parse_ids(text: str) -> Column:
    """Parse comma-separated bigints in order, skipping invalid entries. Null input yields an empty array."""
    cast_expr = _checked_cast("piece", _INTEGER, "bigint")
    return expr(
        f"coalesce(array_compact(transform(split({text}, ','), piece -> {cast_expr})), array())"
    )


def read_date(text: str) -> Column:
    """Parse a date from exactly eight digits in yyyyMMdd format."""
    # Casting an ISO string is much cheaper than parsing with a date pattern.
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return expr(_checked_cast(text, _DATE, "date", iso_date))


def read_month(text: str) -> Column:
    """Parse exactly six digits in yyyyMM format as the first day of that month."""
    return read_date(f"concat({text}, '01')")


def format_feed_date(day: date) -> str:
    """Format a date as the feeds' yyyyMMdd. These strings sort by date, so scans can filter without parsing."""
    return day.isoformat().replace("-", "")
