"""Helpers for building small input tables and comparing results."""

import io
import math
import os
import zipfile
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from newsgauge.sources.schemas import ARTICLE_HEADERS, COORDINATE_COLUMNS, EVENT_COLUMNS

_TEXT = pa.string()
_ID = pa.int64()
_MOMENT = pa.timestamp("us")
TABLE_SCHEMAS = {
    "news_events": {
        **dict.fromkeys(EVENT_COLUMNS, _TEXT),
        "globaleventid": _ID,
        "landed_at": _MOMENT,
    },
    "news_articles": {**dict.fromkeys(ARTICLE_HEADERS, _TEXT), "landed_at": _MOMENT},
    "feed_archives": {
        "download_id": _ID,
        "url": _TEXT,
        "fetched_at": _MOMENT,
        "content": pa.binary(),
    },
    "index_pages": {"page_id": _ID, "url": _TEXT, "fetched_at": _MOMENT, "html": _TEXT},
    "stored_predictions": {
        "run_id": _ID,
        "indicator_name": _TEXT,
        "country": _TEXT,
        "pred_date": pa.date32(),
        "y_pred": pa.float64(),
        "y_real": pa.float64(),
    },
    "theme_labels": {"theme": _TEXT, "cluster_name": _TEXT},
    "watched_countries": {"countrycode": _TEXT},
    "country_codes": {
        "entry_no": _ID,
        "countrycode": _TEXT,
        "iso3": _TEXT,
        "country_name": _TEXT,
    },
    "event_codes": {"eventcode": _TEXT, "event_text": _TEXT},
    "stop_words": {"word": _TEXT},
}


def get_test_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping | tuple]) -> str:
    """Write rows (dicts, or tuples in column order) to a single Parquet file using the table's schema."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(TABLE_SCHEMAS[table_name], row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table_name])), path
    )
    return str(path)


def create_data_dir(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_event(globaleventid: int = 1, **overrides: object) -> dict:
    """Build a synthetic event row with complete, valid defaults and apply ``overrides``."""
    return {
        "globaleventid": globaleventid,
        "sqldate": "20240110",
        "monthyear": "202401",
        "actor1name": "HARBOUR BOARD",
        "actor1countrycode": "XAA",
        "isrootevent": "1",
        "eventcode": "010",
        "eventbasecode": "010",
        "eventrootcode": "01",
        "quadclass": "1",
        "goldsteinscale": "1.0",
        "nummentions": "1",
        "numsources": "1",
        "numarticles": "1",
        "avgtone": "1.0",
        **dict.fromkeys(COORDINATE_COLUMNS, "0.5"),
        "actiongeo_countrycode": "AA",
        "dateadded": "20240110",
        "landed_at": datetime(2024, 1, 11, 9, 30),
        **overrides,
    }


def make_article(country: str = "AA", **overrides: object) -> dict:
    """Build a synthetic low-polarity article row with two themes and apply ``overrides``."""
    return {
        "article_date": "20240110",
        "themes": "TRADE;STRIKE;",
        "locations": f"1#Somewhere#{country}#{country}01#1#2#3",
        "tone": "-2,1,3,4,20,1",
        "landed_at": datetime(2024, 1, 11, 9, 30),
        **overrides,
    }


def format_feed_date(day: date) -> str:
    """Format a date as YYYYMMDD, the format used by the feeds."""
    return day.strftime("%Y%m%d")


def make_zip_archive(*members: tuple[str, bytes]) -> bytes:
    """Build a zip archive with the members in order, stored uncompressed so that tests can corrupt one."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        round(value + 1e-8, 6) for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return left == right


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result's rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def group_by_country(
    result: DataFrame | pa.Table, sort_column: str
) -> dict[str, pd.DataFrame]:
    """Split a non-empty result into one pandas DataFrame per country, sorted by ``sort_column``."""
    pdf = (result.toArrow() if isinstance(result, DataFrame) else result).to_pandas()
    assert len(pdf) > 0
    return {
        country: group.sort_values(sort_column, ignore_index=True)
        for country, group in pdf.groupby("country")
    }


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, ignoring order and within float tolerance."""
    actual = rows_of(result)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(result: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names and rows."""
    assert result.column_names == expected.column_names
    assert_rows(result, rows_of(expected))


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
