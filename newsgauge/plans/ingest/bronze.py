"""Load landed files into bronze tables, quarantining malformed lines instead of failing the load.

Each load writes one table, partitioned by line ``status``. The 'ok' partition is the bronze table and
the other partitions form the quarantine, so the raw text is read once and both are overwritten together.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, size, split, when

from newsgauge.functions.parsing import read_whole_number
from newsgauge.plans.ingest.backfill import (
    backfill_articles,
    backfill_events,
    crawl_paths,
)
from newsgauge.sources.lake import read_table, replace_table, write_table
from newsgauge.sources.landing import landed_files
from newsgauge.sources.schemas import ARTICLE_HEADERS, EVENT_SCHEMA
from newsgauge.sources.storage import exists, move, new_work_folder, write_and_rename


def _build_load_rows(lines: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
    """Parse valid lines with ``column_exprs`` (column name to SQL expression); keep the rest as raw text."""
    return lines.selectExpr(
        "file_name",
        *(
            f"IF(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in column_exprs.items()
        ),
        "landed_at",
        "IF(status = 'ok', NULL, line) AS line",
        "status",
    )


def load_event_lines(
    spark: SparkSession, landing_folder: str, load_path: str, listed: DataFrame | None
) -> DataFrame:
    """Load the event files in the ``listed`` manifest, or all files if it is None. See ``load_event_files``."""
    files = landed_files(spark, landing_folder, ".CSV", listed)
    lines = files.lines(files.described()).withColumn("fields", split("line", "\t"))
    status = (
        when(size("fields") != len(EVENT_SCHEMA), "bad_width")
        .when(read_whole_number("get(fields, 0)", "bigint").isNull(), "bad_id")
        .otherwise("ok")
    )
    column_exprs = {
        field.name: f"try_cast(nullif(get(fields, {position}), '') AS {field.dataType.simpleString()})"
        for position, field in enumerate(EVENT_SCHEMA)
    }
    return replace_table(
        _build_load_rows(lines.withColumn("status", status), column_exprs),
        load_path,
        "status",
    )


def load_event_files(
    spark: SparkSession, landing_folder: str, load_path: str
) -> DataFrame:
    """Load headerless event files by column position, marking each line 'ok', 'bad_width' or 'bad_id'."""
    return load_event_lines(spark, landing_folder, load_path, None)


def _with_header_positions(files: DataFrame) -> DataFrame:
    """Add the ``header`` column count as ``width`` and each article field's zero-based index (-1 if missing)."""
    cols = split("header", "\t")
    indices = {
        f"{name}_at": array_position(cols, header).cast("int") - 1
        for name, header in ARTICLE_HEADERS.items()
    }
    return files.withColumns({"width": size(cols), **indices})


def _article_rows(lines: DataFrame, set_headers_aside: bool) -> DataFrame:
    status = (
        when(lit(set_headers_aside) & (col("line") == col("header")), "header")
        .when(size("fields") == col("width"), "ok")
        .otherwise("bad_width")
    )
    classified_lines = lines.withColumn("fields", split("line", "\t")).withColumn(
        "status", status
    )
    return _build_load_rows(
        classified_lines,
        {name: f"nullif(get(fields, {name}_at), '')" for name in ARTICLE_HEADERS},
    )


def load_article_lines(
    spark: SparkSession, landing_folder: str, load_path: str, listed: DataFrame | None
) -> DataFrame:
    """Load the article files in the ``listed`` manifest, or all files if it is None. See ``load_article_files``.

    A task cannot distinguish a header from a later line with identical text. The single scan therefore writes
    all such lines to a separate partition, and all but one per file are then appended back as data rows.
    """
    files = landed_files(spark, landing_folder, ".csv", listed)
    rows = _article_rows(
        files.lines(_with_header_positions(files.with_headers())),
        set_headers_aside=True,
    )

    def write(folder: str) -> None:
        write_table(rows, folder, "status")
        if exists(spark, f"{folder}/status=header"):
            move(spark, f"{folder}/status=header", f"{folder}/_headers")
            headers = (
                spark.read.parquet(f"{folder}/_headers/*")
                .groupBy("file_name", "landed_at", "line")
                .count()
            )
            duplicates = headers.filter("count > 1").selectExpr(
                "*", "line AS header", "explode(sequence(2, count))"
            )
            write_table(
                _article_rows(
                    _with_header_positions(duplicates), set_headers_aside=False
                ),
                folder,
                "status",
            )

    write_and_rename(spark, load_path, write)
    return spark.read.schema(rows.schema).parquet(load_path)


def load_article_files(
    spark: SparkSession, landing_folder: str, load_path: str
) -> DataFrame:
    """Load article files using each file's own header, marking each line 'ok' or 'bad_width'."""
    return load_article_lines(spark, landing_folder, load_path, None)


def bronze_path(load_path: str) -> str:
    """Return the path of a load's 'ok' partition, which has the feed table schema that downstream jobs read."""
    return f"{load_path}/status=ok"


def select_quarantined_lines(loaded_lines: DataFrame) -> DataFrame:
    """Select the malformed lines with their file name and quarantine ``reason``."""
    return loaded_lines.filter("status != 'ok'").select(
        "file_name", "line", col("status").alias("reason")
    )


def read_quarantine(spark: SparkSession, load_path: str) -> DataFrame:
    """Read a load's malformed lines with their file name and quarantine ``reason``."""
    return select_quarantined_lines(read_table(spark, load_path))


def _backfill_and_load_events(
    spark: SparkSession, data_dir: str, load_path: str
) -> DataFrame:
    work_folder = new_work_folder(spark, "event-backfill")
    backfill_events(
        spark, *crawl_paths(data_dir), f"{work_folder}/landing", f"{work_folder}/broken"
    )
    return load_event_files(spark, f"{work_folder}/landing", load_path)


def _backfill_and_load_articles(
    spark: SparkSession, data_dir: str, load_path: str
) -> DataFrame:
    landing_folder = new_work_folder(spark, "article-backfill")
    backfill_articles(spark, *crawl_paths(data_dir), landing_folder)
    return load_article_files(spark, landing_folder, load_path)


def events_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and load the event files, returning one row per line with its status and main fields."""
    return _backfill_and_load_events(
        spark, data_dir, new_work_folder(spark, "event-load")
    ).select(
        "file_name",
        "status",
        "globaleventid",
        "sqldate",
        "actor1name",
        "eventcode",
        "goldsteinscale",
        "nummentions",
        "actiongeo_countrycode",
        "sourceurl",
    )


def articles_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and load the article files, returning one row per line with its status and fields."""
    loaded_lines = _backfill_and_load_articles(
        spark, data_dir, new_work_folder(spark, "article-load")
    )
    return loaded_lines.select("file_name", "status", *ARTICLE_HEADERS)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds and return the quarantined lines with their raw text, so they can be fixed or reported."""
    work_folder = new_work_folder(spark, "quarantine")
    _backfill_and_load_events(spark, data_dir, f"{work_folder}/events")
    _backfill_and_load_articles(spark, data_dir, f"{work_folder}/articles")
    events, articles = (
        read_quarantine(spark, f"{work_folder}/{feed}").select(
            lit(feed).alias("feed"), "*"
        )
        for feed in ("events", "articles")
    )
    return events.union(articles)
