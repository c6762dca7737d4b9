"""Parse archive links and their checksums from the publisher's listing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, desc, explode, when

from newsgauge.functions.links import (
    resolve_url,
    base_name,
    split_link_sections,
    extract_checksum,
    extract_href,
)
from newsgauge.functions.parsing import has_text
from newsgauge.operators.ranking import first_per_key
from newsgauge.operators.reuse import select_without_pushdown
from newsgauge.sources.lake import read_input

ARTICLE_ARCHIVE = "gkg.csv.zip"
CSV_ARCHIVE = ".csv.zip"
ANY_ARCHIVE = ".zip"


def listed_archives(pages: DataFrame, suffix: str = ANY_ARCHIVE) -> DataFrame:
    """Return each archive link with its resolved ``url``, source page and the HTML ``section`` starting at it."""
    sections = pages.select(
        "page_id",
        "fetched_at",
        "url",
        explode(split_link_sections("html")).alias("section"),
    )
    links = select_without_pushdown(
        sections, ["*"], {"href": extract_href("section")}
    ).filter(has_text("href"))
    return links.withColumn("url", resolve_url(col("href"), col("url"))).filter(
        col("url").endswith(suffix)
    )


def listed_checksums(pages: DataFrame, suffix: str) -> DataFrame:
    """Return each listed ``url`` with the ``listed_md5`` from the latest page that has one, or null if none does."""
    links = listed_archives(pages, suffix).withColumn(
        "listed_md5", extract_checksum("section")
    )
    order_by = [
        col("listed_md5").isNull(),
        desc("fetched_at"),
        desc("page_id"),
        "listed_md5",
    ]
    return first_per_key(links, ["url"], order_by).select("url", "listed_md5")


def archive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct archive with the number of listing pages that link to it."""
    links = listed_archives(read_input(spark, data_dir, "index_pages"))
    extensions = (ARTICLE_ARCHIVE, CSV_ARCHIVE, ANY_ARCHIVE)
    suffix = coalesce(*(when(col("url").endswith(ext), ext) for ext in extensions))
    page_counts = links.groupBy("url").agg(
        count_distinct("page_id").alias("page_count")
    )
    return page_counts.select(
        "url", base_name("url").alias("file_name"), suffix.alias("suffix"), "page_count"
    )
