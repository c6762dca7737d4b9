"""Bronze to silver for articles: a binary flag per article for each of the most frequent themes.

Each article has only a few of the top 1,000 themes, so the silver table stores its flags as a sparse
vector for Spark ML. The wide table has one column per theme, for tools that need flat columns.
"""

import re
from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import batched
from urllib.parse import unquote

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, transform

from newsgauge.functions.arrays import constant_array, sparse_vector_indices
from newsgauge.functions.calendar import start_of_day
from newsgauge.functions.parsing import has_text
from newsgauge.operators.sizing import create_small_frame, repartition_if_small
from newsgauge.plans.articles.rows import themed_articles
from newsgauge.plans.articles.theme_counts import count_themes
from newsgauge.settings import ARTICLES_AFTER
from newsgauge.sources.lake import (
    input_path,
    read_input,
    read_table,
    read_with_row_ids,
    replace_monthly_table,
    replace_table,
    replace_table_merging_schema,
)
from newsgauge.sources.storage import new_work_folder

VOCABULARY_SIZE = 1000
_ARTICLE_COLUMNS = ("article_date", "themes", "tone")
_FLAG_PREFIX = "flag_"
# Delta encoding compresses the flag columns as well as dictionary encoding does, in half the time.
_WIDE_OPTIONS = {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"}
# Above 100 columns, Spark disables whole-stage codegen and falls back to row-based reads.
_COLUMNS_PER_SCAN = 96


def build_vocabulary(theme_counts: DataFrame, size: int = VOCABULARY_SIZE) -> list[str]:
    """Return the ``size`` most frequent non-empty themes, most frequent first."""
    top_themes = (
        theme_counts.filter(has_text("theme"))
        .orderBy(desc("occurrences"), "theme")
        .take(size)
    )
    return [row["theme"] for row in top_themes]


def with_flags(
    articles: DataFrame, vocabulary: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` and article columns plus a ``flags`` vector with the vocabulary in its metadata."""
    # The vectoriser requires a non-empty vocabulary; "" is a safe placeholder as no theme list contains it.
    vectoriser = CountVectorizerModel.from_vocabulary(
        list(vocabulary) or [""], "theme_list", "flags", binary=True
    )
    flags_df = vectoriser.transform(articles).select(*keep, *_ARTICLE_COLUMNS, "flags")
    return flags_df.withMetadata("flags", {"themes": list(vocabulary)})


def get_flag_themes(flags_df: DataFrame) -> list[str]:
    """Return the themes from the ``flags`` column metadata, in vector index order."""
    return flags_df.schema["flags"].metadata["themes"]


def theme_to_column_name(theme: str) -> str:
    """Return a theme's column name in the wide table, which is stable across loads.

    Column names are case-insensitive, so characters other than A-Z, 0-9 and _ are percent-encoded.
    """
    return (
        _FLAG_PREFIX
        + re.sub(
            rb"[^A-Z0-9_]", lambda match: b"%%%02X" % ord(match[0]), theme.encode()
        ).decode()
    )


def column_name_to_theme(column: str) -> str:
    """Decode a wide table column name back to its theme."""
    return unquote(column.removeprefix(_FLAG_PREFIX))


def widen_flags(flags_df: DataFrame) -> DataFrame:
    """Expand the ``flags`` vector into one binary column per theme."""
    themes = get_flag_themes(flags_df)
    # Pack the flags into 64-bit masks first, so each column is one bit test and the generated code stays small.
    bitmask_exprs = (
        f"zeroifnull(aggregate(places, 0L, (word, p) -> IF(p div 64 = {n}, word | shiftleft(1L, p), word))) AS word{n}"
        for n in range(len(themes) // 64 + 1)
    )
    flag_exprs = (
        f"getbit(word{i // 64}, {i % 64}) AS `{theme_to_column_name(theme)}`"
        for i, theme in enumerate(themes)
    )
    packed_df = flags_df.withColumn(
        "places", sparse_vector_indices("flags")
    ).selectExpr(*_ARTICLE_COLUMNS, *bitmask_exprs)
    return packed_df.selectExpr(*_ARTICLE_COLUMNS, *flag_exprs)


def build_theme_silver(
    spark: SparkSession,
    articles_path: str,
    counts_path: str,
    flags_path: str,
    after: date = ARTICLES_AFTER,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Overwrite the published counts of all themes and the silver flag table."""
    articles = read_with_row_ids(spark, articles_path, "article_id")
    theme_counts = replace_table(count_themes(articles, after), counts_path)
    themed_df = themed_articles(repartition_if_small(articles), after)
    vocabulary = build_vocabulary(theme_counts, vocabulary_size)
    return replace_monthly_table(
        with_flags(themed_df, vocabulary, keep=["article_id"]),
        flags_path,
        "article_date",
    )


def load_wide_flags(
    articles: DataFrame,
    wide_path: str,
    after: date = ARTICLES_AFTER,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> list[str]:
    """Overwrite the wide flag table, preserving existing columns, and return this load's vocabulary."""
    vocabulary = build_vocabulary(count_themes(articles, after), vocabulary_size)
    flags_df = with_flags(
        themed_articles(repartition_if_small(articles), after), vocabulary
    )
    replace_table_merging_schema(widen_flags(flags_df), wide_path, **_WIDE_OPTIONS)
    return vocabulary


def export_wide_flags(
    spark: SparkSession, flags_path: str, wide_path: str
) -> DataFrame:
    """Overwrite the wide flag table from the silver table, preserving existing columns."""
    return replace_table_merging_schema(
        widen_flags(read_table(spark, flags_path)), wide_path, **_WIDE_OPTIONS
    )


def _read_nonzero_flags(
    spark: SparkSession, wide_path: str, columns: Sequence[str]
) -> DataFrame:
    """Unpivot the wide table's 1s and nulls into ``column_name`` and ``flag``, reading columns in batches."""

    def read_batch(batch_columns: Sequence[str]) -> DataFrame:
        batch_df = spark.read.schema(
            ", ".join(f"`{name}` tinyint" for name in batch_columns)
        ).parquet(wide_path)
        nonzero_df = batch_df.selectExpr(
            "posexplode(array(*)) AS (place, flag)"
        ).filter("NOT flag <=> 0")
        return nonzero_df.select(
            constant_array(batch_columns, "string")[col("place")], "flag"
        )

    empty_df = create_small_frame(spark, [], "column_name string, flag tinyint")
    return reduce(
        DataFrame.union, map(read_batch, batched(columns, _COLUMNS_PER_SCAN)), empty_df
    )


def theme_silver_of_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver flag table in a new work folder from the article feed in ``data_dir``."""
    work_dir = new_work_folder(spark, "theme-silver")
    return build_theme_silver(
        spark,
        input_path(data_dir, "news_articles"),
        f"{work_dir}/counts",
        f"{work_dir}/flags",
    )


def articles_theme_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver flag table and return its articles with the ranks of their flagged themes."""
    ranks = transform(sparse_vector_indices("flags"), lambda index: index + 1)
    return theme_silver_of_feed(spark, data_dir).select(
        "article_date", "tone", ranks.alias("flag_ranks")
    )


def theme_flags_schema_merge(
    spark: SparkSession, data_dir: str, first_load_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Load the wide flag table twice with schema merging and count each flag column's 1s, 0s and nulls.

    The first load covers articles ingested before ``first_load_before``; the second covers all articles.
    A theme is 'kept' if it is in both vocabularies, 'added' if only in the second, and otherwise 'retired'.
    """
    articles = read_input(spark, data_dir, "news_articles")
    wide_path = new_work_folder(spark, "wide-flags")
    old_themes = set(
        load_wide_flags(
            articles.filter(col("landed_at") < start_of_day(first_load_before)),
            wide_path,
        )
    )
    new_themes = set(load_wide_flags(articles, wide_path))

    def build_status_row(column: str) -> tuple[str, str, str]:
        theme = column_name_to_theme(column)
        return (
            column,
            theme,
            (
                "retired"
                if theme not in new_themes
                else "kept" if theme in old_themes else "added"
            ),
        )

    wide_df = spark.read.parquet(wide_path)
    flag_columns = [name for name in wide_df.columns if name.startswith(_FLAG_PREFIX)]
    status_df = create_small_frame(
        spark,
        [build_status_row(name) for name in flag_columns],
        "column_name string, theme string, status string",
    )
    by_column = _read_nonzero_flags(spark, wide_path, flag_columns).groupBy(
        "column_name"
    )
    counts = by_column.agg(
        count("flag").alias("one_rows"),
        count_if(col("flag").isNull()).alias("null_rows"),
    )
    zero_rows = (wide_df.count() - col("one_rows") - col("null_rows")).alias(
        "zero_rows"
    )
    summary_df = status_df.join(counts, "column_name", "left").fillna(0)
    return summary_df.select("theme", "status", "one_rows", zero_rows, "null_rows")
