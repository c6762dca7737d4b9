"""Document normalisation, deduplication by id and filtering with minimal shuffling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from newsgauge.operators.reuse import materialise
from newsgauge.operators.sizing import broadcast_if_small


def deduplicate_by_doc_id(df: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping one with the lexicographically greatest text.

    Only ids are shuffled to detect duplicates, and only rows with duplicate ids are aggregated.
    """
    df = df.filter(col("doc_id").isNotNull())
    duplicate_ids = df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = broadcast_if_small(materialise(duplicate_ids, "repeated-ids"))
    max_text_row = max_by(
        struct("*"), coalesce(col("text").cast("string"), lit(""))
    ).alias("row")
    deduplicated = (
        df.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return (
        df.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select(_quoted_columns(df))
    )


def prepare_documents(df: DataFrame) -> DataFrame:
    """Normalise the input to the ``doc_id`` and ``text`` schema used by every operator in this package.

    Null texts become empty strings and rows with null ids are dropped. Duplicate ids keep the
    lexicographically greatest text. All other columns are ignored, regardless of name.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_doc_id(
        df.select(col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    )


def exclude_documents(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``excluded``, preserving all columns.

    Texts are not shuffled as long as the excluded ids are small enough to broadcast.
    """
    excluded_ids = broadcast_if_small(
        materialise(excluded.select("doc_id"), "dropped-ids")
    )
    return df.join(excluded_ids, "doc_id", "left_anti").select(_quoted_columns(df))


def _quoted_columns(df: DataFrame) -> list[str]:
    """Return the column names quoted with backticks, so dots and spaces are treated literally."""
    return [f"`{name.replace('`', '``')}`" for name in df.columns]
