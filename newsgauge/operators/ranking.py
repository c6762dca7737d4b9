"""Global and per-group top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based rank in ``rank_col``.

    Each task emits only its local top ``n``, and the unpartitioned window processes at most ``n`` rows.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``n`` rows sorted by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")
