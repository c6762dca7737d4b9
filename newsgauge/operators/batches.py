"""Split a stored backlog into consecutive batches for incremental loading.

Batches are similarly sized ranges of a non-null numeric or time column. Rows with the same value
in that column, such as one delivery or one model run, are always in the same batch.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx


def _compute_batch_boundaries(
    df: DataFrame, order_col: str, num_batches: int
) -> list[Column]:
    """Return the inclusive upper bound of every batch except the last."""
    if num_batches < 1:
        raise ValueError("a backlog needs at least one batch")
    if num_batches == 1:
        return []
    probabilities = [i / num_batches for i in range(1, num_batches)]
    # Cast to string so that timestamps round-trip through Python without time zone conversion.
    (boundaries,) = df.agg(
        percentile_approx(order_col, probabilities).cast("array<string>")
    ).first()
    return [lit(end).cast(df.schema[order_col].dataType) for end in boundaries or []]


def batch_number(df: DataFrame, order_col: str, num_batches: int) -> Column:
    """Return each row's batch index, from 0 to at most ``num_batches`` - 1."""
    return sum(
        (
            (col(order_col) > end).cast("int")
            for end in _compute_batch_boundaries(df, order_col, num_batches)
        ),
        lit(0),
    )


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_batches`` batches using range filters that allow Parquet predicate pushdown."""
    predicates = [
        lit(False),
        *(
            col(order_col) <= end
            for end in _compute_batch_boundaries(df, order_col, num_batches)
        ),
        lit(True),
    ]
    return [
        df.filter(up_to_end & ~up_to_start)
        for up_to_start, up_to_end in pairwise(predicates)
    ]
