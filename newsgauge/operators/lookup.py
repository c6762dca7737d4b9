"""Look up the elements of an array column in a lookup table, keeping one output row per input row."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from newsgauge.operators.reuse import materialise
from newsgauge.operators.sizing import is_broadcastable


def _lookup_within_rows(
    rows: DataFrame, elements: str, dictionary: DataFrame
) -> DataFrame:
    # Spark's map lookup scans the whole map for every element, whereas Arrow uses a hash lookup.
    broadcast = rows.sparkSession.sparkContext.broadcast(dictionary.toArrow())

    def lookup_column(column: str) -> Column:
        @arrow_udf("array<string>")
        def lookup_udf(lists: pa.Array) -> pa.Array:
            indices = pc.index_in(lists.flatten(), value_set=broadcast.value.column(0))
            parent_indices = (
                pc.list_parent_indices(lists).filter(indices.is_valid()).to_numpy()
            )
            offsets = pa.array(
                np.searchsorted(parent_indices, np.arange(len(lists) + 1)), pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets,
                broadcast.value[column].combine_chunks().take(indices.drop_null()),
            )

        return lookup_udf(elements)

    return rows.withColumns(
        {column: lookup_column(column) for column in dictionary.columns}
    )


def _lookup_by_join(rows: DataFrame, elements: str, dictionary: DataFrame) -> DataFrame:
    key, value = dictionary.columns
    indexed_df = materialise(
        rows.withColumn("_row", monotonically_increasing_id()), "numbered-rows"
    )
    matches = indexed_df.select("_row", posexplode(elements).alias("_place", key)).join(
        dictionary, key
    )
    grouped = matches.groupBy("_row").agg(
        sort_array(collect_list(struct("_place", key, value))).alias("_found")
    )
    output_cols = {
        column: coalesce(col("_found")[column], array())
        for column in dictionary.columns
    }
    return (
        indexed_df.join(grouped, "_row", "left")
        .withColumns(output_cols)
        .drop("_row", "_found")
    )


def lookup_elements(
    rows: DataFrame,
    elements: str,
    dictionary: DataFrame,
    keys_col: str,
    values_col: str,
) -> DataFrame:
    """Add the array columns ``keys_col`` and ``values_col`` with the matched ``elements`` and their values.

    ``dictionary`` has two string columns: a unique key and a value. Element order and duplicates are
    preserved. A dictionary within the broadcast threshold is broadcast to avoid a shuffle; a larger one is joined.
    """
    lookup_fn = _lookup_within_rows if is_broadcastable(dictionary) else _lookup_by_join
    return lookup_fn(rows, elements, dictionary.toDF(keys_col, values_col).dropna())
