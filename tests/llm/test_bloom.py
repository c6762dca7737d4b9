"""Tests for the Bloom filter used to prefilter rows before a join."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from newsgauge.llm.bloom import apply_bloom_filter
from newsgauge.operators.sizing import create_small_frame
from tests.support import assert_rows


@pytest.mark.parametrize(
    "filter_words, most_others", [(1000, 0.002), (100, 0.08), (1, 1.0)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, filter_words, most_others
):
    df = spark.range(-50_000, 50_000)
    keys = spark.range(-50_000, 50_000, 100)
    retained_ids = set(
        apply_bloom_filter(df, keys, "id", filter_words).toArrow()["id"].to_pylist()
    )
    assert retained_ids >= set(range(-50_000, 50_000, 100))
    assert len(retained_ids) - 1000 <= most_others * 99_000


def test_preserves_partitioning(spark, scattered):
    df = spark.range(0, 1000, numPartitions=7).withColumn(
        "before", spark_partition_id()
    )
    filtered = apply_bloom_filter(df, spark.range(1000), "id")
    assert_rows(
        filtered.select(col("before") == spark_partition_id()), [(True,)] * 1000
    )


def test_handles_duplicate_null_and_narrower_type_keys_and_column_name_collisions(
    spark,
):
    df = create_small_frame(
        spark,
        [(-7, "a", "b"), (-7, "a", "b"), (8, "c", None)],
        "id bigint, word string, bits string",
    )
    keys = create_small_frame(spark, [(-7,), (-7,), (None,)], "id int")
    assert_rows(apply_bloom_filter(df, keys, "id"), [(-7, "a", "b")] * 2)
    assert_rows(apply_bloom_filter(df, keys.limit(0), "id"), [])
