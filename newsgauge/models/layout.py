"""Deterministic partitioning of training data.

Spark ML seeds its sampling per partition, so a model depends on how its input is partitioned. Here the
partitioning depends only on the row keys and the partition count, not on file sizes, cores or shuffle
settings. Increase the count for larger inputs, but keep it fixed, like the seed, for reproducible results.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def repartition_for_training(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Repartition by a hash of ``key`` and sort each partition by the same hash."""
    key_hash = xxhash64(key)
    return df.repartition(num_partitions, key_hash).sortWithinPartitions(key_hash)
