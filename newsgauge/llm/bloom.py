"""Pre-filter wide rows before a join with a blocked Bloom filter (Putze et al., 2007) built from Spark SQL functions.

Spark only injects its own runtime Bloom filter when the build side is roughly small enough to broadcast.
This filter has a fixed size, so it can be broadcast regardless of the number of keys.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

FILTER_WORDS = 1 << 20
# Offsets of the 6-bit hash fields that select which bits a key sets in its filter word.
_HASH_BIT_OFFSETS = (46, 52, 58)


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, join_key: str, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Keep the rows whose integer ``join_key`` is in ``keys_df``, plus false positives, without shuffling ``df``.

    The filter has at most ``filter_words`` 64-bit words. At the default size, the false positive rate is
    under 0.1% for a million keys and about 6% for ten million; with far more keys, every row passes.
    """
    key_hash = xxhash64(col(join_key).cast("bigint"))
    word_index = pmod(key_hash, lit(filter_words))
    one = lit(1).cast("bigint")
    bit_indices = (
        shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, bit_index) for bit_index in bit_indices),
    )
    filter_df = keys_df.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    has_all_bits = (filter_df["word"] == word_index) & (
        filter_df["bits"].bitwiseAND(mask) == mask
    )
    return df.join(broadcast(filter_df), has_all_bits, "left_semi")
