"""Near-duplicate detection with SimHash (Charikar, 2002) and meet-in-the-middle Hamming ball hashing.

Two fingerprints within a Hamming radius share a variant that is within half the radius of both. Each
fingerprint emits all such variants, a shuffle co-locates equal variants, and their source
fingerprints are linked.

At radius 4 a fingerprint has 2,081 variants. Variants are bucketed by the XOR of their bit groups, so
all variants of one fingerprint fall in about a hundred buckets. The fingerprint is shuffled once to
each bucket, and the receiving task expands it into the variants for that bucket.
"""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from newsgauge.llm.arrays import (
    to_list_array,
    changes,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    run_sums,
)
from newsgauge.llm.batches import map_batches, map_texts, rebatch_by_key
from newsgauge.llm.components import EDGE_SCHEMA, find_component_roots
from newsgauge.llm.corpus import prepare_documents
from newsgauge.llm.words import Words, utf8_bytes
from newsgauge.operators.reuse import materialise
from newsgauge.operators.sizing import repartition_if_small

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_MIN_BUCKET_BITS = 14
_VARIANTS_PER_BUCKET = 1 << 16
_VARIANTS_PER_BATCH = 1 << 18


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(pc.ascii_lower(texts))
    joined_bytes, _ = utf8_bytes(words.joined(np.array([0, len(words)])))
    byte_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(words.counts, shingle_words), shingle_counts)
    shingles = map(
        joined_bytes.__getitem__,
        map(slice, byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )

    # Count two bit positions per sum, using each 32-bit half as a separate counter.
    offsets = lengths_to_offsets(shingle_counts)
    lane_mask = np.uint64(1 << 32 | 1)
    sums = np.stack(
        [
            run_sums(hashes >> np.uint64(bit) & lane_mask, offsets, np.uint64)
            for bit in range(32)
        ],
        axis=1,
    )
    bit_counts = np.hstack(
        [sums & np.uint64(0xFFFFFFFF), sums >> np.uint64(32)]
    ).astype(np.int64)
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Compute the 64-bit SimHash ``fingerprint`` of each ``doc_id``.

    A bit is 1 if it is set in the XXH64 of more than half of the text's shingles, including duplicates.
    Only A to Z are lower-cased. A text shorter than a shingle is treated as one shingle, and a text
    with no words has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], _compute_fingerprints(batch["text"], shingle_words)]

    return map_texts(
        prepare_documents(documents),
        fingerprint_batch,
        "doc_id bigint, fingerprint bigint",
    )


class HammingBall:
    """Bit-flip masks within half of ``max_distance`` (rounded up), sorted by their XOR delta to the bucket id."""

    def __init__(self, max_distance: int, bucket_bits: int):
        self._max_distance = max_distance
        self._bucket_bits = bucket_bits
        bit_combinations = (
            bits
            for size in range(-(-max_distance // 2) + 1)
            for bits in combinations(range(64), size)
        )
        flips = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        )
        self._flips = flips[np.argsort(self._bucket(flips))]
        self._moves, self._first_flip, self._flip_count = np.unique(
            self._bucket(self._flips), return_index=True, return_counts=True
        )
        self.variants_per_bucket = len(self._flips) / len(self._moves)

    def _bucket(self, values: np.ndarray) -> np.ndarray:
        groups = [
            values >> np.uint64(shift) for shift in range(0, 64, self._bucket_bits)
        ]
        return np.bitwise_xor.reduce(groups) & np.uint64((1 << self._bucket_bits) - 1)

    def route(self, simhashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each fingerprint with every bucket that contains one of its variants, sorted by bucket."""
        buckets = (self._bucket(simhashes)[:, None] ^ self._moves).ravel()
        order = np.argsort(buckets)
        return buckets[order], simhashes[order // len(self._moves)]

    def links(
        self, buckets: np.ndarray, simhashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return verified edges from complete buckets. Across all buckets, they connect every pair within the radius.

        Fingerprints that share a variant are paired only with its hub: the smallest one close enough
        to be within the radius of all the others. A pair collides at many variants but is emitted at
        only one: the smaller fingerprint with the lower half of the differing bits flipped. If that
        variant has a different hub, the hub is smaller than both and within the radius of both, so
        by induction the pair is still connected.
        """
        delta_idx = np.searchsorted(self._moves, buckets ^ self._bucket(simhashes))
        source = np.repeat(simhashes, self._flip_count[delta_idx])
        variant = (
            source
            ^ self._flips[
                concat_ranges(self._first_flip[delta_idx], self._flip_count[delta_idx])
            ]
        )
        sorted_variants = np.sort(variant)
        is_shared = pc.is_in(
            variant, value_set=pa.array(sorted_variants[~changes(sorted_variants)])
        ).to_numpy(zero_copy_only=False)
        source = source[is_shared]
        variant = variant[is_shared]

        order = np.lexsort(
            (
                source,
                np.bitwise_count(source ^ variant) > self._max_distance // 2,
                variant,
            )
        )
        source, variant = source[order], variant[order]
        starts, ends = run_bounds(changes(variant))
        hub = np.repeat(source[starts], ends - starts)
        distance = np.bitwise_count(source ^ hub)
        hub_flips = hub ^ variant
        source_flips = source ^ variant
        is_canonical_variant = (np.bitwise_count(hub_flips) == distance // 2) & (
            hub_flips < source_flips & -source_flips
        )
        is_edge = (
            (hub < source) & is_canonical_variant & (distance <= self._max_distance)
        )
        return source[is_edge], hub[is_edge]


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build (``node``, ``parent``) edges that connect distinct ``fingerprint`` values within ``max_distance``.

    The number of buckets scales with the input to keep buckets small; it does not affect the edges.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "max_distance must be from 0 to 6; beyond that a fingerprint has too many variants"
        )
    n_variants = distinct_fingerprints.count() * sum(
        math.comb(64, size) for size in range(-(-max_distance // 2) + 1)
    )
    ball = HammingBall(
        max_distance,
        max(_MIN_BUCKET_BITS, (n_variants // _VARIANTS_PER_BUCKET).bit_length()),
    )

    def assign_buckets(batch: pa.RecordBatch) -> list:
        buckets, simhashes = ball.route(batch["fingerprint"].to_numpy().view(np.uint64))
        starts, ends = run_bounds(changes(buckets))
        return [
            buckets[starts].view(np.int64),
            ends - starts,
            to_list_array(np.append(0, ends), simhashes.view(np.int64)),
        ]

    def find_edges(batch: pa.RecordBatch) -> list:
        buckets = np.repeat(batch["bucket"].to_numpy(), batch["size"].to_numpy()).view(
            np.uint64
        )
        return [
            nodes.view(np.int64)
            for nodes in ball.links(
                buckets, batch["prints"].flatten().to_numpy().view(np.uint64)
            )
        ]

    bucketed = map_batches(
        repartition_if_small(distinct_fingerprints.select("fingerprint")),
        assign_buckets,
        "bucket bigint, size int, prints array<bigint>",
    )
    batch_limit = math.ceil(_VARIANTS_PER_BATCH / ball.variants_per_bucket)
    partitioned = bucketed.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        partitioned,
        find_edges,
        EDGE_SCHEMA,
        lambda batches: rebatch_by_key(batches, "bucket", "size", batch_limit),
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. They are deduplicated
    first, so a large group of duplicates is a single node in the search. Null and empty texts have
    fingerprint 0 and are linked like any other, long texts are not truncated, and empty input returns
    no rows. Input goes through ``prepare_documents``: null ids are dropped, ids are deduplicated and
    other columns are ignored.
    """
    doc_fingerprints = materialise(
        fingerprints(documents, shingle_words), "fingerprints"
    )
    fingerprint_stats = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    distinct_fingerprints = materialise(fingerprint_stats, "distinct-fingerprints")
    roots = find_component_roots(
        build_fingerprint_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    def with_root(df: DataFrame) -> DataFrame:
        return df.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )

    components = (
        with_root(distinct_fingerprints)
        .groupBy("root")
        .agg(F.min("first_id").alias("least"), F.sum("copies").alias("size"))
    )
    components = materialise(components.filter("size > 1").drop("size"), "components")
    labelled = with_root(doc_fingerprints).join(components, "root", "left")
    return labelled.select(
        "doc_id", "fingerprint", coalesce("least", "doc_id").alias("component_id")
    )
