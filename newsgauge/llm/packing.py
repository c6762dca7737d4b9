"""Sequence packing for training, using bounded-space online best-fit bin packing.

Pieces are hash-partitioned into similarly sized groups (lanes), each packed independently. This
wastes about one sequence in several thousand and prevents skew from any one source or long document.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from newsgauge.llm.arrays import (
    to_binary_array,
    changes,
    lengths_to_run_ids,
    concat_ranges,
    run_bounds,
)
from newsgauge.llm.batches import map_batches, map_texts, rebatch_by_key
from newsgauge.llm.corpus import prepare_documents
from newsgauge.llm.tokens import ENCODING_SLICE_BYTES, broadcast_encoder
from newsgauge.operators.reuse import materialise

MAX_OPEN_BINS = 2048
PIECES_PER_LANE = 8192


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class OpenBins:
    """Tracks up to ``limit`` open bins. Bit ``f`` of a bitset is set if some bin has ``f`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bitset = self._open = self._made = 0
        self._by_free_space = defaultdict(list)

    def _take(self, free_space: int) -> int:
        bin_id = self._by_free_space[free_space].pop()
        if not self._by_free_space[free_space]:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bin_id

    def _keep_open(self, bin_id: int, free_space: int) -> None:
        if self._open == self._limit:
            self._take(_lowest_set_bit(self._bitset))
        self._by_free_space[free_space].append(bin_id)
        self._bitset |= 1 << free_space
        self._open += 1

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit bin and return the bin id and the piece's offset.

        Opens a new bin if none fits. If that exceeds the limit, the fullest of the other bins is closed.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot go in a sequence of {self._capacity}"
            )
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._made
            self._made += 1
        if free_space > length:
            self._keep_open(bin_id, free_space - length)
        return bin_id, self._capacity - free_space


def pack_lane(lengths: np.ndarray, capacity: int, open_bins: int) -> np.ndarray:
    """Pack one lane and return a (bin id, offset) row for each piece.

    Pieces are processed in batches of ``open_bins``, longest first, so that short pieces fill the gaps.
    """
    bins = OpenBins(capacity, open_bins)
    order = np.lexsort((-lengths, np.arange(len(lengths)) // open_bins))
    assignments = np.empty((len(lengths), 2), np.int64)
    assignments[order] = [bins.place(length) for length in lengths[order].tolist()]
    return assignments


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    uint32). A null or empty text yields one piece containing only ``end_id``. Input is normalised by
    ``prepare_documents``: null ids are dropped, ids are deduplicated and other columns are ignored.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = encoder().encode(batch["text"], end_id)
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_idx = lengths_to_run_ids(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        bounds = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
        return [
            batch["doc_id"].take(doc_idx),
            piece_idx,
            piece_idx * capacity,
            np.diff(bounds),
            to_binary_array(bounds, ids),
        ]

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(
        prepare_documents(documents), tokenize_batch, schema, ENCODING_SLICE_BYTES
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    open_bins: int = MAX_OPEN_BINS,
    lane_pieces: int = PIECES_PER_LANE,
) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns are preserved. Ties in
    length are broken deterministically from the ids, so results do not depend on partitioning or
    retries. Empty input returns no rows.
    """
    if min(capacity, open_bins, lane_pieces) < 1:
        raise ValueError("capacity, open_bins and lane_pieces must be positive")
    pieces = materialise(pieces.drop("sequence_id", "offset"), "pieces")
    num_lanes = max(1, math.ceil(pieces.count() / lane_pieces))
    piece_hash = xxhash64("row.doc_id", "row.piece")
    with_lanes = pieces.select(struct("*").alias("row"), "length").withColumn(
        "lane", pmod(piece_hash, lit(num_lanes))
    )

    def pack_batch(batch: pa.RecordBatch) -> list:
        lane_ids = batch["lane"].to_numpy()
        lengths = batch["length"].to_numpy()
        bounds = zip(*run_bounds(changes(lane_ids)))
        bin_ids, offsets = np.concatenate(
            [
                pack_lane(lengths[start:end], capacity, open_bins)
                for start, end in bounds
            ]
        ).T
        return [batch["row"], lane_ids << 32 | bin_ids, offsets]

    packed = map_batches(
        with_lanes.repartition("lane").sortWithinPartitions(
            "lane", piece_hash, "row.doc_id", "row.piece"
        ),
        pack_batch,
        f"{with_lanes.select('row').schema.toNullable().toDDL()}, sequence_id bigint, offset bigint",
        lambda batches: rebatch_by_key(batches, "lane", "length", 1),
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed pieces with ``ids`` into training rows of ``sequence_id``, ``ids`` and ``segments``.

    The segments record each piece's position in the sequence, for building attention masks.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    segments = transform("pieces", lambda piece: piece.dropFields("ids"))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select("sequence_id", ids.alias("ids"), segments.alias("segments"))
