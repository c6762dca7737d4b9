"""Substring deduplication with sharded Aho-Corasick automata.

Streaming every document through every shard would be quadratic in corpus size, so documents are
first scanned for anchors. A window's anchor is its n-gram with the minimum hash, as in winnowing
(Schleimer et al., 2003). Identical windows have identical anchors, which means:

* a window whose anchor occurs once in the corpus has no duplicates and needs no automaton;
* any other window can be routed to a single shard determined by its anchor.

Each shard verifies its repeated passages word by word, compiles them into an automaton, and streams
its document segments through it. Hashes are used only for routing; matching compares actual words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    pmod,
    shiftleft,
    struct,
    xxhash64,
)

from newsgauge.llm.arrays import (
    to_binary_array,
    to_list_array,
    changes,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    run_sums,
)
from newsgauge.llm.automata import find_passage_occurrences
from newsgauge.llm.batches import map_batches, map_texts, rebatch_by_key
from newsgauge.llm.corpus import prepare_documents
from newsgauge.llm.words import Words, ngram_hashes
from newsgauge.operators.reuse import materialise
from newsgauge.operators.sizing import broadcast_if_small

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
SHARD_WORDS = 100_000

_FAMILY_WORDS = 512
_SEGMENT_WORDS = 4096


def find_anchored_runs(
    texts: DataFrame, window_words: int, anchor_words: int
) -> DataFrame:
    """Group all windows into runs (``doc_id``, ``first``, ``windows``) that share an ``anchor`` occurrence."""

    def find_batch_runs(batch: pa.RecordBatch) -> list:
        words = Words(batch["text"])
        ngrams = ngram_hashes(words.hashes(), anchor_words)
        # Pack the position into the low 32 bits so that hash ties resolve to the leftmost n-gram.
        keys = ngrams << np.uint64(32) | np.arange(len(ngrams), dtype=np.uint64)
        min_keys = keys[: max(0, len(words) - window_words + 1)].copy()
        for shift in range(1, window_words - anchor_words + 1):
            np.minimum(min_keys, keys[shift : shift + len(min_keys)], out=min_keys)
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - window_words + 1, 0)
        )
        anchor_positions = min_keys[window_starts].astype(np.uint32)
        starts, ends = run_bounds(changes(anchor_positions))
        text_idx = words.text_numbers()[window_starts[starts]]
        anchors = ngrams[anchor_positions[starts]].view(np.int64)
        return [
            anchors,
            batch["doc_id"].take(text_idx),
            window_starts[starts] - words.offsets[text_idx],
            ends - starts,
        ]

    return map_texts(
        texts, find_batch_runs, "anchor bigint, doc_id bigint, first int, windows int"
    )


def _build_candidate_segments(runs: DataFrame, window_words: int) -> DataFrame:
    """Merge runs with a repeated anchor into segments (``doc_id``, ``first``, ``words``, ``family``).

    An anchor's ``family`` is the id of one text block in which it occurs. The anchors of a duplicated
    passage usually share a family, so the passage stays in one segment.
    """
    block_id = shiftleft(xxhash64("doc_id"), 22).bitwiseOR(
        expr(f"first div {_FAMILY_WORDS}")
    )
    anchors = runs.groupBy("anchor").agg(
        F.min(block_id).alias("family"), F.count("*").alias("runs")
    )
    candidate_runs = runs.join(
        materialise(anchors.filter("runs > 1").drop("runs"), "recurring-anchors"),
        "anchor",
    )

    # Gaps and islands: within a contiguous segment, a run's start minus the preceding window count is constant.
    keys = ["doc_id", "family", "section"]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    gaps = col("first") + col("windows") - F.sum("windows").over(running_window)
    labelled_runs = candidate_runs.withColumn(
        "section", expr(f"first div {_SEGMENT_WORDS}")
    ).withColumn("gaps", gaps)
    word_count = (F.sum("windows") + window_words - 1).cast("int").alias("words")
    return (
        labelled_runs.groupBy(*keys, "gaps")
        .agg(F.min("first").alias("first"), word_count)
        .drop("section", "gaps")
    )


def _assign_shards(segments: DataFrame, shard_words: int) -> DataFrame:
    """Assign each segment a ``shard`` and group by document. Oversized families are salted and flagged ``split``."""
    shard_counts = segments.groupBy("family").agg(
        ceil(F.sum("words") / shard_words).alias("parts")
    )
    large_families = broadcast_if_small(
        materialise(shard_counts.filter("parts > 1"), "large-families")
    )
    shard = xxhash64("family", pmod(xxhash64("doc_id", "first"), "parts")).alias(
        "shard"
    )
    assignment = struct(
        "first", "words", shard, col("parts").isNotNull().alias("split")
    )
    return (
        segments.join(large_families, "family", "left")
        .groupBy("doc_id")
        .agg(collect_list(assignment).alias("stretches"))
    )


def _extract_segments(batch: pa.RecordBatch) -> list:
    words = Words(batch["text"])
    text_idx = pc.list_parent_indices(batch["stretches"]).to_numpy()
    start, count, shard, is_split = batch["stretches"].flatten().flatten()
    word_idx = concat_ranges(
        words.offsets[text_idx] + start.to_numpy(), count.to_numpy()
    )
    return [
        batch["doc_id"].take(text_idx),
        start,
        count,
        shard,
        is_split,
        words.joined(lengths_to_offsets(count.to_numpy()), word_idx),
    ]


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _find_covered_runs(
    words: Words, covered: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of covered words, split at text boundaries."""
    starts, ends = run_bounds(changes(covered, words.text_numbers()))
    return starts[covered[starts]], ends[covered[starts]]


def _find_shard_repeats(batch: pa.RecordBatch, window_words: int) -> list:
    """Return duplicate spans within a shard, plus the unresolved windows of split families with their text."""
    words = Words(batch["text"])
    segment_idx = words.text_numbers()
    doc_ids = batch["doc_id"].to_numpy()[segment_idx]
    positions = concat_ranges(batch["first"].to_numpy(), words.counts)
    passage, start, end = find_passage_occurrences(words, window_words)
    order = np.lexsort((positions[start], doc_ids[start], passage))
    duplicate_idx = order[~changes(passage[order])]
    starts, ends = _find_covered_runs(
        words, _coverage_mask(len(words), start[duplicate_idx], end[duplicate_idx])
    )

    is_split = batch["split"].to_numpy(zero_copy_only=False)
    unresolved = concat_ranges(
        words.offsets[:-1][is_split], words.counts[is_split] - window_words + 1
    )
    unresolved = unresolved[
        ~_coverage_mask(
            len(words), start[duplicate_idx], end[duplicate_idx] - window_words + 1
        )[unresolved]
    ]
    lengths = np.full(len(unresolved), window_words)
    texts = [
        pa.nulls(len(starts), pa.string()),
        words.joined(lengths_to_offsets(lengths), concat_ranges(unresolved, lengths)),
    ]
    starts, lengths = np.append(starts, unresolved), np.append(ends - starts, lengths)
    return [
        doc_ids[starts],
        positions[starts],
        positions[starts] + lengths,
        pa.concat_arrays(texts),
    ]


def find_repeated_spans(
    texts: DataFrame, window_words: int, anchor_words: int, shard_words: int
) -> DataFrame:
    """Return word ranges (``doc_id``, ``start``, ``end``) covering exactly the windows that also occur earlier.

    A very frequent passage, such as one in a third of all documents, is spread across many shards.
    Each shard keeps only its first occurrence of a window, and those few are compared across shards.
    """
    runs = materialise(find_anchored_runs(texts, window_words, anchor_words), "anchors")
    assignments = materialise(
        _assign_shards(
            materialise(_build_candidate_segments(runs, window_words), "stretches"),
            shard_words,
        ),
        "routes",
    )
    schema = (
        "doc_id bigint, first int, words int, shard bigint, split boolean, text string"
    )
    segments = map_texts(
        texts.join(broadcast_if_small(assignments), "doc_id"), _extract_segments, schema
    )
    occurrences = map_batches(
        segments.repartition("shard").sortWithinPartitions("shard"),
        lambda batch: _find_shard_repeats(batch, window_words),
        "doc_id bigint, start int, end int, window string",
        lambda batches: rebatch_by_key(batches, "shard", "words", shard_words),
    )
    occurrences = materialise(occurrences, "occurrences")

    unresolved = occurrences.filter(col("window").isNotNull())
    position = struct("doc_id", "start")
    window_stats = unresolved.groupBy("window").agg(
        F.min(position).alias("earliest"), F.count("*").alias("shards")
    )
    cross_shard_duplicates = unresolved.join(
        materialise(window_stats.filter("shards > 1"), "rivals"), "window"
    ).filter(position > col("earliest"))
    columns = ["doc_id", "start", "end"]
    return (
        occurrences.filter(col("window").isNull())
        .select(columns)
        .union(cross_shard_duplicates.select(columns))
    )


def _remove_spans(batch: pa.RecordBatch) -> list:
    words, text_idx = (
        Words(batch["text"]),
        pc.list_parent_indices(batch["spans"]).to_numpy(),
    )
    start, end = (
        words.offsets[text_idx] + position.to_numpy()
        for position in batch["spans"].flatten().flatten()
    )
    is_removed = _coverage_mask(len(words), start, end)
    starts, ends = _find_covered_runs(words, is_removed)
    text_idx = words.text_numbers()[starts]
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[text_idx], ends - words.offsets[text_idx]],
        ["start", "end"],
    )

    # Remove each run with its trailing whitespace, and drop the separator that ``Words`` appends to each text.
    text_ends = words.byte_offsets[1:] - 1
    run_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[text_idx]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(words.starts[starts], run_ends - words.starts[starts])] = (
        keep_mask[text_ends]
    ) = False
    n_removed_bytes = (
        np.bincount(text_idx, run_ends - words.starts[starts], len(batch)).astype(
            np.int64
        )
        + 1
    )
    remaining_text = to_binary_array(
        words.byte_offsets - lengths_to_offsets(n_removed_bytes),
        np.frombuffer(words.data, np.uint8)[keep_mask],
    )
    spans = to_list_array(np.searchsorted(starts, words.offsets), spans)
    return [
        batch["doc_id"],
        remaining_text.view(pa.string()),
        words.counts,
        run_sums(is_removed, words.offsets),
        spans,
    ]


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start position, and are matched on the original
    input. Returns ``doc_id``, the remaining ``text`` with its whitespace preserved, ``n_words``,
    ``n_removed`` and the ``removed`` word ranges. ``anchor_words`` and ``shard_words`` affect only
    performance. Nothing is removed from texts that are null, empty or shorter than a window. Long
    texts are not truncated, and empty input returns no rows. Input goes through
    ``prepare_documents``: null ids are dropped, ids are deduplicated and other columns are ignored.
    """
    if min(window_words, anchor_words, shard_words) < 1:
        raise ValueError("window_words, anchor_words and shard_words must be positive")
    texts = prepare_documents(documents)
    spans = find_repeated_spans(
        texts, window_words, min(anchor_words, window_words), shard_words
    )
    spans = materialise(
        spans.groupBy("doc_id").agg(
            collect_list(struct("start", "end")).alias("spans")
        ),
        "spans",
    )
    schema = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start:int,end:int>>"
    return map_texts(
        texts.join(broadcast_if_small(spans), "doc_id", "left"), _remove_spans, schema
    )
