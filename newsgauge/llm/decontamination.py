"""Benchmark contamination detection, including paraphrases, using latent semantic retrieval.

Benchmark items are split into short queries and compared with every document passage by cosine
similarity in a latent space. Candidates are then verified on their terms, using the longest common
subsequence (LCS) with the item and the presence of its answer. The benchmark is sent to the tasks
in blocks of bounded size to avoid shuffling the documents.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64

from newsgauge.llm.arrays import (
    changes,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_bounds,
)
from newsgauge.llm.batches import map_texts
from newsgauge.llm.corpus import prepare_documents
from newsgauge.llm.latent import (
    BLOCK_TERMS,
    PADDING_BUCKET,
    LatentSpace,
    Passages,
    TermStatistics,
    fit_latent_space,
    term_buckets,
    compute_term_statistics,
    l2_normalise_rows,
)
from newsgauge.llm.words import Words
from newsgauge.operators.reuse import materialise
from newsgauge.operators.sizing import create_small_frame

_MATCH_SCHEMA = "doc_id bigint, item_id bigint, lcs_share double, cosine double, answer_found boolean, kind string"
_PASSAGE_BATCH_SIZE = 512
_CANDIDATE_BATCH_SIZE = 16384
_POSTINGS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class SearchConfig:
    """Thresholds and sizing for the benchmark search.

    A passage is a candidate if its cosine similarity to a query is at least ``min_cosine`` and it
    covers ``min_overlap`` of the query's IDF weight. A candidate is a 'copy' if the surrounding text
    contains ``copy_share`` of the item's terms in order; a 'paraphrase' if it contains
    ``paraphrase_share`` of them in order and ``answer_share`` of the answer's IDF weight; or an
    'excerpt' if the passage contains a whole query in order.
    Items with fewer than ``min_item_terms`` terms are too common to indicate contamination and are ignored.
    The latent space has ``rank`` dimensions and is fitted on all passages. The benchmark is processed in
    blocks of about ``block_bytes``, each requiring its own fit and corpus search.
    """

    rank: int = 96
    min_cosine: float = 0.45
    min_overlap: float = 0.4
    copy_share: float = 0.8
    paraphrase_share: float = 0.5
    answer_share: float = 0.6
    min_item_terms: int = 6
    block_bytes: int = 1 << 20


def lcs_length(left: list[int], right: list[int]) -> int:
    """Return the longest common subsequence length, using one bit per element of ``left`` (Hyyrö, 2004)."""
    match_masks: dict[int, int] = {}
    for position, element in enumerate(left):
        match_masks[element] = match_masks.get(element, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for element in right:
        if matched := row & match_masks.get(element, 0):
            row = ((row + matched) | (row - matched)) & full_mask
    return len(left) - row.bit_count()


class BenchmarkItems:
    """A block of benchmark items as term hashes, split into queries of ``BLOCK_TERMS`` terms."""

    def __init__(self, table: pa.Table, min_terms: int):
        terms, answers = (
            Words.terms(table[name].combine_chunks()) for name in ("text", "answer")
        )
        hashes = terms.hashes()
        self.ids = table["item_id"].to_pylist()
        self.terms = np.split(hashes, terms.offsets[1:-1])
        answer_hashes = np.split(answers.hashes(), answers.offsets[1:-1])
        self.answers = [
            answer if len(answer) else item[len(item) * 3 // 4 :]
            for item, answer in zip(self.terms, answer_hashes)
        ]

        query_counts = np.where(
            terms.counts >= max(min_terms, 1), -(-terms.counts // BLOCK_TERMS), 0
        )
        self.query_items = lengths_to_run_ids(query_counts)
        item_lengths = terms.counts[self.query_items]
        # Shift each item's last query back so that it is full length.
        self.query_starts = np.minimum(
            concat_ranges(0, query_counts) * BLOCK_TERMS,
            np.maximum(item_lengths - BLOCK_TERMS, 0),
        )
        query_lengths = np.minimum(item_lengths, BLOCK_TERMS)
        self.queries = np.full(
            (len(query_lengths), BLOCK_TERMS), PADDING_BUCKET, np.int32
        )
        positions = concat_ranges(
            terms.offsets[self.query_items] + self.query_starts, query_lengths
        )
        self.queries[np.arange(BLOCK_TERMS) < query_lengths[:, None]] = term_buckets(
            hashes[positions]
        )


class _OverlapFilter:
    """Checks whether passages cover ``min_overlap`` of a query's IDF weight. Terms are vocabulary indices.

    Most pairs are pruned before the exact comparison, because they miss the threshold even assuming the
    query's lowest-IDF terms match. The remaining terms are rare, so an inverted index scores them cheaply.
    """

    def __init__(
        self, queries: np.ndarray, idf: np.ndarray, vocab_size: int, min_overlap: float
    ):
        self._queries = queries
        self._shares = idf / idf.sum(axis=1, keepdims=True)
        self._min_overlap = min_overlap
        idf_order = np.argsort(idf, axis=1)
        queries, weights = (
            np.take_along_axis(values, idf_order, axis=1)
            for values in (queries, self._shares)
        )
        is_low_idf = weights.cumsum(axis=1) <= min_overlap / 2
        # Quantise weights to integer thousandths, rounding so as to avoid false negatives.
        self._needed = np.floor(
            1000 * (min_overlap - weights.sum(axis=1, where=is_low_idf)).clip(0, 1)
        ).astype(np.uint16)
        indexed_positions = np.flatnonzero(~is_low_idf)[
            np.argsort(queries[~is_low_idf], kind="stable")
        ]
        self._holders = indexed_positions // BLOCK_TERMS
        self._weights = np.ceil(1000 * weights.take(indexed_positions)).astype(
            np.uint16
        )
        self._counts = np.bincount(queries[~is_low_idf], minlength=vocab_size)
        self._starts = lengths_to_offsets(self._counts)

    def possible(self, blocks: np.ndarray) -> np.ndarray:
        """Return a mask of adjacent block pairs by queries, False only where the overlap is too small."""
        scores = np.zeros((len(blocks), len(self._queries)), np.uint16)
        counts = self._counts.take(blocks)
        positions = np.flatnonzero(counts > 0)
        starts = self._starts.take(blocks.take(positions))
        counts = counts.take(positions)
        for batch_slice in map(
            slice, *run_bounds(changes(counts.cumsum() // _POSTINGS_AT_ONCE))
        ):
            postings = concat_ranges(starts[batch_slice], counts[batch_slice])
            row_offsets = np.repeat(
                positions[batch_slice] // BLOCK_TERMS * len(self._queries),
                counts[batch_slice],
            )
            # Restore the built-in dtype: a deserialised array has a copy, which makes ``add.at`` many times slower.
            weights = self._weights.take(postings).view(np.uint16)
            np.add.at(
                scores.ravel(), row_offsets + self._holders.take(postings), weights
            )
        return scores[:-1] + scores[1:] >= self._needed

    def sufficient(self, passages: np.ndarray, query_indices: np.ndarray) -> np.ndarray:
        """Return whether each row of passage terms meets the overlap threshold for its corresponding query."""
        present = (
            self._queries[query_indices].T.copy() == passages.T.copy()[:, None]
        ).any(axis=0)
        return (
            np.einsum(
                "ij,ij->i",
                present.T.astype(np.float32, order="C"),
                self._shares[query_indices],
            )
            >= self._min_overlap
        )


class Retriever:
    """Searches a task's documents for one block of benchmark items."""

    def __init__(
        self,
        items: BenchmarkItems,
        space: LatentSpace,
        idf: np.ndarray,
        search: SearchConfig,
    ):
        self._items = items
        self._space = space
        self._idf = idf
        self._search = search
        self._query_vectors = l2_normalise_rows(space.project(items.queries)).T.copy()
        query_terms = space.term_numbers[items.queries]
        self._overlaps = _OverlapFilter(
            query_terms, idf[items.queries], len(space.term_vectors), search.min_overlap
        )

    def candidates(self, passages: Passages) -> list[tuple[int, int, float]]:
        """Return (passage index, query index, cosine) for pairs that meet the cosine and overlap thresholds."""
        results = []
        term_indices = self._space.term_numbers
        for batch_start in range(0, len(passages.first), _PASSAGE_BATCH_SIZE):
            first_blocks = passages.first[
                batch_start : batch_start + _PASSAGE_BATCH_SIZE
            ]
            blocks = passages.blocks[first_blocks[0] : first_blocks[-1] + 2]
            first_blocks = first_blocks - first_blocks[0]
            vectors = self._space.project(blocks)
            cosines = (
                l2_normalise_rows((vectors[:-1] + vectors[1:])[first_blocks])
                @ self._query_vectors
            )
            is_similar = cosines >= self._search.min_cosine

            pairs = np.flatnonzero(
                is_similar
                & self._overlaps.possible(term_indices.take(blocks))[first_blocks]
            )
            for pair_start in range(0, len(pairs), _CANDIDATE_BATCH_SIZE):
                passage_idx, query_idx = np.divmod(
                    pairs[pair_start : pair_start + _CANDIDATE_BATCH_SIZE],
                    cosines.shape[1],
                )
                meets_overlap = self._overlaps.sufficient(
                    term_indices.take(passages.buckets(batch_start + passage_idx)),
                    query_idx,
                )
                passage_idx = passage_idx[meets_overlap]
                query_idx = query_idx[meets_overlap]
                results += zip(
                    (batch_start + passage_idx).tolist(),
                    query_idx.tolist(),
                    cosines[passage_idx, query_idx].tolist(),
                )
        return results

    def _check(
        self, text: np.ndarray, start: int, query_idx: int
    ) -> tuple[float, bool, str | None]:
        """Verify the candidate at ``start`` and return (LCS share, answer found, match kind or None)."""
        item_idx = self._items.query_items[query_idx]
        offset = self._items.query_starts[query_idx]
        item = self._items.terms[item_idx].tolist()
        answer = self._items.answers[item_idx]
        # Allow for a paraphrase up to 50% longer than the item, on either side of the passage.
        num_remaining = max(len(item) - offset - BLOCK_TERMS, 0) + len(answer)
        context = text[
            max(start - offset * 3 // 2, 0) : start
            + 2 * BLOCK_TERMS
            + num_remaining * 3 // 2
        ].tolist()
        lcs_share = lcs_length(item, context) / len(item)
        weights = self._idf[term_buckets(answer)]
        context_terms = set(context)
        present = np.array([term in context_terms for term in answer.tolist()])
        answer_found = bool(
            weights @ present >= self._search.answer_share * weights.sum()
        )
        if lcs_share >= self._search.copy_share:
            return lcs_share, answer_found, "copy"
        if lcs_share >= self._search.paraphrase_share and answer_found:
            return lcs_share, answer_found, "paraphrase"
        query_lcs = lcs_length(
            item[offset : offset + BLOCK_TERMS],
            text[start : start + 2 * BLOCK_TERMS].tolist(),
        )
        return lcs_share, answer_found, "excerpt" if query_lcs == BLOCK_TERMS else None

    def matches(self, batch: pa.RecordBatch) -> list:
        """Return the best match for each (document, item) pair, as a list of columns."""
        passages = Passages(batch["text"])
        doc_ids = batch["doc_id"].to_pylist()
        best_matches = {}
        for passage_idx, query_idx, cosine in sorted(
            self.candidates(passages), key=lambda candidate: -candidate[2]
        ):
            doc_idx = passages.text_numbers[passage_idx]
            pair = (
                doc_ids[doc_idx],
                self._items.ids[self._items.query_items[query_idx]],
            )
            if pair in best_matches and best_matches[pair][0] == 1:
                continue
            terms = passages.hashes[
                passages.terms.offsets[doc_idx] : passages.terms.offsets[doc_idx + 1]
            ]
            lcs_share, answer_found, kind = self._check(
                terms, passages.term_starts[passage_idx], query_idx
            )
            if kind:
                best_matches[pair] = max(
                    best_matches.get(pair, ()),
                    (lcs_share, round(min(cosine, 1.0), 3), answer_found, kind),
                )
        return [
            list(column)
            for column in zip(*(pair + match for pair, match in best_matches.items()))
        ] or [[]] * 6


def _search_block(
    texts: DataFrame,
    statistics: TermStatistics,
    items: BenchmarkItems,
    search: SearchConfig,
) -> DataFrame:
    space = fit_latent_space(texts, statistics, items.queries, search.rank)
    retriever = Retriever(items, space, statistics.idf, search)
    return materialise(
        map_texts(texts, retriever.matches, _MATCH_SCHEMA), "benchmark-matches"
    )


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) pair where the document contains the benchmark item.

    Each row also has ``lcs_share``, ``cosine``, ``answer_found`` and the match ``kind``; see
    ``SearchConfig``. Items are read from ``text`` and answers from ``answer_column``, falling back to
    the last quarter of the text. Matching ignores case and punctuation. Null or empty texts and
    items never match, long ones are not truncated, and an empty corpus or benchmark returns no rows.
    Items with the same id, or with null ids, are reported together. Input is normalised by
    ``prepare_documents``: null ids are dropped, ids are deduplicated and other columns are ignored.
    """
    answer = col(answer_column) if answer_column else lit(None)
    items = benchmark.select(
        col("item_id").cast("bigint"), col("text").cast("string"), answer.cast("string")
    )
    items = items.toDF("item_id", "text", "answer").fillna("").distinct()
    (total_bytes,) = items.agg(
        F.sum(octet_length("text") + octet_length("answer") + 8)
    ).first()
    num_blocks = math.ceil((total_bytes or 0) / search.block_bytes)

    texts = prepare_documents(documents)
    statistics = compute_term_statistics(texts)
    match_dfs = [create_small_frame(documents.sparkSession, [], _MATCH_SCHEMA)]
    for block_idx in range(num_blocks):
        table = items.filter(
            pmod(xxhash64(*items.columns), lit(num_blocks)) == block_idx
        ).toArrow()
        block = BenchmarkItems(
            table.sort_by([(name, "ascending") for name in table.column_names]),
            search.min_item_terms,
        )
        if len(block.queries):
            match_dfs.append(_search_block(texts, statistics, block, search))
    grouped_matches = reduce(lambda left, right: left.union(right), match_dfs).groupBy(
        "doc_id", "item_id"
    )
    best_match = F.max(struct("lcs_share", "cosine", "answer_found", "kind")).alias(
        "best"
    )
    return grouped_matches.agg(best_match).select("doc_id", "item_id", "best.*")
