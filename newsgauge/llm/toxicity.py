"""Toxicity scoring by multiple-instance learning: learn sentence-level scores from document-level labels.

A document is toxic if any of its sentences is, so its score is the noisy-or of its sentence scores
(Maron and Lozano-Perez, 1998). The sentence model is trained on document labels through that pooling.

A sentence's features are its terms and their byte prefixes and suffixes, which lets the model
generalise to unseen inflections. Spark counts all features over all labelled documents and selects
those associated with toxic ones, called cues. A sentence without cues scores 0, so length alone
never makes a document toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    xxhash64,
)

from newsgauge.functions.measures import deterministic_uniform
from newsgauge.llm.arrays import (
    to_binary_array,
    to_list_array,
    changes,
    mix64,
    lengths_to_run_ids,
    concat_ranges,
    run_bounds,
    run_sums,
)
from newsgauge.llm.batches import map_texts
from newsgauge.llm.bloom import apply_bloom_filter
from newsgauge.llm.corpus import prepare_documents
from newsgauge.llm.words import Words, byte_class, utf8_bytes
from newsgauge.operators.reuse import materialise
from newsgauge.operators.sizing import is_broadcastable
from newsgauge.settings import SEED

MAX_CUES = 1 << 15
MAX_TRAINING_SIZE = 2_000_000
SHRINKAGE = 1.0
TOXIC_SENTENCE_THRESHOLD = 0.5

# Byte lengths of the term prefixes (positive) and suffixes (negative) used as features.
_AFFIX_BYTES = (4, 5, 6, 7, -5)
# Critical value of the likelihood-ratio test at p = 0.01.
_MIN_TEST_STATISTIC = 6.63
# In a large corpus almost any feature is statistically significant, so also require a minimum effect size.
_MIN_ODDS_RATIO = 3
_BIAS = -4.0
_MIN_LEAK = 1e-4
_TRAINING_ITERATIONS = 100
_COUNTING_SLICE_BYTES = 2 << 20


class Sentences:
    """A batch of texts split into sentences at newlines and at '.', '!' or '?' followed by a space."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = utf8_bytes(texts)
        codes = np.frombuffer(data, np.uint8)
        is_boundary = np.append(False, codes == ord("\n"))
        is_boundary[text_offsets] = True
        space_follows = (codes[1:] == ord(" ")) & ~is_boundary[1:-1]
        is_boundary[2:] |= (
            np.frombuffer(data.translate(byte_class(".!?")), bool)[:-1] & space_follows
        )
        boundaries = np.flatnonzero(is_boundary)
        self.strings = to_binary_array(boundaries, codes).view(pa.string())
        self.offsets = np.searchsorted(boundaries, text_offsets)
        self.text_numbers = lengths_to_run_ids(np.diff(self.offsets))

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sentence indices and 64-bit keys of all feature occurrences, one feature type at a time."""
        terms = Words.terms(self.strings)
        sentence_idx = terms.text_numbers()
        lengths = terms.ends - terms.starts
        yield sentence_idx, terms.hashes().view(np.int64)
        for size in _AFFIX_BYTES:
            term_idx = np.flatnonzero(lengths > abs(size))
            affixes = terms.load(
                terms.starts[term_idx] if size > 0 else terms.ends[term_idx] + size,
                abs(size),
            )
            yield sentence_idx[term_idx], mix64(
                affixes << np.uint64(1) | np.uint64(size > 0)
            ).view(np.int64)

    def cues(self, cue_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence indices and cue indices of cue matches, sorted by sentence and then cue.

        Term frequency is sublinear: a cue that occurs n times in a sentence counts 1 + floor(log2(n)) times.
        Several words with the same stem outweigh a single one, while heavy repetition adds little.
        """
        sentence_idx, keys = map(np.concatenate, zip(*self.features()))
        cue_idx = pc.index_in(keys, value_set=pa.array(cue_keys))
        pairs = np.sort(
            sentence_idx[pc.indices_nonzero(cue_idx.is_valid()).to_numpy()] << 32
            | cue_idx.drop_null().to_numpy()
        )
        starts, ends = run_bounds(changes(pairs))
        return np.divmod(
            pairs[np.bitwise_count(concat_ranges(1, ends - starts)) == 1], 1 << 32
        )


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return -log(1 - score) of a logistic sentence score, shifted to 0 without cues. Additive under noisy-or."""
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Cue keys, their positive weights, and the noisy-or leak (baseline hazard not explained by any sentence)."""

    cue_keys: np.ndarray
    weights: np.ndarray
    leak: float


def _count_features(batch: pa.RecordBatch) -> list:
    """Return each feature's key and its toxic and total document frequencies in a batch of labelled texts."""
    sentences = Sentences(batch["text"])
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    feature_counts = []
    for sentence_idx, keys in sentences.features():
        encoded = pa.array(keys).dictionary_encode()
        pairs = np.sort(
            sentences.text_numbers[sentence_idx] << 32 | encoded.indices.to_numpy()
        )
        doc_idx, feature_idx = np.divmod(pairs[changes(pairs)], 1 << 32)
        counts = (
            np.bincount(idx, minlength=len(encoded.dictionary))
            for idx in (feature_idx[is_toxic[doc_idx]], feature_idx)
        )
        feature_counts.append((encoded.dictionary.to_numpy(), *counts))
    return list(map(np.concatenate, zip(*feature_counts)))


def _select_cues(labelled_df: DataFrame, toxic_rate: float, max_cues: int) -> pa.Table:
    """Return the ``key`` and ``evidence`` (likelihood-ratio statistic) of the features most associated with toxicity."""
    counts_df = map_texts(
        labelled_df,
        _count_features,
        "key bigint, toxic int, total int",
        _COUNTING_SLICE_BYTES,
    )
    counts_df = counts_df.groupBy("key").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    toxic, total = col("toxic"), col("total")
    class_stats = ((toxic, toxic_rate), (total - toxic, 1 - toxic_rate))
    g_statistic = 2 * sum(
        count * log(greatest(count, lit(1)) / (total * prior))
        for count, prior in class_stats
    )
    has_high_odds_ratio = (
        toxic * (1 - toxic_rate) > _MIN_ODDS_RATIO * (total - toxic) * toxic_rate
    )
    candidates_df = counts_df.filter(
        (toxic > 1) & has_high_odds_ratio & (g_statistic > _MIN_TEST_STATISTIC)
    )
    ranked_df = candidates_df.select("key", g_statistic.alias("evidence")).orderBy(
        desc("evidence"), "key"
    )
    return ranked_df.limit(max_cues).toArrow()


def _sample_training_bags(
    labelled_df: DataFrame, cue_keys: np.ndarray, max_size: int
) -> pa.Table:
    """Sample whole documents as bags: a ``toxic`` label with parallel ``sentences`` and ``cues`` index arrays.

    The combined number of documents and cue occurrences is capped at roughly ``max_size``.
    """

    def build_bags(batch: pa.RecordBatch) -> list:
        sentences = Sentences(batch["text"])
        sentence_idx, cue_idx = sentences.cues(cue_keys)
        offsets = np.searchsorted(sentence_idx, sentences.offsets)
        return [
            batch["doc_id"],
            batch["toxic"],
            to_list_array(offsets, sentence_idx),
            to_list_array(offsets, cue_idx),
        ]

    schema = "doc_id bigint, toxic boolean, sentences array<int>, cues array<int>"
    bags_df = materialise(map_texts(labelled_df, build_bags, schema), "toxicity-bags")
    (total_size,) = bags_df.agg(F.sum(F.size("cues") + 1)).first()
    return (
        bags_df.filter(deterministic_uniform(SEED, "doc_id") < max_size / total_size)
        .toArrow()
        .sort_by("doc_id")
    )


def _fit_noisy_or(bags: pa.Table, penalties: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit non-negative cue weights w and the leak to maximise log-likelihood - sum(penalties * (w + w**2)).

    Uses Rprop (Riedmiller and Braun, 1993), whose sign-based updates suit both rare and common cues.
    """
    is_toxic = bags["toxic"].to_numpy()
    pair_bag_idx = lengths_to_run_ids(pc.list_value_length(bags["cues"]).to_numpy())
    is_new_sentence = changes(
        pair_bag_idx, pc.list_flatten(bags["sentences"]).to_numpy()
    )
    sentence_idx = np.cumsum(is_new_sentence) - 1
    bag_idx = pair_bag_idx[is_new_sentence]
    n_cues = len(penalties)
    cue_idx = pc.list_flatten(bags["cues"]).to_numpy().astype(np.int64)

    # The last parameter is log(leak / _MIN_LEAK).
    parameters = np.append(np.zeros(n_cues), np.log(0.05 / _MIN_LEAK))
    step_sizes = np.full(n_cues + 1, 0.1)
    last_signs = np.zeros(n_cues + 1)
    for _ in range(_TRAINING_ITERATIONS):
        weights = parameters[:-1]
        leak = _MIN_LEAK * np.exp(parameters[-1])
        weight_sums = np.bincount(sentence_idx, weights[cue_idx], len(bag_idx))
        hazard = leak + np.bincount(bag_idx, _hazard(weight_sums), len(is_toxic))
        hazard_grad = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        sentence_grad = hazard_grad[bag_idx] / (1 + np.exp(-_BIAS - weight_sums))
        weight_grad = np.bincount(
            cue_idx, sentence_grad[sentence_idx], n_cues
        ) + penalties * (1 + 2 * weights)
        signs = np.sign(np.append(weight_grad, hazard_grad.sum()))
        signs[(parameters == 0) & (signs > 0)] = 0
        agreement = signs * last_signs
        step_sizes = np.clip(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1.0),
            1e-3,
            0.5,
        )
        last_signs = np.where(agreement < 0, 0, signs)
        parameters = np.maximum(parameters - last_signs * step_sizes, 0)
    return parameters[:-1], float(_MIN_LEAK * np.exp(parameters[-1]))


def _deduplicate_labelled_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep one document per (text, label). Duplicates of a toxic text would make all its words look toxic."""
    doc_labels_df = (
        labels.groupBy("doc_id")
        .agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
        .dropna()
    )
    labelled_df = texts.select("doc_id", xxhash64("text").alias("content")).join(
        doc_labels_df, "doc_id"
    )
    deduplicated_df = (
        labelled_df.groupBy("content", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("content")
    )
    deduplicated_df = materialise(deduplicated_df, "toxicity-labels")
    if is_broadcastable(deduplicated_df):
        return texts.join(broadcast(deduplicated_df), "doc_id")
    return apply_bloom_filter(texts, deduplicated_df, "doc_id").join(
        deduplicated_df, "doc_id"
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_cues: int = MAX_CUES,
    max_training_size: int = MAX_TRAINING_SIZE,
    shrinkage: float = SHRINKAGE,
) -> ToxicityModel:
    """Fit a sentence-level model from ``labels``, which has columns ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_cues`` cues are selected from feature counts over all distinct labelled texts. Their
    weights are fitted on whole documents, sampled by id so that documents plus cue occurrences total
    about ``max_training_size``; smaller inputs are used in full.
    ``shrinkage`` is the regularisation strength; cues with weaker evidence are penalised more.
    Null labels are ignored and conflicting labels resolve to toxic. Unless both classes are present,
    the model has no cues and scores every text at the smoothed toxic rate, or 0.1 if there are no labels.
    """
    labelled_df = _deduplicate_labelled_texts(prepare_documents(documents), labels)
    n_toxic, n_total = labelled_df.agg(count_if("toxic"), F.count("*")).first()
    if n_toxic in (0, n_total):
        return ToxicityModel(
            np.zeros(0, np.int64),
            np.zeros(0),
            float(-np.log1p(-(n_toxic + 0.1) / (n_total + 1))),
        )
    cue_keys, evidence = (
        column.to_numpy()
        for column in _select_cues(labelled_df, n_toxic / n_total, max_cues).columns
    )
    weights, leak = _fit_noisy_or(
        _sample_training_bags(labelled_df, cue_keys, max_training_size),
        shrinkage / evidence,
    )
    return ToxicityModel(cue_keys[weights > 0], weights[weights > 0], leak)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    offending_score: float = TOXIC_SENTENCE_THRESHOLD,
) -> DataFrame:
    """Return each ``doc_id`` with its ``score`` from 0 to 1, ``n_sentences`` and ``offending`` sentence spans.

    Offending sentences score at least ``offending_score``. Each span has a ``start`` and exclusive ``end``
    in code points, and a ``score``. Scores depend only on the text, so identical texts score the same.
    Null or empty text has no sentences and gets the minimum score, long texts are not truncated, and
    empty input returns no rows. Input goes through ``prepare_documents``, which drops null ids,
    deduplicates by id and ignores other columns.
    """

    def score_batch(batch: pa.RecordBatch) -> list:
        sentences = Sentences(batch["text"])
        sentence_idx, cue_idx = sentences.cues(model.cue_keys)
        hazards = _hazard(
            np.bincount(sentence_idx, model.weights[cue_idx], len(sentences.strings))
        )
        scores = -np.expm1(
            -model.leak - run_sums(hazards, sentences.offsets, np.float64)
        )

        toxic_idx = np.flatnonzero(-np.expm1(-hazards) >= offending_score)
        char_offsets = np.append(
            0, np.cumsum(pc.utf8_length(sentences.strings).to_numpy())
        )
        doc_starts = char_offsets[sentences.offsets[sentences.text_numbers[toxic_idx]]]
        fields = [
            char_offsets[toxic_idx] - doc_starts,
            char_offsets[toxic_idx + 1] - doc_starts,
            -np.expm1(-hazards[toxic_idx]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        spans_per_doc = to_list_array(
            np.searchsorted(toxic_idx, sentences.offsets), spans
        )
        return [batch["doc_id"], scores, np.diff(sentences.offsets), spans_per_doc]

    schema = "doc_id bigint, score double, n_sentences bigint, offending array<struct<start:int,end:int,score:double>>"
    return map_texts(prepare_documents(documents), score_batch, schema)
