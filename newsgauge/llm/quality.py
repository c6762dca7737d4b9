"""Document quality classifier trained with positive-unlabelled (PU) learning.

Unlabelled text is a mix of positives and negatives, so the negative risk can be estimated as the
unlabelled risk minus the contribution of the positives. Training minimises the non-negative form of
this unbiased risk estimator (Kiryo et al., 2017). The class prior is estimated first, by best bin
estimation on a classifier of trusted versus unlabelled text (Garg et al., 2021).

Texts are read once to extract a few language-neutral features. Each training step then aggregates
losses and their derivatives over all documents, so nothing is sampled and only fixed-size sums are
collected to the driver.
"""

import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, floor, lit, tanh, when

from newsgauge.llm.arrays import (
    changes,
    mix64,
    concat_ranges,
    run_sums,
    sum_partition_arrays,
)
from newsgauge.llm.batches import map_texts
from newsgauge.llm.corpus import prepare_documents
from newsgauge.llm.words import Words, byte_class
from newsgauge.operators.reuse import materialise

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_RATIO_FEATURES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": "".join(sorted(set(string.punctuation) - set(_PROSE_PUNCTUATION))),
    "line_ends": "\n",
}
_WORD_RATIO_FEATURES = (
    "short_words",
    "long_words",
    "letterless_words",
    "symbol_words",
    "stutters",
    "repeated_pairs",
)
FEATURES = (*_BYTE_RATIO_FEATURES, *_WORD_RATIO_FEATURES)
_LETTER = byte_class(string.ascii_letters)[:128] + b"\x01" * 128
_SECTION_WORDS = 128

WEIGHT_DECAY = 1e-4
_MAX_ITERATIONS = 25
_STEP_SIZES = np.array([2.0, 1.0, 0.5, 0.2, 0.05, 0.01])
_MIN_IMPROVEMENT = 1e-4
# Smooth max(0, risk) with a softplus of this width so that Newton's method applies.
_SMOOTHING_WIDTH = 0.01
_SCORE_BINS = 1000


def _extract_text_features(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's word count and the square roots of the ratios in ``FEATURES``."""
    words = Words(texts)
    byte_masks = {
        name: words.marks(byte_class(chars))
        for name, chars in _BYTE_RATIO_FEATURES.items()
    }
    sizes = np.diff(words.byte_offsets)
    ratios = [
        np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_offsets)) / sizes
        for mask in byte_masks.values()
    ]

    lengths = words.ends - words.starts
    hashes = words.hashes()
    text_idx = words.text_numbers()
    has_letter, has_symbol = (
        np.logical_or.reduceat(m, words.starts)
        for m in (words.marks(_LETTER), byte_masks["symbols"])
    )
    # Any long text has some repetition, so repeated bigrams are counted only within a section. The
    # section number is the key prefix, so sorting keeps each text's bigrams contiguous.
    is_section_start = concat_ranges(0, words.counts) % _SECTION_WORDS == 0
    bigrams = mix64(hashes + np.where(is_section_start, 0, mix64(np.roll(hashes, 1))))
    bigrams = np.sort(
        np.cumsum(is_section_start, dtype=np.uint64) << np.uint64(40)
        | bigrams >> np.uint64(24)
    )
    for word_mask in (
        lengths <= 3,
        lengths >= 20,
        ~has_letter,
        has_symbol,
        ~changes(hashes, text_idx),
        ~changes(bigrams),
    ):
        ratios.append(run_sums(word_mask, words.offsets) / np.maximum(words.counts, 1))
    return [words.counts, *np.sqrt(ratios).astype(np.float32)]


def quality_features(documents: DataFrame) -> DataFrame:
    """Compute ``n_words`` and the ``FEATURES`` over the full text of each ``doc_id``."""
    schema = ", ".join(
        ["doc_id bigint", "n_words bigint", *(f"{name} float" for name in FEATURES)]
    )
    return map_texts(
        prepare_documents(documents),
        lambda batch: [batch["doc_id"], *_extract_text_features(batch["text"])],
        schema,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _logistic_score(weights: Iterable[float]) -> Column:
    bias, *coefs = map(float, weights)
    margin = sum(
        (coef * col(name).cast("double") for coef, name in zip(coefs, FEATURES)),
        lit(bias),
    )
    return 0.5 + 0.5 * tanh(margin / 2)


class Risk(NamedTuple):
    """Mean logistic loss with its gradient and Hessian with respect to the weights."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


def _weighted_risk_sum(*terms: tuple[float, Risk]) -> Risk:
    return Risk(
        *(sum(factor * risk[field] for factor, risk in terms) for field in range(3))
    )


def _compute_partial_risks(
    examples: DataFrame, candidate_weights: np.ndarray
) -> list[list[Risk]]:
    """Compute three risks per weight vector: trusted as positive, trusted as negative, and all text as negative."""
    dim = candidate_weights.shape[1]
    shape = (len(candidate_weights), 3, 2 + dim + dim * dim)

    def aggregate_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [np.ones(len(batch)), *(batch[name].to_numpy() for name in FEATURES)]
            )
            trusted = rows[batch["trusted"].to_numpy(zero_copy_only=False)]
            for term, inputs in enumerate((-trusted, trusted, rows)):
                for candidate, margins in enumerate(candidate_weights @ inputs.T):
                    error_prob = _sigmoid(margins)
                    hessian = (inputs.T * (error_prob * (1 - error_prob))) @ inputs
                    loss = np.logaddexp(0, margins).sum()
                    total[candidate, term] += np.concatenate(
                        [[len(inputs), loss], error_prob @ inputs, hessian.ravel()]
                    )
        return total

    sums = sum_partition_arrays(examples, aggregate_partition, shape)
    means = sums[..., 1:] / sums[..., :1]
    return [
        [Risk(m[0], m[1 : dim + 1], m[dim + 1 :].reshape(dim, dim)) for m in candidate]
        for candidate in means
    ]


def non_negative_risk(
    prior: float, pos_as_pos: Risk, pos_as_neg: Risk, all_as_neg: Risk
) -> Risk:
    """Return the positive risk plus the estimated negative risk, with the latter smoothly clipped at 0."""
    neg_risk = _weighted_risk_sum((1, all_as_neg), (-prior, pos_as_neg))
    slope = _sigmoid(neg_risk.value / _SMOOTHING_WIDTH)
    hessian_term = (
        slope
        * (1 - slope)
        / _SMOOTHING_WIDTH
        * np.outer(neg_risk.gradient, neg_risk.gradient)
    )
    clipped = Risk(
        _SMOOTHING_WIDTH * np.logaddexp(0, neg_risk.value / _SMOOTHING_WIDTH),
        slope * neg_risk.gradient,
        slope * neg_risk.curvature + hessian_term,
    )
    return _weighted_risk_sum((prior, pos_as_pos), (1, clipped))


def _minimise_risk(
    examples: DataFrame,
    risk_fn: Callable[[Risk, Risk, Risk], Risk],
    weight_decay: float,
) -> np.ndarray:
    """Find the weights that minimise the risk with Newton's method, evaluating all step sizes in one pass."""
    decay = np.diag([1e-3 * weight_decay] + [weight_decay] * len(FEATURES))
    candidates, weights, best_risk = np.zeros((1, len(decay))), None, np.inf
    for _ in range(_MAX_ITERATIONS):
        penalties = [
            Risk(candidate @ decay @ candidate / 2, decay @ candidate, decay)
            for candidate in candidates
        ]
        partial_risks = _compute_partial_risks(examples, candidates)
        risks = [
            _weighted_risk_sum((1, risk_fn(*terms)), (1, penalty))
            for terms, penalty in zip(partial_risks, penalties)
        ]
        best_idx = int(np.argmin([risk.value for risk in risks]))
        if risks[best_idx].value >= best_risk:
            break
        weights, (best_risk, gradient, hessian) = candidates[best_idx], risks[best_idx]
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step / 2 < _MIN_IMPROVEMENT:
            break
        candidates = weights - _STEP_SIZES[:, None] * step
    return weights


def estimate_prior(examples: DataFrame, weight_decay: float = WEIGHT_DECAY) -> float:
    """Estimate the fraction of positives in ``examples`` from their features and ``trusted`` flags.

    Above a high enough score threshold nearly all text is positive, so the prior is the fraction of
    all text above it divided by the fraction of trusted text above it. The threshold that minimises
    the upper bound on this ratio is used. Overestimating the prior accepts low-quality text, while
    underestimating it only lowers the scores of positives, so the estimate is reduced by two
    standard errors.
    """
    weights = _minimise_risk(
        examples,
        lambda pos_as_pos, _, all_as_neg: _weighted_risk_sum(
            (0.5, pos_as_pos), (0.5, all_as_neg)
        ),
        weight_decay,
    )
    bins = examples.groupBy(floor(_logistic_score(weights) * _SCORE_BINS)).agg(
        count("*"), count_if("trusted")
    )
    _, cum_total, cum_trusted = np.cumsum(
        sorted(bins.collect(), reverse=True), axis=0
    ).T
    has_trusted = cum_trusted > 0
    total_frac = cum_total[has_trusted] / cum_total[-1]
    trusted_frac = cum_trusted[has_trusted] / cum_trusted[-1]
    best_idx = np.argmin((total_frac + np.sqrt(2 / cum_trusted[-1])) / trusted_frac)
    rel_std_error = np.sqrt(
        (1 - trusted_frac[best_idx] + 1 / cum_trusted[-1])
        / cum_trusted[has_trusted][best_idx]
    )
    return float(
        np.clip(
            total_frac[best_idx] / trusted_frac[best_idx] / (1 + 2 * rel_std_error),
            0.01,
            0.99,
        )
    )


@dataclass(frozen=True)
class QualityModel:
    """Logistic quality model: the class prior, and the bias followed by the ``FEATURES`` weights."""

    prior: float
    weights: tuple[float, ...]

    def score(self) -> Column:
        """Return the probability that a ``quality_features`` row is high quality, or 0 if it has no words."""
        return when(col("n_words") > 0, _logistic_score(self.weights)).otherwise(0.0)


def fit_quality_model(
    features: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    weight_decay: float = WEIGHT_DECAY,
) -> QualityModel:
    """Fit a model on all ``quality_features`` rows, treating each ``doc_id`` in ``trusted`` as a known positive.

    ``prior`` is estimated if not provided. With no trusted examples, the model scores 0.5.
    """
    flags = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    examples = (
        features.filter("n_words > 0")
        .join(flags, "doc_id", "left")
        .fillna({"trusted": False})
    )
    examples = materialise(
        examples.select("trusted", *FEATURES).hint("rebalance"), "quality-examples"
    )
    if examples.filter("trusted").isEmpty():
        return QualityModel(0.5, (0.0,) * (1 + len(FEATURES)))
    prior = estimate_prior(examples, weight_decay) if prior is None else prior
    weights = _minimise_risk(
        examples, lambda *terms: non_negative_risk(prior, *terms), weight_decay
    )
    return QualityModel(prior, tuple(weights.tolist()))


def score_quality(
    documents: DataFrame, trusted: DataFrame, prior: float | None = None
) -> DataFrame:
    """Return a ``score`` from 0 to 1 for each ``doc_id``, training with the ``trusted`` ids as positives.

    Text is the model's only input, so identical texts get the same score. Null texts and texts with
    no words score 0, long texts are not truncated, and empty input returns no rows. Null, duplicate
    and unknown trusted ids have no effect. Input goes through ``prepare_documents``: null ids are
    dropped, ids are deduplicated and other columns are ignored.
    """
    features = materialise(quality_features(documents), "quality-features")
    return features.select(
        "doc_id", fit_quality_model(features, trusted, prior).score().alias("score")
    )
