"""A document quality classifier trained with positive-unlabelled (PU) learning.

No negative labels are needed. The class prior (the fraction of good documents in the corpus) comes
from best bin estimation (Garg et al., "Mixture proportion estimation and PU learning", NeurIPS
2021), and the model minimises the non-negative risk of Kiryo et al., "Positive-unlabeled learning
with non-negative risk estimator" (NIPS 2017).
"""

from __future__ import annotations

import logging
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    greatest,
    lit,
    log1p,
    pmod,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import prepare_texts, work_table
from tillhouse.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    splitmix64,
    slice_batches,
)
from tillhouse.operators.joins import lookup_join

log = logging.getLogger(__name__)

FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "sentence_marks",
    "word_length",
    "short_words",
    "line_breaks",
    "stutter",
    "repeated_phrases",
)
SHORT_WORD_LETTERS = 3
PHRASE_WORDS = 3
# Pseudo-count of words added to each ratio's denominator, to smooth features of very short texts.
PADDING_WORDS = 5
# Lower bound on a feature's scale, in case it is (nearly) constant across the trusted texts.
MIN_FEATURE_SCALE = 0.02

SCORE_BINS = 1_000
TRAINING_STEPS = 500
LEARNING_RATE = 0.05
# Weight decay, divided by the number of trusted examples so that small samples are not overfitted.
# The ranking model needs more, because overfitting it underestimates the class prior.
RANKING_WEIGHT_DECAY = 20.0
RISK_WEIGHT_DECAY = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A linear model on each feature's positive and negative deviation from the trusted median."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    """Coefficients for the positive deviations, then the negative ones, then the intercept."""
    prior: float | None = None
    """The estimated fraction of good documents, or None if the model is untrained."""

    def design(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix, with one row per document."""
        z = (features - self.centre) / self.spread
        return np.column_stack(
            [np.log1p(z.clip(0)), np.log1p((-z).clip(0)), np.ones(len(z))]
        )

    def score(self) -> Column:
        """Score :func:`extract_text_features` rows from 0 to 1. Texts without words score 0."""
        scales = zip(FEATURES, self.centre.tolist(), self.spread.tolist(), strict=True)
        z = [(col(name) - centre) / spread for name, centre, spread in scales]
        inputs = [
            log1p(greatest(sign * value, lit(0.0))) for sign in (1, -1) for value in z
        ]
        *weights, intercept = self.weights.tolist()
        logit = sum(
            map(lambda value, weight: value * weight, inputs, weights), lit(intercept)
        )
        return when(col("n_words") > 0, 1 / (1 + exp(-logit))).otherwise(0.0)


def score_quality(
    docs: DataFrame, trusted: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Train with ``trusted`` (a ``doc_id`` column) as the positives and score every document.

    Returns ``doc_id`` and ``score``; at 0.5 or above, a document is more likely good than not.
    Scores use text features only. Weights are fitted on at most ``max_examples`` trusted and
    ``max_examples`` unlabelled documents. The class prior is estimated from all documents.

    Null texts and texts without words score 0. If the corpus has no trusted document, a warning is
    logged and all other texts score 0.5. Rows with a null id are dropped, rows are deduplicated by
    id, extra columns are ignored, and empty input returns no rows.
    """
    features = work_table(extract_text_features(docs))
    model = fit_quality_model(features, trusted, max_examples)
    return features.select("doc_id", model.score().alias("score"))


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the language-agnostic ``FEATURES`` of each full text."""
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    return prepare_texts(docs).mapInArrow(
        _extract_feature_batches, f"doc_id bigint, n_words bigint, {feature_schema}"
    )


def fit_quality_model(
    features: DataFrame, trusted: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Fit a model on :func:`extract_text_features`, with the whole corpus as the unlabelled set."""
    corpus = features.filter("n_words > 0")
    trusted_features = work_table(
        lookup_join(
            corpus, {"doc_id": trusted.select("doc_id").distinct()}, "left_semi"
        )
    )
    trusted_sample = _sample_features(trusted_features, max_examples)
    weights = np.zeros(2 * len(FEATURES) + 1)
    if not len(trusted_sample):
        log.warning(
            "no trusted document is in the corpus, so the quality model is untrained"
        )
        return QualityModel(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), weights)

    p10, median, p90 = np.quantile(trusted_sample, [0.1, 0.5, 0.9], axis=0)
    model = QualityModel(median, np.maximum(p90 - p10, MIN_FEATURE_SCALE), weights)
    positive = model.design(trusted_sample)
    unlabelled = model.design(_sample_features(corpus, max_examples))
    ranking_grad_fn = partial(
        _logistic_loss_gradient, positive=positive, unlabelled=unlabelled
    )
    weights = _optimize_adam(
        weights, ranking_grad_fn, RANKING_WEIGHT_DECAY / len(trusted_sample)
    )
    ranking_score = replace(model, weights=weights).score()
    prior = _estimate_class_prior(
        _count_above_thresholds(trusted_features, ranking_score),
        _count_above_thresholds(corpus, ranking_score),
    )
    risk_grad_fn = partial(
        _risk_gradient, positive=positive, unlabelled=unlabelled, prior=prior
    )
    return replace(
        model,
        weights=_optimize_adam(
            weights, risk_grad_fn, RISK_WEIGHT_DECAY / len(trusted_sample)
        ),
        prior=prior,
    )


def _sample_features(features: DataFrame, max_examples: int) -> np.ndarray:
    """Collect the features of up to ``max_examples`` documents, sampled by a hash of their ids."""
    sample_key = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53
    candidates = features.filter(sample_key * features.count() < 2 * max_examples)
    sample = (
        candidates.orderBy(sample_key, "doc_id")
        .limit(max_examples)
        .select(*FEATURES)
        .toArrow()
    )
    return np.column_stack([column.to_numpy() for column in sample.columns])


def _count_above_thresholds(features: DataFrame, score: Column) -> np.ndarray:
    """Count the documents scoring at or above each evenly spaced threshold from 0 to 1."""
    counts = np.zeros(SCORE_BINS + 1)
    for bin_idx, count in features.groupBy(floor(score * SCORE_BINS)).count().collect():
        counts[bin_idx] = count
    return counts[::-1].cumsum()[::-1]


def _estimate_class_prior(
    trusted_counts: np.ndarray, corpus_counts: np.ndarray
) -> float:
    """Estimate the fraction of good documents in the corpus.

    Above a threshold that no bad document reaches, the fraction of the corpus equals the prior times
    the fraction of trusted documents. The threshold with the lowest upper confidence bound is used.
    """
    has_trusted = trusted_counts > 0
    trusted_frac = trusted_counts[has_trusted] / trusted_counts[0]
    corpus_frac = corpus_counts[has_trusted] / corpus_counts[0]
    error_margin = np.sqrt(2 / trusted_counts[0]) + np.sqrt(2 / corpus_counts[0])
    best_bin = np.argmin((corpus_frac + error_margin) / trusted_frac)
    return float(corpus_frac[best_bin] / trusted_frac[best_bin])


def _logistic_loss_gradient(
    weights: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the class-balanced logistic loss for positive vs. unlabelled."""
    positive_term = _sigmoid(-positive @ weights) @ positive / len(positive)
    return _sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled) - positive_term


def _risk_gradient(
    weights: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk under the sigmoid loss.

    The negative-class risk is the risk on the unlabelled set minus the positives' contribution. An
    estimate below zero indicates overfitting, so its gradient is negated to push it back up.
    """
    positive_probs = _sigmoid(positive @ weights)
    unlabelled_probs = _sigmoid(unlabelled @ weights)
    positive_grad = (
        prior * (positive_probs * (1 - positive_probs)) @ positive / len(positive)
    )
    unlabelled_grad = (
        (unlabelled_probs * (1 - unlabelled_probs)) @ unlabelled / len(unlabelled)
    )
    negative_grad = unlabelled_grad - positive_grad
    if unlabelled_probs.mean() < prior * positive_probs.mean():
        return -negative_grad
    return negative_grad - positive_grad


def _optimize_adam(
    weights: np.ndarray,
    grad_fn: Callable[[np.ndarray], np.ndarray],
    weight_decay: float,
) -> np.ndarray:
    """Run full-batch Adam, applying weight decay to all weights except the intercept."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, TRAINING_STEPS + 1):
        grad = grad_fn(weights) + weight_decay * np.append(weights[:-1], 0)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        weights = weights - LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_feature_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts.split(batch["text"])
        metrics = _compute_text_metrics(
            words, pc.count_substring(batch["text"], "\n").to_numpy()
        )
        columns = {name: metrics[name] for name in FEATURES}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_words": words.counts, **columns}
        )


def _compute_text_metrics(
    words: TokenizedTexts, line_breaks: np.ndarray
) -> dict[str, np.ndarray]:
    def count_chars(charset: str) -> np.ndarray:
        table = bytes(chr(code) in charset for code in range(256))
        match_offsets = np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(table), bool)
        )
        return np.diff(np.searchsorted(match_offsets, words.offsets[words.bounds]))

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(word_values)[words.bounds])

    def count_per_text(word_idx: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_of[word_idx], minlength=len(words.counts))

    lengths = pc.utf8_length(words.strings).to_numpy()
    n_words = words.counts + PADDING_WORDS
    n_chars = sum_per_text(lengths) + 5 * PADDING_WORDS
    bigram_starts = words.window_starts(2)
    phrase_starts = words.window_starts(PHRASE_WORDS)
    phrase_hashes = words.gram_hashes(PHRASE_WORDS)[phrase_starts]
    phrase_hashes += splitmix64(words.text_of[phrase_starts].view(np.uint64))
    # Ids are assigned in order of first appearance, so a repeat never exceeds the running maximum.
    phrase_ids = pc.dictionary_encode(phrase_hashes).indices.to_numpy()
    is_repeat = phrase_ids[1:] <= np.maximum.accumulate(phrase_ids)[:-1]
    return {
        "capitals": count_chars(string.ascii_uppercase) / n_chars,
        "digits": count_chars(string.digits) / n_chars,
        "symbols": count_chars("!#$%&*+<=>@[\\]^_`{|}~") / n_chars,
        "sentence_marks": count_chars(".,;:?") / n_words,
        "word_length": np.log(n_chars / n_words),
        "short_words": sum_per_text(lengths <= SHORT_WORD_LETTERS) / n_words,
        "line_breaks": line_breaks / n_words,
        "stutter": count_per_text(
            bigram_starts[
                words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
            ]
        )
        / n_words,
        "repeated_phrases": count_per_text(phrase_starts[1:][is_repeat]) / n_words,
    }
