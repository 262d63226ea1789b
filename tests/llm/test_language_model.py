"""Test the language model's token counts, gradient, normalization and held-out likelihood."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import made_up
from tillhouse.llm import jobs
from tillhouse.llm.language_model import score_documents, train_language_model
from tillhouse.llm.log_bilinear import LogBilinear
from tillhouse.llm.vocabulary import SMOOTHING, SPELLING_CLASSES


def tokens(text: str | None) -> list[str | None]:
    return [*made_up.split_words(made_up.ascii_lower(text)), None]


@pytest.fixture
def network() -> LogBilinear:
    network = LogBilinear.untrained(5, 2, 3, np.array([0.5, 0.3, 0.15, 0.05]))
    network.state[0] = np.random.default_rng(12).normal(0, 0.5, network.state.shape[1])
    return network


def test_probabilities_sum_to_one_for_each_context(network):
    for context in ([0, 0], [4, 1]):
        log_probs = network.log_probabilities(np.array([context] * 4), np.arange(4))
        assert np.exp(log_probs).sum() == pytest.approx(1)


def test_contrastive_loss_gradient_matches_finite_differences(network):
    contexts = np.array([[0, 1], [1, 1], [4, 2], [3, 0]])
    targets = np.array([0, 3, 3, 1])
    noise = np.array([[0, 0, 2], [1, 3, 0]])

    def loss(weights: np.ndarray) -> float:
        embeddings, projection, outputs = network._tables(weights)
        scores = (
            embeddings[contexts].reshape(4, -1) @ projection @ outputs[:, :-1].T
            + outputs[:, -1]
        )
        odds = np.exp(scores) / 3
        noise_odds = np.take_along_axis(odds, noise.repeat(2, axis=0), axis=1)
        return np.log1p(1 / odds[range(4), targets]).sum() + np.log1p(noise_odds).sum()

    params = network.state[0].astype(float)
    numerical_grad = [
        (loss(params + step) - loss(params - step)) / 2e-5
        for step in np.eye(len(params)) * 1e-5
    ]
    assert network.gradient(contexts, targets, noise) == pytest.approx(
        numerical_grad, abs=1e-4
    )


def test_counts_are_exact_for_broadcast_and_joined_tokens(spark, as_on_a_cluster):
    texts = made_up.with_edge_case_texts("The cat, the CAT", "É é the")
    counts = Counter(token for text in texts.values() for token in tokens(text))
    model = train_language_model(
        made_up.make_dirty_documents(spark, texts), broadcast_words=200, merges=1
    )
    n_outcomes = len(counts) + SPELLING_CLASSES
    assert model.vocabulary.masses.sum() == pytest.approx(
        counts.total() + SMOOTHING * n_outcomes
    )

    texts[99] = "the unheard-of"
    actual = made_up.collect_by_doc_id(
        score_documents(made_up.make_dirty_documents(spark, texts), model)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        token_counts = [counts[token] for token in tokens(texts[doc_id])]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            len(token_counts) - token_counts.count(0),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row["score"] < 0


def test_model_learns_word_order(spark):
    rng = random.Random(13)
    cycle = list("abcdefgh") * 30
    train_texts = {doc_id: " ".join(cycle[rng.randrange(8) :]) for doc_id in range(600)}
    model = train_language_model(made_up.make_dirty_documents(spark, train_texts))
    eval_texts = {0: " ".join(cycle), 1: " ".join(rng.sample(cycle, len(cycle)))}
    actual = made_up.collect_by_doc_id(
        score_documents(made_up.make_dirty_documents(spark, eval_texts), model)
    )
    assert actual[0]["base_score"] == pytest.approx(actual[1]["base_score"])
    assert actual[1]["score"] < actual[0]["base_score"] < 4 * actual[0]["score"]


def test_model_trained_on_empty_corpus_scores_documents(spark):
    model = train_language_model(made_up.make_dirty_documents(spark, {}), merges=1)
    (row,) = made_up.collect_by_doc_id(
        score_documents(made_up.make_dirty_documents(spark, {1: "a b"}), model)
    ).values()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0)
    assert row["score"] == pytest.approx(-3 * math.log10(SPELLING_CLASSES + 1))


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample):
    held_out = jobs.language_model_scores(spark, sample).filter("held_out")
    gain = (F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")
    assert held_out.agg(gain).first()[0] > 0.2
