"""Test the quality classifier for held-out accuracy, class prior estimation and label leakage."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import avg, col, when

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.made_up import (
    collect_by_doc_id,
    random_text,
    make_dirty_documents,
    with_edge_case_texts,
)
from tillhouse.llm import jobs
from tillhouse.llm.corpus import assign_fold, read_table, work_table
from tillhouse.llm.quality import (
    fit_quality_model,
    score_quality,
    extract_text_features,
)

# Transformations that turn clean text into low-quality examples.
CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text[:40] * 30,
)


def make_corpus(size: int, good_share: float) -> list[str]:
    rng = random.Random(11)
    texts = [random_text(rng, rng.randint(60, 200)) for _ in range(size)]
    return [
        t if i < good_share * size else CORRUPTIONS[i % 3](t)
        for i, t in enumerate(texts)
    ]


@pytest.mark.parametrize("good_share", [0.4, 0.85])
def test_learns_prior_and_classes_without_negative_labels(spark, good_share):
    docs = make_dirty_documents(spark, dict(enumerate(make_corpus(1_000, good_share))))
    features = work_table(extract_text_features(docs))
    model = fit_quality_model(
        features, spark.range(200).toDF("doc_id"), max_examples=600
    )
    assert model.prior == pytest.approx(good_share, abs=0.08)
    scores = collect_tuples(
        features.filter("doc_id >= 200").select("doc_id", model.score())
    )
    assert (
        sum((score >= 0.5) != (doc_id < good_share * 1_000) for doc_id, score in scores)
        <= 8
    )


def test_scores_edge_case_texts(spark, as_on_a_cluster):
    texts = with_edge_case_texts(*make_corpus(200, 0.8))
    actual = collect_by_doc_id(
        score_quality(
            make_dirty_documents(spark, texts), spark.range(80).toDF("doc_id")
        )
    )
    assert actual.keys() == texts.keys() and all(
        0 <= row["score"] <= 1 for row in actual.values()
    )
    assert [actual[doc_id]["score"] for doc_id in range(200, 204)] == [0] * 4
    assert actual[max(texts)]["score"] > 0.5


def test_logs_and_uses_default_scores_without_trusted_documents(spark, caplog):
    docs = make_dirty_documents(spark, {1: "some words", 2: None})
    scores = score_quality(docs, spark.range(5, 9).toDF("doc_id"))
    assert dict(collect_tuples(scores)) == {1: 0.5, 2: 0} and "untrained" in caplog.text


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    labels = read_table(spark, sample, "labels")
    scores = jobs.quality_scores(spark, sample)
    held_out_by_label = (
        scores.filter("held_out").join(labels, "doc_id").groupBy("quality")
    )
    positive_rates = dict(collect_tuples(held_out_by_label.agg(avg("predicted"))))
    assert positive_rates[0] <= 0.1 and positive_rates[1] >= 0.98

    flipped_label = when(assign_fold(3) == 1, 1 - col("quality")).otherwise(
        col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = read_table(spark, sample, "documents").select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)), scores)
