"""Test that a mix's expected token counts meet all targets and its sample follows the probabilities."""

from __future__ import annotations

import random
import re

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.helpers import get_physical_plan, collect_dicts, watch_plans
from tests.llm import made_up
from tillhouse.llm import mixing
from tillhouse.llm.mixing import describe_documents, mix_documents
from tillhouse.operators.frames import create_small_df

SCHEMA = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"


def expected_tokens(mix: pd.DataFrame, by: str) -> dict:
    return (mix.n_tokens * mix.probability).groupby(mix[by].fillna("")).sum().to_dict()


def test_mix_matches_source_language_and_topic_marginals(spark):
    rng, rows = random.Random(14), []
    for doc_id in range(6_000):
        source = rng.choice(["web"] * 4 + ["books", None])
        lang = rng.choice(["en", "en", "fr"] if source == "web" else ["en", "fr", "fr"])
        rows.append(
            (doc_id, source, lang, rng.choice((0, 0, 1, 2)), rng.randint(1, 200))
        )
    targets = {
        "source": {"web": 2, "books": 1, "": 1, "absent": 5},
        "lang": 0.0,
        "topic": 0.5,
    }
    mix = pd.DataFrame(
        collect_dicts(mix_documents(create_small_df(spark, rows, SCHEMA), targets, 0.4))
    )

    budget = 0.4 * mix.n_tokens.sum()
    topic_weights = mix.groupby("topic").n_tokens.sum() ** 0.5
    target_marginals = {
        "source": {"web": budget / 2, "books": budget / 4, "": budget / 4},
        "lang": {"en": budget / 2, "fr": budget / 2},
        "topic": (budget * topic_weights / topic_weights.sum()).to_dict(),
    }
    for column, target_tokens in target_marginals.items():
        assert expected_tokens(mix, column) == pytest.approx(target_tokens, rel=1e-3)
        sampled_tokens = expected_tokens(mix.assign(probability=mix.selected), column)
        assert sampled_tokens == pytest.approx(target_tokens, rel=0.1)


def test_undersized_source_is_fully_sampled_and_unlisted_source_is_excluded(
    spark, caplog
):
    rows = [
        (1, "rare", "en", 0, 10),
        (2, "web", "en", 0, 890),
        (3, "spam", "en", 0, 100),
    ]
    rows += [rows[0], (4, "hollow", "en", 0, None), (None, "web", "en", 0, 5)]
    mix = mix_documents(
        create_small_df(spark, rows, SCHEMA), {"source": {"rare": 1, "web": 1}}
    )
    probabilities = {
        doc_id: row["probability"]
        for doc_id, row in made_up.collect_by_doc_id(mix).items()
    }
    assert probabilities == pytest.approx({1: 1, 2: 250 / 890, 3: 0, 4: 0})
    assert "misses one of its targets by a factor of 25" in caplog.text


def test_fit_meets_targets_when_cells_exceed_single_task_limit(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LOOP_BYTES_PER_TASK", 0)
    monkeypatch.setattr(mixing, "SWEEPS_PER_JOB", 1)
    rows = [(1, "a", "en", 0, 600), (2, "a", "fr", 0, 200), (3, "b", "en", 0, 300)]
    docs = create_small_df(spark, [*rows, (4, "b", "fr", 0, 100)], SCHEMA)
    mix = made_up.collect_by_doc_id(
        mix_documents(docs, {"source": 0.0, "lang": 0.0}, 0.2)
    )
    assert [
        row["n_tokens"] * row["probability"] for row in mix.values()
    ] == pytest.approx([60] * 4)


def test_edge_case_documents_are_described_and_mixed_without_python_udfs(spark):
    texts = made_up.with_edge_case_texts(
        "on the harbour", "harbour harbour is a garden", "a b c"
    )
    metadata_columns = {"source": lit(None), "lang": lit("x")}
    docs = made_up.make_dirty_documents(spark, texts).withColumns(metadata_columns)
    with watch_plans() as plans:
        mix = mix_documents(
            describe_documents(docs), dict.fromkeys(["source", "topic"], 1.0)
        )
    actual = made_up.collect_by_doc_id(mix)
    token_counts = {
        doc_id: len(made_up.split_words(text)) + 1 for doc_id, text in texts.items()
    }
    assert {doc_id: row["n_tokens"] for doc_id, row in actual.items()} == token_counts
    assert actual[0]["topic"] == actual[1]["topic"] and actual[2]["topic"] == 0
    assert all(row["probability"] == pytest.approx(0.5) for row in actual.values())
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*plans, get_physical_plan(mix)])
    )
