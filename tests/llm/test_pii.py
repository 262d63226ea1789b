"""Test PII detection: baseline spans against Python regexes, classifier spans against examples.

All names, numbers, addresses and keys are synthetic.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import get_physical_plan, collect_dicts, watch_plans
from tests.llm.made_up import (
    collect_by_doc_id,
    make_dirty_documents,
    with_edge_case_texts,
)
from tillhouse.llm.corpus import prepare_texts as tidy
from tillhouse.llm.pii import find_personal_data, redact
from tillhouse.llm.weak_supervision import (
    estimate_reliabilities,
    fit_logistic,
    soft_labels,
)


def digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits(value)[::-1])
    )
    return 12 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}
REDACTIONS = {
    "Dear Jane Quillfeather, hello.": "Dear [NAME], hello.",
    "Ask Mr. Zorb Vantrell today.": "Ask Mr. [NAME] today.",
    "é\U0001f600 phone: (030) 555-0199!": "é\U0001f600 phone: [PHONE]!",
    "call +1 (030) 555-0199 now": "call [PHONE] now",
    "SSN 123-45-6789": "SSN [NATIONAL_ID]",
    "pay to GB82 WEST 1234 5698 7654 32 soon": "pay to [IBAN] soon",
    'token = "0f3a9c1e7b5d2f4a6c8e0b1d"': 'token = "[SECRET]"',
    "she is at 12 Lantern Street now": "she is at [ADDRESS] now",
    "a@example.org or 10.0.0.1": "[EMAIL] or [IP]",
}
PII_FREE_TEXTS = (
    "Under the General Public License, version 3.",
    "It was The The and Green Meadow near George Mason University.",
    "order 123-45-6789 and invoice 030-555-0199",
    "commit 0f3a9c1e7b5d2f4a6c8e0b1d at 999.1.2.3",
    "part 1234567812345678 of GB00 WEST 1234 5698 7654 32",
)


def find_baseline_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_baseline_spans_match_reference_regexes(spark, as_on_a_cluster):
    rng = random.Random(9)
    fragments = [
        "a",
        "_",
        "@b.c",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "0",
        "255",
        "256",
        ".7.",
        "\n",
    ]
    fragments += ["\U0001f600", "4111 1111 1111 1111", "55501234", "1.02.3.004"]
    fuzz_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    texts = with_edge_case_texts(
        "a@b.c_d@e.f", "4111111111111111@a.b", "1 " * 50_000, *fuzz_texts
    )
    with watch_plans() as plans:
        result = find_personal_data(make_dirty_documents(spark, texts))
    actual = {
        doc_id: [
            (s["kind"], s["start"], s["end"]) for s in row["spans"] if s["is_base"]
        ]
        for doc_id, row in collect_by_doc_id(result).items()
    }
    assert actual == {
        doc_id: find_baseline_spans(text) for doc_id, text in texts.items()
    }
    assert {kind for spans in actual.values() for kind, _, _ in spans} == set(
        BASELINE_DETECTORS
    )
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*plans, get_physical_plan(result)])
    )


def test_classifier_adds_spans_without_flagging_clean_texts(spark):
    docs = make_dirty_documents(spark, dict(enumerate([*REDACTIONS, *PII_FREE_TEXTS])))
    result = find_personal_data(docs).join(tidy(docs), "doc_id")
    rows = collect_dicts(result.withColumn("masked", redact(col("text"), col("spans"))))
    assert {row["text"]: row["masked"] for row in rows} == REDACTIONS | dict(
        zip(PII_FREE_TEXTS, PII_FREE_TEXTS)
    )
    assert sum(len(row["spans"]) for row in rows) == len(REDACTIONS) + 1


def test_recovers_reliabilities_from_votes_without_ground_truth():
    rng = np.random.default_rng(10)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55, 0.55])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = true_labels * np.where(rng.random((20_000, 5)) < true_reliabilities, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimates = estimate_reliabilities(patterns, counts, np.full(5, 0.7))
    assert estimates == pytest.approx(true_reliabilities, abs=0.02)

    weights = fit_logistic(patterns, soft_labels(patterns, estimates), counts)
    model_correct, majority_correct = (
        (votes @ w > 0) == (true_labels[:, 0] > 0) for w in (weights, np.ones(5))
    )
    assert model_correct.mean() > majority_correct.mean() + 0.05
