"""Test exact deduplication against a reference grouping in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.helpers import settings, watch_plans
from tests.llm.made_up import (
    ascii_lower,
    collect_by_doc_id,
    make_dirty_documents,
    with_edge_case_texts,
)
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.operators.frames import create_small_df

SHARED_PREFIX_TEXTS = [f"the same first sixteen bytes, {suffix}" for suffix in "abab"]
TEXTS = with_edge_case_texts(
    *["Copy", "COPY", "copy "] * 20, "École", "école", "ÉCOLE", *SHARED_PREFIX_TEXTS
)


def expected_rows(pick) -> dict[int, dict]:
    rows = {}
    for doc_id, text in TEXTS.items():
        group = [
            other_id
            for other_id in TEXTS
            if ascii_lower(TEXTS[other_id]) == ascii_lower(text)
        ]
        rows[doc_id] = {
            "keep_id": pick(group),
            "group_size": len(group),
            "kept": doc_id == pick(group),
            "text_sha256": hashlib.sha256(ascii_lower(text).encode()).hexdigest(),
        }
    return rows


@pytest.fixture
def short_batches(spark, as_on_a_cluster):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_range_partitions_and_batches(
    spark, short_batches, keep, pick
):
    assert collect_by_doc_id(
        find_exact_duplicates(make_dirty_documents(spark, TEXTS), keep)
    ) == expected_rows(pick)


def test_hash_collisions_do_not_merge_distinct_texts(spark, short_batches, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: (F.hash(*columns) % 1).cast("bigint")
    )
    assert collect_by_doc_id(
        find_exact_duplicates(make_dirty_documents(spark, TEXTS))
    ) == expected_rows(min)


def test_valid_utf8_is_lowercased_in_one_pass(spark):
    with watch_plans() as plans:
        find_exact_duplicates(
            spark.range(3).selectExpr("id AS doc_id", "concat('Éa', id) AS text")
        )
    assert "rangepartitioning" in plans[0]
    assert plans[0].count("regexp_extract_all(") == 1
    assert plans[0].index("regexp_extract_all(") < plans[0].index("ELSE")


def test_lowercases_only_ascii_even_in_invalid_utf8(spark):
    # Synthetic byte sequences that are deliberately invalid UTF-8.
    invalid_utf8 = [b"\xc3\x89A\xffZ", b"\xc3\x89a\xfez", b"\xc3\x89Q\xe2\x82"]
    texts = [None, b"", b"@AZ[`az{", "@AZ[ İ \u212a ΟΔΟΣ ẞ".encode(), *invalid_utf8]
    docs = create_small_df(spark, list(enumerate(texts)), "doc_id bigint, text binary")
    actual = collect_by_doc_id(find_exact_duplicates(docs))
    assert [actual[doc_id]["text_sha256"] for doc_id in range(len(texts))] == [
        hashlib.sha256((text or b"").lower()).hexdigest() for text in texts
    ]
