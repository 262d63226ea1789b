"""Test benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

from tests.llm.made_up import (
    positions_to_spans,
    ascii_lower,
    collect_by_doc_id,
    make_dirty_documents,
    with_edge_case_texts,
    words,
)
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import find_benchmark_overlap
from tillhouse.operators.frames import create_small_df


def normalize_and_tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def expected_overlap(text: str | None, items: list[tuple]) -> dict:
    doc_tokens = normalize_and_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = normalize_and_tokenize(item_text)
        size = min(len(item_tokens), 10)
        ngrams = {
            item_tokens[pos : pos + size] for pos in range(len(item_tokens) - size + 1)
        } - {()}
        for pos in (
            pos
            for pos in range(len(doc_tokens))
            if doc_tokens[pos : pos + size] in ngrams
        ):
            hit_positions.update(range(pos, pos + size))
            matched_ids.add(item_id)
    spans = positions_to_spans(hit_positions)
    item_ids = sorted(matched_ids - {None})
    return {
        "n_words": len(doc_tokens),
        "n_hit": len(hit_positions),
        "spans": spans,
        "item_ids": item_ids,
    }


def check(spark, texts: dict, items: list[tuple]) -> dict[int, dict]:
    benchmark = create_small_df(spark, items, "item_id bigint, text string")
    actual = collect_by_doc_id(
        find_benchmark_overlap(make_dirty_documents(spark, texts), benchmark)
    )
    assert actual == {
        doc_id: expected_overlap(text, items) for doc_id, text in texts.items()
    }
    return actual


def test_matches_shared_10_grams_and_complete_short_items(spark):
    item_words = words(random.Random(2), 30)
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words[5:15])),
        (10, " ".join(item_words[5:15])),
    ]
    items += [
        (3, "Zip, zap!"),
        (4, "漢字"),
        (5, None),
        (6, "?!"),
        (None, "nameless item"),
    ]
    texts = with_edge_case_texts(
        "so " + ",\n".join(item_words[5:15]).replace("a", "A"),
        " ".join(item_words[:9]),
        "zip_zap zip zip zap",
        "a nameless item",
    )
    actual = check(spark, texts, items)
    assert [actual[doc_id]["n_hit"] for doc_id in range(4)] == [10, 0, 4, 2]


def test_saturated_bitmap_prefilter_does_not_change_results(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", 64)
    rng = random.Random(3)
    items = [
        (item_id, " ".join(rng.choices("ab", k=6 + item_id))) for item_id in range(12)
    ]
    check(
        spark,
        {doc_id: " ".join(rng.choices("ab", k=4 * doc_id)) for doc_id in range(30)},
        items,
    )


def test_empty_benchmark_has_no_matches(spark):
    check(spark, {1: "some words"}, [])
