"""Test substring deduplication against a brute-force reference that tracks every window."""

from __future__ import annotations

import random

import pytest

from tests.llm.made_up import (
    positions_to_spans,
    collect_by_doc_id,
    random_text,
    split_words,
    make_dirty_documents,
    with_edge_case_texts,
)
from tillhouse.llm.substring_dedup import remove_duplicate_substrings


def check(spark, texts: dict, window_size: int, anchor_size: int) -> dict[int, dict]:
    actual = collect_by_doc_id(
        remove_duplicate_substrings(
            make_dirty_documents(spark, texts), window_size, anchor_size
        )
    )
    seen = set()
    assert actual.keys() == texts.keys()
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        removed_positions = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(window_size)
        }
        seen.update(windows)
        row = actual[doc_id]
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert row["repeats"] == positions_to_spans(removed_positions)
        assert split_words(row["text"]) == [
            w for i, w in enumerate(words) if i not in removed_positions
        ]
    return actual


def test_removes_duplicate_passages_of_at_least_fifty_words(spark):
    rng = random.Random(1)
    short, long, repeated_within_doc = (
        random_text(rng, count) for count in (49, 50, 80)
    )
    texts = with_edge_case_texts(
        f"{short} | {long}",
        f"{short} stays",
        f" first\n{long.replace(' ', '\t')} \n last\n",
        long.upper(),
        f"{repeated_within_doc} {repeated_within_doc}",
        "ha " * 300,
        "ha " * 70,
    )
    texts[99] = texts[max(texts)]
    actual = check(spark, texts, 50, 16)
    assert [actual[doc_id]["n_removed"] for doc_id in range(7)] == [
        0,
        0,
        50,
        0,
        0,
        0,
        70,
    ]
    assert actual[2]["text"] == " first\nlast\n"


@pytest.mark.parametrize(("size", "anchor"), [(9, 2), (12, 7)])
def test_finds_all_duplicate_windows_when_anchors_recur_in_many_contexts(
    spark, as_on_a_cluster, size, anchor
):
    rng = random.Random(size)
    texts = {
        i - 5: " ".join(rng.choices("ab", k=rng.randrange(150))) for i in range(40)
    }
    check(spark, texts, size, anchor)
