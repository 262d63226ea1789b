"""Test SimHash against a reference that hashes each shingle and compares all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from tests.helpers import collect_tuples, watch_writes
from tests.llm import made_up
from tillhouse.llm import simhash
from tillhouse.llm.union_find import find_roots
from tillhouse.operators.frames import create_small_df


def fingerprint(text: str | None) -> int:
    words = made_up.split_words(made_up.ascii_lower(text))
    shingles = (
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def expected_components(fingerprints: dict[int, int], distance: int) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = (
        pair
        for pair in pairs
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= distance
    )
    return made_up.reference_components(fingerprints, edges)


def test_fingerprints_and_components_match_reference(spark):
    base = made_up.random_text(random.Random(4), 600)
    texts = made_up.with_edge_case_texts(
        base, base + " more", "One two", "one\nTWO", "a b c d e"
    )
    actual = made_up.collect_by_doc_id(
        simhash.find_near_duplicates(made_up.make_dirty_documents(spark, texts))
    )

    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {
        doc_id: row["component_id"] for doc_id, row in actual.items()
    } == expected_components(fingerprints, 4)
    assert [actual[doc_id]["component_id"] for doc_id in range(5)] == [0, 0, 2, 2, 4]


@pytest.mark.parametrize(("distance", "segments"), [(4, 3), (4, 2), (1, 4)])
def test_hamming_index_finds_all_components_without_enumerating_all_pairs(
    spark, as_on_a_cluster, monkeypatch, distance, segments
):
    monkeypatch.setattr(simhash, "PAGE_SIZE", 8)
    rng = random.Random(5)
    values = {1 << bit for bit in range(64)}
    for _ in range(150):
        base = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), rng.choice((distance, distance + 1)))
        values |= {base, base ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints = dict(enumerate(values))
    rows = [(node, value - (value >> 63 << 64)) for node, value in fingerprints.items()]
    df = create_small_df(spark, rows, "node bigint, fingerprint bigint")
    edges = collect_tuples(simhash.find_hamming_edges(df, distance, segments))
    assert made_up.reference_components(fingerprints, edges) == expected_components(
        fingerprints, distance
    )
    assert len(edges) < 3 * len(fingerprints)


def test_union_find_flattens_long_chain_in_few_iterations(spark):
    chain = random.Random(6).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 540)),
        (7, 7),
        (8, None),
    ]
    with watch_writes() as writes:
        roots = dict(
            collect_tuples(find_roots(create_small_df(spark, edges, "a int, b int")))
        )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 540), 999], 500
    )
    assert len(writes) <= 16
