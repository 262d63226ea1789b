"""Test line deduplication against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, count_if

from tests.helpers import get_physical_plan, collect_tuples, watch_plans
from tests.llm import made_up
from tillhouse.llm import line_dedup
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.minhash import MinHashConfig
from tillhouse.operators.frames import create_small_df


def shingles(line: str) -> set[str]:
    return {line[i : i + 9] for i in range(max(len(line) - 8, 1))}


def are_similar(left: set, right: set) -> bool:
    n_shared = len(left & right)
    return 5 * n_shared >= 4 * (len(left) + len(right) - n_shared)


def expected_rows(texts: dict) -> dict[int, dict]:
    lines_by_doc = {
        doc_id: text.split("\n") if text else [] for doc_id, text in texts.items()
    }
    lines_by_id = {
        (doc_id, i): line
        for doc_id in lines_by_doc
        for i, line in enumerate(lines_by_doc[doc_id])
    }
    shingle_sets = {
        line_id: shingles(line)
        for line_id, line in lines_by_id.items()
        if made_up.split_words(line)
    }
    edges = (
        pair
        for pair in combinations(shingle_sets, 2)
        if are_similar(*map(shingle_sets.get, pair))
    )
    roots = made_up.reference_components(shingle_sets, edges)
    rows = {}
    for doc_id, lines in lines_by_doc.items():
        deduped_lines = [
            line
            for i, line in enumerate(lines)
            if roots.get((doc_id, i), (doc_id, i)) == (doc_id, i)
        ]
        rows[doc_id] = {
            "n_lines": len(lines),
            "n_removed": len(lines) - len(deduped_lines),
            "text": "\n".join(deduped_lines),
            "has_lines": any(map(made_up.split_words, deduped_lines)),
        }
    return rows


def test_keeps_first_of_exact_and_near_duplicate_lines(spark):
    line = "".join(map(chr, range(0x1F600, 0x1F600 + 58)))
    # These prefixes contain 40, 32 and 25 of the line's 50 shingles.
    prefix_chain = f"{line}\n{line[:48]}\n{line[:40]}\n{line[:33]}"
    texts = made_up.with_edge_case_texts(
        "Menu\n\nmenu\nMenu\n \n", "Menu", prefix_chain, f"own\n{line}!"
    )
    with watch_plans() as plans:
        result = dedup_lines(made_up.make_dirty_documents(spark, texts))
    assert made_up.collect_by_doc_id(result) == expected_rows(texts)
    assert [expected_rows(texts)[doc_id]["n_removed"] for doc_id in range(4)] == [
        1,
        1,
        2,
        1,
    ]
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*plans, get_physical_plan(result)])
    )


@pytest.mark.parametrize("few_outsiders", [3, 1_000])
def test_template_variant_clusters_match_pairwise_reference(
    spark, as_on_a_cluster, monkeypatch, few_outsiders
):
    monkeypatch.setattr(line_dedup, "FEW_OUTSIDERS", few_outsiders)
    rng = random.Random(7)
    variants = [made_up.words(rng, 24)]
    for _ in range(120):
        variant = list(rng.choice(variants[:12]))
        for pos in rng.sample(range(24), rng.randint(1, 3)):
            variant[pos] = made_up.random_text(rng, 1)
        variants.append(variant)
    texts = dict(enumerate(map(" ".join, reversed(variants))))
    # Use one row per LSH band so that similar pairs are not missed by chance.
    result = dedup_lines(
        made_up.make_dirty_documents(spark, texts), MinHashConfig(bands=12, rows=1)
    )
    assert made_up.collect_by_doc_id(result) == expected_rows(texts)
    assert 20 < sum(row["n_removed"] for row in expected_rows(texts).values()) < 100


def test_pairs_at_threshold_share_lsh_bucket_and_pass_sketch_filter(spark):
    rng, config = random.Random(8), MinHashConfig()
    lines = ["".join(rng.choices("abcdefghijklmnop", k=208)) for _ in range(1_000)]
    rows = [
        (pair_id, size, line[:size])
        for pair_id, line in enumerate(lines)
        for size in (168, 208)
    ]
    df = create_small_df(spark, rows, "pair int, size int, line string")
    keys = ["pair", "size"]
    signatures = config.band_keys(df, "line", keys).join(
        config.sketches(df, "line", keys), keys
    )
    pairs = signatures.groupBy("pair").agg(
        arrays_overlap(F.min("buckets"), F.max("buckets")).alias("met"),
        config.may_be_alike(F.min("sketch"), F.max("sketch")).alias("passed"),
    )
    ((n_candidates, n_passed),) = collect_tuples(
        pairs.agg(count_if("met"), count_if("passed"))
    )
    assert n_candidates >= 990 and n_passed == 1_000
