"""Small synthetic corpora for tests. All words, names and numbers are fictitious."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import collect_dicts
from tillhouse.operators.frames import create_small_df

# Column names that collide with those the operators create.
CLASHING_COLUMNS = """
    content keep_id fingerprint score spans line place count topic n_tokens n_words start weight
""".split()


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words of one to twelve letters, with few duplicates."""
    lengths = (rng.randint(1, 12) for _ in range(count))
    return ["".join(rng.choices("abcdefghiklmnoé", k=length)) for length in lengths]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def with_edge_case_texts(*texts: str) -> dict[int, str | None]:
    """Return the texts keyed by id, followed by null, empty, blank, non-ASCII and very long ones."""
    long_text = random_text(random.Random(0), 30_000)
    edge_cases = [
        None,
        None,
        "",
        " \t\n ",
        "Ünï çode \U0001f600 漢字\x00",
        "x" * 70_000,
        long_text,
    ]
    return dict(enumerate([*texts, *edge_cases]))


def make_dirty_documents(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build a dirty DataFrame that every operator must treat as exactly the given documents.

    Adds a row with a null id, a duplicate row, a conflicting lower-priority text for one id, and
    columns whose names collide with those the operators create.
    """
    rows = list(texts.items())
    rows += (
        [(None, text) for _, text in rows[:1]]
        + rows[:1]
        + [(doc_id, None) for doc_id, _ in rows[:1]]
    )
    random.Random(1).shuffle(rows)
    df = create_small_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("clash")))


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = collect_dicts(df)
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def positions_to_spans(positions: set[int]) -> list[dict[str, int]]:
    """Merge consecutive positions into maximal half-open spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [
        {"start": start, "end": end} for start, end in zip(starts, ends, strict=True)
    ]
