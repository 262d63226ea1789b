"""Test reply trees against a Python traversal, and chat formatting for a lossless round trip.

All chat turns are synthetic.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from tests.helpers import collect_dicts, collect_tuples
from tillhouse.llm.chat import ChatTemplate, format_conversations, parse_conversations
from tillhouse.llm.corpus import work_table
from tillhouse.llm.reply_trees import to_reply_chains, select_best_paths
from tillhouse.operators.frames import create_small_df

CHAT_LOG_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_best_paths(
    spark, rows: list[tuple], max_branches: int
) -> dict[tuple, list[int]]:
    messages = create_small_df(
        spark, rows, "conv_id int, message_id int, parent_id int, score int"
    )
    extra_columns = dict.fromkeys(
        ["role", "text", "turn", "branch", "length"], lit(None)
    )
    result = select_best_paths(messages.withColumns(extra_columns), max_branches)
    paths = {}
    turns = collect_tuples(result.select("conv_id", "branch", "turn", "message_id"))
    for *path_key, turn, message_id in sorted(turns):
        assert turn == len(paths.setdefault(tuple(path_key), []))
        paths[tuple(path_key)].append(message_id)
    return paths


def test_best_paths_match_exhaustive_search(spark, as_on_a_cluster):
    rng, rows, expected = random.Random(15), [], {}
    for conv_id, max_parent_offset in enumerate((3, 8, 60)):
        paths, scores = {0: [0]}, [rng.randint(0, 2) for _ in range(30)]
        for node in range(1, 30):
            paths[node] = [
                *paths[max(node - rng.randint(1, max_parent_offset), 0)],
                node,
            ]
        parents = {node: path[-2] if node else None for node, path in paths.items()}
        rows += [(conv_id, node, parents[node], scores[node]) for node in paths]
        leaf_paths = [
            path for node, path in paths.items() if node not in parents.values()
        ]
        leaf_paths.sort(
            key=lambda p: (-sum(scores[node] for node in p) / len(p), -len(p), p[-1])
        )
        expected |= {
            (conv_id, rank): path for rank, path in enumerate(leaf_paths[:3], 1)
        }
    assert collect_best_paths(spark, rows, 3) == expected


def test_orphans_become_roots_and_cycles_are_excluded(spark):
    orphaned = [(1, 1, 99, None), (1, 2, 1, 1), (1, 2, 1, 1), (1, 3, 2, 1)]
    cycles = [(1, 5, 6, 9), (1, 6, 5, 9), (1, 7, 6, 9), (2, 1, 1, 0)]
    null_ids = [(None, 1, None, 0), (1, None, 3, 0)]
    assert collect_best_paths(spark, orphaned + cycles + null_ids, 5) == {
        (1, 1): [1, 2, 3]
    }


def test_formatting_round_trips_and_prevents_turn_injection(spark):
    rng, template = random.Random(16), ChatTemplate()
    fragments = [
        *template.controls,
        "<",
        "\\",
        "|end|>",
        "[",
        "/s>",
        "\n",
        "$1",
        "é\U0001f600",
    ]
    roles = ["user", "assistant", "assistant", "<|body|>\n"]

    def make_random_turn() -> tuple[str, str]:
        return rng.choice(roles), "".join(rng.choices(fragments, k=8))

    chats = {
        conv_id: [make_random_turn() for _ in range(conv_id % 8 + 1)]
        for conv_id in range(60)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    rows += [
        (-1, None, "user", "last"),
        (-1, 5, "user", "b"),
        (-1, 5, "assistant", None),
    ]
    rows += [
        (-1, 5, "user", "b"),
        (-1, 0, None, "x" * 200_000),
        (None, 0, "user", "lost"),
    ]
    chats[-1] = [
        ("", "x" * 200_000),
        ("assistant", ""),
        *[("user", "b")] * 2,
        ("user", "last"),
    ]

    formatted = work_table(
        format_conversations(
            to_reply_chains(create_small_df(spark, rows, CHAT_LOG_SCHEMA))
        )
    )
    parsed = {
        row["conv_id"]: row for row in collect_dicts(parse_conversations(formatted))
    }
    assert parsed.keys() == chats.keys()
    for conv_id, text in collect_tuples(formatted.select("conv_id", "formatted")):
        turns = chats[conv_id]
        assert [
            (turn["role"], turn["text"]) for turn in parsed[conv_id]["turns"]
        ] == turns
        assert parsed[conv_id]["loss_text"] == "".join(
            content for role, content in turns if role == "assistant"
        )
        assert parsed[conv_id]["formatted_chars"] == len(text)
        assert sum(map(text.count, template.controls)) == 3 * len(turns) + 2


def test_template_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError, match="opening character"):
        ChatTemplate(turn="###")
