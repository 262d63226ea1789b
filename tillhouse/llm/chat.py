"""Format conversations as training text with a loss mask, and parse them back into turns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.reply_trees import select_best_paths

_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens and escaping rules for serializing a conversation.

    The layout is ``begin``, then ``turn`` role ``body`` text ``end_turn`` per turn, then ``end``.

    A control token inside a role or text could inject a turn, so it is escaped with a backslash
    after its first character. An already escaped token gets another backslash, which keeps
    escaping reversible. Text without control tokens is unchanged.
    """

    begin: str = "<s>"
    turn: str = "<|turn|>"
    body: str = "<|body|>"
    end_turn: str = "<|end|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    """Control tokens from other templates that the tokenizer may recognize."""
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(c) < 2 or "\\" in c or first_chars & set(c[1:]) for c in self.controls
        ):
            raise ValueError(
                "a control string needs an opening character that is found only there"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.turn,
            self.body,
            self.end_turn,
            self.end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._opener(r"\\*+"), r"$0\\")

    def unescape(self, text: str) -> str:
        return re.sub(f"({self._opener(r'\\++')})" + r"\\", r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one unescaped (role, text) pair per turn."""
        content = formatted.removeprefix(self.begin).removesuffix(self.end)
        turns = (
            turn.removeprefix(self.turn) for turn in content.split(self.end_turn)[:-1]
        )
        return [tuple(map(self.unescape, turn.split(self.body))) for turn in turns]

    def _opener(self, backslashes: str) -> str:
        """Build a regex for a control token's first character when ``backslashes`` follows it."""
        return "|".join(
            f"{re.escape(control[0])}(?={backslashes}{re.escape(control[1:])})"
            for control in self.controls
        )


def format_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), branches: int = 1
) -> DataFrame:
    """Format each of the top ``branches`` paths of every reply tree as one conversation.

    Returns ``conv_id``, ``branch``, ``path_score``, the ``formatted`` text and its ``loss_spans``:
    the end-exclusive code point offsets of the trained role's messages.

    See :func:`~tillhouse.llm.reply_trees.select_best_paths` for the input schema and the handling
    of nulls, ties and duplicate rows. An empty text keeps its turn and produces an empty span. Each
    conversation becomes one string, so a path must fit in task memory, but a whole tree need not.
    """
    header = concat(
        lit(template.turn), template.escape(col("role")), lit(template.body)
    )
    turns = select_best_paths(messages, branches).withColumns(
        {"header": header, "text": template.escape(col("text"))}
    )
    turn_length = length("header") + length("text") + len(template.end_turn)
    running_length = F.sum(turn_length).over(
        Window.partitionBy("conv_id", "branch").orderBy("turn")
    )
    with_offsets = turns.withColumn(
        "end", running_length + (len(template.begin) - len(template.end_turn))
    )
    turn_text = concat("header", "text", lit(template.end_turn)).alias("piece")
    content = array_join(
        sort_array(collect_list(struct("turn", turn_text)))["piece"], ""
    )
    span = struct((col("end") - length("text")).alias("start"), "end")
    loss_spans = collect_list(when(col("role") == template.trained_role, span))
    return with_offsets.groupBy("conv_id", "branch", "path_score").agg(
        concat(lit(template.begin), content, lit(template.end)).alias("formatted"),
        sort_array(loss_spans).alias("loss_spans"),
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of :func:`format_conversations` as a trainer would read it.

    Returns ``conv_id``, ``branch``, the unescaped ``turns``, ``loss_text`` (the text of the loss
    spans, concatenated without separators) and ``formatted_chars`` (the formatted text's length).
    """
    schema = """conv_id bigint, branch int, turns array<struct<role: string, text: string>>,
        loss_text string, formatted_chars bigint"""
    return formatted.mapInArrow(
        partial(_parse_conversation_batches, template=template), schema
    )


def _parse_conversation_batches(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    def extract_loss_text(text: str, spans: list[dict[str, int]]) -> str:
        return "".join(
            template.unescape(text[span["start"] : span["end"]]) for span in spans
        )

    for batch in batches:
        texts, spans = batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist()
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"],
                "branch": batch["branch"],
                "turns": pa.array(map(template.parse, texts), _TURNS),
                "loss_text": pa.array(
                    map(extract_loss_text, texts, spans), pa.string()
                ),
                "formatted_chars": pa.array(map(len, texts), pa.int64()),
            }
        )
