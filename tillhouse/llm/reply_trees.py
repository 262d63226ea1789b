"""Select conversation paths from reply trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    row_number,
    struct,
)

from tillhouse.llm.corpus import (
    materialize_iteration,
    deduplicate_by_key,
    select_and_cast,
    work_table,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_row_numbers

MESSAGE_COLUMNS = {
    "conv_id": "bigint",
    "message_id": "bigint",
    "parent_id": "bigint",
    "role": "string",
    "text": "string",
    "score": "double",
}
TURN_COLUMNS = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert a chat log (``conv_id``, ``turn``, ``role``, ``text``) into linear reply trees.

    Each row's parent is the previous row, so duplicates are preserved. Null turns sort last, and
    ties are broken by role and text, with nulls treated as empty strings. Rows with a null
    ``conv_id`` are dropped.
    """
    turns = (
        select_and_cast(conversations, TURN_COLUMNS)
        .dropna(subset="conv_id")
        .fillna("", ["role", "text"])
    )
    order_by = [asc_nulls_last("turn"), "role", "text"]
    numbered = with_row_numbers(turns, "conv_id", order_by, "message_id")
    tree_columns = {
        "parent_id": nullif(col("message_id") - 1, lit(0)),
        "score": lit(0.0),
    }
    return work_table(
        select_and_cast(numbered.withColumns(tree_columns), MESSAGE_COLUMNS)
    )


def select_best_paths(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """Return the messages on the top ``max_branches`` root-to-leaf paths of each conversation.

    ``messages`` has the ``MESSAGE_COLUMNS``. Paths are ranked by mean message score, with ties
    broken by longer path and then by smaller leaf id. Returns ``conv_id``, ``branch`` (the 1-based
    rank), ``path_score``, ``turn`` (0-based), ``message_id``, ``role`` and ``text``.

    Uses binary lifting: each self-join doubles the path length covered per message, so a thread of
    a thousand replies takes ten joins. These carry only ids and sums, never texts or arrays.

    A message whose parent is null or missing is a root. Messages in or descended from a cycle are
    excluded. A null score becomes 0, and a null role or text becomes empty. Rows with a null id are
    dropped, rows are deduplicated by (``conv_id``, ``message_id``), extra columns are ignored, and
    empty input returns no rows.
    """
    nodes = deduplicate_by_key(
        select_and_cast(messages, MESSAGE_COLUMNS), "conv_id", "message_id"
    )
    nodes = nodes.fillna({"role": "", "text": "", "score": 0.0})
    levels = _build_binary_lifting_levels(nodes)
    parents = nodes.select("conv_id", col("parent_id").alias("message_id")).distinct()
    leaves = _union_rooted_paths(levels).join(
        parents, ["conv_id", "message_id"], "left_anti"
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("path_score"), desc("length"), "message_id"
    )
    ranked = leaves.withColumn("path_score", col("total") / col("length")).select(
        "conv_id",
        row_number().over(rank_window).alias("branch"),
        "path_score",
        (col("length") - 1).alias("turn"),
        "message_id",
    )
    paths = ranked.filter(col("branch") <= max_branches)
    for level in reversed(levels):
        paths = _with_ancestors(paths, level)
    path_messages = paths.join(nodes, ["conv_id", "message_id"])
    return path_messages.select(*ranked.columns, "role", "text")


def _build_binary_lifting_levels(nodes: DataFrame) -> list[DataFrame]:
    """Build the binary lifting tables, one per level.

    Level n holds the ``length`` and ``total`` score of up to 2**n messages from each message
    towards its root. ``above`` is the next ancestor, or null once the root is included, in which
    case the message is resolved and omitted from later levels.
    """
    base_level = nodes.select(
        "conv_id", "message_id", "parent_id", lit(1).cast("bigint"), "score"
    )
    levels = [
        materialize_iteration(
            base_level.toDF("conv_id", "message_id", "above", "length", "total")
        )
    ]
    unresolved_count = None
    while True:
        unresolved = levels[-1].filter(isnotnull("above"))
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        # If the count is unchanged, all remaining messages are in or descended from a cycle.
        if unresolved_count in (0, previous_count):
            return levels
        segments = _union_rooted_paths(levels).unionByName(unresolved)
        ancestors = segments.toDF(
            "conv_id", "above", "next", "more_length", "more_total"
        )
        joined = lookup_join(unresolved, {("conv_id", "above"): ancestors}, "left")
        sums = (
            (col(name) + coalesce(f"more_{name}", lit(0))).alias(name)
            for name in ("length", "total")
        )
        next_level = joined.select(
            "conv_id", "message_id", col("next").alias("above"), *sums
        )
        levels.append(materialize_iteration(next_level))


def _union_rooted_paths(levels: list[DataFrame]) -> DataFrame:
    return union_all(level.filter(isnull("above")) for level in levels)


def _with_ancestors(paths: DataFrame, level: DataFrame) -> DataFrame:
    """Add a row for each message's 2**n-th ancestor, given binary lifting level n."""
    jumps = level.filter(isnotnull("above")).drop("total")
    joined = lookup_join(
        paths, {("conv_id", "message_id"): jumps}, "left", counted_on=jumps
    )
    ancestor = struct(
        (col("turn") - col("length")).alias("turn"), col("above").alias("message_id")
    )
    message_and_ancestor = inline(array(struct("turn", "message_id"), ancestor))
    return joined.select(
        "conv_id", "branch", "path_score", message_and_ancestor
    ).filter("turn >= 0")
