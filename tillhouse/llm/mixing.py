"""Sample a corpus to a target mix of sources, languages and topics using built-in functions."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    create_map,
    explode_outer,
    least,
    lit,
    octet_length,
    pmod,
    split,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    LOOP_BYTES_PER_TASK,
    materialize_iteration,
    deduplicate_by_key,
    select_and_cast,
    work_table,
)
from tillhouse.operators.frames import estimated_bytes
from tillhouse.operators.joins import lookup_join

log = logging.getLogger(__name__)

# Either a weight per column value, or an exponent applied to each value's current share: 1 keeps
# the distribution unchanged and 0 makes it uniform.
Target = Mapping[str, float] | float

# Shorter words are mostly stop words and carry little topic signal.
TOPIC_WORD_BYTES = 5
SWEEPS_PER_JOB = 5
# Cap the weights, which would otherwise diverge for values that cannot meet their target.
MAX_WEIGHT = 1e30


def describe_documents(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Return each document's ``source``, ``lang``, ``topic`` and ``n_tokens`` (words plus EOS).

    Intended for corpora without topic labels. Words are hashed into ``n_topics`` buckets, and a
    document's topic is the bucket with the most of its longer words, with ties going to the lowest.
    Null or empty text has one token and topic 0.
    """
    column_types = {
        "doc_id": "bigint",
        "text": "string",
        "source": "string",
        "lang": "string",
    }
    corpus = deduplicate_by_key(select_and_cast(docs, column_types), "doc_id")
    words = corpus.select("doc_id", explode_outer(split("text", r"\s+")).alias("word"))
    is_topic_word = octet_length("word") >= TOPIC_WORD_BYTES
    words = words.withColumn(
        "part", when(is_topic_word, pmod(xxhash64("word"), lit(n_topics)))
    )
    topic_counts = array(*(count_if(col("part") == topic) for topic in range(n_topics)))
    doc_stats = words.groupBy("doc_id").agg(
        (array_position(topic_counts, array_max(topic_counts)) - 1)
        .cast("int")
        .alias("topic"),
        (count_if(col("word") != "") + 1).alias("n_tokens"),
    )
    return corpus.drop("text").join(doc_stats, "doc_id")


def mix_documents(
    doc_metadata: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = 0.5,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
) -> DataFrame:
    """Sample ``token_share`` of all tokens to match the per-column distributions in ``targets``.

    ``doc_metadata`` must have ``doc_id``, ``n_tokens`` and the columns named in ``targets``. Returns
    those columns plus each document's sampling ``probability`` and a ``selected`` flag. Sampling
    uses a hash of the id, so it is deterministic across runs and independent of partitioning.

    Iterative proportional fitting scales the weight of each combination of values, one column at
    a time, until the expected token counts are within ``tolerance`` of every target. Sampling is
    without replacement: a value with too few tokens is included in full, and the remaining gap is
    logged as a warning.

    Null values are treated as empty strings, and values missing from the weights get zero weight.
    Null token counts are treated as 0. Rows with a null id are dropped, duplicate ids count once,
    extra columns are ignored, and empty input returns no rows.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError("needs a target, and a token_share above 0 and up to 1")
    docs = deduplicate_by_key(
        work_table(doc_metadata.select("doc_id", *targets, "n_tokens")), "doc_id"
    )
    keys = {f"_key{i}": name for i, name in enumerate(targets)}
    keyed_docs = docs.withColumns(
        {key: coalesce(col(name).cast("string"), lit("")) for key, name in keys.items()}
    )
    totals = keyed_docs.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens"))
    cells = materialize_iteration(totals.filter("tokens > 0"))
    fitter = _RakingFitter(fits_one_task=estimated_bytes(cells) < LOOP_BYTES_PER_TASK)
    for key, name in keys.items():
        cells = fitter.with_goal(cells, key, targets[name], token_share)
    fitted = fitter.fit(cells, list(keys), tolerance, max_sweeps)

    probability = least(coalesce("_weight", lit(0.0)), lit(1.0))
    uniform_draw = pmod(xxhash64(lit(seed), "doc_id"), lit(2**53)) / 2**53
    weights = fitted.select(*keys, col("weight").alias("_weight"))
    return lookup_join(keyed_docs, {tuple(keys): weights}, "left").select(
        *docs.columns,
        probability.alias("probability"),
        (uniform_draw < probability).alias("selected"),
    )


class _RakingFitter:
    """Iterative proportional fitting (raking) over cells, with one row per combination of values."""

    def __init__(self, fits_one_task: bool):
        self.fits_one_task = fits_one_task

    def with_goal(
        self, cells: DataFrame, key: str, target: Target, token_share: float
    ) -> DataFrame:
        """Add ``<key>_goal``, the target token count for the cell's value of ``key``."""
        if isinstance(target, Mapping):
            pairs = ((str(value), float(weight)) for value, weight in target.items())
            weights = create_map(*map(lit, chain.from_iterable(pairs)))
            target_weight = coalesce(try_element_at(weights, col(key)), lit(0.0))
        else:
            target_weight = F.pow("margin", lit(target))
        weighted = self.with_margin(cells, key, col("tokens")).withColumn(
            "wish", target_weight
        )
        total_weight = F.sum(col("wish") * col("tokens") / col("margin"))
        scale = weighted.agg(
            try_divide(token_share * F.sum("tokens"), total_weight)
        ).first()[0]
        return weighted.select(
            *cells.columns, (col("wish") * (scale or 0.0)).alias(f"{key}_goal")
        )

    def fit(
        self, cells: DataFrame, keys: list[str], tolerance: float, max_sweeps: int
    ) -> DataFrame:
        """Fit each cell's ``weight``. Capped at 1, it is the sampling probability of its documents."""
        expected_tokens = col("tokens") * least("weight", lit(1.0))
        cells = cells.withColumn("weight", lit(1.0))
        gap = float("inf")
        for _ in range(0, max_sweeps, SWEEPS_PER_JOB):
            for key in keys[::-1] * SWEEPS_PER_JOB:
                factor = coalesce(try_divide(f"{key}_goal", "margin"), lit(1.0))
                weight = least(col("weight") * factor, lit(MAX_WEIGHT))
                updates = {"weight": weight, f"{key}_gap": F.abs(factor - 1)}
                cells = (
                    self.with_margin(cells, key, expected_tokens)
                    .withColumns(updates)
                    .drop("margin")
                )
            cells = materialize_iteration(cells)
            gaps = cells.agg(*(F.max(f"{key}_gap") for key in keys)).first()
            previous_gap = gap
            gap = max(value or 0.0 for value in gaps)
            if gap <= tolerance or abs(previous_gap - gap) <= tolerance / 10:
                break
        if gap > tolerance:
            log.warning(
                "the mix misses one of its targets by a factor of %.4g", 1 + gap
            )
        return cells

    def with_margin(self, cells: DataFrame, key: str, amount: Column) -> DataFrame:
        """Add ``margin``, the sum of ``amount`` over the cells with the same value of ``key``."""
        if self.fits_one_task:
            return cells.withColumn(
                "margin", F.sum(amount).over(Window.partitionBy(key))
            )
        cells = materialize_iteration(cells)
        return lookup_join(
            cells, {key: cells.groupBy(key).agg(F.sum(amount).alias("margin"))}
        )
