"""Prune a large history table to the rows relevant to a batch before shuffling it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    left,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.functions.logic import any_of
from tillhouse.operators.frames import estimated_bytes, is_small

# Below this ratio of history size to batch key size, a full scan is cheaper than pruning.
MIN_SIZE_RATIO = 8
# The Bloom filter is capped at 2 ** 22 64-bit words regardless of batch size. The false positive
# rate is about 4% at 30 million keys; more keys only make it less selective.
WORD_INDEX_BITS = 22
BITS_PER_KEY = 3
# String keys are grouped by this many characters after their common prefix.
RANGE_CHARS = 4
MAX_GROUPS = 10_000
MAX_RANGES = 16


def prune_history(history: DataFrame, batch: DataFrame, *key_cols: str) -> DataFrame:
    """Return a subset of ``history`` that includes every row whose key occurs in ``batch``.

    Range predicates on the first key column are pushed down to the Parquet reader to skip row
    groups. A Bloom filter on the batch keys removes most of the remaining unmatched rows.
    """
    keys = _select_batch_keys(history, batch, key_cols)
    if is_small(history) or estimated_bytes(history) < MIN_SIZE_RATIO * estimated_bytes(
        keys
    ):
        return history
    in_range = any_of(
        col(key_cols[0]).between(*bounds) for bounds in key_ranges(keys, key_cols[0])
    )
    return history.filter(in_range).join(*_build_bloom_filter(keys), "left_semi")


def split_by_batch_keys(
    df: DataFrame, batch: DataFrame, *key_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``batch`` and the rest."""
    bloom_df, might_contain = _build_bloom_filter(
        _select_batch_keys(df, batch, key_cols)
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def key_ranges(keys: DataFrame, column: str) -> list[tuple]:
    """Cover a column's values with a few ranges, so that one outlying id does not widen a scan."""
    bounds = (F.min(column), F.max(column))
    min_key, max_key = keys.agg(*bounds).first()
    if not isinstance(min_key, str):
        return [(min_key, max_key)]
    prefix_len = len(commonprefix([min_key, max_key])) + RANGE_CHARS
    groups = (
        keys.dropna(subset=column).groupBy(left(column, lit(prefix_len))).agg(*bounds)
    )
    ranges = sorted(row[1:] for row in groups.limit(MAX_GROUPS + 1).collect())
    if len(ranges) > MAX_GROUPS:
        return [(min_key, max_key)]
    while len(ranges) > MAX_RANGES:
        prefix_len -= 1
        range_groups = (
            list(group) for _, group in groupby(ranges, key=lambda r: r[0][:prefix_len])
        )
        ranges = [(group[0][0], group[-1][1]) for group in range_groups]
    return ranges


def _select_batch_keys(
    history: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    return batch.select(
        *(col(name).cast(history.schema[name].dataType) for name in key_cols)
    )


def _build_bloom_filter(keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return the Bloom filter as a broadcast table of 64-bit words, and its join condition."""
    key_hash = xxhash64(*keys.columns)
    one = lit(1).cast("bigint")
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    bit_masks = (call_function("shiftleft", one, offset) for offset in offsets)
    mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    word_index = shiftrightunsigned(key_hash, 64 - WORD_INDEX_BITS)
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return broadcast(bloom_df), (col("_word") == word_index) & (
        col("_bits").bitwiseAND(mask) == mask
    )
