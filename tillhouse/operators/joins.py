"""Skew-aware many-to-one joins that avoid sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.operators.frames import estimated_bytes, is_small, alias_columns

# Session config key for the row count above which a key is considered hot.
HOT_KEY_ROWS = "spark.tillhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
# Expected number of sampled rows for a key at the threshold. Determines the sample fraction.
HOT_KEY_SAMPLE_HITS = 200
MAX_HOT_KEYS = 1_000
SALTS_PER_PARTITION = 16
MAX_SALTS = 4_096
# Maximum build-side size per task for a shuffle hash join, which avoids sorting the other side.
HASHED_BYTES_PER_TASK = 8 * 2**20

Key = str | tuple[str, ...]


def estimate_hot_key_condition(df: DataFrame, key: Key) -> Column | None:
    """Return a condition matching the hot keys found by sampling, or None if there are none.

    The estimate only selects between two exact strategies for processing a key's rows, so it
    never affects results. Only the 1,000 most frequent keys can be hot; any other key has less
    than 0.1% of the rows and uses the default strategy.
    """
    if is_small(df):
        return None
    threshold = _get_hot_key_threshold(df)
    fraction = min(HOT_KEY_SAMPLE_HITS / threshold, 1.0)
    sample_counts = (
        df.select(_key_columns(key))
        .sample(fraction, seed=0)
        .groupBy(_key_columns(key))
        .count()
    )
    return _top_keys_condition(sample_counts, key, threshold * fraction)


def hot_key_condition_from_counts(sizes: DataFrame, key: Key) -> Column | None:
    """Like :func:`estimate_hot_key_condition`, but using the exact ``count`` of each key."""
    return _top_keys_condition(sizes, key, _get_hot_key_threshold(sizes))


def lookup_join(
    df: DataFrame,
    lookups: Mapping[Key, DataFrame],
    how: str = "inner",
    counted_on: DataFrame | None = None,
    sizes: Mapping[Key, DataFrame] | None = None,
) -> DataFrame:
    """Join ``df`` to lookup tables that are each unique on their join key.

    Small tables are broadcast. Larger ones use a shuffle join with hot keys salted.
    ``counted_on`` is an optional cheaper DataFrame to sample for hot keys. ``sizes`` maps join
    keys to tables with the ``count`` of each value, which skips sampling for those keys.
    """
    counted_on = df if counted_on is None else counted_on
    for key, lookup_df in lookups.items():
        key_cols = _key_columns(key)
        if is_small(lookup_df):
            df = df.join(broadcast(lookup_df), key_cols, how)
            continue
        if estimated_bytes(lookup_df) <= HASHED_BYTES_PER_TASK * _shuffle_partitions(
            lookup_df
        ):
            lookup_df = lookup_df.hint("shuffle_hash")
        has_counts = sizes is not None and key in sizes
        is_hot = (
            hot_key_condition_from_counts(sizes[key], key)
            if has_counts
            else estimate_hot_key_condition(counted_on, key)
        )
        if is_hot is None:
            df = df.join(lookup_df, key_cols, how)
        else:
            df = _salted_join(df, lookup_df, key_cols, how, is_hot)
    return df


def aggregate_star_join(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    by: Sequence[str],
    measures: Mapping[str, Column],
    how: str = "inner",
) -> DataFrame:
    """Aggregate additive measures (sums and counts), grouped by fact and dimension columns.

    If the largest dimension cannot be broadcast, the fact is pre-aggregated on its join key. The
    join then shuffles partial aggregates instead of fact rows, reducing a hot key to a few rows.
    """
    key = max(dimensions, key=lambda name: estimated_bytes(dimensions[name]))
    largest_dim = dimensions[key]
    if is_small(largest_dim):
        return (
            lookup_join(fact, dimensions, how)
            .groupBy(*by)
            .agg(*alias_columns(measures))
        )
    joined = lookup_join(
        fact, {name: dim for name, dim in dimensions.items() if name != key}, how
    )
    grouped = joined.groupBy(
        key, *(name for name in by if name not in largest_dim.columns)
    )
    partial_aggs = grouped.agg(*alias_columns(measures)).join(largest_dim, key, how)
    return partial_aggs.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def _top_keys_condition(sizes: DataFrame, key: Key, threshold: float) -> Column | None:
    key_hash = xxhash64(*_key_columns(key))
    top_keys = (
        sizes.filter(col("count") > threshold)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_hashes = [row[0] for row in top_keys.select(key_hash).collect()]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: list[str], how: str, is_hot: Column
) -> DataFrame:
    num_salts = min(_shuffle_partitions(df) * SALTS_PER_PARTITION, MAX_SALTS)
    # The salt is deterministic across task retries. The first non-key column is a row id in most
    # tables, and hashing the source partition id also spreads exact duplicates.
    salt_cols = [name for name in df.columns if name not in key_cols][:1]
    salt = pmod(F.hash(spark_partition_id(), *salt_cols), lit(num_salts))
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted_df = df.withColumn("_salt", when(is_hot, salt).otherwise(0))
    salted_lookup_df = lookup_df.withColumn("_salt", all_salts)
    return salted_df.join(salted_lookup_df, [*key_cols, "_salt"], how).drop("_salt")
