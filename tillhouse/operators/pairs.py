"""Exact co-occurrence counts for item pairs that share several baskets.

Enumerating a basket's pairs is quadratic in its size. A pair that shares k baskets can still be
found after excluding each item's k - 1 largest baskets (the prefix filter of Chaudhuri, Ganti
and Kaushik, ICDE 2006). Those baskets form the item's suffix. They are skipped during candidate
generation, so a very large basket yields no pairs, and are then checked for each candidate.

Many large baskets still generate many candidates, so each pair is encoded as two integers and
item attributes are joined only to the few pairs that qualify.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.logic import not_true
from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup_join

LARGE_BASKET_THRESHOLD = 64
MAX_BLOCKS = 1_024


def frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    size_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find the item pairs that share at least ``min_baskets`` baskets.

    ``basket_items`` must have distinct (``basket``, ``item``) rows and is scanned several times.
    Returns ``item_a`` < ``item_b`` with each item's basket count and the ``shared`` count. Only
    baskets larger than ``size_threshold`` are prefix-filtered; its value does not affect results.
    """
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(
        sizes.filter(col("size") > size_threshold).withColumn(
            "number", monotonically_increasing_id()
        )
    )
    large_basket_items = materialize(
        lookup_join(basket_items, {"basket": large_baskets}).drop("basket")
    )

    items = materialize(_frequent_items(basket_items, large_basket_items, min_baskets))
    with_sizes = lookup_join(basket_items, {"basket": large_baskets}, "left")
    prefix_df = lookup_join(with_sizes, {"item": items}, counted_on=basket_items)
    prefix_df = prefix_df.filter(not_true(array_contains("held_back", col("number"))))
    prefix_counts = (
        _generate_candidate_pairs(prefix_df, size_threshold).groupBy("a", "b").count()
    )

    upper_bound = col("count") + col("a") % min_baskets + col("b") % min_baskets
    candidates = materialize(prefix_counts.filter(upper_bound >= min_baskets))
    grouped = candidates.union(
        _find_suffix_matches(candidates, items, large_basket_items)
    ).groupBy("a", "b")
    frequent = grouped.agg(F.sum("count").alias("shared")).filter(
        col("shared") >= min_baskets
    )

    item_details = items.select("code", struct("item", "baskets"))
    item_lookups = {side: item_details.toDF(side, f"of_{side}") for side in "ab"}
    first = least("of_a", "of_b")
    second = greatest("of_a", "of_b")
    return lookup_join(frequent, item_lookups, counted_on=candidates).select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        first["baskets"].alias("baskets_a"),
        second["baskets"].alias("baskets_b"),
        "shared",
    )


def _frequent_items(
    basket_items: DataFrame, large_basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Return the items in at least ``min_baskets`` baskets, with their suffixes in ``held_back``.

    Each ``code`` is unique, and ``code % min_baskets`` is the item's suffix length.
    """
    counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "number")
    # Spark also applies the row number limit before the shuffle, so hot items do not cause skew.
    suffixes = (
        large_basket_items.withColumn("place", row_number().over(largest_first))
        .filter(col("place") < min_baskets)
        .groupBy("item")
        .agg(collect_list("number").alias("held_back"))
    )
    frequent = counts.filter(col("baskets") >= min_baskets).join(
        suffixes, "item", "left"
    )
    filled = frequent.withColumn("held_back", coalesce("held_back", array()))
    code = monotonically_increasing_id() * min_baskets + size("held_back")
    return filled.withColumn("code", code)


def _generate_candidate_pairs(prefix_df: DataFrame, block_size: int) -> DataFrame:
    """Self-join the prefix rows on basket, splitting large baskets into blocks for parallelism."""
    num_blocks = least(ceil(coalesce("size", lit(1)) / block_size), lit(MAX_BLOCKS))
    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    item_block = pmod(xxhash64("code"), num_blocks)
    left = prefix_df.select("basket", all_blocks.alias("block"), col("code").alias("a"))
    right = prefix_df.select(
        "basket", item_block.alias("block"), col("code").alias("b")
    )
    return left.join(right, ["basket", "block"]).filter("a < b")


def _find_suffix_matches(
    candidates: DataFrame, items: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket that is in either item's suffix."""
    suffix_items = items.filter(size("held_back") > 0)
    # Inner joins are safe: two items that share a large basket both have a non-empty suffix.
    suffixes = {
        side: suffix_items.select("code", "held_back").toDF(side, f"held_{side}")
        for side in "ab"
    }
    pairs = lookup_join(candidates, suffixes)
    basket_ids = posexplode(array_union("held_a", "held_b")).alias("at", "number")
    other_code = when(col("at") < size("held_a"), col("b")).otherwise(col("a"))
    probes = pairs.select("*", basket_ids).select(
        "a", "b", "number", other_code.alias("code")
    )
    memberships = materialize(
        lookup_join(large_basket_items, {"item": suffix_items}).select("number", "code")
    )
    matches = lookup_join(probes, {("number", "code"): memberships}, "left_semi")
    return matches.select("a", "b", lit(1).alias("count"))
