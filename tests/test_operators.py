"""Check the generic operators' large-data code paths against brute-force results."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from tests.helpers import (
    assert_same_rows,
    settings,
    collect_tuples,
    watch_plans,
    watch_writes,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import materialize, create_small_df
from tillhouse.operators.history import split_by_batch_keys, key_ranges, prune_history
from tillhouse.operators.joins import (
    HOT_KEY_ROWS,
    estimate_hot_key_condition,
    lookup_join,
)
from tillhouse.operators.ordering import (
    fill_gaps,
    with_row_numbers,
    with_ntiles,
    with_global_positions,
)
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.operators.quantiles import quartiles, value_counts

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(
        col("id") % 6 > 1, col("id") % (num_rows // 10)
    )
    return spark.range(num_rows, numPartitions=4).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    df = make_skewed_df(spark, 600)
    lookup_df = spark.range(0, 50, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    assert_same_rows(
        lookup_join(df, {"key": lookup_df}, how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    joined_df = lookup_join(
        make_skewed_df(spark, 3_000), {"key": spark.range(300).toDF("key")}
    )
    hot_key_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == 0)
    )
    partition_counts = dict(collect_tuples(hot_key_counts_df)).values()
    assert sum(partition_counts) == 1_000 and max(partition_counts) < 600


def test_hot_keys_are_detected_from_a_sample(spark):
    df = make_skewed_df(spark, 300_000)
    with settings(spark, {HOT_KEY_ROWS: "20000"}):
        hot_keys_df = (
            df.filter(estimate_hot_key_condition(df, "key")).select("key").distinct()
        )
        assert set(collect_tuples(hot_keys_df)) == {(0,), (None,)}
        assert estimate_hot_key_condition(df, "id") is None


def test_prune_history_keeps_only_matching_keys_for_small_batch(spark):
    history_df = spark.range(10_000)
    batch_df = create_small_df(spark, [(60,), (None,), (40,), (40,)], "id int")
    assert sorted(collect_tuples(prune_history(history_df, batch_df, "id"))) == [
        (40,),
        (60,),
    ]
    assert prune_history(history_df, batch_df.limit(0), "id").isEmpty()


def test_outlier_id_gets_separate_key_range(spark):
    ids = [f"SO-2024-{number:06d}" for number in range(0, 90_000, 450)] + [
        "SO-2019-000007",
        None,
    ]
    ranges = key_ranges(
        create_small_df(spark, [(order_id,) for order_id in ids], "id string"), "id"
    )
    assert ranges == [
        ("SO-2019-000007", "SO-2019-000007"),
        ("SO-2024-000000", "SO-2024-089550"),
    ]
    scattered_ranges = key_ranges(spark.range(500).selectExpr("string(id) AS id"), "id")
    assert len(scattered_ranges) == 10
    assert all(
        any(low <= str(n) <= high for low, high in scattered_ranges) for n in range(500)
    )


def test_split_by_batch_keys_returns_each_row_exactly_once(spark):
    candidate_df, unmatched_df = split_by_batch_keys(
        spark.range(1_000), spark.range(0, 1_000, 100), "id"
    )
    assert sorted(
        collect_tuples(candidate_df) + collect_tuples(unmatched_df)
    ) == collect_tuples(spark.range(1_000))
    assert unmatched_df.filter("id % 100 = 0").isEmpty()


def test_dense_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    # Match the keys-per-word ratio of a full-size filter holding 30 million keys.
    monkeypatch.setattr("tillhouse.operators.history.WORD_INDEX_BITS", 10)
    pruned_df = prune_history(spark.range(730_000), spark.range(0, 730_000, 100), "id")
    counts = dict(collect_tuples(pruned_df.groupBy(col("id") % 100 == 0).count()))
    assert counts[True] == 7_300 and counts[False] < 0.05 * 730_000


def test_positions_and_running_totals_continue_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(("a", "a", "b", None)), i, rng.randint(-5, 9)) for i in range(300)
    ]
    df = create_small_df(spark, rows, "name string, at int, amount int")
    actual_df = with_global_positions(df, [desc("at")], within="name", running="amount")

    expected = []
    for name in ("a", "b", None):
        group_rows = [row for row in reversed(rows) if row[0] == name]
        totals = list(accumulate(amount for *_, amount in group_rows))
        expected += [
            (*row, n + 1, len(group_rows), totals[n], totals[-1])
            for n, row in enumerate(group_rows)
        ]
    assert Counter(collect_tuples(actual_df)) == Counter(expected)


def test_row_numbers_match_window_function_with_hot_keys_and_duplicates(spark):
    df = make_skewed_df(spark, 600).select(
        "key", nullif(col("id") % 4, lit(1)).alias("value")
    )
    order_by = [asc_nulls_last("value")]
    expected_row_number = (
        row_number().over(Window.partitionBy("key").orderBy(*order_by)).cast("bigint")
    )
    assert_same_rows(
        with_row_numbers(df, "key", order_by, "number"),
        df.withColumn("number", expected_row_number),
    )


def test_ntiles_handle_varying_row_counts(spark):
    sizes = (1, 3, 4, 5, 6, 7, 12, 43)
    sort_keys = {f"of_{size}": when(col("id") < size, col("id") % 3) for size in sizes}
    actual = sorted(
        collect_tuples(with_ntiles(spark.range(43), "id", sort_keys, skip_nulls=True))
    )
    for column_index, size in enumerate(sizes, 1):
        buckets = np.array_split(sorted(range(size), key=lambda i: (i % 3, i)), 5)
        expected = {i: ntile for ntile, bucket in enumerate(buckets, 1) for i in bucket}
        assert [row[column_index] for row in actual] == [
            expected.get(i) for i in range(43)
        ]


def test_fills_leading_trailing_and_interior_gaps(spark):
    df = create_small_df(
        spark, [("a", 2, 7), ("a", 4, 8), (None, 5, 9)], "key string, step int, n int"
    )
    filled_df = fill_gaps(df, "key", "step", lit(1), lit(5), zeros=["n"])
    assert [n for *_, n in collect_tuples(filled_df.orderBy("key", "step"))] == [
        0,
        0,
        0,
        0,
        9,
        0,
        7,
        0,
        8,
        0,
    ]


def test_quartiles_match_numpy_for_small_large_and_constant_groups(spark):
    rng = random.Random(2)
    groups = {
        f"of {size}": [rng.uniform(-9, 9) for _ in range(size)] for size in range(1, 10)
    }
    groups["ties"] = [
        float(rng.choice((0, 0, 0, 1, rng.randrange(50)))) for _ in range(400)
    ]
    groups["constant"] = [2.5] * 30
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    df = create_small_df(spark, [*rows, (None, 1.0)], "name string, amount double")

    actual = {
        name: stats
        for name, *stats in collect_tuples(
            quartiles(value_counts(df, "name", "amount"), "name")
        )
    }
    assert actual == {
        name: pytest.approx(
            [len(values), *np.quantile(values, [0.25, 0.75])], abs=1e-12
        )
        for name, values in groups.items()
    }


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = [(node, node + 1) for node in range(60)]
    star = [(100, leaf) for leaf in range(101, 160)]
    cycle = [(200, 201), (201, 202), (202, 200), (201, 200)]
    edges_df = create_small_df(
        spark, [*chain, *star, *cycle, (300, 300), (301, None)], "a int, b int"
    )
    components_df = (
        connected_components(edges_df).groupBy("component").agg(collect_list("node"))
    )
    expected = [list(range(61)), list(range(100, 160)), [200, 201, 202]]
    assert (
        sorted(sorted(nodes) for _, nodes in collect_tuples(components_df)) == expected
    )


def test_large_star_graph_converges_in_two_iterations(spark):
    edges_df = spark.range(1, 20_000).select(
        col("id").alias("a"), lit(0).cast("bigint").alias("b")
    )
    with watch_writes() as written_tables:
        sizes_df = (
            connected_components(edges_df).groupBy("component").count().select("count")
        )
    assert collect_tuples(sizes_df) == [(20_000,)]
    # One write for the edges, two per iteration and one for the labels.
    assert len(written_tables) <= 6


@pytest.mark.parametrize(("min_baskets", "large"), [(3, 4), (3, 64), (1, 4)])
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets, large):
    rng = random.Random(4)
    sizes = [40, 30, 30, 20, 9, *(rng.randint(1, 6) for _ in range(60))]
    baskets = [sorted(rng.sample(range(45), size)) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    actual_df = frequent_pairs(
        create_small_df(spark, rows, "basket int, item int"), min_baskets, large
    )

    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, item_counts[a], item_counts[b], n)
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    assert sorted(collect_tuples(actual_df)) == sorted(expected)


def test_pairs_from_many_large_baskets_shuffle_on_integer_keys(spark):
    rng = random.Random(5)
    product_names = [f"product {number}" for number in range(1_500)]
    baskets = [sorted(rng.sample(product_names, 70)) for _ in range(200)]
    rows = [
        (f"order {basket_id}", item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    with watch_plans() as plans:
        actual_df = frequent_pairs(
            create_small_df(spark, rows, "basket string, item string"), 3
        )

    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [(*pair, count) for pair, count in pair_counts.items() if count >= 3]
    assert sorted(
        collect_tuples(actual_df.select("item_a", "item_b", "shared"))
    ) == sorted(expected)
    assert re.search(r"Exchange hashpartitioning\(a#\d+L, b#\d+L, ", "".join(plans))


def test_very_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    small_basket_df = create_small_df(
        spark, [(2, 5), (2, 77_777)], "basket bigint, item bigint"
    )
    with settings(spark, {HOT_KEY_ROWS: "50000"}):
        actual_df = frequent_pairs(
            materialize(large_baskets_df.unionByName(small_basket_df)), min_baskets=3
        )
        assert collect_tuples(actual_df) == [(5, 77_777, 3, 3, 3)]
