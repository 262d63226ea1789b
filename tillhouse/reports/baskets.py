"""Market basket analysis of items bought in the same order."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_distinct, size, sort_array

from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.warehouse.star import Warehouse


def product_pairs(warehouse: Warehouse, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift.

    Orders of all sizes are included. See :mod:`tillhouse.operators.pairs` for how pair
    explosion is avoided for very large orders.
    """
    lines = lookup_join(warehouse.fact, warehouse.attributes("product_id"))
    basket_items = materialize(
        lines.select("order_id", "product_id").toDF("basket", "item").distinct()
    )
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    expected_count = col("baskets_a").cast("double") * col("baskets_b") / basket_count
    return frequent_pairs(basket_items, min_orders).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("pair_orders"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        (col("shared") / expected_count).alias("lift"),
    )


def frequent_subcategory_sets(
    warehouse: Warehouse, min_orders: int = 5, support_denominator: int = 1_000
) -> DataFrame:
    """Mine frequent sub-category itemsets with MLlib's parallel FP-growth.

    An itemset must occur in at least ``min_orders`` orders and have a support of at least
    ``1 / support_denominator``. Baskets are deduplicated, so their size is bounded by the number
    of sub-categories rather than the number of order lines.
    """
    subcategories = warehouse.product.select("product_key", "sub_category").dropna()
    lines = lookup_join(warehouse.fact, {"product_key": subcategories})
    per_order = lines.groupBy("order_id").agg(
        collect_set("sub_category").alias("items")
    )
    baskets = materialize(per_order.select("items"))
    basket_count = baskets.count()
    min_count = max(min_orders, math.ceil(basket_count / support_denominator))
    # MLlib rounds the count threshold up, so subtract 0.5 to get exactly min_count.
    min_support = min((min_count - 0.5) / max(basket_count, 1), 1.0)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.filter(col("freq") >= min_count).select(
        sort_array("items").alias("sub_categories"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        (col("freq") / basket_count).alias("support"),
    )
