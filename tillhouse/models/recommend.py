"""Top-N product recommendations per customer.

The probability that a customer buys a product next is modelled as their affinity for its
sub-category (the ``shelf`` column) times the product's popularity within it. Affinity is the
customer's purchase distribution, smoothed toward the global distribution.

Candidate pruning avoids scoring the whole catalogue. Within a sub-category the score follows
popularity, so a customer who has bought K of its products only needs the top N + K scored. The
same bound applies to the global ranking, which covers sub-categories the customer has never
bought from. The score at that depth in any ranking is a lower bound for all of the customer's
recommendations, which filters out most candidates before the shuffle.
The result is identical to exhaustive scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    try_element_at,
    when,
)

from tillhouse.functions.amounts import zero_if_null
from tillhouse.operators.frames import materialize, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_global_positions
from tillhouse.reports.measures import join_known_customers
from tillhouse.warehouse.star import Warehouse, open_derived_load

RECOMMENDATIONS = "recommendations"
# Prior weight, in products, for smoothing a customer's affinity toward the global distribution.
PRIOR_PRODUCTS = 20.0
# Rankings are scanned in chunks of this many positions. Most customers need only the first chunk.
STRETCH = 200

_WHOLE_RANGE = "*"


def recommend_products(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    offers: int = 10,
) -> DataFrame:
    """Write and return the top ``offers`` products per customer, excluding past purchases."""
    load, warehouse = open_derived_load(
        spark, warehouse_dir, output_dir, f"{offers}-offers"
    )
    result = load.write(RECOMMENDATIONS, lambda: recommendations(warehouse, offers))
    load.commit()
    return result


def recommendations(warehouse: Warehouse, offers: int = 10) -> DataFrame:
    """Return ``customer_id``, ``rank``, ``product_id``, ``product_name`` and ``score`` per offer.

    Returned items do not count as purchases. Customers with no purchases get the best sellers.
    """
    sub_category = concat(lit("/"), coalesce("sub_category", lit(""))).alias("shelf")
    purchases = warehouse.fact.filter(coalesce(col("quantity") > 0, lit(True)))
    categorised = lookup_join(
        purchases,
        {"product_key": warehouse.product.select("product_key", sub_category)},
    )
    interactions = materialize(
        categorised.select("customer_key", "product_key", "shelf").distinct()
    )

    rankings = materialize(_rank_products_by_popularity(interactions))
    top_products = materialize(rankings.filter(col("position") <= STRETCH))
    affinities = materialize(
        _compute_customer_affinities(
            interactions, _summarise_rankings(rankings), warehouse.customer, offers
        )
    )
    already_purchased = interactions.select(
        "customer_key", "product_key", lit(True).alias("is_owned")
    )
    scored = (
        union_all(
            [
                _generate_candidates(affinities, top_products, rankings),
                already_purchased,
            ]
        )
        .groupBy("customer_key", "product_key")
        .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
        .filter(isnull("is_owned"))
    )
    rank_window = Window.partitionBy("customer_key").orderBy(
        desc("score"), "product_key"
    )
    ranked = scored.withColumn("rank", row_number().over(rank_window))
    top_n = join_known_customers(
        ranked.filter(col("rank") <= offers), warehouse, "customer_id"
    )
    enriched = lookup_join(
        materialize(top_n), warehouse.attributes("product_id", "product_name")
    )
    return enriched.select("customer_id", "rank", "product_id", "product_name", "score")


def _rank_products_by_popularity(interactions: DataFrame) -> DataFrame:
    """Rank products by buyer count, both within each sub-category and globally."""
    buyer_counts = interactions.groupBy("product_key", "shelf").agg(
        count("*").alias("buyers")
    )
    exploded = buyer_counts.withColumn(
        "shelf", explode(array("shelf", lit(_WHOLE_RANGE)))
    )
    return with_global_positions(
        exploded, [desc("buyers"), "product_key"], within="shelf"
    )


def _summarise_rankings(rankings: DataFrame) -> DataFrame:
    """Compute each ranking's size, summed buyer count and the buyer counts of its top products."""
    top_buyer_counts = collect_list(when(col("position") <= STRETCH, col("buyers")))
    ranking_stats = rankings.groupBy("shelf", "list_size").agg(
        F.sum("buyers").alias("sold"),
        sort_array(top_buyer_counts, asc=False).alias("top_buyers"),
    )
    return materialize(ranking_stats)


def _compute_customer_affinities(
    interactions: DataFrame, ranking_stats: DataFrame, customers: DataFrame, offers: int
) -> DataFrame:
    """Compute the per-buyer ``weight``, scan ``depth`` and score ``floor`` by customer and ranking."""
    sub_category_counts = interactions.groupBy("customer_key", "shelf").agg(
        count("*").alias("held")
    )
    global_rows = customers.select("customer_key", lit(_WHOLE_RANGE).alias("shelf"))
    # Window partitions stay small: a customer has at most one row per sub-category.
    customer_window = Window.partitionBy("customer_key")
    total_purchased = zero_if_null(F.sum("held").over(customer_window))
    purchase_counts = union_all([sub_category_counts, global_rows]).withColumn(
        "all_held", total_purchased
    )

    global_prior = PRIOR_PRODUCTS / ranking_stats.agg(F.max("sold")).scalar()
    weight = (zero_if_null("held") / col("sold") + global_prior) / (
        col("all_held") + PRIOR_PRODUCTS
    )
    depth = (coalesce("held", "all_held") + offers).cast("int")
    weighted = lookup_join(purchase_counts, {"shelf": ranking_stats}).withColumns(
        {"weight": weight, "depth": depth}
    )
    score_at_depth = col("weight") * try_element_at("top_buyers", "depth")
    return weighted.withColumn("last_score", score_at_depth).select(
        "customer_key",
        "shelf",
        "weight",
        least("depth", "list_size").alias("depth"),
        F.max("last_score").over(customer_window).alias("floor"),
    )


def _generate_candidates(
    affinities: DataFrame, top_products: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Score each ranking's products down to ``depth``, dropping those below the score ``floor``.

    Chunks after the first are repartitioned to spread deep scans across tasks.
    """
    depth = col("depth")

    def score_chunks(chunks: DataFrame, ranked_products: DataFrame) -> DataFrame:
        positions = sequence("start", least(col("start") + STRETCH - 1, depth))
        exploded = chunks.withColumn("position", explode(positions))
        score = col("weight") * col("buyers")
        candidates = lookup_join(
            exploded, {("shelf", "position"): ranked_products}
        ).filter(score >= zero_if_null("floor"))
        return candidates.select("customer_key", "product_key", score.alias("score"))

    tail_starts = explode(sequence(lit(STRETCH + 1), depth, lit(STRETCH)))
    tail_chunks = affinities.filter(depth > STRETCH).withColumn("start", tail_starts)
    head_candidates = score_chunks(affinities.withColumn("start", lit(1)), top_products)
    return head_candidates.unionByName(
        score_chunks(tail_chunks.repartition("customer_key", "start"), rankings)
    )
