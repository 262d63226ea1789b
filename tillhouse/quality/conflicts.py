"""Detect keys whose source rows conflict with each other or with the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.amounts import SALES_TOTAL_TYPE, finite_or_null, zero_if_null
from tillhouse.functions.dates import date_column
from tillhouse.functions.logic import all_of, any_of
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import materialize, alias_columns, union_all
from tillhouse.operators.history import prune_history
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.schemas import AMOUNT_TYPES, LOCATION_COLUMNS
from tillhouse.warehouse.dimensions import DIMENSIONS


def dimension_conflicts(lines: DataFrame) -> DataFrame:
    """Return the locations, products and customers with conflicting attributes in ``lines``."""
    reports = []
    for dimension in DIMENSIONS:
        members = dimension.members(lines).filter(col("variant_count") > 1)
        labelled = members.withColumn("dimension", lit(dimension.name))
        reports.append(
            labelled.withColumnRenamed(f"{dimension.name}_id", "business_id")
        )
    return union_all(reports).select(
        "dimension", "business_id", *LOCATION_COLUMNS, "variant_count", "line_count"
    )


def reused_order_ids(lines: DataFrame) -> DataFrame:
    """Return the order IDs that span multiple customers, order dates or locations.

    Comparing the min and max values per order finds the few reused IDs in one shuffle.
    The much more expensive distinct counts then run only on their lines.
    """
    has_location = all_of(map(isnotnull, LOCATION_COLUMNS))
    attributes = {
        "customer_count": col("customer_id"),
        "date_count": date_column(lines, "order_date"),
        "place_count": when(has_location, struct(*LOCATION_COLUMNS)),
    }
    orders = lines.filter(isnotnull("order_id")).select(
        "order_id", *alias_columns(attributes)
    )
    has_conflict = any_of(F.min(name) != F.max(name) for name in attributes)
    per_order = orders.groupBy("order_id").agg(has_conflict.alias("varies"))
    reused_ids = materialize(per_order.filter("varies").select("order_id"))
    return (
        lookup_join(orders, {"order_id": reused_ids}, "left_semi")
        .groupBy("order_id")
        .agg(
            *(count_distinct(name).alias(name) for name in attributes),
            count("*").alias("line_count"),
        )
    )


def resent_order_drift(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Return resent orders whose line count, quantity or sales differ from the fact table.

    Loads skip lines already in the fact table, so these corrections would otherwise go undetected.
    """

    def aggregate_by_order(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("order_id").agg(
            count("*").alias(f"{prefix}_lines"),
            zero_if_null(F.sum("quantity")).alias(f"{prefix}_quantity"),
            zero_if_null(F.sum("sales"))
            .cast(SALES_TOTAL_TYPE)
            .alias(f"{prefix}_sales"),
        )

    incoming = lines.withColumn(
        "sales", finite_or_null(col("sales")).try_cast(AMOUNT_TYPES["sales"])
    )
    existing = prune_history(fact, lines, "order_id")
    joined = aggregate_by_order(existing, "fact").join(
        aggregate_by_order(incoming, "batch"), "order_id"
    )
    column_pairs = [
        (f"fact_{name}", f"batch_{name}") for name in ("lines", "quantity", "sales")
    ]
    has_drift = any_of(
        col(fact_column) != col(batch_column)
        for fact_column, batch_column in column_pairs
    )
    return joined.filter(has_drift).select(
        "order_id", *(name for pair in column_pairs for name in pair)
    )


def product_identity_groups(*sources: DataFrame) -> DataFrame:
    """Group product IDs linked by renames or shared names, directly or transitively.

    Each source must have ``product_id`` and ``product_name``. A group is identified by its minimum
    ID. IDs that share a name are linked to that name's minimum ID rather than pairwise.
    """
    pairs = union_all(source.select("product_id", "product_name") for source in sources)
    names = materialize(pairs.dropna(subset="product_id").distinct())
    min_ids = (
        names.dropna()
        .groupBy("product_name")
        .agg(F.min("product_id").alias("first_id"))
    )
    # Count each name once, under its minimum ID; all IDs with that name are in the same component.
    edges = materialize(
        lookup_join(names, {"product_name": min_ids}, "left").drop("product_name")
    )

    components = connected_components(edges.toDF("a", "b")).toDF(
        "product_id", "component"
    )
    name_count = count_if(col("product_id") == col("first_id")).alias("own_names")
    products = (
        edges.groupBy("product_id")
        .agg(name_count)
        .join(components, "product_id", "left")
    )
    products = products.withColumn("component", coalesce("component", "product_id"))
    group_stats = products.groupBy("component").agg(
        F.min("product_id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("own_names").alias("name_count"),
    )
    joined = lookup_join(
        products, {"component": materialize(group_stats)}, counted_on=components
    )
    return joined.select("product_id", "group_id", "group_size", "name_count")
