"""Streaming warehouse loads from the order feed: fact appends and product upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.types import StructType

from tillhouse.operators.frames import materialize
from tillhouse.operators.history import prune_history
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import steps
from tillhouse.plans.feed import PRODUCT_MESSAGES, get_feed_fact_lines, load_messages
from tillhouse.plans.steps import Batch
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import (
    AMOUNT_TYPES,
    DATE_COLUMNS,
    LINE_KEY,
    ORDER_FEED,
    LOCATION_COLUMNS,
    MESSAGE_ORDER_COLUMNS,
    WAREHOUSE_TABLES,
)
from tillhouse.sources.store import Load, Snapshot
from tillhouse.streaming.runner import Pace, read_feed, run_stream
from tillhouse.warehouse.dimensions import DIMENSIONS, PRODUCT, DimensionMerge
from tillhouse.warehouse.fact import derive_date_keys
from tillhouse.warehouse.star import Warehouse, initialize_warehouse

_NATURAL_KEYS = ("customer_id", "product_id", *LOCATION_COLUMNS)
_LATEST_SCHEMA = StructType(
    [ORDER_FEED[name] for name in ("product_id", *MESSAGE_ORDER_COLUMNS)]
)


def stream_fact_append(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append deduplicated order lines to the fact table, and return the lines added so far.

    The earliest-sent message for each line is kept. If it arrives out of order, the row loaded from
    the later message is removed. New customers, products, locations and dates are added to the
    dimensions, and incomplete messages are quarantined. Tables missing from ``warehouse_dir`` are
    initialized from ``source_dir``.
    """
    source = Snapshot(spark, source_dir)
    load = Load(spark, warehouse_dir, "stream-fact")
    initialize_warehouse(load, source)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        result = load_messages(
            load, Batch("order_feed", f"stream-{batch_id}", messages)
        )
        steps.abort_on_violations(load, result.findings)

    run_stream(read_feed(source, ORDER_FEED.names, pace), load, process_batch, pace)
    appended_lines = lookup_join(
        get_feed_fact_lines(load), Warehouse.at(load).attributes(*_NATURAL_KEYS)
    )
    return appended_lines.select(
        *LINE_KEY,
        "message_id",
        *_NATURAL_KEYS,
        *(dimension.key for dimension in DIMENSIONS),
        *derive_date_keys(),
        *DATE_COLUMNS,
        "quantity",
        *AMOUNT_TYPES,
        "delivery_time",
    )


def stream_product_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert each product's name and categories from its latest message, and return the products.

    Messages are merged directly into ``wh_product``, so reports see changes immediately and new
    products use the same surrogate key sequence as other loads. A late message never overwrites a
    newer one. Tables missing from ``warehouse_dir`` are initialized from ``source_dir``.
    """
    source = Snapshot(spark, source_dir)
    load = Load(spark, warehouse_dir, "stream-products")
    initialize_warehouse(
        load, source, [PRODUCT.table, *filter(source.has, WAREHOUSE_TABLES)]
    )
    feed = read_feed(source, (*_LATEST_SCHEMA.names, *PRODUCT.attributes), pace)
    valid_messages = feed.dropna(subset=["product_id", "product_name"])
    run_stream(
        valid_messages, load, lambda messages, _: _merge_products(load, messages), pace
    )

    last_applied = load.read_or_empty(PRODUCT_MESSAGES, _LATEST_SCHEMA)
    products = Warehouse.at(load).product.drop("segment")
    last_message_id = col("message_id").alias("last_message_id")
    return products.join(last_applied, "product_id", "left").select(
        *products.columns, last_message_id
    )


def _merge_products(load: Load, messages: DataFrame) -> None:
    """Upsert each product's latest message, unless a newer one has already been applied."""
    last_applied = load.read_or_empty(PRODUCT_MESSAGES, _LATEST_SCHEMA)
    latest_message = F.max(struct(*MESSAGE_ORDER_COLUMNS, *PRODUCT.attributes)).alias(
        "newest"
    )
    incoming = (
        messages.groupBy("product_id")
        .agg(latest_message)
        .select("product_id", "newest.*")
    )
    sort_key = struct(*MESSAGE_ORDER_COLUMNS)
    previous = prune_history(last_applied, messages, "product_id").select(
        "product_id", sort_key.alias("before")
    )
    is_newer = isnull("before") | (sort_key > col("before"))
    updates = materialize(
        incoming.join(previous, "product_id", "left").filter(is_newer).drop("before")
    )

    def update_dimension() -> None:
        max_used_key = load.properties.get(steps.FACT_KEYS, {}).get(PRODUCT.key, 0)
        merge = DimensionMerge(
            PRODUCT, Warehouse.at(load).product, updates, max_used_key
        )
        if not merge.changes().isEmpty():
            load.write(PRODUCT.table, merge.merged)

    def merge_last_applied() -> DataFrame:
        return last_applied.join(updates, "product_id", "left_anti").unionByName(
            updates.select(last_applied.columns)
        )

    run_concurrently(
        load.spark,
        update_dimension,
        lambda: load.write(PRODUCT_MESSAGES, merge_last_applied),
    )
