"""Order feed monitoring: hourly data quality metrics and profit outlier alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when, window
from pyspark.sql.types import BooleanType, DecimalType, StructType, TimestampType

from tillhouse.functions.logic import any_of
from tillhouse.operators.frames import alias_columns, union_all
from tillhouse.operators.history import prune_history
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.quantiles import quartiles, value_counts, with_fences
from tillhouse.sources.schemas import (
    AMOUNT_TYPES,
    DATE_COLUMNS,
    INT,
    LINE_KEY,
    LONG,
    LOCATION_COLUMNS,
    TEXT,
    columns,
)
from tillhouse.sources.store import Load, Snapshot
from tillhouse.streaming.runner import Pace, read_feed, run_stream
from tillhouse.streaming.state import AggregateState
from tillhouse.warehouse.star import Warehouse

KEY_COLUMNS = (*DATE_COLUMNS, "customer_id", "product_id", *LOCATION_COLUMNS)
RULES = ("missing_key", "negative_quantity", "negative_delivery", "loss")
FENCE_TYPE = DecimalType(16, 5)

HOURLY_QUALITY = AggregateState(
    "hourly_quality",
    by=["window_start"],
    schema=columns(
        window_start=TimestampType(),
        **{f"{name}_count": LONG for name in ("delivery", "message", *RULES)},
    ),
)
SEEN_MESSAGES = "seen_messages"
SEEN_SCHEMA = columns(
    message_id=LONG, window_start=TimestampType(), **dict.fromkeys(RULES, BooleanType())
)
FENCES = "profit_fences"
ALERTS = "alerts"
ALERT_SCHEMA = columns(
    message_id=LONG,
    order_id=TEXT,
    line_num=INT,
    sub_category=TEXT,
    profit=AMOUNT_TYPES["profit"],
    lower_fence=FENCE_TYPE,
    upper_fence=FENCE_TYPE,
    side=TEXT,
)


def stream_quality_monitor(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count deliveries, distinct messages and rule violations per UTC hour of ``sent_at``."""
    load = Load(spark, output_dir, "stream-quality")

    def process_batch(deliveries: DataFrame, batch_id: int) -> None:
        new_messages = _append_new_messages(
            load, SEEN_MESSAGES, SEEN_SCHEMA, deliveries
        )
        delivery_counts = deliveries.groupBy("window_start").agg(
            count("*").alias("delivery_count")
        )
        quality_counts = new_messages.groupBy("window_start").agg(
            count("*").alias("message_count"),
            *(count_if(rule).alias(f"{rule}_count") for rule in RULES),
        )
        HOURLY_QUALITY.add(load, union_all([delivery_counts, quality_counts]))

    violation_conditions = (
        any_of(map(isnull, KEY_COLUMNS)),
        col("quantity") < 0,
        col("ship_date") < col("order_date"),
        col("profit") < 0,
    )
    input_columns = ("message_id", "sent_at", *KEY_COLUMNS, "quantity", "profit")
    flagged_feed = read_feed(Snapshot(spark, source_dir), input_columns, pace).select(
        "message_id",
        window("sent_at", "1 hour")["start"].alias("window_start"),
        *alias_columns(dict(zip(RULES, violation_conditions, strict=True))),
    )
    run_stream(flagged_feed, load, process_batch, pace)
    return HOURLY_QUALITY.read(load)


def stream_outlier_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Emit one alert per message whose profit is outside the IQR fences of its sub-category.

    The fences are computed once, when the stream first starts, from the warehouse in
    ``warehouse_dir`` (default: ``source_dir``).
    """
    source = Snapshot(spark, source_dir)
    load = Load(spark, output_dir, "stream-alerts")
    if FENCES not in load.tables:
        warehouse = Warehouse.open(spark, warehouse_dir or source_dir)
        load.write(FENCES, lambda: profit_fences(warehouse))
    fences = {"sub_category": load.read(FENCES)}
    profit = col("profit")
    side = when(profit < col("lower_fence"), "low").when(
        profit > col("upper_fence"), "high"
    )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        outliers = (
            lookup_join(messages, fences)
            .withColumn("side", side)
            .filter(isnotnull("side"))
        )
        _append_new_messages(load, ALERTS, ALERT_SCHEMA, outliers, among=messages)

    feed = read_feed(source, ("message_id", *LINE_KEY, "sub_category", "profit"), pace)
    run_stream(feed, load, process_batch, pace)
    return load.read_or_empty(ALERTS, ALERT_SCHEMA)


def profit_fences(warehouse: Warehouse) -> DataFrame:
    """Compute exact interquartile range (IQR) fences for line profit, per sub-category name."""
    lines = lookup_join(warehouse.fact, warehouse.attributes("sub_category"))
    fences = with_fences(
        quartiles(value_counts(lines, "sub_category", "profit"), "sub_category")
    )
    return fences.select(
        "sub_category",
        col("lower_fence").cast(FENCE_TYPE),
        col("upper_fence").cast(FENCE_TYPE),
    )


def _append_new_messages(
    load: Load,
    name: str,
    schema: StructType,
    df: DataFrame,
    among: DataFrame | None = None,
) -> DataFrame:
    """Append and return one row for each message id that is not already in the table.

    Rows with the same id are assumed to be exact duplicates. ``among`` is an optional DataFrame
    for pruning the history that is cheaper to compute than ``df`` and contains all of its ids.
    """

    def get_new_messages() -> DataFrame:
        stored_ids = load.read_or_empty(name, schema).select("message_id")
        seen_ids = prune_history(
            stored_ids, df if among is None else among, "message_id"
        )
        return (
            df.select(schema.names).distinct().join(seen_ids, "message_id", "left_anti")
        )

    return load.append(name, get_new_messages)
