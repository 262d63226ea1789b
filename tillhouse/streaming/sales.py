"""Streaming aggregates over the order feed: daily sales per market and customer activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, greatest, isnull, when

from tillhouse.functions.amounts import (
    PROFIT_TOTAL_TYPE,
    SALES_TOTAL_TYPE,
    zero_if_null,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.history import prune_history
from tillhouse.reports.measures import join_known_customers
from tillhouse.sources.schemas import DATE, LINE_KEY, LONG, TEXT, columns
from tillhouse.sources.store import Load, Snapshot
from tillhouse.streaming.runner import Pace, read_feed, run_stream
from tillhouse.streaming.state import OrderLineChangelog, AggregateState
from tillhouse.warehouse.star import Warehouse, initialize_warehouse

# A customer who orders after more than this many months of inactivity counts as returned.
RETURN_MONTHS = 12

MARKET_LINES = OrderLineChangelog(
    "market_lines", ("market", "order_date", "sales", "profit")
)
DAILY_SALES = AggregateState(
    "daily_market_sales",
    by=["market", "order_date"],
    schema=columns(
        market=TEXT,
        order_date=DATE,
        line_count=LONG,
        order_count=LONG,
        total_sales=SALES_TOTAL_TYPE,
        total_profit=PROFIT_TOTAL_TYPE,
    ),
)
CUSTOMER_LINES = OrderLineChangelog(
    "customer_lines", ("customer_id", "order_date", "sales")
)
CUSTOMER_HISTORY = "customer_history"
# Signed line count and sales deltas per customer and day, appended by each micro-batch.
CUSTOMER_DAYS = "customer_days"
CUSTOMER_DAYS_SCHEMA = columns(
    customer_id=TEXT, order_date=DATE, lines=LONG, sales=SALES_TOTAL_TYPE
)


def stream_daily_market_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain line count, distinct order count, sales and profit per market and order date.

    Order lines are deduplicated, keeping the earliest-sent message.
    """
    load = Load(spark, output_dir, "stream-daily-sales")

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        changelog = MARKET_LINES.read(load)
        changes = MARKET_LINES.advance(load, messages)
        DAILY_SALES.add(
            load,
            _daily_increments(changes, prune_history(changelog, changes, "order_id")),
        )

    feed = read_feed(Snapshot(spark, source_dir), MARKET_LINES.feed_columns, pace)
    run_stream(feed, load, process_batch, pace)
    return DAILY_SALES.read(load)


def stream_customer_activity(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Maintain recency, frequency and spend for customers in the feed, including their history.

    ``status`` is ``new``, ``returned`` (after more than a year of inactivity) or ``active``.
    History is captured on the first run from ``warehouse_dir`` (default: ``source_dir``).
    Each micro-batch only appends its deltas per customer and day, without re-aggregating old lines.
    """
    source = Snapshot(spark, source_dir)
    load = Load(spark, output_dir, "stream-customers")
    if CUSTOMER_HISTORY not in load.tables:
        baseline = Snapshot(spark, warehouse_dir or source_dir)
        load.write(CUSTOMER_HISTORY, lambda: _customer_history(Warehouse.at(baseline)))
        initialize_warehouse(load, baseline, ["wh_fact"])
    history = load.read(CUSTOMER_HISTORY)
    loaded_keys = Warehouse.at(load).fact.select(*LINE_KEY)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        changes = CUSTOMER_LINES.advance(load, messages, loaded_keys)
        group_keys = ["customer_id", "order_date"]
        grouped = changes.dropna(subset=group_keys).groupBy(group_keys)
        sales_delta = (
            F.sum(col("sign") * col("sales")).cast(SALES_TOTAL_TYPE).alias("sales")
        )
        load.append(
            CUSTOMER_DAYS,
            lambda: grouped.agg(F.sum("sign").alias("lines"), sales_delta),
        )

    run_stream(
        read_feed(source, CUSTOMER_LINES.feed_columns, pace), load, process_batch, pace
    )
    return customer_activity(load)


def customer_activity(state: Snapshot) -> DataFrame:
    """Compute the :func:`stream_customer_activity` metrics from its state, even while it runs."""
    deltas = state.read_or_empty(CUSTOMER_DAYS, CUSTOMER_DAYS_SCHEMA)
    daily_totals = deltas.groupBy("customer_id", "order_date").agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("sales")
    )
    recent_activity = (
        daily_totals.filter("lines > 0")
        .groupBy("customer_id")
        .agg(
            F.sum("lines").alias("new_lines"),
            F.min("order_date").alias("first_new_date"),
            F.max("order_date").alias("last_new_date"),
            F.sum("sales").alias("new_sales"),
        )
    )
    status = (
        when(isnull("old_lines"), "new")
        .when(
            col("last_old_date") < add_months("first_new_date", -RETURN_MONTHS),
            "returned",
        )
        .otherwise("active")
    )
    return recent_activity.join(
        state.read(CUSTOMER_HISTORY), "customer_id", "left"
    ).select(
        "customer_id",
        "new_lines",
        (col("new_lines") + zero_if_null("old_lines")).alias("line_count"),
        greatest("last_new_date", "last_old_date").alias("last_order_date"),
        (zero_if_null("new_sales") + zero_if_null("old_sales"))
        .cast(SALES_TOTAL_TYPE)
        .alias("total_sales"),
        status.alias("status"),
    )


def _daily_increments(changes: DataFrame, prior_changes: DataFrame) -> DataFrame:
    """Compute deltas per market and day from ``changes`` and the same orders' ``prior_changes``.

    An order is counted in a market and day as long as it has at least one line in that group.
    """
    group_keys = (*DAILY_SALES.by, "order_id")
    sign = col("sign")
    deltas = changes.select(
        *group_keys,
        sign.alias("added"),
        (sign * col("sales")).alias("sales"),
        (sign * col("profit")).alias("profit"),
    )
    orders = (
        union_all([deltas, prior_changes.select(*group_keys, sign.alias("before"))])
        .groupBy(*group_keys)
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("before", "added", "sales", "profit")
            )
        )
    )
    prior_count = col("before")
    count_delta = col("added")
    return orders.select(
        *DAILY_SALES.by,
        count_delta.alias("line_count"),
        (
            (prior_count + count_delta > 0).cast("int") - (prior_count > 0).cast("int")
        ).alias("order_count"),
        col("sales").alias("total_sales"),
        col("profit").alias("total_profit"),
    )


def _customer_history(warehouse: Warehouse) -> DataFrame:
    customer_totals = warehouse.fact.groupBy("customer_key").agg(
        count("*").alias("old_lines"),
        F.max("order_date").alias("last_old_date"),
        F.sum("sales").alias("old_sales"),
    )
    return join_known_customers(customer_totals, warehouse, "customer_id").drop(
        "customer_key"
    )
