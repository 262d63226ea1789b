"""Delivery time and shipment backlog reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    date_add,
    datediff,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from tillhouse.functions.amounts import SALES_TOTAL_TYPE, zero_if_null, rounded_ratio
from tillhouse.operators.joins import aggregate_star_join
from tillhouse.warehouse.star import Warehouse


def delivery_time_by_mode(warehouse: Warehouse) -> DataFrame:
    """Return the mean number of days between a line's order date and ship date, per ship mode."""
    days = datediff("ship_date", "order_date")
    return warehouse.fact.groupBy("ship_mode").agg(_mean_days(F.sum(days), count(days)))


def delivery_time_by_segment_region(staged: DataFrame) -> DataFrame:
    """Return the mean delivery time per ship mode, broken down by customer segment and by region.

    Reads staged lines because the warehouse does not store the customer segment.
    """
    valid_lines = staged.filter(isnotnull("delivery_time"))
    unpivoted = valid_lines.unpivot(
        ["ship_mode", "delivery_time"],
        ["segment", "region"],
        "breakdown",
        "group_value",
    )
    return unpivoted.groupBy("breakdown", "ship_mode", "group_value").agg(
        count("*").alias("line_count"), _mean_days(F.sum("delivery_time"), count("*"))
    )


def open_shipments_daily(warehouse: Warehouse) -> DataFrame:
    """Return the end-of-day backlog of unshipped order lines per market and calendar day.

    Lines are not exploded by day. The backlog is a running sum of daily net changes, so the cost
    after the first aggregation depends on the date range rather than the number of lines.
    """
    backlog_lines = warehouse.fact.filter(col("order_date") < col("ship_date"))
    intervals = aggregate_star_join(
        backlog_lines,
        warehouse.attributes("market"),
        by=["market", "order_date", "ship_date"],
        measures={"lines": count("*"), "sales": F.sum(zero_if_null("sales"))},
    )
    sign = when(col("event") == "order_date", 1).otherwise(-1)
    events = intervals.withColumn("until", col("ship_date")).unpivot(
        ["market", "lines", "sales", "until"],
        ["order_date", "ship_date"],
        "event",
        "day",
    )
    daily_deltas = events.groupBy("market", "day").agg(
        F.sum(sign * col("lines")).alias("lines"),
        F.sum(sign * col("sales")).alias("sales"),
        F.max("until").alias("until"),
    )
    running_window = Window.partitionBy("market").orderBy("day")
    running_totals = _with_oldest_open_days(daily_deltas).withColumns(
        {name: F.sum(name).over(running_window) for name in ("lines", "sales")}
    )
    backlog = running_totals.filter(isnotnull("oldest_open_days")).select(
        "market",
        col("day").alias("full_date"),
        col("lines").alias("open_lines"),
        col("sales").cast(SALES_TOTAL_TYPE).alias("open_sales"),
        "oldest_open_days",
    )
    return backlog.join(warehouse.calendar, "full_date", "left_semi").select(
        backlog.columns
    )


def _with_oldest_open_days(daily_deltas: DataFrame) -> DataFrame:
    """Add one row per backlog day to the daily deltas, with the age of the oldest open line.

    An order date is the oldest open one from when all earlier orders have shipped (``since``) to
    when its own last line ships (``until``). These intervals do not overlap.
    """
    preceding = (
        Window.partitionBy("market")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = daily_deltas.withColumn(
        "since", greatest("day", F.max("until").over(preceding))
    )
    ages = sequence(datediff("since", "day"), datediff("until", "day") - 1)
    # A null age marks the original delta row.
    ages_with_null = array_append(when(col("since") < col("until"), ages), lit(None))
    exploded = intervals.withColumn("oldest_open_days", explode_outer(ages_with_null))
    deltas = {
        name: when(isnull("oldest_open_days"), col(name)) for name in ("lines", "sales")
    }
    return exploded.withColumns(
        {**deltas, "day": date_add("day", zero_if_null("oldest_open_days"))}
    )


def _mean_days(total_days: Column, line_count: Column) -> Column:
    return rounded_ratio(total_days, line_count, 2, 12).alias("avg_delivery_time")
