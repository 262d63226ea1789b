"""Recency, frequency and monetary (RFM) scoring and customer segmentation.

The legacy scores use line count as frequency and assign 1 to the highest frequency and spend.
The ``intended`` and approximate scores use order count and assign 5 to the best on every measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    inline,
    lit,
    nullif,
    percentile_approx,
    struct,
    unix_date,
    when,
)

from tillhouse.functions.amounts import (
    SALES_TOTAL_TYPE,
    zero_if_null,
    percent,
    rounded_ratio,
)
from tillhouse.functions.segments import segment
from tillhouse.operators.frames import materialize, alias_columns
from tillhouse.operators.ordering import with_ntiles
from tillhouse.reports.measures import join_known_customers
from tillhouse.warehouse.star import Warehouse

SCORES = ("recency_score", "frequency_score", "monetary_score")


def rfm_scores(warehouse: Warehouse) -> DataFrame:
    """Return recency in days, line count, sales and quintile scores per customer with orders."""
    measures = _line_measures(warehouse)
    descending_keys = (-col(name) for name in measures.columns[1:])
    return with_ntiles(
        measures, "customer_id", dict(zip(SCORES, descending_keys, strict=True))
    )


def recency_quintile(warehouse: Warehouse) -> DataFrame:
    """Return recency in days and its quintile (1 is least recent) per customer with orders."""
    recency = _line_measures(warehouse).select(
        "customer_id", col("latest_order_date_diff").alias("delivery_day_gap")
    )
    return with_ntiles(recency, "customer_id", {"day_rank": -col("delivery_day_gap")})


def rfm_segment_summary(warehouse: Warehouse) -> DataFrame:
    """Return each segment's customer count and mean recency, frequency and spend."""
    segments = rfm_scores(warehouse).groupBy(segment(*SCORES).alias("rfm_segment"))
    return segments.agg(
        count("*").alias("customer_count"),
        _mean("latest_order_date_diff", 12).alias("avg_delivery_timing"),
        _mean("number_of_orders", 20).alias("avg_order_count"),
        _mean("total_sales", 28).alias("avg_sales_amount"),
    )


def rfm_segment_share(warehouse: Warehouse) -> DataFrame:
    """Return the percentage of customers in each segment, in descending order."""
    counts = rfm_segment_summary(warehouse).select("rfm_segment", "customer_count")
    return (
        _with_customer_percentage(counts)
        .drop("customer_count")
        .orderBy(desc("customer_percentage"))
    )


def rfm_segments_intended(warehouse: Warehouse) -> DataFrame:
    """Return the scores and segment per customer with orders; 5 is best on all three measures."""
    scored = with_ntiles(
        customer_measures(warehouse), "customer_id", _score_sort_keys()
    )
    return scored.withColumn("rfm_segment", segment(*SCORES))


def rfm_segment_summary_intended(warehouse: Warehouse) -> DataFrame:
    """Return the size, share and mean measures of each :func:`rfm_segments_intended` segment."""
    segments = rfm_segments_intended(warehouse).groupBy("rfm_segment")
    summary = segments.agg(
        count("*").alias("customer_count"),
        _mean("recency_days", 12).alias("avg_recency_days"),
        _mean("order_count", 20).alias("avg_order_count"),
        _mean("total_sales", 28).alias("avg_sales_amount"),
    )
    return _with_customer_percentage(summary)


def approx_rfm_scores(warehouse: Warehouse, accuracy: int = 1_000) -> DataFrame:
    """Score customers using approximate quintile boundaries, avoiding a sort.

    Equal values get the same score. A boundary's relative rank error is at most 1 / ``accuracy``.
    """
    measures = materialize(customer_measures(warehouse))
    sort_keys = {name: key.cast("double") for name, key in _score_sort_keys().items()}
    quintiles = [0.2, 0.4, 0.6, 0.8]
    boundaries = measures.agg(
        *(percentile_approx(key, quintiles, accuracy) for key in sort_keys.values())
    )
    scores = {
        name: sum(
            ((key > threshold).cast("int") for threshold in thresholds or []), lit(1)
        )
        for (name, key), thresholds in zip(
            sort_keys.items(), boundaries.first(), strict=True
        )
    }
    return measures.withColumns(scores)


def rfm_segment_migration(warehouse: Warehouse, months: int = 12) -> DataFrame:
    """Count the customers in each segment transition over the last ``months`` months.

    ``from_segment`` is null for customers with no orders as of the cutoff date. Both segments are
    computed in a single scan.
    """
    lines = warehouse.fact.withColumn(
        "cutoff", add_months(warehouse.last_order_date(), -months)
    )
    periods = {"from": col("order_date") <= col("cutoff"), "to": lit(True)}
    order_aggs, customer_aggs, sort_keys = {}, {}, {}
    for period, in_period in periods.items():
        last_day, orders, spend = (
            f"{period}_{name}" for name in ("last_day", "orders", "spend")
        )
        order_aggs[last_day] = F.max(when(in_period, unix_date("order_date")))
        order_aggs[spend] = F.sum(when(in_period, zero_if_null("sales")))
        customer_aggs[last_day] = F.max(last_day)
        customer_aggs[orders] = nullif(count(last_day), lit(0))
        customer_aggs[spend] = F.sum(spend).cast(SALES_TOTAL_TYPE)
        for score, measure in zip(SCORES, (last_day, orders, spend), strict=True):
            sort_keys[f"{period}_{score}"] = col(measure)

    orders = lines.groupBy("customer_key", "order_id").agg(*alias_columns(order_aggs))
    measures = orders.groupBy("customer_key").agg(*alias_columns(customer_aggs))
    customers = join_known_customers(measures, warehouse, "customer_id").drop(
        "customer_key"
    )
    scored = with_ntiles(customers, "customer_id", sort_keys, skip_nulls=True)
    segments = {
        f"{period}_segment": segment(*(f"{period}_{score}" for score in SCORES))
        for period in periods
    }
    return scored.groupBy(*alias_columns(segments)).agg(
        count("*").alias("customer_count")
    )


def customer_measures(warehouse: Warehouse) -> DataFrame:
    """Return ``recency_days``, distinct ``order_count`` and ``total_sales`` per customer.

    Customers without orders are excluded.
    """
    totals = warehouse.fact.groupBy("customer_key").agg(
        F.max("order_date").alias("last_order_date"),
        count_distinct("order_id").alias("order_count"),
        zero_if_null(F.sum("sales")).cast(SALES_TOTAL_TYPE).alias("total_sales"),
    )
    totals = materialize(totals)
    days = datediff(totals.agg(F.max("last_order_date")).scalar(), "last_order_date")
    customers = join_known_customers(totals, warehouse, "customer_id")
    return customers.select(
        "customer_id", days.alias("recency_days"), "order_count", "total_sales"
    )


def _line_measures(warehouse: Warehouse) -> DataFrame:
    return join_known_customers(
        warehouse.customer_totals(), warehouse, "customer_id"
    ).select(
        "customer_id",
        datediff("today", "last_order_date").alias("latest_order_date_diff"),
        col("line_count").alias("number_of_orders"),
        "total_sales",
    )


def _mean(col_name: str, precision: int) -> Column:
    return rounded_ratio(F.sum(col_name), count(col_name), 2, precision)


def _with_customer_percentage(segments: DataFrame) -> DataFrame:
    """Add each segment's ``customer_percentage``. There are eleven segments at most."""
    collected = segments.agg(
        collect_list(struct("*")).alias("rows"),
        F.sum("customer_count").alias("everyone"),
    )
    with_total = collected.select(inline("rows"), "everyone")
    share = percent(col("customer_count"), col("everyone"), digits=5)
    return with_total.select(*segments.columns, share.alias("customer_percentage"))


def _score_sort_keys() -> dict[str, Column]:
    sort_keys = (-col("recency_days"), col("order_count"), col("total_sales"))
    return dict(zip(SCORES, sort_keys, strict=True))
