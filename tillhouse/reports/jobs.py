"""Job entry points that run reports against the current state of a warehouse directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import (
    baskets,
    customers,
    dashboards,
    markets,
    products,
    segmentation,
    shipping,
)
from tillhouse.sources.inputs import read_order_lines
from tillhouse.warehouse.staging import stage
from tillhouse.warehouse.star import Warehouse


def yoy_growth_by_market(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return growth per market and year over the next smaller yearly total (legacy definition)."""
    return markets.yoy_growth_by_market(Warehouse.open(spark, warehouse_dir))


def yoy_growth_intended(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return growth per market over the previous calendar year."""
    return markets.yoy_growth_intended(Warehouse.open(spark, warehouse_dir))


def country_contribution(
    spark: SparkSession, warehouse_dir: str, top: int = 5
) -> DataFrame:
    """Return each year's ``top`` countries by share of both overall sales and overall profit."""
    return markets.country_contribution(Warehouse.open(spark, warehouse_dir), top)


def top_country_subcategories(
    spark: SparkSession, warehouse_dir: str, top: int = 3
) -> DataFrame:
    """Rank sub-categories by profit within the ``top`` most profitable countries."""
    return markets.top_country_subcategories(Warehouse.open(spark, warehouse_dir), top)


def top_products_by_market_year(
    spark: SparkSession, warehouse_dir: str, top: int = 10
) -> DataFrame:
    """Return the ``top`` most profitable product names per market and year."""
    return markets.top_products_by_market_year(
        Warehouse.open(spark, warehouse_dir), top
    )


def seasonal_sales(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return line count, mean sales and mean profit by region, category and season."""
    return markets.seasonal_sales(Warehouse.open(spark, warehouse_dir))


def subcategory_rank(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rank each category's sub-categories by sales and by profit."""
    return products.subcategory_rank(Warehouse.open(spark, warehouse_dir))


def subcategory_profit_share(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each sub-category's profit and its share of category profit."""
    return products.subcategory_profit_share(Warehouse.open(spark, warehouse_dir))


def subcategory_margin_extremes(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rank all sub-categories by profit margin, both ascending and descending."""
    return products.subcategory_margin_extremes(Warehouse.open(spark, warehouse_dir))


def discount_profit_trend(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return yearly mean profit and discount per category with the legacy trend label."""
    return products.discount_profit_trend(Warehouse.open(spark, warehouse_dir))


def discount_profit_trend_intended(
    spark: SparkSession, warehouse_dir: str
) -> DataFrame:
    """Return yearly mean profit and discount per category, compared at equal precision."""
    return products.discount_profit_trend_intended(Warehouse.open(spark, warehouse_dir))


def discount_margin_correlation(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the correlation between discount and profit margin per category."""
    return products.discount_margin_correlation(Warehouse.open(spark, warehouse_dir))


def product_sales_pareto(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rank products by sales, with cumulative share and ABC class."""
    return products.product_sales_pareto(Warehouse.open(spark, warehouse_dir))


def rfm_scores(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and spend with the legacy quintile scores."""
    return segmentation.rfm_scores(Warehouse.open(spark, warehouse_dir))


def rfm_segment_share(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the percentage of customers in each RFM segment."""
    return segmentation.rfm_segment_share(Warehouse.open(spark, warehouse_dir))


def rfm_segment_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the size and mean recency, frequency and spend of each segment."""
    return segmentation.rfm_segment_summary(Warehouse.open(spark, warehouse_dir))


def recency_quintile(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each customer's days since last order and recency quintile."""
    return segmentation.recency_quintile(Warehouse.open(spark, warehouse_dir))


def rfm_segments_intended(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each customer's RFM scores and segment, where 5 is always the best score."""
    return segmentation.rfm_segments_intended(Warehouse.open(spark, warehouse_dir))


def rfm_segment_summary_intended(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each segment's size, share and mean measures, where 5 is always the best score."""
    return segmentation.rfm_segment_summary_intended(
        Warehouse.open(spark, warehouse_dir)
    )


def rfm_segment_migration(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return customer transitions between RFM segments over the last 12 months."""
    return segmentation.rfm_segment_migration(Warehouse.open(spark, warehouse_dir))


def approx_rfm_scores(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each customer's RFM scores using approximate quintile boundaries."""
    return segmentation.approx_rfm_scores(Warehouse.open(spark, warehouse_dir))


def inactive_customers(
    spark: SparkSession, warehouse_dir: str, months: int = 12
) -> DataFrame:
    """Count buyers with and without a purchase in the last ``months`` months."""
    return customers.inactive_customers(Warehouse.open(spark, warehouse_dir), months)


def inactive_customer_details(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List customers inactive for over 12 or 24 months, with last-day and lifetime totals."""
    return customers.inactive_customer_details(Warehouse.open(spark, warehouse_dir))


def monthly_churn(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return customer counts and the legacy churn rate per market and month of year."""
    return customers.monthly_churn(Warehouse.open(spark, warehouse_dir))


def monthly_churn_intended(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the share of each month's buyers inactive in that market for the next three months."""
    return customers.monthly_churn_intended(Warehouse.open(spark, warehouse_dir))


def cohort_customers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count buyers per first-order cohort and activity month, using the legacy month index."""
    return customers.cohort_customers(Warehouse.open(spark, warehouse_dir))


def cohort_retention(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the retention triangle for first-order cohorts."""
    return customers.cohort_retention(Warehouse.open(spark, warehouse_dir))


def repeat_purchase_gaps(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Summarize the days between each repeat customer's purchases."""
    return customers.repeat_purchase_gaps(Warehouse.open(spark, warehouse_dir))


def approx_active_customers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Estimate distinct buyers per market for each month and its trailing 12-month window."""
    return customers.approx_active_customers(Warehouse.open(spark, warehouse_dir))


def delivery_time_by_mode(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return mean days from order to shipment per ship mode."""
    return shipping.delivery_time_by_mode(Warehouse.open(spark, warehouse_dir))


def delivery_time_by_segment_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return mean delivery time of source lines per ship mode, by customer segment and by region."""
    return shipping.delivery_time_by_segment_region(
        stage(read_order_lines(spark, source_dir))
    )


def open_shipments_daily(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the daily backlog of unshipped lines per market."""
    return shipping.open_shipments_daily(Warehouse.open(spark, warehouse_dir))


def sales_cube(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return totals and all subtotals by market, category and year."""
    return dashboards.sales_cube(Warehouse.open(spark, warehouse_dir))


def daily_country_trend(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return daily sales per country with trailing and year-to-date totals."""
    return dashboards.daily_country_trend(Warehouse.open(spark, warehouse_dir))


def product_pairs(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return pairs of products that are frequently bought together."""
    return baskets.product_pairs(Warehouse.open(spark, warehouse_dir))


def frequent_subcategory_sets(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return sets of sub-categories that are frequently bought together."""
    return baskets.frequent_subcategory_sets(Warehouse.open(spark, warehouse_dir))
