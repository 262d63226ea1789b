"""Geographic reports: growth, contribution, seasonality and top products by location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc_nulls_first,
    greatest,
    isnotnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.amounts import PROFIT_TOTAL_TYPE, percent
from tillhouse.functions.dates import season
from tillhouse.operators.frames import materialize, alias_columns
from tillhouse.operators.joins import lookup_join, aggregate_star_join
from tillhouse.reports.measures import (
    cast_totals,
    sum_and_count_aggs,
    sales_and_profit_sums,
    sales_and_profit,
)
from tillhouse.warehouse.star import Warehouse

# Labels for years in which profit grew faster than sales, and for all other years.
HIGH_MARGIN_YEAR = "High Profit Margin Year"
OTHER_YEAR = "Positive Profit Margin Year"

_MEASURES = ("sales", "profit")


def yoy_growth_by_market(warehouse: Warehouse) -> DataFrame:
    """Return each market's yearly sales and profit growth over its next smaller yearly total.

    This is the legacy definition: each measure is compared with the year that ranks just
    below it, which is not always the previous year. Years missing either baseline are dropped.
    :func:`yoy_growth_intended` compares consecutive calendar years.
    """
    yearly_totals = _yearly_market_totals(warehouse)
    for name in _MEASURES:
        measure_window = Window.partitionBy("market").orderBy(
            asc_nulls_last(f"total_{name}"), "selling_year"
        )
        yearly_totals = yearly_totals.withColumn(
            f"base_{name}", lag(f"total_{name}").over(measure_window)
        )
    growth = {
        f"yoy_{name}_growth": percent(_change_from_base(name), col(f"base_{name}"))
        for name in _MEASURES
    }
    comparable = yearly_totals.dropna(subset=["base_sales", "base_profit"])
    label = coalesce(_profit_bin(), lit(OTHER_YEAR))
    rates = comparable.select("market", "selling_year", *alias_columns(growth))
    return rates.withColumn("profit_bin", label)


def yoy_growth_intended(warehouse: Warehouse) -> DataFrame:
    """Return each market's sales and profit growth over the previous calendar year.

    The denominator is the absolute value of the baseline, so shrinking losses show as growth.
    """
    prior_year_window = (
        Window.partitionBy("market").orderBy("selling_year").rangeBetween(-1, -1)
    )
    yearly_totals = _yearly_market_totals(warehouse)
    with_baseline = yearly_totals.withColumns(
        {
            f"base_{name}": F.max(f"total_{name}").over(prior_year_window)
            for name in _MEASURES
        }
    )
    growth = {
        f"yoy_{name}_growth": percent(_change_from_base(name), F.abs(f"base_{name}"))
        for name in _MEASURES
    }
    return with_baseline.select(
        *yearly_totals.columns, *alias_columns(growth)
    ).withColumn("profit_bin", _profit_bin())


def country_contribution(warehouse: Warehouse, top: int = 5) -> DataFrame:
    """Return countries in each year's ``top`` by share of both overall sales and overall profit.

    Shares are relative to the grand total over all years, including lines with an unknown
    location. Ranks are dense and based on the rounded shares.
    """
    sums = materialize(sales_and_profit(warehouse, "order_year", "country", how="left"))
    grand_totals = sums.agg(
        struct(*(F.sum(f"total_{name}").alias(name) for name in _MEASURES))
    )
    country_totals = sums.withColumn("overall", grand_totals.scalar()).filter(
        isnotnull("country")
    )
    shares = {
        f"{name}_contribution_pct": percent(
            col(f"total_{name}"), col(f"overall.{name}")
        )
        for name in _MEASURES
    }
    year_window = Window.partitionBy("order_year")
    ranks = {
        f"{share}_rnk": dense_rank().over(year_window.orderBy(desc_nulls_first(share)))
        for share in shares
    }
    ranked = country_totals.select(
        "order_year", "country", *alias_columns(shares)
    ).withColumns(ranks)
    return ranked.filter(greatest(*ranks) <= top)


def top_country_subcategories(warehouse: Warehouse, countries: int = 3) -> DataFrame:
    """Rank sub-categories by profit within each of the most profitable countries.

    Lines with an unknown product only affect country selection. The fact table is scanned once.
    """
    dimensions = warehouse.attributes("country", "sub_category")
    dimensions["product_key"] = dimensions["product_key"].withColumn(
        "is_known", lit(True)
    )
    group_cols = ["country", "sub_category", "is_known"]
    measures = {"total_profit": F.sum("profit")}
    aggregated = aggregate_star_join(
        warehouse.fact, dimensions, group_cols, measures, how="left"
    )
    sums = materialize(aggregated.filter(isnotnull("country")))

    profit_desc = desc_nulls_first("total_profit")
    per_country = sums.groupBy("country").agg(
        F.sum("total_profit").alias("total_profit")
    )
    top_countries = (
        per_country.orderBy(profit_desc, "country").limit(countries).select("country")
    )
    rank = F.rank().over(Window.partitionBy("country").orderBy(profit_desc))
    return (
        sums.filter("is_known")
        .join(top_countries, "country", "left_semi")
        .select("country", "sub_category", col("total_profit").cast(PROFIT_TOTAL_TYPE))
        .withColumn("profit_product_rnk", rank)
        .orderBy("country", "profit_product_rnk")
    )


def top_products_by_market_year(warehouse: Warehouse, top: int = 10) -> DataFrame:
    """Return the most profitable product names per market and year, including ties.

    Products with the same name are aggregated together. Spark also applies the rank limit before
    the shuffle, so no single task receives all product names for a market and year.
    """
    sums = sales_and_profit(warehouse, "market", "order_year", "product_name")
    market_year_window = Window.partitionBy("market", "order_year")
    rank = F.rank().over(market_year_window.orderBy(desc_nulls_first("total_profit")))
    return sums.withColumn("profit_rnk", rank).filter(col("profit_rnk") <= top)


def seasonal_sales(warehouse: Warehouse) -> DataFrame:
    """Return line count and mean sales and profit per line by region, category and order season."""
    seasons = warehouse.calendar.select(
        col("date_key").alias("order_date_key"), season(col("month")).alias("season")
    )
    dimensions = {
        **warehouse.attributes("region", "category"),
        "order_date_key": seasons,
    }
    group_cols = ["region", "category", "season"]
    measures = {"total_order_count": count("*"), **sum_and_count_aggs(*_MEASURES)}
    means = {
        f"avg_total_{name}": try_divide(
            col(f"{name}_sum").cast("double"), f"{name}_count"
        )
        for name in _MEASURES
    }
    return (
        aggregate_star_join(warehouse.fact, dimensions, group_cols, measures)
        .select(*group_cols, "total_order_count", *alias_columns(means))
        .orderBy(asc_nulls_last("region"), asc_nulls_last("season"))
    )


def market_category_sales(warehouse: Warehouse) -> DataFrame:
    """Aggregate lines, orders, loss-making lines, sales and profit by market and category."""
    lines = lookup_join(warehouse.fact, warehouse.attributes("market", "category"))
    sums = lines.groupBy("market", "category").agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        count_if(col("profit") < 0).alias("loss_line_count"),
        *alias_columns(sales_and_profit_sums()),
    )
    return cast_totals(sums)


def _yearly_market_totals(warehouse: Warehouse) -> DataFrame:
    yearly_totals = sales_and_profit(warehouse, "market", "order_year")
    return yearly_totals.withColumnRenamed("order_year", "selling_year")


def _change_from_base(measure: str) -> Column:
    return col(f"total_{measure}") - col(f"base_{measure}")


def _profit_bin() -> Column:
    """Return the year's profit label, or null if either growth rate is null."""
    profit_grew_faster = col("yoy_profit_growth") > col("yoy_sales_growth")
    return when(profit_grew_faster, HIGH_MARGIN_YEAR).when(
        ~profit_grew_faster, OTHER_YEAR
    )
