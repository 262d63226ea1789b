"""Product sales and profitability reports: sub-category rankings, shares, margins and discounts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    covar_pop,
    desc,
    desc_nulls_first,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    rank,
    signum,
    sqrt,
    var_pop,
    when,
)

from tillhouse.functions.amounts import (
    PROFIT_TOTAL_TYPE,
    SALES_TOTAL_TYPE,
    percent,
    rounded_ratio,
)
from tillhouse.functions.logic import first_matching_label
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.joins import lookup_join, aggregate_star_join
from tillhouse.operators.ordering import with_global_positions
from tillhouse.reports.measures import (
    cast_totals,
    sum_and_count_aggs,
    sales_and_profit_sums,
    sales_and_profit,
    aggregate_fact,
)
from tillhouse.warehouse.star import Warehouse

# Labels keyed by the sign of the change in (mean profit, mean discount). Consumers of the legacy
# report match on these exact strings, including the misspelling.
TREND_LABELS = {
    (1, 1): "both increased",
    (1, -1): "profit incresed while discount dropped",
    (-1, 1): "profit dropped but discount increased",
    (-1, -1): "both dropped",
}
CORRECTED_TREND_LABELS = {
    **TREND_LABELS,
    (1, -1): "profit increased while discount dropped",
}
NO_TREND = "unknown"
# A product gets the first class whose limit exceeds the sales percentage of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}

_SUBCATEGORY = ("category", "sub_category")


def subcategory_rank(warehouse: Warehouse) -> DataFrame:
    """Rank the sub-categories within each category by total sales and by total profit."""
    category_window = Window.partitionBy("category")
    ranks = {
        f"{name}_rank": rank().over(
            category_window.orderBy(desc_nulls_first(f"total_{name}"))
        )
        for name in ("sales", "profit")
    }
    return sales_and_profit(warehouse, *_SUBCATEGORY).withColumns(ranks).orderBy(*ranks)


def subcategory_profit_share(warehouse: Warehouse) -> DataFrame:
    """Return each sub-category's profit and its percentage of the category's profit.

    Losses can push a share above 100%.
    """
    totals = aggregate_fact(warehouse, _SUBCATEGORY, {"profit": F.sum("profit")})
    category_profit = F.sum("profit").over(Window.partitionBy("category"))
    return (
        totals.filter(isnotnull("category"))
        .withColumn("category_profit", category_profit)
        .select(
            *_SUBCATEGORY,
            col("profit").cast(PROFIT_TOTAL_TYPE).alias("sub_category_total"),
            percent(col("profit"), col("category_profit")).alias("profit_share"),
        )
    )


def subcategory_margin_extremes(warehouse: Warehouse) -> DataFrame:
    """Rank all sub-categories by profit margin, in both descending and ascending order.

    Lines with null sales or profit are excluded. Sub-categories without positive sales get a null
    margin and null ranks.
    """
    valid_lines = warehouse.fact.dropna(subset=["sales", "profit"])
    totals = aggregate_star_join(
        valid_lines,
        warehouse.attributes(*_SUBCATEGORY),
        _SUBCATEGORY,
        sales_and_profit_sums(),
    )
    sales = col("total_sales")
    margins = cast_totals(totals).withColumn(
        "margin_pct", when(sales > 0, percent(col("total_profit"), sales))
    )
    has_margin = isnotnull("margin_pct")
    sort_orders = {"best_rank": desc("margin_pct"), "worst_rank": asc("margin_pct")}
    return margins.withColumns(
        {
            name: when(
                has_margin, rank().over(Window.partitionBy(has_margin).orderBy(order))
            )
            for name, order in sort_orders.items()
        }
    )


def discount_profit_trend(warehouse: Warehouse) -> DataFrame:
    """Return yearly mean profit and discount per category, with a trend label.

    This is the legacy definition: a year's mean profit is rounded to a whole number and compared
    with the mean, rounded to two decimal places, of the latest earlier year that has data.
    :func:`discount_profit_trend_intended` uses the same precision for both years.
    """
    year_window = Window.partitionBy("category").orderBy("order_year")
    means = _yearly_means(warehouse)
    trend = _trend_label(
        col("whole_profit") - lag("avg_profit").over(year_window),
        col("avg_discount_applied") - lag("avg_discount_applied").over(year_window),
        TREND_LABELS,
    )
    return means.select(
        "order_year",
        "category",
        col("whole_profit").cast("decimal(12,2)").alias("avg_profit"),
        "avg_discount_applied",
        trend,
    ).orderBy(asc_nulls_last("category"), "order_year")


def discount_profit_trend_intended(warehouse: Warehouse) -> DataFrame:
    """Return yearly mean profit and discount per category, with a year-over-year trend label."""
    prior_year_window = (
        Window.partitionBy("category").orderBy("order_year").rangeBetween(-1, -1)
    )
    mean_cols = ("avg_profit", "avg_discount_applied")
    changes = (col(name) - F.max(name).over(prior_year_window) for name in mean_cols)
    trend = _trend_label(*changes, CORRECTED_TREND_LABELS)
    return _yearly_means(warehouse).select("order_year", "category", *mean_cols, trend)


def discount_margin_correlation(warehouse: Warehouse) -> DataFrame:
    """Return the mean line discount and margin per category, and their Pearson correlation."""
    moments = margin_moments(warehouse, "category")
    stddev_product = sqrt("discount_variance") * sqrt("margin_variance")
    coefficient = greatest(
        lit(-1.0), least(lit(1.0), col("covariance") / stddev_product)
    )
    correlation = when(stddev_product > 0, coefficient).alias("correlation")
    return moments.select(
        "category", "line_count", "avg_discount", "avg_margin", correlation
    )


def margin_moments(warehouse: Warehouse, *group_cols: str) -> DataFrame:
    """Compute means, variances and covariance of discount and margin for lines with positive sales.

    The variance of a constant is set to exactly 0 to avoid floating-point summation error.
    """
    valid_lines = warehouse.fact.filter(col("sales") > 0).dropna(
        subset=["discount", "profit"]
    )
    # Scale to integers, which are exact as doubles, so that equal ratios give identical margins.
    profit, sales = (
        (col(name) * 10_000).cast("double") for name in ("profit", "sales")
    )
    lines = lookup_join(valid_lines, warehouse.attributes(*group_cols)).select(
        *group_cols, col("discount").cast("double"), (profit / sales).alias("margin")
    )
    moments = {"line_count": count("*"), "covariance": covar_pop("discount", "margin")}
    for name in ("discount", "margin"):
        moments[f"avg_{name}"] = avg(name)
        has_variance = F.min(name) < F.max(name)
        moments[f"{name}_variance"] = when(has_variance, var_pop(name)).otherwise(0.0)
    return lines.groupBy(*group_cols).agg(*alias_columns(moments))


def product_sales_pareto(warehouse: Warehouse) -> DataFrame:
    """Rank products with positive sales, highest first, with cumulative share and ABC class."""
    sales = warehouse.fact.groupBy("product_key").agg(
        F.sum("sales").cast(SALES_TOTAL_TYPE).alias("total_sales")
    )
    positive_sales = sales.filter(col("total_sales") > 0).join(
        warehouse.product, "product_key"
    )
    ranked = with_global_positions(
        positive_sales.select("product_id", "total_sales"),
        [desc("total_sales"), "product_id"],
        running="total_sales",
    )
    running_total = col("running_total")
    grand_total = col("list_total")
    prior_total = running_total - col("total_sales")
    classes = {
        name: prior_total * 100 < grand_total * limit
        for name, limit in ABC_LIMITS.items()
    }
    return ranked.select(
        "product_id",
        "total_sales",
        col("position").alias("sales_position"),
        percent(running_total, grand_total, places=4, digits=7).alias("cumulative_pct"),
        first_matching_label(classes, default="C").alias("abc_class"),
    )


def _yearly_means(warehouse: Warehouse) -> DataFrame:
    totals = aggregate_fact(
        warehouse, ["order_year", "category"], sum_and_count_aggs("profit", "discount")
    )

    def rounded_mean(name: str, scale: int, precision: int) -> Column:
        return rounded_ratio(col(f"{name}_sum"), col(f"{name}_count"), scale, precision)

    return totals.select(
        "order_year",
        "category",
        rounded_mean("profit", 0, 10).alias("whole_profit"),
        rounded_mean("profit", 2, 12).alias("avg_profit"),
        rounded_mean("discount", 3, 6).alias("avg_discount_applied"),
    )


def _trend_label(
    profit_change: Column, discount_change: Column, labels: Mapping[tuple, str]
) -> Column:
    profit_sign = signum(profit_change)
    discount_sign = signum(discount_change)
    cases = {
        label: (profit_sign == p) & (discount_sign == d)
        for (p, d), label in labels.items()
    }
    return first_matching_label(cases, default=NO_TREND).alias(
        "yearly_profit_discount_trend"
    )
