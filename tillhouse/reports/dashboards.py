"""Tables for BI tools: a denormalized extract, a sales cube and daily time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    year,
)

from tillhouse.functions.amounts import SALES_TOTAL_TYPE, zero_if_null
from tillhouse.operators.frames import is_small, materialize, alias_columns, union_all
from tillhouse.operators.joins import lookup_join, aggregate_star_join
from tillhouse.operators.ordering import fill_gaps
from tillhouse.reports.measures import cast_totals, sales_and_profit_sums
from tillhouse.sources.schemas import AMOUNT_TYPES, DATE_COLUMNS, LINE_KEY
from tillhouse.warehouse.star import Warehouse

EXTRACT_ATTRIBUTES = (
    "market",
    "region",
    "country",
    "state",
    "city",
    "product_id",
    "product_name",
    "category",
    "sub_category",
    "customer_id",
    "customer_name",
)
# Cube axes, each with the bit it sets in the ``rolled_up`` grouping ID when it is rolled up.
CUBE_AXES = {"market": 4, "category": 2, "order_year": 1}


def wide_lines(warehouse: Warehouse) -> DataFrame:
    """Denormalize fact lines with their dimension attributes, which are null for unmatched keys."""
    order_date_cols = ("order_date_key", "order_year", "order_quarter")
    ship_date_cols = ("ship_date_key", "shipped_on_weekend")
    dimensions = {
        **warehouse.attributes(*EXTRACT_ATTRIBUTES),
        "order_date_key": warehouse.calendar.select("date_key", "year", "quarter").toDF(
            *order_date_cols
        ),
        "ship_date_key": warehouse.calendar.select("date_key", "is_weekend").toDF(
            *ship_date_cols
        ),
    }
    fact_cols = (
        "fact_key",
        *LINE_KEY,
        *DATE_COLUMNS,
        "ship_mode",
        "quantity",
        *AMOUNT_TYPES,
    )
    lines = lookup_join(warehouse.fact, dimensions, "left")
    return lines.select(
        *fact_cols, *EXTRACT_ATTRIBUTES, *order_date_cols[1:], *ship_date_cols[1:]
    )


def sales_cube(warehouse: Warehouse) -> DataFrame:
    """Build a market/category/year cube of totals and exact distinct order and customer counts.

    ``cube`` with two distinct counts would shuffle 24 copies of each line. Instead, each order
    and each customer is reduced to the set of cube cells it appears in. Identical sets are
    counted, and only the distinct sets are expanded into subtotals.
    """
    dimensions = warehouse.attributes("market", "category")
    lines = lookup_join(warehouse.lines, dimensions).select(
        *CUBE_AXES, "order_id", "customer_key", "sales", "profit"
    )
    if not all(map(is_small, dimensions.values())):
        # The lines are read three times, so materialize them to run the shuffle join only once.
        lines = materialize(lines)
    cell = struct(*CUBE_AXES)

    def partial_distinct_counts(key_col: str, count_col: str) -> DataFrame:
        cells = sort_array(collect_set(cell)).alias("cells")
        cell_set_counts = lines.groupBy(key_col).agg(cells).groupBy("cells").count()
        return cell_set_counts.select(
            _subtotals(col("cells")), col("count").alias(count_col)
        )

    sums = lines.groupBy(*CUBE_AXES).agg(
        count("*").alias("line_count"), *alias_columns(sales_and_profit_sums())
    )
    partial_aggs = (
        sums.select(_subtotals(array(cell)), "line_count", *sales_and_profit_sums()),
        partial_distinct_counts("order_id", "order_count"),
        partial_distinct_counts("customer_key", "customer_count"),
    )
    measure_cols = (
        "line_count",
        "order_count",
        "customer_count",
        *sales_and_profit_sums(),
    )
    groups = union_all(partial_aggs).groupBy("rolled_up", *CUBE_AXES)
    return cast_totals(groups.agg(*(F.sum(name).alias(name) for name in measure_cols)))


def daily_country_trend(warehouse: Warehouse, trailing_days: int = 28) -> DataFrame:
    """Return sales per country for every calendar day, with trailing and year-to-date totals."""
    calendar = warehouse.calendar.withColumn("day", unix_date("full_date"))
    dimensions = {
        **warehouse.attributes("country"),
        "order_date_key": calendar.select(
            col("date_key").alias("order_date_key"), "day"
        ),
    }
    measures = {"line_count": count("*"), "day_sales": F.sum(zero_if_null("sales"))}
    daily_sales = aggregate_star_join(
        warehouse.fact, dimensions, ["country", "day"], measures
    )
    bounds = calendar.agg(array(F.min("day"), F.max("day"))).scalar()
    gap_filled = fill_gaps(
        daily_sales, "country", "day", bounds[0], bounds[1], list(measures)
    )

    series = lookup_join(
        gap_filled, {"day": calendar.select("day", "full_date", "is_weekend")}
    )
    running_window = Window.partitionBy("country").orderBy("day")
    # Subtract running totals: Spark recomputes sliding frames per row, but not expanding ones.
    lagged_window = running_window.rangeBetween(
        Window.unboundedPreceding, -trailing_days
    )
    total = F.sum("day_sales")
    ytd_window = Window.partitionBy("country", year("full_date")).orderBy("day")
    sales = {
        "day_sales": col("day_sales"),
        f"trailing_{trailing_days}d_sales": total.over(running_window)
        - zero_if_null(total.over(lagged_window)),
        "ytd_sales": total.over(ytd_window),
    }
    return series.select(
        "country",
        "full_date",
        "is_weekend",
        "line_count",
        *(amount.cast(SALES_TOTAL_TYPE).alias(name) for name, amount in sales.items()),
    )


def yearly_control_totals(lines: DataFrame) -> DataFrame:
    """Compute control totals per ``order_year`` to reconcile a fact table copy with its source."""
    return cast_totals(
        lines.groupBy("order_year").agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            *alias_columns(sales_and_profit_sums()),
        )
    )


def _subtotals(cells: Column) -> Column:
    """Explode ``cells`` into one row per distinct cube group that contains any of them."""

    def build_groups(grouping_id: int) -> Column:
        def roll_up_cell(cell: Column) -> Column:
            grouped_flags = {
                axis: lit(grouping_id & bit == 0) for axis, bit in CUBE_AXES.items()
            }
            axes = {
                axis: when(is_grouped, cell[axis])
                for axis, is_grouped in grouped_flags.items()
            }
            return struct(lit(grouping_id).alias("rolled_up"), *alias_columns(axes))

        return array_distinct(transform(cells, roll_up_cell))

    return inline(concat(*map(build_groups, range(2 ** len(CUBE_AXES)))))
