"""Customer retention reports: inactivity, churn, cohorts and purchase intervals.

Lines are aggregated to customer-day or customer-month grain before any window or join by
customer. This limits skew: even a walk-in customer with a third of all lines has at most one
row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    max_by,
    shiftright,
    size,
    sort_array,
    trunc,
    unix_date,
    when,
    zip_with,
)

from tillhouse.functions.amounts import (
    PROFIT_TOTAL_TYPE,
    SALES_TOTAL_TYPE,
    zero_if_null,
    percent,
)
from tillhouse.functions.dates import month_index, month_start
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import fill_gaps
from tillhouse.reports.measures import (
    cast_totals,
    sales_and_profit_sums,
    join_known_customers,
)
from tillhouse.warehouse.star import Warehouse

# Legacy labels for the two counts. Despite its wording, the second counts active customers.
INACTIVE_LABEL = "Not active for last {months} months"
ACTIVE_LABEL = "active before the last {months} months"
# A buyer has churned after this many months without a purchase.
CHURN_MONTHS = 3


def inactive_customers(warehouse: Warehouse, months: int = 12) -> DataFrame:
    """Count buyers with and without a purchase in the last ``months`` months."""
    is_active = (col("last_order_date") >= add_months("today", -months)).alias(
        "is_active"
    )
    customers = join_known_customers(warehouse.customer_totals(), warehouse).select(
        is_active
    )
    counts = {
        INACTIVE_LABEL.format(months=months): count_if(~col("is_active")),
        ACTIVE_LABEL.format(months=months): count_if("is_active"),
    }
    return customers.agg(*alias_columns(counts)).unpivot(
        [], None, "churn_customer_count", "count"
    )


def inactive_customer_details(warehouse: Warehouse) -> DataFrame:
    """List customers inactive for over 12 months, with last-day and lifetime sales and profit."""
    daily_totals = warehouse.fact.groupBy("customer_key", "order_date").agg(
        *alias_columns(sales_and_profit_sums())
    )
    per_customer = daily_totals.groupBy("customer_key").agg(
        F.max("order_date").alias("last_order_date"),
        max_by("total_sales", "order_date").cast(SALES_TOTAL_TYPE).alias("last_sales"),
        max_by("total_profit", "order_date")
        .cast(PROFIT_TOTAL_TYPE)
        .alias("last_profit"),
        *(F.sum(name).alias(name) for name in sales_and_profit_sums()),
    )

    def is_inactive_for(months: int) -> Column:
        return col("last_order_date") < add_months("today", -months)

    with_as_of_date = cast_totals(per_customer).withColumn(
        "today", warehouse.last_order_date()
    )
    inactive = join_known_customers(
        with_as_of_date.filter(is_inactive_for(12)),
        warehouse,
        "customer_id",
        "customer_name",
    )
    return inactive.select(
        "customer_id",
        "customer_name",
        "last_order_date",
        is_inactive_for(24).alias("inactive_24_months"),
        "last_sales",
        "last_profit",
        *sales_and_profit_sums(),
    )


def monthly_churn(warehouse: Warehouse) -> DataFrame:
    """Return customer counts and churn rate per market and month of year, across all years.

    This is the legacy definition: all of a month's buyers count as churned if its month number
    is more than three below the calendar's maximum month number, and none otherwise.
    :func:`monthly_churn_intended` uses each customer's purchase history.
    """
    buyers = _monthly_buyers(warehouse, F.month("order_date"))
    counts = buyers.groupBy("market", col("month").alias("month_joined")).agg(
        count("*").alias("total_user_count")
    )
    max_month = warehouse.calendar.agg(F.max("month")).scalar()
    is_before_cutoff = col("month_joined") < max_month - CHURN_MONTHS
    churned = counts.withColumn(
        "churned_user_count",
        when(is_before_cutoff, col("total_user_count")).otherwise(0),
    )
    rate = percent(col("churned_user_count"), col("total_user_count"), digits=5)
    return churned.withColumn("monthly_churn_rate", rate)


def monthly_churn_intended(
    warehouse: Warehouse, churn_months: int = CHURN_MONTHS
) -> DataFrame:
    """Return customer churn per market and month.

    A buyer has churned if they make no purchase in that market in the next ``churn_months``
    months. The latest months are excluded because their observation window is incomplete.
    """
    next_purchase = lead("month").over(
        Window.partitionBy("customer_key", "market").orderBy("month")
    )
    is_retained = coalesce(next_purchase <= col("month") + churn_months, lit(False))
    buyers = _monthly_buyers(warehouse, month_index("order_date")).withColumn(
        "returns", is_retained
    )
    counts = buyers.groupBy("market", "month").agg(
        count("*").alias("active_customers"),
        count_if(~col("returns")).alias("churned_customers"),
    )
    rate = percent(col("churned_customers"), col("active_customers"), digits=5)
    with_as_of_date = counts.withColumn("today", warehouse.last_order_date())
    return with_as_of_date.filter(
        col("month") + churn_months <= month_index("today")
    ).select(
        "market",
        month_start(col("month")).alias("activity_month"),
        "active_customers",
        "churned_customers",
        rate.alias("churn_rate"),
    )


def cohort_customers(warehouse: Warehouse) -> DataFrame:
    """Count active customers per first-order cohort and activity month.

    ``cohort_month_index`` uses the legacy definition: whole years are counted from the cohort
    month to January of the purchase year, so for a March cohort, May of the next year is 2,
    not 14. :func:`cohort_retention` returns the actual month offsets.
    """
    cohort, month = col("cohort"), col("month")
    year_start = month - month % 12
    whole_years = ((year_start - cohort) / 12).cast("int")
    return (
        _aggregate_cohort_months(warehouse)
        .select(
            trunc(month_start(cohort), "year").alias("cohort_year"),
            month_start(cohort).alias("cohort_month"),
            ceil((year_start - cohort) / 12).cast("int").alias("cohort_year_index"),
            (whole_years * 12 + (month - cohort) % 12).alias("cohort_month_index"),
            col("active_customers").alias("customer_count"),
        )
        .orderBy("cohort_month")
    )


def cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Return the share of each first-order cohort that is active in each month since it began."""
    cohort_months = _aggregate_cohort_months(warehouse).withColumn(
        "today", warehouse.last_order_date()
    )
    retention_triangle = fill_gaps(
        cohort_months,
        key="cohort",
        step="month",
        first=col("cohort"),
        last=month_index("today"),
        zeros=["active_customers", "total_sales"],
    )
    # Every customer in a cohort is active in its first month, so the maximum is the cohort size.
    with_cohort_size = retention_triangle.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
    )
    return with_cohort_size.select(
        month_start(col("cohort")).alias("cohort_month"),
        (col("month") - col("cohort")).alias("month_offset"),
        "cohort_size",
        "active_customers",
        percent(col("active_customers"), col("cohort_size"), digits=5).alias(
            "retention_pct"
        ),
        col("total_sales").cast(SALES_TOTAL_TYPE),
    )


def repeat_purchase_gaps(warehouse: Warehouse) -> DataFrame:
    """Return purchase gap statistics and recency for customers who bought on multiple days."""
    # collect_set is safe here: its size is bounded by the calendar, and it aggregates partially.
    days = sort_array(collect_set(unix_date("order_date")))
    per_customer = warehouse.fact.groupBy("customer_key").agg(days.alias("days"))
    repeat_customers = join_known_customers(
        per_customer.filter(size("days") > 1), warehouse, "customer_id"
    )

    gap_count = size("days") - 1
    day_diffs = zip_with(
        F.slice("days", 2, gap_count), F.slice("days", 1, gap_count), lambda b, a: b - a
    )
    gaps = repeat_customers.withColumn("gaps", sort_array(day_diffs))
    middle_sum = get("gaps", shiftright(gap_count - 1, 1)) + get(
        "gaps", shiftright(gap_count, 1)
    )
    return gaps.select(
        "customer_id",
        size("days").cast("bigint").alias("purchase_days"),
        (middle_sum / 2).cast("decimal(9,1)").alias("median_gap_days"),
        array_max("gaps").alias("longest_gap_days"),
        (unix_date(warehouse.last_order_date()) - array_max("days")).alias(
            "silent_days"
        ),
    ).withColumn("is_overdue", col("silent_days") > col("longest_gap_days"))


def approx_active_customers(warehouse: Warehouse, precision: int = 14) -> DataFrame:
    """Estimate distinct buyers per market for each month and its trailing 12-month window.

    HyperLogLog sketches of 2 ** ``precision`` registers are built per month and merged for the
    trailing year, so no customer key is shuffled. The default has a standard error below 1%.
    """
    lines = lookup_join(warehouse.fact, warehouse.attributes("market"))
    monthly_sketches = lines.groupBy(
        "market", month_index("order_date").alias("month")
    ).agg(
        count("*").alias("line_count"),
        hll_sketch_agg("customer_key", precision).alias("buyers"),
    )
    trailing_window = Window.partitionBy("market").orderBy("month").rangeBetween(-11, 0)
    return monthly_sketches.select(
        "market",
        month_start(col("month")).alias("activity_month"),
        "line_count",
        hll_sketch_estimate("buyers").alias("month_customers"),
        hll_sketch_estimate(hll_union_agg("buyers").over(trailing_window)).alias(
            "trailing_12m_customers"
        ),
    )


def _monthly_buyers(warehouse: Warehouse, month: Column) -> DataFrame:
    """Return one row per known customer, market and ``month`` with a purchase."""
    lines = lookup_join(warehouse.fact, warehouse.attributes("market"))
    buyers = lines.select("customer_key", "market", month.alias("month")).distinct()
    return join_known_customers(buyers, warehouse)


def _aggregate_cohort_months(warehouse: Warehouse) -> DataFrame:
    """Aggregate active customers and sales by ``cohort`` and ``month``, both month indexes."""
    monthly_sales = warehouse.fact.groupBy(
        "customer_key", month_index("order_date").alias("month")
    ).agg(F.sum("sales").alias("sales"))
    first_month = F.min("month").over(Window.partitionBy("customer_key"))
    return (
        join_known_customers(monthly_sales, warehouse)
        .withColumn("cohort", first_month)
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("active_customers"),
            zero_if_null(F.sum("sales")).alias("total_sales"),
        )
    )
