"""Customer churn and spend prediction over a one-year horizon.

Both models are trained on point-in-time customer snapshots labelled with the following twelve
months, and then score the snapshots taken twelve months later. The jobs hold out the warehouse's
last year and return its actuals alongside the predictions for evaluation.

With less than two years of training history, the first half supplies the features and the second
the labels. Features are normalised by the horizon, so a model trained on a shorter one transfers
to a year. With less than two months, a warning is logged and the saved model has ``is_trained``
set to false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    months_between,
    try_divide,
    when,
)

from tillhouse.functions.amounts import SALES_TOTAL_TYPE, zero_if_null
from tillhouse.models import logistic
from tillhouse.operators.frames import materialize
from tillhouse.reports.measures import join_known_customers
from tillhouse.sources.store import Snapshot
from tillhouse.warehouse.star import Warehouse, open_derived_load

HORIZON_MONTHS = 12
CHURN_MODEL = "churn_model"
VALUE_MODEL = "value_model"
CHURN_FEATURES = ("recent_purchases", "purchase_rate", "missed_purchases")
# Smoothing priors for per-customer rates: days without a purchase (per year of horizon) and order
# lines of average value. They keep a new customer's single large order from skewing the estimate.
PRIOR_DAYS = 180
PRIOR_LINES = 20


def predict_customer_churn(
    spark: SparkSession, warehouse_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save a churn model, and return predictions and actuals for the holdout year."""
    load, warehouse = open_derived_load(spark, warehouse_dir, model_dir, "churn-model")
    train_df, test_df = _train_test_split(warehouse)
    load.write(CHURN_MODEL, lambda: train_churn_model(train_df))
    load.commit()
    probability = churn_probability(load).alias("churn_probability")
    return test_df.select("customer_id", "recency_days", "churned", probability)


def predict_customer_value(
    spark: SparkSession, warehouse_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save a value model, and return predictions and actuals for the holdout year."""
    load, warehouse = open_derived_load(spark, warehouse_dir, model_dir, "value-model")
    train_df, test_df = _train_test_split(warehouse)
    load.write(CHURN_MODEL, lambda: train_churn_model(train_df))
    load.write(
        VALUE_MODEL, lambda: train_value_model(train_df, churn_probability(load))
    )
    load.commit()
    predicted_sales = expected_sales(load).alias("predicted_sales")
    return test_df.select("customer_id", "prior_sales", "actual_sales", predicted_sales)


def build_customer_snapshots(
    warehouse: Warehouse, as_of_date: Column, horizon_months: int = HORIZON_MONTHS
) -> DataFrame:
    """Build features and labels for each customer with a purchase on or before ``as_of_date``.

    Only the labels, ``churned`` and ``actual_sales``, use data from the next ``horizon_months``.
    """
    order_date = col("order_date")
    is_past = order_date <= col("day")
    is_recent = is_past & (order_date > add_months("day", -horizon_months))
    daily_totals = (
        warehouse.fact.withColumn("day", as_of_date)
        .filter(order_date <= add_months("day", horizon_months))
        .groupBy("customer_key", "day", "order_date")
        .agg(count("*").alias("lines"), F.sum("sales").alias("sales"))
    )

    def sum_if(col_name: str, condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col(col_name))))

    days_since_order = when(is_past, datediff("day", order_date))
    snapshots = daily_totals.groupBy("customer_key").agg(
        F.min(days_since_order).alias("recency_days"),
        F.max(days_since_order).alias("tenure_days"),
        count_if(is_past).alias("purchase_days"),
        count_if(is_recent).alias("recent_days"),
        sum_if("lines", is_past).alias("lines"),
        sum_if("lines", is_recent).alias("recent_lines"),
        greatest(sum_if("sales", is_past), lit(0))
        .cast("double")
        .alias("lifetime_sales"),
        sum_if("sales", is_recent).cast(SALES_TOTAL_TYPE).alias("prior_sales"),
        sum_if("sales", ~is_past).cast(SALES_TOTAL_TYPE).alias("actual_sales"),
        bool_and(is_past).alias("churned"),
    )
    active_days = col("tenure_days") - col("recency_days")
    years = lit(horizon_months / 12)
    purchase_rate = (col("purchase_days") + 1) / (active_days + PRIOR_DAYS * years)
    features = (
        log1p("recent_days"),
        log(purchase_rate * years),
        log1p(purchase_rate * col("recency_days")),
    )
    known_customers = join_known_customers(
        snapshots.filter(col("lines") > 0), warehouse, "customer_id"
    )
    return known_customers.withColumns(
        dict(zip(CHURN_FEATURES, features, strict=True), horizon_years=years)
    )


def train_churn_model(snapshots: DataFrame) -> DataFrame:
    """Fit a logistic regression of churn on purchase frequency and missed purchases."""
    return logistic.fit(snapshots, CHURN_FEATURES, "churned", weight=lit(1))


def churn_probability(model: Snapshot) -> Column:
    """Return the saved model's churn probability for rows of :func:`build_customer_snapshots`."""
    return logistic.probability(model.read(CHURN_MODEL))


def train_value_model(snapshots: DataFrame, churn_prob: Column) -> DataFrame:
    """Fit the mean line value and a factor that calibrates total predicted sales to actuals.

    For horizons under a year the factor partly reflects seasonality, so it is shrunk toward 1.
    """
    mean_line_value = (
        snapshots.agg(try_divide(F.sum("lifetime_sales"), F.sum("lines"))).first()[0]
        or 0.0
    )
    actual_total = greatest(F.sum("actual_sales").cast("double"), lit(0.0))
    ratio = try_divide(
        actual_total, F.sum((1 - churn_prob) * _run_rate(mean_line_value))
    )
    calibration_factor = F.pow(ratio, F.max("horizon_years"))
    return snapshots.agg(
        lit(mean_line_value).alias("line_value"),
        coalesce(calibration_factor, lit(1.0)).alias("factor"),
        isnotnull(calibration_factor).alias("is_trained"),
    )


def expected_sales(model: Snapshot) -> Column:
    """Predict sales from the saved model: retention probability times the calibrated run rate."""
    mean_line_value, calibration_factor, _ = model.read(VALUE_MODEL).first()
    return (
        calibration_factor * (1 - churn_probability(model)) * _run_rate(mean_line_value)
    )


def _run_rate(mean_line_value: float) -> Column:
    """Project horizon sales as expected lines (recent ones weighted double) times line value."""
    tenure = col("tenure_days")
    line_count = col("lines")
    years = col("horizon_years")
    observed_days = tenure + least(tenure, 365 * years) + PRIOR_DAYS * years
    expected_lines = (
        (line_count + col("recent_lines") + 1) * 365 * years / observed_days
    )
    smoothed_line_value = (col("lifetime_sales") + PRIOR_LINES * mean_line_value) / (
        line_count + PRIOR_LINES
    )
    return expected_lines * smoothed_line_value


def _train_test_split(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return training and test snapshots, split at a cutoff one year before the last order.

    The training horizon ends at the cutoff, and the test snapshots are taken as of that date.
    """
    cutoff = add_months(F.max("order_date"), -HORIZON_MONTHS)
    months_to_cutoff = F.round(months_between(cutoff, F.min("order_date"))).cast("int")
    cutoff_date, history_months = warehouse.fact.agg(cutoff, months_to_cutoff).first()
    horizon_months = min(max(history_months or 0, 0) // 2, HORIZON_MONTHS)
    as_of_date = lit(cutoff_date).cast("date")
    train_df = build_customer_snapshots(
        warehouse, add_months(as_of_date, -horizon_months), horizon_months
    )
    return materialize(
        train_df.filter(lit(horizon_months > 0))
    ), build_customer_snapshots(warehouse, as_of_date)
