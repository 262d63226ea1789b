"""Monthly sales forecasts per market, based on level, trend and seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    isnotnull,
    lag,
    regr_avgx,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from tillhouse.functions.amounts import SALES_TOTAL_TYPE, zero_if_null
from tillhouse.functions.dates import month_index, month_start
from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import aggregate_star_join
from tillhouse.operators.ordering import fill_gaps
from tillhouse.warehouse.star import Warehouse

TEST_MONTHS = 12
# On a short history seasonality can be mistaken for trend, so the slope is shrunk: to 50% with
# this many months of history, and to 89% with twice as many.
HALF_TREND_MONTHS = 12
# Prior weight, in market-months, for smoothing each seasonal factor toward 1 (no seasonality).
PRIOR_MARKET_MONTHS = 1


def forecast_monthly_sales(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Forecast each market's last twelve months from earlier data, alongside the actual sales.

    Order lines are aggregated to one row per market and month before fitting.
    """
    series = _build_monthly_series(Warehouse.open(spark, warehouse_dir))
    is_test = col("month") > col("last_month") - TEST_MONTHS
    history = series.withColumn("known", when(~is_test, col("sales").cast("double")))
    prior_year_sales = lag("sales", 12, 0).over(
        Window.partitionBy("market").orderBy("month")
    )
    forecast = with_forecast(history).withColumn("year_before", prior_year_sales)
    return forecast.filter(is_test & isnotnull("forecast")).select(
        "market",
        month_start(col("month")).alias("sales_month"),
        col("sales").cast(SALES_TOTAL_TYPE).alias("actual_sales"),
        col("year_before").cast(SALES_TOTAL_TYPE).alias("year_before_sales"),
        col("forecast").alias("forecast_sales"),
    )


def with_forecast(series: DataFrame) -> DataFrame:
    """Add a ``forecast`` for every (``market``, ``month``), fitted on non-null ``known`` values.

    Each market has its own linear trend, fitted to its seasonally adjusted sales.
    Seasonal factors are pooled across markets, which stabilises them for small markets.
    """
    with_trend = series.withColumn("trend", _trend_line(col("known")))
    season_window = Window.partitionBy(col("month") % 12)
    fitted = when(isnotnull("known"), col("trend"))
    prior = avg(fitted).over(season_window) * PRIOR_MARKET_MONTHS
    seasonal_factor = try_divide(
        F.sum("known").over(season_window) + prior,
        F.sum(fitted).over(season_window) + prior,
    )
    with_seasonality = with_trend.withColumn(
        "season", when(seasonal_factor > 0, seasonal_factor).otherwise(1.0)
    )
    level = _trend_line(col("known") / col("season"))
    return with_seasonality.withColumn("forecast", level * col("season")).drop(
        "trend", "season"
    )


def _trend_line(values: Column) -> Column:
    """Fit a ridge regression trend per market, clipped at 0. Null if all ``values`` are null."""
    market_window = Window.partitionBy("market")
    month = col("month")
    ridge_penalty = HALF_TREND_MONTHS * (HALF_TREND_MONTHS**2 - 1) / 12
    penalised_sxx = regr_sxx(values, month).over(market_window) + ridge_penalty
    slope = regr_sxy(values, month).over(market_window) / penalised_sxx
    trend = avg(values).over(market_window) + slope * (
        month - regr_avgx(values, month).over(market_window)
    )
    return when(trend < 0, 0.0).otherwise(trend)


def _build_monthly_series(warehouse: Warehouse) -> DataFrame:
    """Build each market's zero-filled sales series, from its first month to the global last month."""
    lines = warehouse.fact.withColumn("month", month_index("order_date"))
    aggregates = {"sales": F.sum(zero_if_null("sales"))}
    monthly_sales = materialize(
        aggregate_star_join(
            lines, warehouse.attributes("market"), ["market", "month"], aggregates
        )
    )
    with_last_month = monthly_sales.withColumn(
        "last_month", monthly_sales.agg(F.max("month")).scalar()
    )
    return fill_gaps(
        with_last_month,
        "market",
        "month",
        col("month"),
        col("last_month"),
        zeros=["sales"],
    )
