"""Row-level validation rules for source order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnotnull, isnull, when

from tillhouse.functions.amounts import finite_or_null, zero_if_null, percent
from tillhouse.functions.dates import date_column
from tillhouse.functions.logic import any_of
from tillhouse.quality.tallies import count_by_condition
from tillhouse.sources.schemas import DATE_COLUMNS, LOCATION_COLUMNS

REQUIRED_COLUMNS = (
    "order_id",
    *DATE_COLUMNS,
    "customer_id",
    *LOCATION_COLUMNS,
    "product_id",
    "product_name",
)


def invalid_entries(lines: DataFrame) -> DataFrame:
    """Count lines with a negative quantity, a ship date before the order date or an unparseable date."""
    order_date, ship_date = (date_column(lines, name) for name in DATE_COLUMNS)
    rules = {
        "negative_quantity": col("quantity") < 0,
        "negative_delivery_time": ship_date < order_date,
        **{
            f"unreadable_{name}": _is_unparseable_date(lines, name)
            for name in DATE_COLUMNS
        },
    }
    counts = count_by_condition(lines, rules, "rule", "violation_count")
    return counts.select("rule", "violation_count", "row_count")


def unreadable_dates(lines: DataFrame) -> DataFrame:
    """Return lines with an unparseable date string, which staging will convert to null."""
    has_unparseable_date = any_of(
        _is_unparseable_date(lines, name) for name in DATE_COLUMNS
    )
    return lines.filter(has_unparseable_date).select(
        "row_id", "order_id", *DATE_COLUMNS
    )


def negative_profit(lines: DataFrame) -> DataFrame:
    """Return the count, percentage and total loss of lines with negative profit.

    Lines with a null or non-finite profit are excluded.
    """
    profit = finite_or_null(col("profit"))
    loss = when(profit < 0, profit)
    return lines.agg(
        count(profit).alias("line_count"),
        count(loss).alias("loss_line_count"),
        percent(count(loss), count(profit), digits=5).alias("loss_pct"),
        zero_if_null(F.sum(loss)).alias("total_loss"),
    )


def find_missing_required(
    lines: DataFrame, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return lines with nulls in required columns, along with the names of those columns."""
    incomplete = lines.filter(any_of(map(isnull, required_columns)))
    return incomplete.select(
        "row_id",
        "order_id",
        null_column_names(required_columns).alias("missing_columns"),
        sum(isnull(name).cast("int") for name in required_columns).alias(
            "missing_count"
        ),
    )


def null_column_names(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the ``columns`` that are null in a row, in the given order."""
    return concat_ws(",", *(when(isnull(name), name) for name in columns))


def _is_unparseable_date(lines: DataFrame, name: str) -> Column:
    return isnotnull(name) & date_column(lines, name).isNull()
