"""The date dimension."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofweek,
    lit,
    month,
    quarter,
    rpad,
    split,
    unix_date,
    year,
)

from tillhouse.functions.dates import date_column, date_key
from tillhouse.operators.frames import alias_columns
from tillhouse.sources.schemas import WH_DATE

# Month and day names are stored in lowercase English, right-padded with spaces to this width.
NAME_WIDTH = 9
MONTH_NAMES = "january february march april may june july august september october november december"
DAY_NAMES = "sunday monday tuesday wednesday thursday friday saturday"
DAYS_PER_TASK = 100_000


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range, in days since 1970-01-01. Empty if ``first`` is after ``last``."""

    first: int
    last: int

    @classmethod
    def of(cls, lines: DataFrame) -> DateRange:
        """Return the range from min order date to max ship date; empty if either is null."""
        return cls.between(
            lines, date_column(lines, "order_date"), date_column(lines, "ship_date")
        )

    @classmethod
    def between(cls, df: DataFrame, start: Column, end: Column) -> DateRange:
        """Return the range from min ``start`` to max ``end``; empty if either is null."""
        first, last = df.agg(unix_date(F.min(start)), unix_date(F.max(end))).first()
        return cls(0, -1) if first is None or last is None else cls(first, last)

    def within(self, other: DateRange) -> DateRange:
        """Return the intersection of the two ranges."""
        return DateRange(max(self.first, other.first), min(self.last, other.last))

    def holds(self, date_col: Column) -> Column:
        return unix_date(date_col).between(self.first, self.last)

    def days(self, spark: SparkSession) -> DataFrame:
        """Generate one dimension row per day. Four-digit years cap this at 3.7 million rows."""
        date_col = date_from_unix_date(col("id").cast("int"))
        num_partitions = max(self.last - self.first, 0) // DAYS_PER_TASK + 1
        epoch_days = spark.range(
            self.first, self.last + 1, numPartitions=num_partitions
        )
        dates = epoch_days.select(date_col.alias("full_date"))
        weekday = dayofweek("full_date") - 1
        return dates.select(
            *alias_columns(
                {
                    "date_key": date_key("full_date"),
                    "full_date": col("full_date"),
                    "year": year("full_date"),
                    "month": month("full_date"),
                    "quarter": quarter("full_date"),
                    "month_name": _get_padded_name(MONTH_NAMES, month("full_date") - 1),
                    "day_name": _get_padded_name(DAY_NAMES, weekday),
                    "day_of_week": weekday,
                    "is_weekend": weekday.isin(0, 6),
                }
            )
        )


def build_missing_date_rows(
    existing_dates: DataFrame, date_range: DateRange
) -> DataFrame:
    """Build the rows in the range whose key and date are both missing from ``existing_dates``."""
    dates = date_range.days(existing_dates.sparkSession)
    missing_dates = dates.join(existing_dates, "date_key", "left_anti").join(
        existing_dates, "full_date", "left_anti"
    )
    return missing_dates.select(WH_DATE.names)


def _get_padded_name(names: str, index: Column) -> Column:
    return rpad(split(lit(names), " ")[index], NAME_WIDTH, " ")
