"""Date expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    floor,
    lit,
    make_date,
    substring,
    when,
    year,
)
from pyspark.sql.types import DateType

from tillhouse.functions.logic import first_matching_label

# Month numbers by season. The same mapping applies to all regions.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}


def parse_strict_date(text: Column) -> Column:
    """Parse a string's leading ``yyyy-MM-dd`` date, returning null if it is missing or invalid.

    A plain cast would also accept ``2024-7-4`` and year 0, so the format is validated first.
    """
    prefix = substring(text, 1, 10)
    return when(prefix.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d"), prefix.try_cast("date"))


def date_column(df: DataFrame, column_name: str) -> Column:
    """Return the column as a date, parsing it unless it already has ``DateType`` in ``df``."""
    column = col(column_name)
    return (
        column
        if df.schema[column_name].dataType == DateType()
        else parse_strict_date(column)
    )


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return (year(date) * 10_000 + F.month(date) * 100 + dayofmonth(date)).cast("bigint")


def month_index(date: Column | str) -> Column:
    """Return the months since January of year 0, so month differences are simple subtractions."""
    return year(date) * 12 + F.month(date) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))


def season(month: Column) -> Column:
    """Return the season for a month number, or null if it is outside 1 to 12."""
    return first_matching_label(
        {name: month.isin(*months) for name, months in SEASONS.items()}
    )
