"""Monetary arithmetic: non-finite values, decimal overflow and division without double rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, signum, when
from pyspark.sql.types import DecimalType

SALES_TOTAL_TYPE = DecimalType(28, 4)
PROFIT_TOTAL_TYPE = DecimalType(20, 2)


def finite_or_null(amount: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    # Spark orders NaN above infinity, so one comparison rules out all three.
    return when(F.abs(amount) < float("inf"), amount)


def overflows(amount: Column, target_type: DecimalType) -> Column:
    """Check whether a double's printed value overflows ``target_type`` after HALF_UP rounding.

    Comparing against the smallest value that rounds out of range avoids a cast to decimal.
    """
    limit = Decimal(10) ** (target_type.precision - target_type.scale) - Decimal(
        5
    ).scaleb(-target_type.scale - 1)
    return F.abs(amount) >= float(limit)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def rounded_ratio(
    numerator: Column, denominator: Column, places: int, digits: int = 28
) -> Column:
    """Return the exact quotient rounded half away from zero, or null if the denominator is zero.

    Spark rounds a decimal quotient to as few as six places, so rounding it again can cause a
    double-rounding error. Subtracting the remainder first makes the division exact.
    Both operands must be integers or decimals with a scale of at most six.
    """
    divisor = nullif(F.abs(denominator).cast("decimal(38,6)") * 2, lit(0))
    dividend = F.abs(numerator).cast("decimal(38,6)") * (2 * 10**places) + F.abs(
        denominator
    )
    unscaled = (dividend - dividend % divisor) / divisor
    sign = (signum(numerator) * signum(denominator)).cast("int")
    return (unscaled * sign / 10**places).cast(DecimalType(digits, places))


def percent(part: Column, total: Column, places: int = 2, digits: int = 28) -> Column:
    """Return ``part`` as a percentage of ``total``, computed with :func:`rounded_ratio`."""
    return rounded_ratio(part.cast("decimal(38,6)") * 100, total, places, digits)
