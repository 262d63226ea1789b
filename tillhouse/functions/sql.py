"""Building blocks for the DuckDB statements in each package's ``sql`` module.

Those statements say what a job returns in the plainest way, with no regard for scale. The tests
run them on a second engine, over views named like the tables, and compare the results.
"""

from __future__ import annotations


def day(text: str) -> str:
    """The real ``yyyy-MM-dd`` day that a text starts with, or null."""
    return (
        f"if(regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001', "
        f"try_cast(left({text}, 10) AS DATE), NULL)"
    )


def day_key(date: str) -> str:
    return f"strftime({date}, '%Y%m%d')::BIGINT"


def finite_or_null(amount: str) -> str:
    return f"if(isfinite({amount}), {amount}, NULL)"


def double_to_decimal(amount: str, decimal: str) -> str:
    """A double as a decimal, by way of its shortest text; null if it does not fit."""
    return f"try_cast({amount}::VARCHAR AS {decimal})"


def ratio(numerator: str, denominator: str, places: int = 2, digits: int = 28) -> str:
    """A quotient rounded half away from zero in integer arithmetic; null for a zero divisor."""
    top, bottom = (
        f"(({x})::DECIMAL(38,6) * 1000000)::HUGEINT" for x in (numerator, denominator)
    )
    units = f"(2 * {10**places} * abs({top}) + abs({bottom})) // nullif(2 * abs({bottom}), 0)"
    signed = f"(sign({top}) * sign({bottom}) * ({units}))::DECIMAL(30,0)"
    return f"({signed} * {10**-places:.{places}f})::DECIMAL({digits},{places})"


def percent(part: str, whole: str, places: int = 2, digits: int = 28) -> str:
    return ratio(f"({part}) * 100", whole, places, digits)


def segment(digits: str) -> str:
    """The customer segment for a text of three score digits."""
    r, f, m = (f"({digits})[{at}]::INTEGER" for at in (1, 2, 3))
    return f"""CASE
        WHEN {r} >= 4 AND {f} >= 4 AND {m} >= 4 THEN 'Champions'
        WHEN {r} >= 3 AND {f} >= 4 AND {m} >= 3 THEN 'Loyal Customers'
        WHEN {r} >= 4 AND {f} IN (2, 3) AND {m} >= 3 THEN 'Potential Loyalists'
        WHEN {r} >= 4 AND {f} <= 2 THEN 'New Customers'
        WHEN {r} >= 4 AND {f} <= 3 AND {m} <= 3 THEN 'Promising'
        WHEN {r} <= 2 AND {f} >= 4 AND {m} >= 4 THEN 'Cannot Lose Them'
        WHEN {r} <= 2 AND {f} >= 3 AND {m} >= 3 THEN 'At Risk'
        WHEN {f} <= 2 AND {m} >= 4 THEN 'Big Spenders'
        WHEN {digits} = '333' THEN 'Need Attention'
        WHEN {r} <= 3 AND {f} <= 2 AND {m} <= 3 THEN 'About to Sleep'
        WHEN {digits} IS NOT NULL THEN 'Others' END"""
