"""Test column expressions against pure-Python reference parsers and exact arithmetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.helpers import collect_tuples
from tillhouse.functions.amounts import overflows, rounded_ratio
from tillhouse.functions.dates import (
    month_index,
    month_start,
    season,
    parse_strict_date,
)
from tillhouse.functions.records import parse_field, detect_record_error, split_record
from tillhouse.functions.segments import segment
from tillhouse.operators.frames import alias_columns, create_small_df
from tillhouse.sources.schemas import AMOUNT_TYPES, DOUBLE, INT, LONG, TEXT

TYPES = (LONG, TEXT, INT, DOUBLE, TEXT)


def evaluate(spark, expression, values, sql_type: str) -> dict:
    """Evaluate an expression over the ``value`` column and map each input to its result."""
    df = create_small_df(spark, [(value,) for value in values], f"value {sql_type}")
    return dict(collect_tuples(df.select("value", expression.alias("result"))))


def reference_split_record(record: str) -> list[str] | None:
    """Split a CSV record into unquoted fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in record:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare"
    return None if state == "quoted" else fields


def value_of(text: str, data_type):
    if text == "" or data_type == TEXT:
        return text or None
    parts = text.removeprefix("-").split(".", data_type == DOUBLE)
    if not all(part.isascii() and part.isdigit() for part in parts):
        raise ValueError(text)
    if data_type == DOUBLE:
        return float(text)
    limit = 2**31 if data_type == INT else 2**63
    if not -limit <= int(text) < limit:
        raise ValueError(text)
    return int(text)


def reference_parse_record(record: str) -> str | tuple:
    """Return a record's parsed values, or its error code if it is malformed."""
    fields = reference_split_record(record)
    if fields is None or len(fields) != len(TYPES):
        return "bad_quotes" if fields is None else "field_count"
    try:
        return tuple(map(value_of, fields, TYPES))
    except ValueError:
        return "bad_number"


def random_records(count: int) -> set[str]:
    """Generate synthetic records with integers near the type limits, corrupting about half."""
    rng = random.Random(3)

    def random_integer_field(bits: int) -> str:
        magnitude = 2**bits + rng.randint(-9, 3) * 10 ** rng.choice(
            (0, rng.randrange(bits // 4))
        )
        return rng.choice(
            (
                "",
                "7",
                "-0",
                f"{magnitude}",
                f"-{magnitude}",
                f"000{magnitude}",
                f'"{magnitude}"',
                '""',
            )
        )

    def random_text_field() -> str:
        content = "".join(rng.choices('a,"\\ \n\0￿\U0001f600', k=rng.randrange(4)))
        needs_quotes = set(content) & set(',"') or rng.random() < 0.3
        return '"' + content.replace('"', '""') + '"' if needs_quotes else content

    records = set()
    while len(records) < count:
        amount = rng.choice(("", "1", "-0.50", '"2.675"'))
        record = ",".join(
            (
                random_integer_field(63),
                random_text_field(),
                random_integer_field(31),
                amount,
                random_text_field(),
            )
        )
        pos = rng.randrange(len(record))
        corrupted = (
            record[:pos] + rng.choice(',".-+e \n') + record[pos + rng.randrange(2) :]
        )
        records.add(rng.choice((record, corrupted)))
    return records


def test_record_validation_and_parsing_match_reference(spark):
    expected = {
        record: reference_parse_record(record) for record in random_records(6_000)
    }
    df = create_small_df(spark, [(record,) for record in expected], "record string")
    validated_df = df.withColumn("fault", detect_record_error(col("record"), TYPES))
    fields = split_record(col("record"))
    values = {
        f"field_{i}": parse_field(fields[i], data_type)
        for i, data_type in enumerate(TYPES)
    }
    valid_rows = collect_tuples(
        validated_df.filter("fault IS NULL").select("record", *alias_columns(values))
    )
    errors = dict(collect_tuples(validated_df.filter("fault IS NOT NULL")))

    assert {**errors, **{row[0]: row[1:] for row in valid_rows}} == expected
    assert len(valid_rows) > 1_000 and min(Counter(errors.values()).values()) > 100


def test_parse_strict_date_requires_valid_iso_date_prefix(spark):
    valid_dates = {
        "2024-02-29": date(2024, 2, 29),
        "2024-02-29 23:59:59+14:00": date(2024, 2, 29),
        "2024-01-0123": date(2024, 1, 1),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31x": date(9999, 12, 31),
    }
    invalid_dates = [
        "2023-02-29",
        "2024-7-4",
        "2024-07-4 ",
        " 2024-07-04",
        "0000-01-01",
        "2024",
        "",
        None,
    ]
    expected = {**valid_dates, **dict.fromkeys(invalid_dates)}
    assert (
        evaluate(spark, parse_strict_date(col("value")), expected, "string") == expected
    )


def test_month_index_round_trips_to_month_start(spark):
    days = [date(1, 1, 31), date(2023, 12, 31), date(2024, 1, 1), date(9999, 12, 2)]
    actual = evaluate(spark, month_start(month_index("value")), days, "date")
    assert actual == {day: day.replace(day=1) for day in days}


def test_season_maps_only_valid_months(spark):
    actual = evaluate(spark, season(col("value")), range(14), "int")
    march_to_november = [
        name for name in ("Spring", "Summer", "Fall") for _ in range(3)
    ]
    assert list(actual.values()) == [
        None,
        "Winter",
        "Winter",
        *march_to_november,
        "Winter",
        None,
    ]


@pytest.mark.parametrize("places", [0, 2, 4])
def test_ratio_is_rounded_once_half_away_from_zero(spark, places):
    # The large values give quotients just below a midpoint, which double rounding would round up.
    magnitudes = (
        "0",
        "1",
        "3",
        "8",
        "0.0001",
        "200",
        "20000",
        "49999999999999.9999",
        "10000000000000000",
    )
    numbers = [
        sign * Decimal(magnitude) for magnitude in magnitudes for sign in (1, -1)
    ]
    pairs_df = create_small_df(
        spark, list(product(numbers, numbers)), "a decimal(28,4), b decimal(28,4)"
    )
    ratios_df = pairs_df.withColumn("ratio", rounded_ratio(col("a"), col("b"), places))
    for a, b, ratio in collect_tuples(ratios_df):
        if b == 0:
            assert ratio is None
            continue
        exact = Fraction(a) / Fraction(b) * 10**places
        units = math.floor(abs(exact) + Fraction(1, 2))
        assert Fraction(ratio) * 10**places == (units if exact > 0 else -units)


@pytest.mark.parametrize("name", ["sales", "discount", "profit"])
def test_amount_overflows_if_its_repr_rounds_out_of_range(spark, name):
    decimal_type = AMOUNT_TYPES[name]
    limit = 10 ** (decimal_type.precision - decimal_type.scale)
    unit = Decimal(1).scaleb(-decimal_type.scale)
    boundary = float(limit - unit / 2)
    magnitudes = (
        math.nextafter(boundary, 0),
        boundary,
        math.nextafter(boundary, math.inf),
    )
    amounts = [sign * magnitude for magnitude in magnitudes for sign in (1, -1)]
    expected = {
        x: abs(Decimal(repr(x)).quantize(unit, ROUND_HALF_UP)) >= limit for x in amounts
    }
    assert (
        evaluate(spark, overflows(col("value"), decimal_type), amounts, "double")
        == expected
    )


def test_rfm_scores_map_to_first_matching_segment(spark):
    scores_df = create_small_df(
        spark, list(product(range(1, 6), repeat=3)), "r int, f int, m int"
    )
    assert dict(collect_tuples(scores_df.groupBy(segment("r", "f", "m")).count())) == {
        "Champions": 8,
        "Loyal Customers": 10,
        "Potential Loyalists": 12,
        "New Customers": 14,
        "Promising": 4,
        "Cannot Lose Them": 8,
        "At Risk": 10,
        "Big Spenders": 12,
        "Need Attention": 1,
        "About to Sleep": 18,
        "Others": 28,
    }
