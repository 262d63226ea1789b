"""Test that approximate jobs stay within their stated error bounds of the exact results."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.helpers import assert_matches_sql, query, collect_dicts, collect_tuples
from tillhouse.operators.frames import create_small_df
from tillhouse.quality.jobs import approx_dominant_values, approx_iqr_fences
from tillhouse.quality.profile import SKEW_PRONE_COLUMNS, dominant_values
from tillhouse.reports.jobs import approx_active_customers, approx_rfm_scores
from tillhouse.reports.segmentation import SCORES
from tillhouse.reports.sql import EXACT_ACTIVE_CUSTOMERS, RFM_SEGMENTS_INTENDED
from tillhouse.sources.schemas import AMOUNT_TYPES

# Only the large sample has enough rows for the sketches to start estimating.
parametrize_tables = pytest.mark.parametrize(
    "tables", ["large_sample", "awkward", "empty"], indirect=True
)


def assert_heavy_hitters(reported: list[tuple], values: list[str | None]) -> None:
    counts = Counter(value for value in values if value is not None)
    total = counts.total()
    required = {value for value, n in counts.items() if n >= 0.002 * total}
    assert required <= {value for value, *_ in reported}
    for value, estimate, value_count in reported:
        assert value_count == total and counts[value] >= 0.001 * total
        assert abs(estimate - counts[value]) <= 0.001 * total


@parametrize_tables
def test_dominant_values(spark, tables):
    actual = collect_tuples(approx_dominant_values(spark, tables))
    for name in SKEW_PRONE_COLUMNS:
        values = query(tables, f"SELECT {name} FROM order_lines")[name].to_pylist()
        assert_heavy_hitters([row[1:] for row in actual if row[0] == name], values)


def test_classifies_borderline_heavy_hitters_among_many_rare_values(spark):
    borderline_counts = {
        f"{label} {n}": count
        for label, count in (("in", 400), ("out", 199))
        for n in range(50)
    }
    values = list(Counter(borderline_counts).elements())
    values += [f"rare {n}" for n in range(200_000 - len(values))]
    random.Random(5).shuffle(values)
    df = create_small_df(spark, [(value,) for value in values], "city string")
    assert_heavy_hitters(
        [row[1:] for row in collect_tuples(dominant_values(df, ["city"]))], values
    )


@parametrize_tables
def test_iqr_fences(spark, tables):
    groups = defaultdict(list)
    for name in AMOUNT_TYPES:
        statement = (
            f"SELECT sub_category, {name} FROM order_lines WHERE isfinite({name})"
        )
        for sub_category, value in collect_tuples(query(tables, statement)):
            groups[sub_category, name].append(value)

    for sub_category, name, count, q1, q3, lower, upper in collect_tuples(
        approx_iqr_fences(spark, tables)
    ):
        values = sorted(groups.pop((sub_category, name)))
        assert count == len(values) and q1 <= q3
        for quantile, estimate in ((0.25, q1), (0.75, q3)):
            assert estimate >= values[math.floor((quantile - 0.01) * (count - 1))]
            assert estimate <= values[math.ceil((quantile + 0.01) * (count - 1))]
        assert (lower, upper) == pytest.approx(
            (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        )
    assert not groups


@parametrize_tables
def test_active_customers(spark, tables):
    estimated_rows = sorted(collect_tuples(approx_active_customers(spark, tables)))
    exact_rows = sorted(collect_tuples(query(tables, EXACT_ACTIVE_CUSTOMERS)))
    for estimate, exact in zip(estimated_rows, exact_rows, strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


@parametrize_tables
def test_rfm_scores(spark, tables):
    scored_df = approx_rfm_scores(spark, tables)
    assert_matches_sql(
        scored_df, tables, RFM_SEGMENTS_INTENDED, ignore=[*SCORES, "rfm_segment"]
    )
    customers = collect_dicts(scored_df)
    directions = (("recency_days", -1), ("order_count", 1), ("total_sales", 1))
    for name, (measure, sign) in zip(SCORES, directions, strict=True):
        ranked = sorted(
            (sign * customer[measure], customer[name]) for customer in customers
        )
        values = [value for value, _ in ranked]
        for (value, score), (next_value, next_score) in pairwise(ranked):
            assert score == next_score if value == next_value else score <= next_score
        for value, score in ranked:
            assert (bisect_left(values, value) - 1) / len(values) - 0.01 <= score / 5
            assert (bisect_right(values, value) + 1) / len(values) + 0.01 >= (
                score - 1
            ) / 5
