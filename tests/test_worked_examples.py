"""Tests for the legacy reports' non-standard definitions, using hand-calculated values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests import made_up
from tests.helpers import collect_tuples
from tillhouse.reports import customers, markets, products, segmentation
from tillhouse.warehouse.star import Warehouse


@pytest.fixture
def warehouse_with(spark, tmp_path):
    def make_warehouse(*lines: tuple[date, dict]) -> Warehouse:
        tables = {
            "wh_fact": [
                made_up.make_fact_line(key, day, **overrides)
                for key, (day, overrides) in enumerate(lines)
            ],
            "wh_location": [
                made_up.location(key, country=f"Land {key}") for key in range(1, 5)
            ],
            "wh_product": [made_up.product(1)],
            "wh_customer": [made_up.customer(key) for key in range(1, 6)],
            "wh_date": [made_up.make_date_row(date(2020, 12, 1))],
        }
        return Warehouse.open(spark, made_up.write_tables(tmp_path, tables))

    return make_warehouse


def sold(
    year: int, sales: int | str, profit: int | str, **overrides
) -> tuple[date, dict]:
    return date(year, 6, 1), {"sales": sales, "profit": profit, **overrides}


def make_purchase(customer_key: int, *date_parts: int) -> tuple[date, dict]:
    return date(*date_parts), {"customer_key": customer_key}


def test_yoy_growth_compares_with_year_of_next_lower_value(warehouse_with):
    lines = (
        sold(2020, 200, 10),
        sold(2021, 100, 20),
        sold(2022, 300, 25),
        sold(2023, 150, 50),
    )
    # 2021 has the lowest sales and 2020 the lowest profit, so both years are excluded.
    assert sorted(
        collect_tuples(markets.yoy_growth_by_market(warehouse_with(*lines)))
    ) == [
        ("North", 2022, 50, 25, "Positive Profit Margin Year"),
        ("North", 2023, 50, 100, "High Profit Margin Year"),
    ]


def test_contributions_use_grand_total_and_rank_after_rounding(warehouse_with):
    warehouse = warehouse_with(
        sold(2020, "200.01", 30, location_key=1),
        sold(2020, "199.99", 15, location_key=2),
        sold(2020, 100, 5, location_key=3),
        sold(2021, 500, 50, location_key=1),
    )
    assert sorted(collect_tuples(markets.country_contribution(warehouse, top=2))) == [
        (2020, "Land 1", 20, 30, 1, 1),
        (2020, "Land 2", 20, 15, 1, 2),
        (2021, "Land 1", 50, 50, 1, 1),
    ]


def test_profit_trend_compares_integer_mean_with_prior_year_decimal_mean(
    warehouse_with,
):
    warehouse = warehouse_with(
        sold(2020, 1, "10.20", discount="0.1"),
        sold(2021, 1, "10.40", discount="0.2"),
        sold(2023, 1, "10.50", discount="0.1"),
    )
    # Profit rises in 2021, but its rounded mean of 10 is below the prior year's 10.20.
    assert collect_tuples(
        products.discount_profit_trend(warehouse).drop("category")
    ) == [
        (2020, 10, Decimal("0.10"), "unknown"),
        (2021, 10, Decimal("0.20"), "profit dropped but discount increased"),
        (2023, 11, Decimal("0.10"), "profit incresed while discount dropped"),
    ]


def test_rfm_champions_are_most_recent_with_lowest_frequency_and_spend(warehouse_with):
    # Customer n has n lines with sales of 10 each, dated n - 1 days before the latest order.
    lines = (make_purchase(n, 2023, 6, 10 - n) for n in range(1, 6) for _ in range(n))
    warehouse = warehouse_with(*lines)
    assert sorted(collect_tuples(segmentation.rfm_scores(warehouse))) == [
        (f"C{n}", n - 1, n, 10 * n, 6 - n, 6 - n, 6 - n) for n in range(1, 6)
    ]
    assert sorted(collect_tuples(segmentation.rfm_segment_summary(warehouse))) == [
        ("About to Sleep", 2, 3.5, 4.5, 45),
        ("Champions", 2, 0.5, 1.5, 15),
        ("Need Attention", 1, 2, 3, 30),
    ]


def test_twelve_month_cutoff_is_inclusive_and_clamped_to_month_end(warehouse_with):
    lines = (
        make_purchase(1, 2024, 2, 29),
        make_purchase(2, 2023, 2, 28),
        make_purchase(3, 2023, 2, 27),
    )
    assert dict(
        collect_tuples(customers.inactive_customers(warehouse_with(*lines)))
    ) == {
        "Not active for last 12 months": 1,
        "active before the last 12 months": 2,
    }


def test_churn_groups_by_month_number_ignoring_year(warehouse_with):
    august_lines = (
        make_purchase(2, 2023, 8, 1),
        make_purchase(2, 2022, 8, 1),
        make_purchase(3, 2021, 8, 1),
    )
    lines = make_purchase(1, 2020, 9, 1), *august_lines
    assert sorted(collect_tuples(customers.monthly_churn(warehouse_with(*lines)))) == [
        ("North", 8, 2, 2, 100),
        ("North", 9, 1, 0, 0),
    ]


def test_cohort_month_index_can_undercount_by_twelve_months(warehouse_with):
    # These dates are 0, 10, 14 and 26 months after the first purchase.
    order_dates = (2021, 3, 5), (2022, 1, 5), (2022, 5, 5), (2023, 5, 5)
    cohorts_df = customers.cohort_customers(
        warehouse_with(*(make_purchase(1, *day) for day in order_dates))
    )
    indexes_df = cohorts_df.select("cohort_year_index", "cohort_month_index")
    assert sorted(collect_tuples(indexes_df)) == [(0, 0), (1, 2), (1, 10), (2, 14)]
