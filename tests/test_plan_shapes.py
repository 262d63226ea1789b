"""Check the reports' physical plans for scalability and verify their sort order."""

from __future__ import annotations

import re

import pytest

from tests.helpers import get_physical_plan, collect_tuples, watch_plans
from tillhouse.cli import find_jobs
from tillhouse.quality import jobs as quality
from tillhouse.reports import jobs as reports
from tillhouse.warehouse.star import Warehouse

REPORTS = find_jobs(["reports.jobs"])
# These jobs number rows using range partitioning, which broadcasts one row per partition.
RANGE_PARTITIONED_JOB_PATTERN = re.compile("rfm_|recency_|product_sales_pareto")


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_single_partition_bottlenecks_and_cross_joins(
    spark, awkward, as_on_a_cluster, name
):
    with watch_plans() as plans:
        plans.append(get_physical_plan(REPORTS[name](spark, awkward)))
    plan = "\n".join(plans)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert RANGE_PARTITIONED_JOB_PATTERN.match(name) or "Broadcast" not in plan
    # Only the partial results of a global aggregate may be shuffled to a single partition.
    for child_node in re.findall(r"Exchange SinglePartition.*\n\W*(.*)", plan):
        assert re.match(r"\w*Aggregate\(keys?=\[\]", child_node)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (
            reports.subcategory_rank,
            ["product_key sales profit", "product_key sub_category category"],
        ),
        (reports.delivery_time_by_mode, ["order_date ship_date ship_mode"]),
        (quality.dq_negative_profit, ["profit"]),
        (quality.dq_invalid_entries, ["order_date ship_date quantity"]),
    ],
)
def test_each_table_is_scanned_once_with_column_pruning(spark, sample, job, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(job(spark, sample))
    )
    assert [" ".join(re.findall(r"(\w+)#", scan)) for scan in scans] == columns


def test_small_dimension_is_broadcast(spark, sample):
    assert (
        get_physical_plan(reports.seasonal_sales(spark, sample)).count(
            "BroadcastHashJoin"
        )
        == 3
    )


def test_fact_is_aggregated_before_joining_large_dimension(
    spark, sample, as_on_a_cluster
):
    plan = get_physical_plan(reports.subcategory_rank(spark, sample))
    assert re.search(
        r"HashAggregate\(keys=\[product_key#\w+\], functions=\[partial_sum", plan
    )


def test_year_filter_is_pushed_down_to_fact_scan(spark, sample):
    plan = get_physical_plan(Warehouse.open(spark, sample).lines_of(2021))
    assert "GreaterThanOrEqual(order_date,2021-01-01)" in plan


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (reports.subcategory_rank, ["sales_rank", "profit_rank"]),
        (reports.discount_profit_trend, ["category", "order_year"]),
        (reports.top_country_subcategories, ["country", "profit_product_rnk"]),
        (reports.seasonal_sales, ["region", "season"]),
        (reports.rfm_segment_share, ["-customer_percentage"]),
        (reports.cohort_customers, ["cohort_month"]),
    ],
)
def test_report_is_sorted_with_nulls_last(spark, awkward, as_on_a_cluster, job, order):
    sort_keys = collect_tuples(job(spark, awkward).selectExpr(*order))
    assert sort_keys == sorted(
        sort_keys, key=lambda row: [(value is None, value) for value in row]
    )
