"""Test that loads avoid rescanning counted data without skipping checks or missing hot keys."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, when

from tests import made_up
from tests.helpers import (
    assert_matches_sql,
    simulate_large_data,
    collect_tuples,
    watch_plans,
    watch_reads,
)
from tests.made_up import make_fact_line, message, make_order_line
from tillhouse.plans import channels, refresh, sql, steps
from tillhouse.sources.store import Load, Snapshot
from tillhouse.warehouse.star import initialize_warehouse


@pytest.fixture(scope="module")
def nightly_load(spark, tmp_path_factory) -> tuple[list[tuple], list[str]]:
    """Return the row counts and read plans of a load with duplicates, null keys and no hot keys."""
    lines = [make_order_line(1), make_order_line(1), make_order_line(2, order_id="W1")]
    lines += [
        make_order_line(3, order_id=None),
        make_order_line(4, customer_id=None, product_id=None),
    ]
    # The short record is deliberately malformed test data.
    records = ["", made_up.to_csv_record(make_order_line(5)), "6,too short"]
    tables = {
        "wh_fact": [make_fact_line(1)],
        "order_lines": lines,
        "export_file": made_up.make_export_lines(records),
        "order_feed": [message(7), message(7), message(8, city=None)],
    }
    source = made_up.write_tables(tmp_path_factory.mktemp("nightly"), tables)
    with simulate_large_data(spark), watch_reads(spark) as plans:
        counts_df = channels.load_all_channels(spark, source)
    return collect_tuples(counts_df.select(channels.CHANNEL_COUNTS_SCHEMA.names)), plans


def test_channel_counts_include_duplicates_and_null_keys(nightly_load):
    assert sorted(nightly_load[0]) == [
        ("all", 11, 2, 1, 4, 4),
        ("export_file", 3, 1, 0, 1, 1),
        ("order_feed", 3, 1, 0, 1, 1),
        ("order_lines", 5, 0, 1, 2, 2),
    ]


@pytest.mark.parametrize(
    ("table", "times"),
    [("order_lines.parquet", 0), ("order_feed.parquet", 1), ("wh_fact/", 3)],
)
def test_sources_and_inserted_rows_are_not_counted_twice(nightly_load, table, times):
    count_plans = "\n".join(plan for plan in nightly_load[1] if "partial_count" in plan)
    assert len(re.findall(rf"FileScan parquet \[\] .*/{table}", count_plans)) == times


def test_classified_lines_are_not_sampled_for_hot_dimension_keys(nightly_load):
    assert not [
        plan for plan in nightly_load[1] if "Sample" in plan and "fate#" in plan
    ]


def test_hot_key_sampling_of_existing_orders_reads_only_high_line_numbers(nightly_load):
    sample_plans = [
        plan
        for plan in nightly_load[1]
        if "Sample" in plan and "wh_fact.parquet" in plan
    ]
    assert sample_plans and all(
        "GreaterThan(line_num," in plan for plan in sample_plans
    )


def test_null_checks_use_predicate_pushdown(nightly_load):
    null_check_plans = [plan for plan in nightly_load[1] if "null_count" in plan]
    assert null_check_plans and all(
        re.search(r"PushedFilters: \[(Or\()+IsNull", plan) for plan in null_check_plans
    )


def test_every_missing_value_is_reported(spark, tmp_path):
    customers = [made_up.customer(1), made_up.customer(2, customer_id=None)]
    tables = {
        "wh_customer": customers,
        "wh_fact": [make_fact_line(key) for key in (1, 2, 3)],
    }
    load = Load(spark, None, "test")
    initialize_warehouse(load, Snapshot(spark, made_up.write_tables(tmp_path, tables)))
    assert steps.check_dimension_constraints(load) == [
        "null_count in wh_customer.customer_id: 1"
    ]

    fact_df = load.read("wh_fact").withColumn("line_num", when(col("fact_key") == 1, 1))
    violations = steps.check_fact_constraints(
        load, load.write("new", lambda: fact_df), fact_df.limit(0)
    )
    assert [v for v in violations if "null" in v] == [
        "null_count in wh_fact.line_num: 2"
    ]


def test_joins_on_hot_dimension_keys_and_hot_existing_order_are_salted(
    spark, tmp_path, as_on_a_cluster
):
    existing_lines = [
        make_fact_line(key, order_id="GIANT", line_num=key) for key in range(1, 1101)
    ]
    lines = [make_order_line(row_id, product_id=f"P{row_id}") for row_id in range(30)]
    source = made_up.write_tables(
        tmp_path, {"wh_fact": existing_lines, "order_lines": lines}
    )
    with watch_plans() as plans, watch_reads(spark) as read_plans:
        summary_df = refresh.refresh_warehouse(spark, source)
    assert_matches_sql(summary_df, source, sql.REFRESH_SUMMARY)
    salted_keys = re.findall(r"Join \[(\w+)#\d+, _salt", "\n".join(plans))
    assert set(salted_keys) == {"customer_id", "order_id", "order_date", "ship_date"}
    assert not [plan for plan in read_plans if "Sample" in plan and "fate#" in plan]
