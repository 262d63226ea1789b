"""Tests for small batches against a large warehouse, whose tables are filtered before joining."""

from __future__ import annotations

import pytest

from tests import made_up
from tests.helpers import assert_matches_sql, settings, collect_tuples
from tillhouse.plans.refresh import append_fact, refresh_warehouse
from tillhouse.plans.sql import APPENDED_LINES, REFRESH_SUMMARY
from tillhouse.quality.jobs import dq_resent_order_drift
from tillhouse.quality.sql import RESENT_ORDER_DRIFT
from tillhouse.streaming.loads import stream_fact_append
from tillhouse.streaming.sales import stream_customer_activity
from tillhouse.streaming.sql import CUSTOMER_ACTIVITY, STREAMED_LINES
from tillhouse.warehouse.dimensions import DIMENSIONS

SIZE = 60_000
JOBS = {
    append_fact: APPENDED_LINES,
    refresh_warehouse: REFRESH_SUMMARY,
    dq_resent_order_drift: RESENT_ORDER_DRIFT,
    stream_customer_activity: CUSTOMER_ACTIVITY,
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    # The new order and customer IDs sort lexicographically within the range of existing IDs.
    orders = {"W17": "C17", "W59999": "C59999", "W300000": "C300000", "W300001": "C42"}
    batch = [
        {"order_id": order, "customer_id": customer}
        for order, customer in orders.items()
    ]
    tables = {
        "wh_fact": [made_up.make_fact_line(key) for key in range(SIZE)],
        "wh_customer": [made_up.customer(key) for key in range(SIZE)],
        "order_lines": [
            made_up.make_order_line(i, **ids) for i, ids in enumerate(batch * 2)
        ],
        "order_feed": [made_up.message(i, **ids) for i, ids in enumerate(batch)],
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        yield made_up.write_tables(tmp_path_factory.mktemp("large"), tables)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_matches_existing_orders_and_customers(spark, source, job):
    assert_matches_sql(job(spark, source), source, JOBS[job], ignore=["fact_key"])


def test_streamed_lines_reuse_existing_customer_keys(spark, source):
    appended_df = stream_fact_append(spark, source)
    assert_matches_sql(
        appended_df, source, STREAMED_LINES, ignore=[dim.key for dim in DIMENSIONS]
    )
    assert dict(collect_tuples(appended_df.select("customer_id", "customer_key"))) == {
        "C42": 42,
        "C300000": SIZE,
    }
