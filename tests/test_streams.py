"""Tests that streams reach the same final state regardless of batching, ordering or restarts."""

from __future__ import annotations

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    query,
    collect_dicts,
    stop_at_commit,
    collect_tuples,
)
from tests.made_up import message
from tillhouse.plans.feed import INCOMPLETE_MESSAGES
from tillhouse.plans.refresh import append_fact
from tillhouse.plans.sql import QUARANTINED_RECORDS, STAGED_RECORDS
from tillhouse.quality import integrity
from tillhouse.reports.jobs import top_products_by_market_year
from tillhouse.sources.schemas import WAREHOUSE_TABLES
from tillhouse.sources.store import Snapshot
from tillhouse.streaming import runner, sql
from tillhouse.streaming.ingest import stream_export_ingest
from tillhouse.streaming.loads import stream_fact_append, stream_product_upsert
from tillhouse.streaming.monitors import (
    HOURLY_QUALITY,
    stream_outlier_alerts,
    stream_quality_monitor,
)
from tillhouse.streaming.runner import Pace
from tillhouse.streaming.sales import (
    CUSTOMER_DAYS,
    stream_customer_activity,
    stream_daily_market_sales,
)
from tillhouse.warehouse.star import Warehouse

STREAMS = {
    stream_export_ingest: sql.FILE_TALLY,
    stream_fact_append: sql.STREAMED_LINES,
    stream_product_upsert: sql.CURRENT_PRODUCTS,
    stream_daily_market_sales: sql.DAILY_MARKET_SALES,
    stream_customer_activity: sql.CUSTOMER_ACTIVITY,
    stream_quality_monitor: sql.HOURLY_QUALITY,
    stream_outlier_alerts: sql.OUTLIER_ALERTS,
}
SURROGATE_KEYS = ("location_key", "product_key", "customer_key")
ONE_FILE_PER_TRIGGER = Pace(max_files=1)

parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


@parametrize_streams
def test_final_state_matches_reference_sql(spark, tables, job):
    assert_matches_sql(
        job(spark, tables, pace=ONE_FILE_PER_TRIGGER),
        tables,
        STREAMS[job],
        ignore=SURROGATE_KEYS,
    )


@parametrize_streams
def test_recovers_from_failures_before_and_after_commit(
    spark, awkward, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(runner, "BATCHES_PER_MERGE", 3)
    # Each run commits once on startup, so both failures hit the second micro-batch.
    for commit_number, committed in ((3, False), (2, True)):
        with stop_at_commit(commit_number, committed), pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            job(spark, awkward, str(tmp_path), ONE_FILE_PER_TRIGGER)
    result_df = job(spark, awkward, str(tmp_path), ONE_FILE_PER_TRIGGER)
    assert_matches_sql(result_df, awkward, STREAMS[job], ignore=SURROGATE_KEYS)


def test_export_lines_are_staged_or_quarantined_exactly_once(spark, awkward, tmp_path):
    for _ in range(2):
        stream_export_ingest(spark, awkward, str(tmp_path), ONE_FILE_PER_TRIGGER)
    snapshot = Snapshot(spark, str(tmp_path))
    assert_matches_sql(snapshot.read("staging"), awkward, STAGED_RECORDS)
    assert_matches_sql(snapshot.read("quarantine"), awkward, QUARANTINED_RECORDS)


def test_csv_source_matches_equivalent_table_source(spark, tmp_path):
    records = [made_up.to_csv_record(made_up.make_order_line(i)) for i in range(4)]
    files = {"a.csv": [*records, "cut short"], "b.csv": ["", '"open', records[0]]}
    rows = [
        line
        for name, lines in files.items()
        for line in made_up.make_export_lines(lines, name)
    ]
    table_dir = made_up.write_tables(tmp_path / "table", {"export_file": rows})
    output_dir = tmp_path / "output"
    (tmp_path / "export_csv").mkdir()
    for name, lines in files.items():
        (tmp_path / "export_csv" / name).write_text("\n".join(lines))
        counts_df = stream_export_ingest(spark, str(tmp_path), str(output_dir))
    assert_matches_sql(counts_df, table_dir, sql.FILE_TALLY)
    assert_matches_sql(
        Snapshot(spark, str(output_dir)).read("quarantine"),
        table_dir,
        QUARANTINED_RECORDS,
    )


def test_streaming_append_preserves_warehouse_integrity(spark, awkward, tmp_path):
    appended_df = stream_fact_append(
        spark, awkward, str(tmp_path), ONE_FILE_PER_TRIGGER
    )
    before = Warehouse.open(spark, awkward)
    after = Warehouse.open(spark, str(tmp_path))
    assert after.fact.count() == before.fact.count() + appended_df.count()
    assert all(
        row["orphan_lines"] == 0
        for row in collect_dicts(
            integrity.count_foreign_key_orphans(appended_df, after)
        )
    )
    duplicates_df = integrity.count_duplicate_keys(
        {name: after.read(name) for name in WAREHOUSE_TABLES}
    )
    assert all(row["surplus_rows"] == 0 for row in collect_dicts(duplicates_df))
    for name in WAREHOUSE_TABLES:
        assert before.read(name).exceptAll(after.read(name)).isEmpty()
    for dimension, natural_key in (
        ("customer", ["customer_id"]),
        ("location", ["market", "city"]),
    ):
        surrogate_key = f"{dimension}_key"
        dimension_df = getattr(after, dimension)
        assert appended_df.join(
            dimension_df, [surrogate_key, *natural_key], "left_anti"
        ).isEmpty()
        old_keys = {
            row[surrogate_key] for row in collect_dicts(getattr(before, dimension))
        }
        assert min(
            {row[surrogate_key] for row in collect_dicts(dimension_df)} - old_keys
        ) > max(old_keys)


def test_earlier_message_retracts_line_loaded_from_later_message(spark, tmp_path):
    source_dir = made_up.write_tables(tmp_path / "source", {})
    warehouse_dir = str(tmp_path / "warehouse")
    line_key = {"order_id": "F1", "line_num": 1}

    def ingest(part: int, *messages: dict) -> list[int]:
        made_up.write_file(source_dir, "order_feed", messages, part)
        return [
            row["message_id"]
            for row in collect_dicts(
                stream_fact_append(spark, source_dir, warehouse_dir)
            )
        ]

    assert ingest(1, message(30, minute=30, **line_key)) == [30]
    assert ingest(
        2, message(20, minute=20, **line_key), message(40, minute=40, **line_key)
    ) == [20]
    assert ingest(3, message(10, minute=10, **line_key, city=None)) == []
    assert Snapshot(spark, warehouse_dir).read("wh_fact").isEmpty()
    (quarantined_row,) = collect_dicts(
        Snapshot(spark, warehouse_dir).read(INCOMPLETE_MESSAGES)
    )
    assert (quarantined_row["message_id"], quarantined_row["missing_columns"]) == (
        10,
        "city",
    )


def test_batch_load_skips_lines_already_appended_by_stream(spark, tmp_path):
    lines = [made_up.make_order_line(1, order_id="F1"), made_up.make_order_line(2)]
    source_dir = made_up.write_tables(
        tmp_path / "source", {"order_feed": [message(1)], "order_lines": lines}
    )
    warehouse_dir = str(tmp_path / "warehouse")
    stream_fact_append(spark, source_dir, warehouse_dir)
    assert [
        row["order_id"]
        for row in collect_dicts(append_fact(spark, source_dir, warehouse_dir))
    ] == ["O2"]
    assert (
        len(
            {
                row["fact_key"]
                for row in collect_dicts(Warehouse.open(spark, warehouse_dir).fact)
            }
        )
        == 2
    )


def test_superseded_line_is_retracted_from_daily_and_customer_aggregates(
    spark, tmp_path
):
    source_dir = made_up.write_tables(
        tmp_path / "source", {"order_feed": [message(2, minute=5, order_id="F")]}
    )
    earlier_message = message(
        1, order_id="F", customer_id="C2", order_date=date(2024, 2, 1)
    )
    jobs = (stream_daily_market_sales, stream_customer_activity)
    for job in jobs:
        job(spark, source_dir, str(tmp_path / job.__name__))
    made_up.write_file(source_dir, "order_feed", [earlier_message], part=1)
    days, customers = (
        collect_dicts(job(spark, source_dir, str(tmp_path / job.__name__)))
        for job in jobs
    )
    assert [(row["order_date"], row["order_count"]) for row in days] == [
        (date(2024, 2, 1), 1)
    ]
    assert [row["customer_id"] for row in customers] == ["C2"]


def test_product_keys_are_stable_across_upserts(spark, awkward, tmp_path):
    source_dir = shutil.copytree(awkward, tmp_path / "source")
    output_dir = str(tmp_path / "output")
    key_columns = ["product_id", "product_key"]
    initial_keys = (
        stream_product_upsert(spark, source_dir, output_dir)
        .select(key_columns)
        .toArrow()
    )
    name_update = message(5000, minute=9999, product_id="P16", product_name="Renamed")
    made_up.write_file(
        source_dir, "order_feed", [name_update, message(5001, product_id="P99")], part=9
    )
    updated_df = stream_product_upsert(spark, source_dir, output_dir)

    assert_same_rows(
        updated_df.filter("product_id <> 'P99'").select(key_columns), initial_keys
    )
    by_id = {row["product_id"]: row for row in collect_dicts(updated_df)}
    assert by_id["P16"]["product_name"] == "Renamed"
    assert by_id["P99"]["product_key"] > max(initial_keys["product_key"].to_pylist())
    existing = collect_dicts(
        query(awkward, "SELECT product_id, product_key FROM wh_product")
    )
    assert all(
        by_id[row["product_id"]]["product_key"] == row["product_key"]
        for row in existing
    )


@pytest.mark.parametrize("step", [1, -1], ids=["lines first", "products first"])
def test_fact_and_product_streams_share_product_dimension(spark, tmp_path, step):
    feed = [
        message(1, product_id="PA", product_name="Axe", city=None),
        message(2, product_id="PD", product_name="Drill"),
        message(3, minute=1, product_id="P1", product_name="Renamed", city=None),
    ]
    existing_tables = {
        "wh_fact": [made_up.make_fact_line(1)],
        "wh_product": [made_up.product(1)],
        "wh_location": [made_up.location(1)],
    }
    source_dir = made_up.write_tables(
        tmp_path / "source", {"order_feed": feed, **existing_tables}
    )
    warehouse_dir = str(tmp_path / "warehouse")
    for job in (stream_fact_append, stream_product_upsert)[::step]:
        job(spark, source_dir, warehouse_dir)

    products = collect_tuples(
        Warehouse.open(spark, warehouse_dir).product.select("product_key", "product_id")
    )
    assert len(products) == 3 and sorted(dict(products).values()) == ["P1", "PA", "PD"]
    top_products = collect_dicts(top_products_by_market_year(spark, warehouse_dir))
    assert {row["product_name"] for row in top_products} == {"Renamed", "Drill"}


def test_each_micro_batch_appends_only_its_own_customer_totals(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_MERGE", 4)
    source_dir = made_up.write_tables(tmp_path / "source", {})
    output_dir = str(tmp_path / "output")
    for part in range(10):
        messages = [message(20 * part + i) for i in range(20)]
        made_up.write_file(source_dir, "order_feed", messages, part)
    (activity,) = collect_dicts(
        stream_customer_activity(spark, source_dir, output_dir, ONE_FILE_PER_TRIGGER)
    )

    snapshot = Snapshot(spark, output_dir)
    assert (activity["new_lines"], activity["total_sales"]) == (200, 2_000)
    assert [row["lines"] for row in collect_dicts(snapshot.read(CUSTOMER_DAYS))] == [
        20
    ] * 10
    assert len(snapshot.folders(CUSTOMER_DAYS)) == 3


def test_running_stream_picks_up_new_files(spark, tmp_path):
    source_dir = made_up.write_tables(tmp_path / "source", {"order_feed": [message(1)]})
    output_dir = tmp_path / "output"

    def wait_for_message_count(expected_count: int) -> None:
        deadline = time.monotonic() + 60
        while time.monotonic() < deadline:
            hourly_rows = collect_dicts(
                HOURLY_QUALITY.read(Snapshot(spark, str(output_dir)))
            )
            if [row["message_count"] for row in hourly_rows] == [expected_count]:
                return
            time.sleep(0.2)
        pytest.fail(f"the stream did not count {expected_count} messages")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_quality_monitor,
            spark,
            source_dir,
            str(output_dir),
            Pace("200 milliseconds"),
        )
        try:
            wait_for_message_count(1)
            made_up.write_file(tmp_path, "order_feed", [message(2)], part=1)
            new_file = "order_feed.parquet/part-001.parquet"
            (tmp_path / new_file).rename(Path(source_dir) / new_file)
            wait_for_message_count(2)
        finally:
            for stream in spark.streams.active:
                stream.stop()
    assert future.result().first().delivery_count == 2
