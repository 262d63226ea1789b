"""Load guarantees beyond row content: keys, audit reports, idempotency, recovery and validation."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests import made_up
from tests.helpers import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    settings,
    stop_at_commit,
    collect_tuples,
    watch_writes,
)
from tests.made_up import make_fact_line, make_order_line
from tillhouse.plans import build, channels, ingest, refresh, repairs, sql, steps
from tillhouse.plans.steps import LoadCheckError
from tillhouse.quality import sql as quality_sql
from tillhouse.sources.schemas import WAREHOUSE_TABLES, SchemaError
from tillhouse.sources.store import Snapshot
from tillhouse.warehouse.dimensions import DIMENSIONS
from tillhouse.warehouse.star import Warehouse

parametrize_dimensions = pytest.mark.parametrize(
    "dimension", DIMENSIONS, ids=lambda dimension: dimension.name
)


def sorted_column_values(df, column: str) -> list:
    return sorted(row[column] for row in collect_dicts(df))


@parametrize_dimensions
def test_dimension_keys_are_sequential_from_one(
    spark, awkward, as_on_a_cluster, dimension
):
    keys = sorted_column_values(
        getattr(build, f"build_dim_{dimension.name}")(spark, awkward), dimension.key
    )
    assert keys == list(range(1, len(keys) + 1))


@parametrize_dimensions
def test_upsert_preserves_existing_keys_and_is_idempotent(
    spark, awkward, tmp_path, as_on_a_cluster, dimension
):
    upsert = getattr(refresh, f"upsert_dim_{dimension.name}")
    existing_df = Warehouse.open(spark, awkward).read(dimension.table)
    merged_df = upsert(spark, awkward, str(tmp_path))

    key_columns = [dimension.key, *dimension.natural_key]
    assert_same_rows(
        merged_df.filter("change <> 'inserted'").select(key_columns),
        existing_df.select(key_columns),
    )
    new_keys = sorted_column_values(
        merged_df.filter("change = 'inserted'"), dimension.key
    )
    assert (
        len(set(new_keys)) == len(new_keys)
        and new_keys[0] > sorted_column_values(existing_df, dimension.key)[-1]
    )
    rerun_df = upsert(spark, awkward, str(tmp_path))
    assert_same_rows(rerun_df, merged_df.withColumn("change", lit("unchanged")))


@pytest.mark.parametrize("job", [build.build_dim_customer, build.build_dim_date])
def test_dimension_rebuild_fails_when_fact_table_exists(spark, tmp_path, job):
    warehouse_dir = made_up.write_tables(tmp_path, {"wh_fact": [make_fact_line(1)]})
    with pytest.raises(ValueError, match="refers to the keys"):
        job(spark, warehouse_dir, warehouse_dir)


def test_rejected_lines_record_first_matching_reason(spark, tmp_path):
    overrides_by_reason = {
        "no_order": {"order_id": None, "city": None},
        "no_place": {"state": None, "customer_id": None},
        "place_mismatch": {"region": "Uplands"},
        "no_product": {"product_id": "P2", "product_name": None},
        "no_customer": {"customer_id": None, "order_date": "n/a"},
        "no_date": {"ship_date": "2024-02-29"},
        "bad_amount": {"profit": 99999999.995},
    }
    lines = [
        make_order_line(0),
        *(
            make_order_line(row_id, **overrides)
            for row_id, overrides in enumerate(overrides_by_reason.values(), 1)
        ),
    ]
    source_dir = made_up.write_tables(tmp_path / "source", {"order_lines": lines})
    build.build_warehouse(spark, source_dir, str(tmp_path / "warehouse"))

    snapshot = Snapshot(spark, str(tmp_path / "warehouse"))
    rejected = collect_dicts(snapshot.read("rejected").orderBy("row_id"))
    assert [row["reason"] for row in rejected] == list(overrides_by_reason)
    assert sorted_column_values(snapshot.read("unreadable_dates"), "order_date") == [
        "n/a"
    ]
    assert sorted_column_values(snapshot.read("unnamed_products"), "product_id") == [
        "P2"
    ]
    (conflict,) = collect_dicts(snapshot.read("location_conflicts"))
    assert (conflict["region"], conflict["variant_count"]) == ("Coast", 2)


def test_lines_are_numbered_before_rounding_and_rejection(spark, tmp_path):
    profits = {1: 1.005, 2: 1.0049, 3: None, 4: -1e9, 5: -2.675}
    lines = [
        make_order_line(row_id, order_id="O", profit=profit)
        for row_id, profit in profits.items()
    ]
    fact_df = build.build_fact(
        spark, made_up.write_tables(tmp_path, {"order_lines": lines})
    )
    assert {row["line_num"]: row["profit"] for row in collect_dicts(fact_df)} == {
        2: Decimal("-2.68"),
        3: Decimal("1.00"),
        4: Decimal("1.01"),
        5: None,
    }


def test_date_dimension_supports_year_one(spark, tmp_path):
    lines = [make_order_line(1, order_date="0001-01-01", ship_date="0001-03-01")]
    source_dir = made_up.write_tables(tmp_path, {"order_lines": lines})
    assert_matches_sql(
        build.build_dim_date(spark, source_dir), source_dir, sql.CALENDAR
    )
    assert sorted_column_values(
        build.build_fact(spark, source_dir), "order_date_key"
    ) == [10101]


def test_input_schema_mismatch_raises(spark, awkward, tmp_path):
    lines_df = spark.read.parquet(f"{awkward}/order_lines.parquet")
    lines_df.drop("city").withColumn("sales", lit("1")).write.parquet(
        f"{tmp_path}/order_lines.parquet"
    )
    with pytest.raises(
        SchemaError, match="city: .* no such column; sales: expected double"
    ):
        ingest.stage_order_lines(spark, str(tmp_path))


def test_ingest_writes_data_quality_reports(spark, awkward, tmp_path):
    staged_df = ingest.ingest_export_file(spark, awkward, str(tmp_path / "output"))
    snapshot = Snapshot(spark, str(tmp_path / "output"))
    assert_matches_sql(snapshot.read("quarantine"), awkward, sql.QUARANTINED_RECORDS)
    null_counts = {
        row["column_name"]: row["null_count"]
        for row in collect_dicts(snapshot.read("null_counts"))
    }
    assert null_counts["order_date"] == staged_df.filter("order_date IS NULL").count()
    violation_counts = {
        row["rule"]: row["violation_count"]
        for row in collect_dicts(snapshot.read("invalid_entries"))
    }
    assert (
        violation_counts["negative_quantity"]
        == staged_df.filter("quantity < 0").count()
    )
    assert (
        violation_counts["negative_delivery_time"]
        == staged_df.filter("delivery_time < 0").count()
    )
    loss_count = staged_df.filter("profit < 0").count()
    assert snapshot.read("negative_profit").first().loss_line_count == loss_count
    assert (
        snapshot.read("iqr_fences").filter("measure = 'quantity'").first().high_outliers
        > 0
    )


def test_ingest_counts_violations_per_rule(spark, tmp_path):
    invalid_overrides = [
        {"quantity": -1},
        *[{"ship_date": "2024-02-01"}] * 2,
        *[{"order_date": "31/12/2024"}] * 3,
        *[{"ship_date": "2025-02-30"}] * 4,
        {"order_date": None},
    ]
    csv_records = [
        made_up.to_csv_record(make_order_line(row_id, **overrides))
        for row_id, overrides in enumerate(invalid_overrides)
    ]
    source_dir = made_up.write_tables(
        tmp_path, {"export_file": made_up.make_export_lines(csv_records)}
    )
    ingest.ingest_export_file(spark, source_dir, str(tmp_path / "output"))
    report_df = Snapshot(spark, str(tmp_path / "output")).read("invalid_entries")
    assert dict(collect_tuples(report_df.select("rule", "violation_count"))) == {
        "negative_quantity": 1,
        "negative_delivery_time": 2,
        "unreadable_order_date": 3,
        "unreadable_ship_date": 4,
    }


def test_csv_ingest_matches_table_ingest(spark, tmp_path, as_on_a_cluster):
    csv_records = [
        made_up.to_csv_record(make_order_line(row_id))[
            : 40 if row_id % 7 == 0 else None
        ]
        for row_id in range(90)
    ]
    files = {"a.csv": csv_records, "b.csv": ["", *csv_records[:10]]}
    rows = [
        line
        for name, lines in files.items()
        for line in made_up.make_export_lines(lines, name)
    ]
    table_dir = made_up.write_tables(tmp_path / "table", {"export_file": rows})
    (tmp_path / "export_csv").mkdir()
    for name, lines in files.items():
        (tmp_path / "export_csv" / name).write_text("\r\n".join(lines))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert_matches_sql(
            ingest.quarantine_export_lines(spark, str(tmp_path)),
            table_dir,
            sql.QUARANTINED_RECORDS,
        )
    assert_matches_sql(
        ingest.ingest_export_file(spark, str(tmp_path)), table_dir, sql.STAGED_RECORDS
    )


def test_interrupted_build_resumes_and_rebuild_overwrites(spark, awkward, tmp_path):
    warehouse_dir = str(tmp_path)
    with watch_writes(stop_at="wh_fact"), pytest.raises(Stop):
        build.build_warehouse(spark, awkward, warehouse_dir)
    assert Snapshot(spark, warehouse_dir).names() == []

    with watch_writes() as written_tables:
        assert_matches_sql(
            build.build_warehouse(spark, awkward, warehouse_dir),
            awkward,
            sql.BUILT_TABLE_SIZES,
        )
    assert "wh_fact" in written_tables and not {
        "staging",
        "wh_customer",
        "rejected",
    } & set(written_tables)
    assert_matches_sql(
        build.build_warehouse(spark, awkward, warehouse_dir),
        awkward,
        sql.BUILT_TABLE_SIZES,
    )

    snapshot = Snapshot(spark, warehouse_dir)
    assert_matches_sql(snapshot.read("date_range"), awkward, quality_sql.DATE_RANGE)
    for name, schema in WAREHOUSE_TABLES.items():
        assert spark.read.parquet(*snapshot.folders(name)).schema == schema


def test_resumed_export_pipeline_writes_only_the_report(spark, awkward, tmp_path):
    with watch_writes(stop_at=build.SALES_REPORT), pytest.raises(Stop):
        build.export_file_to_report(spark, awkward, str(tmp_path))
    with watch_writes() as written_tables:
        report_df = build.export_file_to_report(spark, awkward, str(tmp_path))
    assert [table for table in written_tables if table != "work"] == [
        build.SALES_REPORT
    ]
    assert_matches_sql(report_df, awkward, sql.EXPORT_SALES_BY_MARKET_AND_CATEGORY)


def test_interrupted_run_is_not_resumed_when_input_changes(spark, tmp_path):
    source_dir = made_up.write_tables(
        tmp_path / "source", {"order_lines": [make_order_line(1)]}
    )
    with stop_at_commit(), pytest.raises(Stop):
        ingest.stage_order_lines(spark, source_dir, str(tmp_path / "output"))
    made_up.write_file(source_dir, "order_lines", [make_order_line(2)], part=1)
    staged_df = ingest.stage_order_lines(spark, source_dir, str(tmp_path / "output"))
    assert sorted_column_values(staged_df, "row_id") == [1, 2]


@pytest.mark.parametrize("table", ["wh_product", "already_loaded", "wh_fact"])
def test_interrupted_refresh_publishes_nothing_and_completes_on_retry(
    spark, awkward, tmp_path, table
):
    with watch_writes(stop_at=table), pytest.raises(Stop):
        refresh.refresh_warehouse(spark, awkward, str(tmp_path))
    assert Snapshot(spark, str(tmp_path)).names() == []
    assert_matches_sql(
        refresh.refresh_warehouse(spark, awkward, str(tmp_path)),
        awkward,
        sql.REFRESH_SUMMARY,
    )


def test_batch_load_is_idempotent(spark, awkward, tmp_path):
    inserted_df = refresh.append_fact(spark, awkward, str(tmp_path))
    original = Warehouse.open(spark, awkward)
    loaded = Warehouse.open(spark, str(tmp_path))
    max_key = sorted_column_values(original.fact, "fact_key")[-1]
    assert_same_rows(loaded.fact.filter(col("fact_key") <= max_key), original.fact)
    assert (
        len(set(sorted_column_values(inserted_df, "fact_key")))
        == loaded.fact.count() - original.fact.count()
    )

    for row in collect_dicts(refresh.refresh_warehouse(spark, awkward, str(tmp_path))):
        assert (row["inserted"], row["updated"], row["rows_after"]) == (
            0,
            0,
            row["rows_before"],
        )


def test_constraint_violation_publishes_nothing(spark, tmp_path):
    duplicate_customers = [made_up.customer(1), made_up.customer(2, customer_id="C1")]
    source_dir = made_up.write_tables(
        tmp_path / "source",
        {"wh_customer": duplicate_customers, "order_lines": [make_order_line(1)]},
    )
    with pytest.raises(LoadCheckError, match="wh_customer.customer_id"):
        refresh.refresh_warehouse(spark, source_dir, str(tmp_path / "warehouse"))
    assert Snapshot(spark, str(tmp_path / "warehouse")).names() == []


def test_key_collision_with_existing_fact_line_fails_load(spark, tmp_path, monkeypatch):
    lines = [make_order_line(row_id, order_id="W1") for row_id in (1, 2)]
    source_dir = made_up.write_tables(
        tmp_path, {"wh_fact": [make_fact_line(1)], "order_lines": lines}
    )
    original_fact_lines = steps.fact_lines
    monkeypatch.setattr(
        steps,
        "fact_lines",
        lambda *args: original_fact_lines(*args).withColumn("line_num", lit(1)),
    )
    with pytest.raises(LoadCheckError, match="wh_fact.order_id,line_num"):
        refresh.refresh_warehouse(spark, source_dir, str(tmp_path / "warehouse"))
    assert Snapshot(spark, str(tmp_path / "warehouse")).names() == []


def test_rejected_lines_persist_across_batches_and_load_after_repair(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    lines = [
        make_order_line(1, order_id="O", city=None),
        make_order_line(2, order_id="O"),
    ]
    first_batch_dir = made_up.write_tables(tmp_path / "first", {"order_lines": lines})
    repaired_lines = [
        make_order_line(0, order_id="O", line_num=1, repair_id=1, sales=1.0),
        make_order_line(0, order_id="O", line_num=1, repair_id=2, sales=2.0),
        make_order_line(0, order_id="X", line_num=4, repair_id=3),
        make_order_line(0, order_id="X", line_num=4, repair_id=4, customer_id=None),
    ]
    second_batch_dir = made_up.write_tables(
        tmp_path / "second", {"repaired_lines": repaired_lines}
    )
    refresh.append_fact(spark, first_batch_dir, warehouse_dir)
    with watch_writes(stop_at="wh_fact"), pytest.raises(Stop):
        repairs.reload_rejected_lines(spark, second_batch_dir, warehouse_dir)
    reloaded_df = repairs.reload_rejected_lines(spark, second_batch_dir, warehouse_dir)
    assert collect_tuples(
        reloaded_df.select("order_id", "line_num", "sales", "repair_id")
    ) == [("O", 1, 2, 2)]
    assert repairs.reload_rejected_lines(
        spark, second_batch_dir, warehouse_dir
    ).isEmpty()

    snapshot = Snapshot(spark, warehouse_dir)
    assert dict(
        collect_tuples(snapshot.read("wh_fact").select("fact_key", "line_num"))
    ) == {1: 2, 2: 1}
    assert sorted(
        collect_tuples(snapshot.read("rejected").select("source", "reason", "line_num"))
    ) == [
        ("order_lines", "no_place", 1),
        ("repaired_lines", "no_customer", 4),
    ]


def test_new_dimension_row_does_not_reuse_orphaned_foreign_key(spark, tmp_path):
    tables = {
        "wh_fact": [make_fact_line(1, customer_key=2)],
        "wh_customer": [made_up.customer(1)],
    }
    tables["order_lines"] = [make_order_line(1, customer_id="Newcomer")]
    refresh.append_fact(
        spark, made_up.write_tables(tmp_path, tables), str(tmp_path / "warehouse")
    )
    customers_df = Warehouse.open(spark, str(tmp_path / "warehouse")).customer
    assert sorted_column_values(customers_df, "customer_key") == [1, 3]


def test_rejected_line_is_listed_as_unrepaired_until_loaded(spark, tmp_path):
    lines = [
        make_order_line(1, order_id="MENDED", city=None),
        make_order_line(2, order_id="OPEN", city=None),
        make_order_line(3, order_id=None),
    ]
    repaired_lines = [
        make_order_line(0, order_id="MENDED", line_num=1, repair_id=7),
        make_order_line(0, order_id="OPEN", line_num=1, repair_id=8, customer_id=None),
    ]
    messages = [made_up.message(4), made_up.message(5, city=None)]
    tables = {
        "order_lines": lines,
        "repaired_lines": repaired_lines,
        "order_feed": messages,
    }
    source_dir = made_up.write_tables(tmp_path / "source", tables)
    warehouse_dir = str(tmp_path / "out")
    assert collect_dicts(repairs.unrepaired_lines(spark, source_dir)) == []

    channels.load_all_channels(spark, source_dir, warehouse_dir)
    assert sorted_column_values(
        repairs.unrepaired_lines(spark, warehouse_dir), "record_id"
    ) == [1, 2, 3, 5]
    repairs.reload_rejected_lines(spark, source_dir, warehouse_dir)
    assert sorted(
        collect_tuples(repairs.unrepaired_lines(spark, warehouse_dir).drop("load_id"))
    ) == [
        ("order_feed", 5, "F5", 1, "missing_value"),
        ("order_lines", 2, "OPEN", 1, "no_place"),
        ("order_lines", 3, None, None, "no_order"),
        ("repaired_lines", 8, "OPEN", 1, "no_customer"),
    ]


def test_corrections_resume_after_interruption_and_are_idempotent(
    spark, awkward, tmp_path
):
    warehouse_dir = str(tmp_path / "ware house%")
    with watch_writes(stop_at="wh_fact", after=1), pytest.raises(Stop):
        repairs.apply_resent_corrections(spark, awkward, warehouse_dir)
    assert Snapshot(spark, warehouse_dir).names() == []
    corrected_df = repairs.apply_resent_corrections(spark, awkward, warehouse_dir)
    assert_matches_sql(corrected_df, awkward, sql.CORRECTED_ORDERS, ignore=["fact_key"])

    before_df = Warehouse.open(spark, awkward).fact
    after_df = Warehouse.open(spark, warehouse_dir).fact
    removed_df = Snapshot(spark, warehouse_dir).read(repairs.REMOVED_LINES)
    assert not removed_df.isEmpty()
    assert_same_rows(
        before_df.exceptAll(after_df), removed_df, ignore=["load_id", "source"]
    )
    added_df = after_df.exceptAll(before_df)
    assert sorted_column_values(added_df, "fact_key") == sorted_column_values(
        corrected_df.filter("replaced"), "fact_key"
    )
    rerun_df = repairs.apply_resent_corrections(spark, awkward, warehouse_dir)
    assert_same_rows(rerun_df, corrected_df.filter("NOT replaced"))
    assert_same_rows(Warehouse.open(spark, warehouse_dir).fact, after_df)


def test_multi_channel_load_resumes_between_channels(spark, awkward, tmp_path):
    with watch_writes(stop_at="wh_fact", after=1), pytest.raises(Stop):
        channels.load_all_channels(spark, awkward, str(tmp_path))
    assert Snapshot(spark, str(tmp_path)).names() == []
    with watch_writes() as written_tables:
        channel_counts = channels.load_all_channels(
            spark, awkward, str(tmp_path)
        ).toArrow()
    assert_matches_sql(channel_counts, awkward, sql.CHANNEL_TALLIES)
    assert written_tables.count("wh_fact") == 2

    snapshot = Snapshot(spark, str(tmp_path))
    rejected_counts = Counter()
    for name in ("rejected", "quarantined_records", "incomplete_messages"):
        rejected_counts.update(
            sorted_column_values(
                snapshot.read(name).filter("reason IS NOT NULL"), "source"
            )
        )
    assert {
        row["source"]: row["rejected"] for row in collect_dicts(channel_counts)
    } == {
        **rejected_counts,
        "all": rejected_counts.total(),
    }
