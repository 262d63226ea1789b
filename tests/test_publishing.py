"""Tests that published tables have stable paths where any reader sees exactly the current rows."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import duckdb
import pytest

from tests import made_up
from tests.helpers import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
    watch_reads,
    watch_writes,
)
from tests.made_up import make_fact_line, make_order_line
from tillhouse.plans import publish, refresh, repairs, sql, summary
from tillhouse.reports import sql as report_sql
from tillhouse.sources.schemas import WAREHOUSE_TABLES
from tillhouse.sources.store import Snapshot
from tillhouse.warehouse.star import Warehouse


def write_warehouse(path: Path, *years: int, **tables) -> str:
    lines = [make_fact_line(key, date(year, 12, 31)) for key, year in enumerate(years)]
    return made_up.write_tables(path, {"wh_fact": lines, **tables})


def count_rows(spark, table_path: Path) -> int:
    """Return the row count of a Parquet directory, asserting that Spark and DuckDB agree."""
    ((count,),) = duckdb.sql(
        f"SELECT count(*) FROM '{table_path}/**/*.parquet'"
    ).fetchall()
    assert spark.read.parquet(str(table_path)).count() == count
    return count


def test_resumed_publish_writes_only_missing_reports(spark, awkward, tmp_path):
    with watch_writes(stop_at="seasonal_sales"), pytest.raises(Stop):
        publish.publish_reports(spark, awkward, str(tmp_path))
    with watch_writes() as written_tables:
        row_counts_df = publish.publish_reports(spark, awkward, str(tmp_path))
    assert_matches_sql(row_counts_df, awkward, sql.REPORT_SIZES)
    assert written_tables == ["seasonal_sales"]
    for name, row_count in collect_tuples(row_counts_df):
        published_df = spark.read.parquet(str(tmp_path / name))
        assert_matches_sql(published_df, awkward, getattr(report_sql, name.upper()))
        assert count_rows(spark, tmp_path / name) == row_count


def test_extract_overwrites_previous_extract(spark, tmp_path):
    for name, years in (("first", [2021, 2022, 2023]), ("later", [2021, 2021])):
        publish.star_extract(
            spark, write_warehouse(tmp_path / name, *years), str(tmp_path)
        )
        assert count_rows(spark, tmp_path / publish.STAR_EXTRACT) == len(years)


def test_directory_with_unrelated_files_is_not_overwritten(spark, awkward, tmp_path):
    notes_file = tmp_path / publish.STAR_EXTRACT / "notes.txt"
    notes_file.parent.mkdir()
    notes_file.write_text("keep")
    with pytest.raises(FileExistsError, match="no published table"):
        publish.star_extract(spark, awkward, str(tmp_path))
    assert notes_file.exists()


def test_year_reload_overwrites_or_clears_only_its_partition(spark, tmp_path):
    def reload(source_dir: str, year: int | None) -> dict[int, int]:
        totals = collect_dicts(
            publish.publish_fact_by_year(spark, source_dir, str(tmp_path), year)
        )
        assert count_rows(spark, table_path) == sum(row["line_count"] for row in totals)
        return {row["order_year"]: row["line_count"] for row in totals}

    table_path = tmp_path / publish.FACT_BY_YEAR
    initial_dir = write_warehouse(tmp_path / "first", 2021, 2022, 2023)
    updated_dir = write_warehouse(tmp_path / "later", 2021, 2021, 2022, 2022, 2022)
    with pytest.raises(ValueError, match="no published fact"):
        reload(updated_dir, 2022)
    assert reload(initial_dir, None) == {2021: 1, 2022: 1, 2023: 1}
    initial_files = set((table_path / "order_year=2021").iterdir())
    assert reload(updated_dir, 2022) == {2021: 1, 2022: 3, 2023: 1}
    assert reload(updated_dir, 2023) == {2021: 1, 2022: 3}
    assert set((table_path / "order_year=2021").iterdir()) == initial_files


def test_republishing_star_schema_replaces_all_previous_data(spark, awkward, tmp_path):
    output_dir = tmp_path / "output"
    updated_dir = write_warehouse(tmp_path / "later", 2019, 2022)
    publish.publish_star_schema(spark, awkward, str(output_dir))
    for name in WAREHOUSE_TABLES:
        published_df = spark.read.parquet(str(output_dir / name))
        assert_same_rows(
            published_df, Warehouse.open(spark, awkward).read(name), ["order_year"]
        )

    with watch_writes(stop_at="wh_fact"), pytest.raises(Stop):
        publish.publish_star_schema(spark, updated_dir, str(output_dir))
    with watch_writes() as written_tables:
        data_dictionary_df = publish.publish_star_schema(
            spark, updated_dir, str(output_dir)
        )
    assert written_tables == ["wh_fact", publish.DATA_DICTIONARY]
    assert_matches_sql(data_dictionary_df, updated_dir, sql.DATA_DICTIONARY)
    assert [count_rows(spark, output_dir / name) for name in WAREHOUSE_TABLES] == [
        0,
        0,
        0,
        0,
        2,
    ]
    one_year_df = spark.read.parquet(str(output_dir / "wh_fact")).filter(
        "order_year = 2022"
    )
    assert "PartitionFilters: [isnotnull(order_year" in get_physical_plan(one_year_df)


def test_summary_reflects_loads_and_reads_only_affected_year_partitions(
    spark, tmp_path
):
    batch = [make_order_line(1), make_order_line(2, order_id="W1", sales=7.0)]
    source_dir = write_warehouse(tmp_path / "source", 2021, 2022, order_lines=batch)
    warehouse_dir = str(tmp_path / "warehouse")
    with watch_writes(stop_at=summary.MONTHLY_TOTALS, after=1), pytest.raises(Stop):
        summary.refresh_monthly_summary(spark, source_dir, warehouse_dir)
    initial_fact_dirs = Snapshot(spark, warehouse_dir).folders("wh_fact")
    for _ in range(2):
        refreshed_df = summary.refresh_monthly_summary(spark, source_dir, warehouse_dir)
        assert_matches_sql(refreshed_df, source_dir, sql.MONTHLY_SUMMARY)
    assert Snapshot(spark, warehouse_dir).folders("wh_fact")[:2] == initial_fact_dirs
    input_files = Warehouse.open(spark, warehouse_dir).lines_of(2024).inputFiles()
    assert input_files and all("/order_year=2024/" in file for file in input_files)

    # The correction moves the only 2022 order line to another year.
    repairs.apply_resent_corrections(spark, source_dir, warehouse_dir)
    summary.refresh_monthly_summary(spark, source_dir, warehouse_dir)
    published_df = spark.read.parquet(f"{warehouse_dir}/{summary.MONTHLY_SUMMARY}")
    assert sorted(collect_tuples(published_df)) == [
        (date(2021, 12, 1), None, None, 1, 1, 10, 2),
        (date(2024, 3, 1), "North", "Avalon", 2, 2, 17, 4),
    ]


def test_summary_scans_fact_only_for_months_changed_by_other_loads(spark, tmp_path):
    existing = [
        make_fact_line(1, date(2024, 1, 9)),
        make_fact_line(2),
        make_fact_line(3, order_date=None),
    ]
    batch = [make_order_line(1), make_order_line(1), make_order_line(2, order_id=None)]
    source_dir = made_up.write_tables(
        tmp_path / "source", {"wh_fact": existing, "order_lines": batch}
    )
    warehouse_dir = str(tmp_path / "warehouse")
    columns = ("order_month", "market", "line_count", "new_lines", "refreshed")
    expected = [
        (date(2023, 6, 1), None, 1, 0, False),
        (date(2024, 1, 1), None, 1, 0, False),
        (date(2024, 3, 1), "North", 2, 2, True),
    ]
    with watch_reads(spark) as read_plans:
        refreshed_df = summary.refresh_monthly_summary(spark, source_dir, warehouse_dir)
    assert sorted(collect_tuples(refreshed_df.select(*columns))) == expected
    assert not [
        plan for plan in read_plans if "trunc(" in plan and "/order_year=20" in plan
    ]
    assert not [file for file in refreshed_df.inputFiles() if "/wh_fact" in file]

    late_lines = [make_order_line(3, order_date="2024-02-27")]
    late_source_dir = made_up.write_tables(
        tmp_path / "other", {"order_lines": late_lines}
    )
    refresh.append_fact(spark, late_source_dir, warehouse_dir)
    rerun_df = summary.refresh_monthly_summary(spark, source_dir, warehouse_dir)
    backfilled_row = (date(2024, 2, 1), "North", 1, 0, False)
    assert sorted(collect_tuples(rerun_df.select(*columns))) == sorted(
        [*expected, backfilled_row]
    )
