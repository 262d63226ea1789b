"""End-to-end CLI tests, from loading raw order lines to querying the warehouse."""

from __future__ import annotations

import logging

import pytest

from tests import made_up
from tillhouse import cli


@pytest.fixture
def run(spark, monkeypatch, capsys, caplog):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    caplog.set_level(logging.INFO, logger="tillhouse")

    def run_command(*arguments) -> str:
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


def test_every_job_is_listed_with_a_description(run):
    descriptions = dict(
        line.split(maxsplit=1) for line in run("jobs").splitlines() if line[0] == " "
    )
    assert descriptions.keys() == cli.all_jobs().keys()


def test_builds_warehouse_and_runs_reports_and_queries(spark, run, tmp_path, caplog):
    lines = [
        made_up.make_order_line(1),
        made_up.make_order_line(2, sales=5.5),
        made_up.make_order_line(3, city=None),
    ]
    source = made_up.write_tables(tmp_path / "source", {"order_lines": lines})
    warehouse = tmp_path / "warehouse"
    reports = tmp_path / "reports"

    assert "rejected" in run("run", "build_warehouse", source, "--output", warehouse)
    assert (
        "read 3 lines: {'already_present': 0, 'rejected': 1, 'inserted': 2}"
        in caplog.text
    )
    assert "15.5000" in run("sql", warehouse, "SELECT sum(sales) FROM wh_fact")
    assert "last 24 months" in run(
        "run", "inactive_customers", warehouse, "--set", "months=24"
    )

    for _ in range(2):
        assert not run(
            "run", "delivery_time_by_mode", warehouse, "--output", reports, "--show", 0
        )
    assert spark.read.parquet(str(reports / "delivery_time_by_mode")).count() == 1

    run("run", "upsert_dim_customer", source, "--output", warehouse)
    assert "/wh_customer/00000002-" in run("tables", warehouse)
    assert "/wh_customer/00000001-" in run("tables", warehouse, "--superseded")


@pytest.mark.parametrize(
    ("job", "shown"),
    [
        ("stream_outlier_alerts", "high"),
        ("stream_customer_activity", "active"),
        ("stream_product_upsert", "Product 2"),
    ],
)
def test_streaming_job_reads_warehouse_from_separate_directory(
    run, tmp_path, job, shown
):
    existing_tables = {
        "wh_fact": [made_up.make_fact_line(1)],
        "wh_customer": [made_up.customer(1)],
        "wh_product": [made_up.product(1), made_up.product(2)],
    }
    warehouse = made_up.write_tables(tmp_path / "warehouse", existing_tables)
    made_up.write_file(
        tmp_path / "feed", "order_feed", [made_up.message(1, profit="50")], part=0
    )
    assert shown in run(
        "run", job, tmp_path / "feed", "--set", f"warehouse_dir={warehouse}"
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job", "."], "there is no job no_such_job"),
        (["sales_cube", ".", "--set", "months=3"], "sales_cube has no option months"),
        (["inactive_customers", ".", "--set", "months=many"], "needs a number"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        run("run", *arguments)
    assert complaint in capsys.readouterr().err
