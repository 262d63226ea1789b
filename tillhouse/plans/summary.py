"""Monthly sales summary, refreshed incrementally to avoid a full scan of the fact table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trunc, unix_date

from tillhouse.functions.amounts import (
    PROFIT_TOTAL_TYPE,
    SALES_TOTAL_TYPE,
    zero_if_null,
)
from tillhouse.operators.frames import materialize, alias_columns, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import steps
from tillhouse.plans.batches import NEW, load_batch
from tillhouse.plans.steps import Batch
from tillhouse.reports.measures import cast_totals, sales_and_profit_sums
from tillhouse.sources.inputs import read_order_lines
from tillhouse.sources.published import Publication
from tillhouse.sources.schemas import DATE, LONG, TEXT, WH_FACT, columns
from tillhouse.sources.store import Load
from tillhouse.warehouse.layout import add_lines, year_of
from tillhouse.warehouse.staging import stage
from tillhouse.warehouse.star import Warehouse

# The summary is committed with the fact table as MONTHLY_TOTALS and published as MONTHLY_SUMMARY.
MONTHLY_TOTALS = "monthly_totals"
MONTHLY_SUMMARY = "monthly_summary"
GROUP = ("order_month", "market", "country")
SUMMARY_SCHEMA = columns(
    order_month=DATE,
    market=TEXT,
    country=TEXT,
    line_count=LONG,
    order_count=LONG,
    total_sales=SALES_TOTAL_TYPE,
    total_profit=PROFIT_TOTAL_TYPE,
)


def refresh_monthly_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a batch and recompute sales by month, market and country for the affected months.

    The first run partitions the fact table by order year and aggregates all of it. Later runs also
    pick up changes from other loads. The summary is published as the plain table
    ``monthly_summary`` in the warehouse directory. The returned DataFrame adds ``new_lines`` and a
    per-month ``refreshed`` flag. Both refer to the latest batch that inserted lines, so a rerun
    returns the same result.
    """
    staged = stage(read_order_lines(spark, source_dir))
    load, _ = steps.begin_merge(
        spark, source_dir, warehouse_dir, "summary", "order_lines"
    )
    if MONTHLY_TOTALS not in load.tables:
        unpartitioned = [
            folder for folder in load.folders("wh_fact") if year_of(folder) is None
        ]
        add_lines(
            load, lambda: load.scan(unpartitioned, WH_FACT), instead_of=unpartitioned
        )
        _recompute_changed_months(load)
        load.commit(summary_batch={"keys": [1, 0], "years": []})

    existing_folders = set(load.folders("wh_fact"))
    max_key = steps.get_key_high_water_marks(load)["fact_key"]
    result = load_batch(load, Batch("order_lines", load.input_id, staged))
    batch_folders = set(load.folders("wh_fact")) - existing_folders
    if result.counts[NEW]:
        years = sorted(map(year_of, batch_folders))
        keys = [max_key + 1, max_key + result.counts[NEW]]
        load.properties["summary_batch"] = {"keys": keys, "years": years}
    new_line_counts = materialize(
        _count_new_lines(Warehouse.at(load), **load.properties["summary_batch"])
    )
    _recompute_changed_months(load, batch_folders, new_line_counts)
    steps.commit_if_valid(load, result.findings)
    summary = Publication(spark, load.root).replace(
        MONTHLY_SUMMARY, load.read(MONTHLY_TOTALS)
    )
    return _with_new_line_counts(summary, new_line_counts)


def monthly_totals(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Aggregate line count, distinct orders, sales and profit by month, market and country.

    Market and country are null for unknown locations.
    """
    counts = {"line_count": count("*"), "order_count": count_distinct("order_id")}
    grouped = _with_location_and_month(lines, warehouse).groupBy(*GROUP)
    return cast_totals(grouped.agg(*alias_columns(counts | sales_and_profit_sums())))


def _with_location_and_month(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    with_location = lookup_join(
        lines, warehouse.attributes("market", "country"), "left"
    )
    return with_location.withColumn("order_month", trunc("order_date", "month"))


def _recompute_changed_months(
    load: Load,
    batch_folders: Collection[str] = (),
    new_line_counts: DataFrame | None = None,
) -> None:
    """Recompute the months in new fact folders and the full years of removed folders.

    Two kinds of folder are not scanned to find their months: those for a year that is new to the
    summary, and ``batch_folders``, whose months are already listed in ``new_line_counts``.
    """
    current = set(load.folders("wh_fact"))
    processed = set(load.properties.get("summarised", []))
    new_years = set(map(year_of, current)) - {None, *map(year_of, processed)}
    stale_years = new_years | {year_of(folder) for folder in processed - current}
    unprocessed = current.difference(processed, batch_folders)
    added = load.scan(
        sorted(folder for folder in unprocessed if year_of(folder) not in new_years),
        WH_FACT,
    )
    dates = added.select("order_date")
    if batch_folders:
        dates = dates.union(new_line_counts.select("order_month"))
    month = trunc("order_date", "month")
    year = F.year("order_date")
    stale_months = dict(dates.select(unix_date(month), year).distinct().collect())

    def is_stale(column: str) -> Column:
        return unix_date(trunc(column, "month")).isin(list(stale_months)) | F.year(
            column
        ).isin(stale_years)

    warehouse = Warehouse.at(load.frozen())
    lines = warehouse.lines_of(*stale_years.union(stale_months.values())).filter(
        is_stale("order_date")
    )
    unchanged = load.read_or_empty(MONTHLY_TOTALS, SUMMARY_SCHEMA).filter(
        ~is_stale("order_month")
    )
    load.write(
        MONTHLY_TOTALS, lambda: unchanged.unionByName(monthly_totals(lines, warehouse))
    )
    load.properties["summarised"] = sorted(current)


def _count_new_lines(
    warehouse: Warehouse, keys: list[int], years: list[int]
) -> DataFrame:
    """Count the lines in a batch's fact key range by month, market and country."""
    batch = _with_location_and_month(
        warehouse.lines_of(*years).filter(col("fact_key").between(*keys)), warehouse
    )
    return batch.groupBy(*GROUP).agg(count("*").alias("new_lines"))


def _with_new_line_counts(summary: DataFrame, new_line_counts: DataFrame) -> DataFrame:
    grouped = union_all([summary, new_line_counts]).groupBy(*GROUP)
    measures = [
        F.max(name).alias(name) for name in SUMMARY_SCHEMA.names if name not in GROUP
    ]
    totals = grouped.agg(
        measures[0], zero_if_null(F.sum("new_lines")).alias("new_lines"), *measures[1:]
    )
    monthly_new_lines = F.sum("new_lines").over(Window.partitionBy("order_month"))
    return totals.withColumn("refreshed", monthly_new_lines > 0)
