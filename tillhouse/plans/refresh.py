"""Incremental load: merge a batch of order lines into an existing warehouse.

The batch is the ``order_lines`` table in ``source_dir``. Any table missing from ``warehouse_dir``
is initialized from ``source_dir``, whose files are referenced in place and never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from tillhouse.operators.frames import row_counts, create_small_df, union_all
from tillhouse.plans import steps
from tillhouse.plans.batches import NEW, load_batch
from tillhouse.plans.steps import Batch
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import read_order_lines
from tillhouse.sources.schemas import LONG, TEXT, WAREHOUSE_TABLES, columns
from tillhouse.sources.store import Load
from tillhouse.warehouse.calendar import DateRange
from tillhouse.warehouse.dimensions import (
    CUSTOMER,
    INSERTED,
    LOCATION,
    PRODUCT,
    UNCHANGED,
    UPDATED,
    Dimension,
)
from tillhouse.warehouse.fact import with_natural_keys
from tillhouse.warehouse.staging import stage
from tillhouse.warehouse.star import Warehouse

SOURCE = "order_lines"
SUMMARY = columns(
    table_name=TEXT, rows_before=LONG, inserted=LONG, updated=LONG, rows_after=LONG
)


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    match_region: bool = True,
) -> DataFrame:
    """Merge a batch into all five tables and return insert and update counts per table.

    The load commits only if dimension key constraints hold, new lines have no key conflicts with
    each other or with existing lines, each table's row count grows by its insert count, and every
    line in the batch is inserted, already loaded or rejected with a reason.
    """
    staged = stage(read_order_lines(spark, source_dir))
    job = "refresh" if match_region else "refresh-any-region"
    load, warehouse = steps.begin_merge(spark, source_dir, warehouse_dir, job, SOURCE)
    batch = Batch(SOURCE, load.input_id, staged)
    result, counts_before = run_concurrently(
        spark,
        lambda: load_batch(load, batch, match_region, check_dimensions=True),
        lambda: row_counts({name: warehouse.read(name) for name in WAREHOUSE_TABLES}),
    )
    change_counts, counts_after = run_concurrently(
        spark,
        lambda: _count_dimension_changes(load)
        | {("wh_fact", INSERTED): result.counts[NEW]},
        lambda: load.row_counts(WAREHOUSE_TABLES),
    )
    summary, findings = [], list(result.findings)
    for name in WAREHOUSE_TABLES:
        inserted, updated = (
            change_counts.get((name, change), 0) for change in (INSERTED, UPDATED)
        )
        summary.append(
            (name, counts_before[name], inserted, updated, counts_after[name])
        )
        if counts_after[name] != counts_before[name] + inserted:
            findings.append(
                f"{name} has {counts_after[name]} rows, not {counts_before[name]} + {inserted}"
            )
    steps.commit_if_valid(load, findings)
    return create_small_df(spark, summary, SUMMARY)


def append_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge a batch into the dimensions, append its new lines to the fact table and return them.

    Line numbers are assigned within the batch, so it must contain complete orders. A line whose
    order ID and line number are already in the fact table is skipped even if its values differ.
    """
    staged = stage(read_order_lines(spark, source_dir))
    load, _ = steps.begin_merge(spark, source_dir, warehouse_dir, "append", SOURCE)
    result = load_batch(load, Batch(SOURCE, load.input_id, staged))
    steps.commit_if_valid(load, result.findings)
    return with_natural_keys(result.inserted, Warehouse.at(load))


def upsert_dim_location(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert a batch's locations, overwriting existing regions, and return the dimension."""
    return _upsert_dimension(spark, source_dir, warehouse_dir, LOCATION)


def upsert_dim_product(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert a batch's products, overwriting names and categories, and return the dimension."""
    return _upsert_dimension(spark, source_dir, warehouse_dir, PRODUCT)


def upsert_dim_customer(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert a batch's customers, overwriting existing names, and return the dimension."""
    return _upsert_dimension(spark, source_dir, warehouse_dir, CUSTOMER)


def extend_dim_date(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extend the date dimension to cover a batch and return it with an ``is_new`` flag."""
    lines = read_order_lines(spark, source_dir)
    job = "extend-calendar"
    load, warehouse = steps.begin_merge(
        spark, source_dir, warehouse_dir, job, SOURCE, ["wh_date"]
    )
    calendar = steps.extend_calendar(load, warehouse.calendar, DateRange.of(lines))
    load.commit()
    with_changes = calendar.join(
        load.read(steps.change_table_name("wh_date")), "date_key", "left"
    )
    return with_changes.select(*calendar.columns, isnotnull("change").alias("is_new"))


def _upsert_dimension(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    dimension: Dimension,
) -> DataFrame:
    """Upsert a batch into the dimension and return all members with their ``change`` type."""
    lines = read_order_lines(spark, source_dir)
    table = dimension.table
    job = f"upsert-{dimension.name}"
    load, warehouse = steps.begin_merge(
        spark, source_dir, warehouse_dir, job, SOURCE, [table]
    )
    merged, _ = steps.merge_dimension(load, dimension, warehouse, lines)
    steps.log_row_counts(load, load.tables)
    load.commit()
    with_changes = merged.join(
        load.read(steps.change_table_name(table)), list(dimension.natural_key), "left"
    )
    return with_changes.select(*merged.columns, "change").fillna(UNCHANGED, ["change"])


def _count_dimension_changes(load: Load) -> dict[tuple[str, str], int]:
    """Count the dimension members inserted and updated by the load, by table and change type."""
    changes = union_all(
        load.read(steps.change_table_name(name)).select(
            lit(name).alias("name"), "change"
        )
        for name in WAREHOUSE_TABLES
        if name != "wh_fact"
    )
    counts = changes.groupBy("name", "change").count().collect()
    return {(name, change): count for name, change, count in counts}
