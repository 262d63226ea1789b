"""Reprocess rejected lines and apply order corrections that a regular load skips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    max_by,
    struct,
)

from tillhouse.operators.frames import materialize, row_counts, union_all
from tillhouse.operators.history import prune_history
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_global_positions
from tillhouse.plans import steps
from tillhouse.plans.batches import load_batch
from tillhouse.plans.feed import INCOMPLETE_MESSAGES
from tillhouse.plans.steps import Batch
from tillhouse.quality.conflicts import resent_order_drift
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import read_order_lines, read_repaired_lines
from tillhouse.sources.schemas import (
    DATE_COLUMNS,
    INT,
    LINE_KEY,
    LONG,
    LOCATION_COLUMNS,
    TEXT,
    WH_FACT,
    columns,
)
from tillhouse.sources.store import Snapshot
from tillhouse.warehouse import fact
from tillhouse.warehouse.calendar import DateRange
from tillhouse.warehouse.dimensions import LOCATION, PRODUCT
from tillhouse.warehouse.layout import delete_fact_lines
from tillhouse.warehouse.staging import stage
from tillhouse.warehouse.star import Warehouse

REMOVED_LINES = "removed_lines"
UNAPPLIED_CORRECTIONS = "unapplied_corrections"
# Rejection reason for a valid line whose corrected order contains an invalid line.
INVALID_ORDER = "faulty_order"
REJECTION_SCHEMA = columns(
    source=TEXT,
    load_id=TEXT,
    reason=TEXT,
    order_id=TEXT,
    line_num=INT,
    row_id=LONG,
    message_id=LONG,
)


def unrepaired_lines(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return all loads' rejected lines still missing from the fact table, for senders to repair.

    There is one row per rejection, so a line whose repair was also rejected appears again.
    ``record_id`` is the row, message or repair ID within ``source``. Lines with a null order ID
    can never match a later line, so they are always included.
    """
    snapshot = Snapshot(spark, warehouse_dir)
    tables = (steps.REJECTED, INCOMPLETE_MESSAGES)
    rejections = union_all(
        snapshot.read_or_empty(name, REJECTION_SCHEMA) for name in tables
    )
    # Null order IDs bypass the join to avoid skew: they would all shuffle to one task.
    with_order_id = rejections.filter(isnotnull("order_id"))
    existing_keys = prune_history(
        Warehouse.at(snapshot).fact.select(*LINE_KEY), with_order_id, *LINE_KEY
    )
    unmatched = with_order_id.join(existing_keys, list(LINE_KEY), "left_anti")
    unresolved = unmatched.unionByName(rejections.filter(isnull("order_id")))
    record_id = coalesce("row_id", "message_id").alias("record_id")
    return unresolved.select("source", "load_id", record_id, *LINE_KEY, "reason")


def reload_rejected_lines(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load repaired lines under their originally reserved line numbers and return those inserted.

    Only the latest repair per line is used, even if it is invalid. Lines that still fail validation
    are appended to the shared rejected lines table. Lines already in the fact table are skipped.
    """
    repairs = read_repaired_lines(spark, source_dir)
    load, _ = steps.begin_merge(
        spark, source_dir, warehouse_dir, "reload", "repaired_lines"
    )
    latest_by_line = repairs.groupBy(*LINE_KEY).agg(
        max_by(struct("*"), "repair_id").alias("latest")
    )
    latest_repairs = latest_by_line.select("latest.*").withColumnRenamed(
        "repair_id", "row_id"
    )
    lines = materialize(stage(latest_repairs, keep=["line_num"]))
    result = load_batch(load, Batch("repaired_lines", load.input_id, lines))
    steps.commit_if_valid(load, result.findings)
    inserted = fact.with_natural_keys(result.inserted, Warehouse.at(load))
    repair_ids = lines.select(*LINE_KEY, col("row_id").alias("repair_id"))
    return inserted.join(repair_ids, list(LINE_KEY)).select(
        *inserted.columns, "repair_id"
    )


def apply_resent_corrections(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Atomically replace each loaded order that was resent with changes.

    If any line of a correction fails validation, the correction is quarantined and the order keeps
    its existing lines. Replaced lines are archived in ``removed_lines``. Returns the resulting fact
    rows for all these orders, with ``replaced`` flagging the rows that replaced older ones.
    """
    staged = stage(read_order_lines(spark, source_dir))
    load, warehouse = steps.begin_merge(
        spark, source_dir, warehouse_dir, "correct", "order_lines"
    )
    batch = Batch("order_lines", load.input_id, staged)
    high_water_marks = steps.get_key_high_water_marks(load)
    drift = resent_order_drift(staged, warehouse.fact)
    changed_orders = materialize(
        drift.select("order_id", col("batch_lines").alias("count"))
    )
    validated, batch_date_range = _validate_corrections(
        staged, changed_orders, warehouse
    )
    accepted = validated.filter("NOT is_faulty")
    rejected = validated.filter("is_faulty")
    replaced_orders = materialize(accepted.select("order_id").distinct())
    removed = materialize(
        _filter_by_orders(warehouse.fact, replaced_orders).select(WH_FACT.names)
    )

    date_range = DateRange.between(
        accepted, least(*DATE_COLUMNS), greatest(*DATE_COLUMNS)
    ).within(batch_date_range)
    unapplied = fact.format_rejected_lines(rejected.fillna(INVALID_ORDER, ["reason"]))
    run_concurrently(
        spark,
        lambda: steps.insert_missing_members(
            load, accepted, date_range, described_by=staged
        ),
        lambda: steps.append_batch_once(load, UNAPPLIED_CORRECTIONS, batch, unapplied),
        lambda: load.append(
            REMOVED_LINES, lambda: steps.with_batch_metadata(removed, batch)
        ),
        lambda: delete_fact_lines(load, removed),
    )
    inserted, _ = steps.insert_lines(load, accepted)

    updated_warehouse = Warehouse.at(load)
    current_lines = materialize(
        _filter_by_orders(updated_warehouse.fact, changed_orders)
    )
    is_new = col("fact_key") > high_water_marks["fact_key"]
    counts = row_counts(
        {
            "old": warehouse.fact,
            "gone": removed,
            "new": accepted,
            "now": updated_warehouse.fact,
        }
    )
    findings = steps.check_fact_constraints(
        load, inserted, current_lines.filter(~is_new)
    ) + steps.check_row_reconciliation(
        load, counts["now"], kept=counts["old"] - counts["gone"], new=counts["new"]
    )
    steps.commit_if_valid(load, findings)
    return fact.with_natural_keys(
        current_lines, updated_warehouse, how="left"
    ).withColumn("replaced", is_new)


def _filter_by_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    lookups = {"order_id": orders.select("order_id")}
    return lookup_join(prune_history(lines, orders, "order_id"), lookups, "left_semi")


def _validate_corrections(
    staged: DataFrame, orders: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DateRange]:
    """Return the numbered lines of ``orders``, flagged ``is_faulty`` per order, and the date range.

    Validation and the date range are based on the full batch, as in a regular load.
    """
    unnamed_products = PRODUCT.members(staged).filter(isnull(PRODUCT.required))
    locations, new_unnamed_products, date_range = run_concurrently(
        staged.sparkSession,
        lambda: materialize(
            LOCATION.members(staged).select(*LOCATION_COLUMNS, *LOCATION.attributes)
        ),
        lambda: materialize(
            unnamed_products.join(warehouse.product, "product_id", "left_anti")
        ),
        lambda: DateRange.of(staged),
    )
    validated = fact.validate_lines(
        _filter_by_orders(staged, orders),
        locations,
        new_unnamed_products,
        date_range,
        warehouse.calendar,
    )
    numbered = materialize(fact.with_line_numbers(validated, orders))
    order_flags = numbered.groupBy("order_id").agg(
        (count("reason") > 0).alias("is_faulty")
    )
    return (
        with_global_positions(
            lookup_join(numbered, {"order_id": order_flags}), within="is_faulty"
        ),
        date_range,
    )
