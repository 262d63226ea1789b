"""Load one batch of order lines into the warehouse. A full build starts from an empty one."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tillhouse.operators.frames import materialize, row_counts
from tillhouse.operators.history import prune_history
from tillhouse.operators.joins import DEFAULT_HOT_KEY_ROWS, lookup_join
from tillhouse.operators.ordering import with_global_positions
from tillhouse.plans import steps
from tillhouse.plans.steps import Batch
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import LINE_KEY
from tillhouse.sources.store import Load
from tillhouse.warehouse import fact
from tillhouse.warehouse.calendar import DateRange
from tillhouse.warehouse.dimensions import DIMENSIONS, LOCATION
from tillhouse.warehouse.star import Warehouse

ALREADY_LOADED = "already_loaded"
# Load statuses of an order line, in order of precedence.
HELD = "already_present"
REJECTED = "rejected"
NEW = "inserted"
# Hot key detection skips this many leading lines per order, too few to affect the outcome.
FIRST_LINES_LIMIT = DEFAULT_HOT_KEY_ROWS // 100


@dataclass(frozen=True)
class BatchResult:
    """The inserted fact rows, row counts per status and validation failures of a batch load.

    ``total`` is the number of lines in the batch, counted before validation.
    """

    inserted: DataFrame
    total: int
    counts: dict[str, int]
    findings: list[str]


def load_batch(
    load: Load, batch: Batch, match_region: bool = True, check_dimensions: bool = False
) -> BatchResult:
    """Merge a batch into the dimensions, insert new lines, and record existing and rejected ones.

    The batch is validated, numbered and matched against the fact table once. All three outputs and
    their counts derive from that result. Key constraints are always checked on new lines; with
    ``check_dimensions`` they are also checked on the full dimensions, concurrently with numbering.
    """
    warehouse = Warehouse.at(load.frozen())
    high_water_marks = steps.get_key_high_water_marks(load)

    def prepare_orders_and_calendar() -> tuple[DataFrame, DateRange, DataFrame]:
        orders = materialize(fact.summarize_orders(batch.lines))
        date_range = DateRange.of(orders)
        _, existing_keys = run_concurrently(
            load.spark,
            lambda: steps.extend_calendar(load, warehouse.calendar, date_range),
            lambda: get_existing_line_keys(warehouse, orders),
        )
        return orders, date_range, existing_keys

    merge_steps = (
        partial(
            steps.merge_dimension,
            load,
            dim,
            warehouse,
            batch.lines,
            high_water_marks[dim.key],
        )
        for dim in DIMENSIONS
    )
    (orders, date_range, existing_keys), *merge_results = run_concurrently(
        load.spark, prepare_orders_and_calendar, *merge_steps
    )
    merges = [merge for _, merge in merge_results]

    locations = load.read(LOCATION.table)
    unnamed_products = load.read(steps.UNNAMED_PRODUCTS)
    validated = fact.validate_lines(
        batch.lines,
        locations,
        unnamed_products,
        date_range,
        warehouse.calendar,
        match_region,
    )
    numbered = fact.with_line_numbers(
        fact.nullify_unused_descriptions(validated), orders, batch.ties
    )
    existing_flags = existing_keys.select(
        *LINE_KEY, lit(True).alias("is_held")
    ).distinct()
    status = (
        when(col("is_held"), HELD).when(isnotnull("reason"), REJECTED).otherwise(NEW)
    )
    matched = lookup_join(
        numbered, {LINE_KEY: existing_flags}, "left", counted_on=existing_keys
    )
    classified, dimension_findings = run_concurrently(
        load.spark,
        lambda: with_global_positions(
            matched.withColumn("fate", status), within="fate"
        ),
        lambda: steps.check_dimension_constraints(load) if check_dimensions else [],
    )
    by_status = {
        name: classified.filter(col("fate") == name) for name in (HELD, REJECTED, NEW)
    }

    already_loaded, rejected, (inserted, inserted_count) = run_concurrently(
        load.spark,
        lambda: load.write(
            ALREADY_LOADED, lambda: by_status[HELD].select("row_id", *LINE_KEY)
        ),
        lambda: steps.append_batch_once(
            load, steps.REJECTED, batch, fact.format_rejected_lines(by_status[REJECTED])
        ),
        lambda: steps.insert_lines(load, by_status[NEW], merges),
    )
    counts, total, fact_findings = run_concurrently(
        load.spark,
        lambda: row_counts({HELD: already_loaded, REJECTED: rejected})
        | {NEW: inserted_count},
        lambda: orders.agg(F.sum("count")).first()[0] or 0,
        lambda: steps.check_fact_constraints(load, inserted, existing_keys),
    )
    count_findings = steps.check_row_reconciliation(load, total, **counts)
    return BatchResult(
        inserted, total, counts, dimension_findings + fact_findings + count_findings
    )


def get_existing_line_keys(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Return the surrogate and natural keys of the fact rows for ``orders`` (one row per order)."""
    history = warehouse.fact.select("fact_key", *LINE_KEY)
    if history.isEmpty():
        return history
    order_lookup = {"order_id": orders.select("order_id")}
    pruned = prune_history(history, orders, "order_id")
    # Line numbers are unique per order, so high line numbers are enough to detect hot orders. The
    # Parquet reader skips row groups that contain none.
    later_lines = pruned.filter(~col("line_num").between(1, FIRST_LINES_LIMIT))
    return materialize(
        lookup_join(pruned, order_lookup, "left_semi", counted_on=later_lines)
    )
