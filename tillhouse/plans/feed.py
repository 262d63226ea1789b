"""Load order feed messages into the warehouse, in streaming or batch mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.operators.frames import materialize, row_counts, union_all
from tillhouse.operators.history import prune_history
from tillhouse.operators.ordering import with_global_positions
from tillhouse.plans import steps
from tillhouse.plans.batches import (
    HELD,
    NEW,
    REJECTED,
    BatchResult,
    get_existing_line_keys,
)
from tillhouse.plans.steps import Batch
from tillhouse.quality.rules import null_column_names
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import (
    DATE_COLUMNS,
    LINE_KEY,
    ORDER_FEED,
    LOCATION_COLUMNS,
    MESSAGE_ORDER_COLUMNS,
    WH_FACT,
)
from tillhouse.sources.store import Load, Snapshot
from tillhouse.warehouse.calendar import DateRange
from tillhouse.warehouse.layout import delete_fact_lines
from tillhouse.warehouse.star import Warehouse

REQUIRED_COLUMNS = (
    *DATE_COLUMNS,
    "customer_id",
    "product_id",
    "product_name",
    *LOCATION_COLUMNS,
)
INCOMPLETE_MESSAGES = "incomplete_messages"
# Log of messages that were the earliest for their order line on arrival, with the fact key, if any.
FIRST_MESSAGES = "first_messages"
FIRST_MESSAGES_SCHEMA = StructType(
    [
        *(ORDER_FEED[name] for name in (*LINE_KEY, *MESSAGE_ORDER_COLUMNS)),
        WH_FACT["fact_key"],
    ]
)
# Latest message per product, used to keep the product dimension up to date.
PRODUCT_MESSAGES = "product_messages"


def load_messages(load: Load, batch: Batch) -> BatchResult:
    """Deduplicate messages by order line, keeping the earliest sent, and load the fact table.

    If the earliest message arrives late, the fact row loaded from a later message is deleted.
    An incomplete earliest message is quarantined, with no fallback to a later one. Missing
    dimension members are inserted; existing members are not updated. Counts refer to order
    lines, not messages.
    """
    warehouse = Warehouse.at(load.frozen())
    first_messages = materialize(_get_first_messages(load, batch.lines))
    existing_keys = get_existing_line_keys(
        warehouse, first_messages.select("order_id").distinct()
    )
    classified = with_global_positions(
        _with_load_status(first_messages, existing_keys), within="fate"
    )
    lines_by_status = {
        status: classified.filter(col("fate") == status)
        for status in (HELD, REJECTED, NEW)
    }
    incomplete = lines_by_status[REJECTED].filter("is_earliest")
    superseded_keys = classified.filter("displaces").select(
        col("held_key").alias("fact_key")
    )

    date_range = DateRange.between(
        lines_by_status[NEW], least(*DATE_COLUMNS), greatest(*DATE_COLUMNS)
    )
    reason = lit("missing_value").alias("reason")
    quarantined = incomplete.select(reason, "missing_columns", *ORDER_FEED.names)
    merges = steps.insert_missing_members(load, lines_by_status[NEW], date_range)
    delete_fact_lines(load, superseded_keys)
    inserted, inserted_count = steps.insert_lines(load, lines_by_status[NEW], merges)

    def build_log_entries() -> DataFrame:
        loaded = lines_by_status[NEW].join(
            inserted.select("fact_key", *LINE_KEY), list(LINE_KEY)
        )
        return union_all([loaded, incomplete]).select(FIRST_MESSAGES_SCHEMA.names)

    counts, constraint_findings, *_ = run_concurrently(
        load.spark,
        lambda: row_counts(
            {HELD: lines_by_status[HELD], REJECTED: lines_by_status[REJECTED]}
        )
        | {NEW: inserted_count},
        lambda: steps.check_fact_constraints(
            load, inserted, existing_keys.join(superseded_keys, "fact_key", "left_anti")
        ),
        lambda: load.append(FIRST_MESSAGES, build_log_entries),
        lambda: load.append(
            INCOMPLETE_MESSAGES, lambda: steps.with_batch_metadata(quarantined, batch)
        ),
    )
    line_count = first_messages.count()
    reconciliation_findings = steps.check_row_reconciliation(load, line_count, **counts)
    return BatchResult(
        inserted, line_count, counts, constraint_findings + reconciliation_findings
    )


def get_feed_fact_lines(snapshot: Snapshot) -> DataFrame:
    """Return the fact rows loaded from the feed, each with its ``message_id``."""
    log_entries = snapshot.read_or_empty(FIRST_MESSAGES, FIRST_MESSAGES_SCHEMA).drop(
        "sent_at"
    )
    lines = prune_history(Warehouse.at(snapshot).fact, log_entries, "fact_key")
    return lines.join(log_entries, ["fact_key", *LINE_KEY])


def _get_first_messages(snapshot: Snapshot, messages: DataFrame) -> DataFrame:
    """Return the earliest message per order line, with its earliest log entry as ``logged``."""
    payload_columns = (
        name
        for name in ORDER_FEED.names
        if name not in (*LINE_KEY, *MESSAGE_ORDER_COLUMNS)
    )
    incoming = messages.select(
        *LINE_KEY, struct(*MESSAGE_ORDER_COLUMNS, *payload_columns).alias("message")
    )
    message_log = snapshot.read_or_empty(FIRST_MESSAGES, FIRST_MESSAGES_SCHEMA)
    log_entry = struct(*MESSAGE_ORDER_COLUMNS, "fact_key").alias("logged")
    logged = prune_history(message_log, messages, *LINE_KEY).select(
        *LINE_KEY, log_entry
    )
    grouped_by_line = union_all([incoming, logged]).groupBy(*LINE_KEY)
    first_messages = grouped_by_line.agg(
        F.min("message").alias("message"), F.min("logged").alias("logged")
    )
    return first_messages.filter(isnotnull("message")).select(
        *LINE_KEY, "message.*", "logged"
    )


def _with_load_status(first_messages: DataFrame, existing_keys: DataFrame) -> DataFrame:
    fact_key_by_line = existing_keys.groupBy(*LINE_KEY).agg(
        F.min("fact_key").alias("held_key")
    )
    logged_sort_key = struct(*(f"logged.{name}" for name in MESSAGE_ORDER_COLUMNS))
    is_earliest = isnull("logged") | (struct(*MESSAGE_ORDER_COLUMNS) < logged_sort_key)
    is_from_feed = coalesce(col("held_key") == col("logged.fact_key"), lit(False))
    supersedes_existing = is_earliest & is_from_feed
    missing_columns = null_column_names(REQUIRED_COLUMNS)
    load_status = (
        when(isnotnull("held_key") & ~supersedes_existing, HELD)
        .when(~is_earliest | (missing_columns != ""), REJECTED)
        .otherwise(NEW)
    )
    return first_messages.join(fact_key_by_line, list(LINE_KEY), "left").withColumns(
        {
            "is_earliest": is_earliest,
            "displaces": supersedes_existing,
            "missing_columns": missing_columns,
            "delivery_time": datediff("ship_date", "order_date"),
            "fate": load_status,
        }
    )
