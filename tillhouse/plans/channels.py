"""Nightly load of all three sales channels into one warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from tillhouse.functions.amounts import (
    PROFIT_TOTAL_TYPE,
    SALES_TOTAL_TYPE,
    zero_if_null,
)
from tillhouse.operators.frames import max_surrogate_key, create_small_df, union_all
from tillhouse.plans import steps
from tillhouse.plans.batches import HELD, NEW, REJECTED, BatchResult, load_batch
from tillhouse.plans.feed import load_messages
from tillhouse.plans.steps import Batch
from tillhouse.sources.inputs import (
    export_paths,
    read_export,
    read_order_feed,
    read_order_lines,
)
from tillhouse.sources.schemas import LONG, TEXT, columns
from tillhouse.sources.store import Load, Snapshot, fingerprint
from tillhouse.warehouse import staging
from tillhouse.warehouse.dimensions import CUSTOMER, LOCATION, PRODUCT
from tillhouse.warehouse.star import Warehouse, initialize_warehouse

QUARANTINED_RECORDS = "quarantined_records"
CHANNEL_COUNTS_SCHEMA = columns(
    source=TEXT,
    input_rows=LONG,
    skipped=LONG,
    already_present=LONG,
    inserted=LONG,
    rejected=LONG,
)
NEW_MEMBERS = {
    "new_customers": CUSTOMER,
    "new_products": PRODUCT,
    "new_places": LOCATION,
}


def load_all_channels(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    export_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Load the flat table, the CSV export and the feed, and reconcile the row counts of each.

    The sources are loaded in that order, each on top of the previous result, so every customer,
    product and location gets a single key. All three are committed atomically, and an interrupted
    run keeps its completed writes. ``export_dir`` and ``feed_dir`` default to ``source_dir``.

    Returns one row per source plus an ``all`` row: counts of rows skipped (headers, empty records,
    repeat messages for a line), already present, inserted and rejected, the sales and profit of
    the inserted lines, and the number of new dimension members they reference.
    """
    export_dir = export_dir or source_dir
    feed_dir = feed_dir or source_dir
    paths = {
        "order_lines": Snapshot(spark, source_dir).folders("order_lines"),
        "export_file": export_paths(Snapshot(spark, export_dir)),
        "order_feed": Snapshot(spark, feed_dir).folders("order_feed"),
    }
    channels = {
        "order_lines": (read_order_lines(spark, source_dir), _load_flat_table),
        "export_file": (read_export(spark, export_dir), _load_export),
        "order_feed": (read_order_feed(spark, feed_dir), _load_feed),
    }
    load = Load(spark, warehouse_dir, "channels", sum(paths.values(), []))
    initialize_warehouse(load, Snapshot(spark, source_dir))
    baseline = Warehouse.at(load.frozen())

    channel_counts, inserted, findings = [], {}, []
    for source, (raw_df, load_channel) in channels.items():
        # All channels write the same tables, so each tracks completed writes under its own job.
        load.job = f"channel-{source}"
        batch = Batch(source, fingerprint(spark, paths[source]), raw_df)
        result, total, skipped = load_channel(load, batch)
        inserted[source] = result.inserted
        findings += result.findings
        findings += steps.check_row_reconciliation(
            load, total, skipped=skipped, **result.counts
        )
        channel_counts.append(
            (source, total, skipped, *map(result.counts.get, (HELD, NEW, REJECTED)))
        )
    steps.commit_if_valid(load, findings + steps.check_dimension_constraints(load))

    channel_counts.append(
        ("all", *map(sum, list(zip(*channel_counts, strict=True))[1:]))
    )
    metrics = _summarise_inserted_lines(inserted, baseline)
    return (
        create_small_df(spark, channel_counts, CHANNEL_COUNTS_SCHEMA)
        .join(metrics, "source", "left")
        .select(
            *CHANNEL_COUNTS_SCHEMA.names,
            zero_if_null("sales").cast(SALES_TOTAL_TYPE).alias("inserted_sales"),
            zero_if_null("profit").cast(PROFIT_TOTAL_TYPE).alias("inserted_profit"),
            *(zero_if_null(name).alias(name) for name in NEW_MEMBERS),
        )
    )


def _load_flat_table(load: Load, raw: Batch) -> tuple[BatchResult, int, int]:
    result = load_batch(load, Batch(raw.source, raw.load_id, staging.stage(raw.lines)))
    # Staging drops no rows, so the batch total is already the source row count.
    return result, result.total, 0


def _load_export(load: Load, raw: Batch) -> tuple[BatchResult, int, int]:
    records = staging.ParsedCsvRecords.of(raw.lines)
    lines = staging.stage(
        records.accepted(with_position=True), keep=staging.SOURCE_POSITION_COLUMNS
    )
    result = load_batch(
        load,
        Batch(raw.source, raw.load_id, lines, ties=staging.SOURCE_POSITION_COLUMNS),
    )
    quarantined = steps.append_batch_once(
        load, QUARANTINED_RECORDS, raw, records.faulty()
    )
    result.counts[REJECTED] += quarantined.count()
    return result, raw.lines.count(), records.skipped().count()


def _load_feed(load: Load, raw: Batch) -> tuple[BatchResult, int, int]:
    result = load_messages(load, raw)
    total = raw.lines.count()
    return result, total, total - sum(result.counts.values())


def _summarise_inserted_lines(
    inserted: Mapping[str, DataFrame], baseline: Warehouse
) -> DataFrame:
    """Aggregate per source and for ``all``. Keys above the ``baseline`` maximum are new members."""
    lines = union_all(
        df.withColumn("source", lit(name)) for name, df in inserted.items()
    )
    for name, dimension in NEW_MEMBERS.items():
        key = col(dimension.key)
        max_key = max_surrogate_key(baseline.read(dimension.table), dimension.key)
        lines = lines.withColumn(name, when(key > max_key, key))
    new_member_counts = (count_distinct(name).alias(name) for name in NEW_MEMBERS)
    sums = (F.sum(name).alias(name) for name in ("sales", "profit"))
    return (
        lines.rollup("source").agg(*sums, *new_member_counts).fillna("all", ["source"])
    )
