"""Ingest the CSV export and the flat table into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import steps
from tillhouse.sources.inputs import export_paths, read_export, read_order_lines
from tillhouse.sources.store import Load, Snapshot
from tillhouse.warehouse.staging import ParsedCsvRecords


def ingest_export_file(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV export into staging and return the staged lines.

    Malformed records are quarantined. Nulls, negative quantities and delivery times, losses
    and outliers are reported but kept, since they also occur in legitimate business data.
    """
    load = Load(spark, output_dir, "ingest", export_paths(Snapshot(spark, source_dir)))
    staged = steps.write_staging_records(load, read_export(spark, source_dir))
    steps.log_row_counts(load, [steps.STAGING, steps.QUARANTINE])
    load.commit()
    return staged


def quarantine_export_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return malformed export records, with position and reason, for the sender."""
    load = Load(
        spark, output_dir, "quarantine", export_paths(Snapshot(spark, source_dir))
    )
    export = read_export(spark, source_dir)
    malformed = load.write(
        steps.QUARANTINE, lambda: ParsedCsvRecords.of(export, parse=False).faulty()
    )
    load.commit()
    return malformed


def stage_order_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the flat table's schema, then stage and return all its rows with parsed dates."""
    lines = read_order_lines(spark, source_dir)
    load = Load(
        spark, output_dir, "stage", Snapshot(spark, source_dir).folders("order_lines")
    )
    staged = steps.write_staging_lines(load, lines)
    steps.log_row_counts(load, [steps.STAGING, "unreadable_dates"])
    load.commit()
    return staged
