"""Streaming ingestion and validation of the CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.steps import QUARANTINE, STAGING
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import LONG, TEXT, columns
from tillhouse.sources.store import Load, Snapshot
from tillhouse.streaming.runner import Pace, read_export_lines, run_stream
from tillhouse.streaming.state import AggregateState
from tillhouse.warehouse import staging

FILE_TALLY = AggregateState(
    "file_tally",
    by=["file_name"],
    schema=columns(
        file_name=TEXT,
        accepted=LONG,
        rejected=LONG,
        skipped=LONG,
        accepted_quantity=LONG,
    ),
)


def stream_export_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append incoming export lines to staging or quarantine, and return the counts per file."""
    load = Load(spark, output_dir, "stream-export")

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        records = staging.ParsedCsvRecords.of(lines)
        run_concurrently(
            spark,
            lambda: load.append(STAGING, lambda: staging.stage(records.accepted())),
            lambda: load.append(QUARANTINE, records.faulty),
            lambda: FILE_TALLY.add(load, records.file_tally()),
        )

    run_stream(
        read_export_lines(Snapshot(spark, source_dir), pace), load, process_batch, pace
    )
    return FILE_TALLY.read(load)
