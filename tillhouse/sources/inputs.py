"""Readers for the raw inputs in a source directory, validated against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.schemas import (
    EXPORT_FILE,
    ORDER_FEED,
    ORDER_LINES,
    REPAIRED_LINES,
    require_schema,
)
from tillhouse.sources.store import Snapshot

CSV_FOLDER = "export_csv"

# Columns identifying an input split, the part of a text file read by one task.
_SPLIT = ("file_name", "split_start")


def read_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the denormalized order lines table."""
    return require_schema(Snapshot(spark, source_dir).read("order_lines"), ORDER_LINES)


def read_order_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all messages received from the online channel so far."""
    return require_schema(Snapshot(spark, source_dir).read("order_feed"), ORDER_FEED)


def read_repaired_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the corrections submitted for lines rejected by earlier loads."""
    return require_schema(
        Snapshot(spark, source_dir).read("repaired_lines"), REPAIRED_LINES
    )


def export_paths(source: Snapshot) -> list[str]:
    """Return the ``export_file`` table's paths, falling back to the ``export_csv`` directory."""
    if source.has("export_file"):
        return source.folders("export_file")
    return [f"{source.root}/{CSV_FOLDER}"]


def read_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw lines of the CSV export, with ``file_name`` and ``raw_text`` columns."""
    source = Snapshot(spark, source_dir)
    if source.has("export_file"):
        return require_schema(source.read("export_file"), EXPORT_FILE)
    return as_export_lines(spark.read.text(export_paths(source)))


def as_export_lines(text_df: DataFrame) -> DataFrame:
    """Select the file name, split offset and raw text from a batch or streaming text source."""
    metadata_cols = ("_metadata.file_name", "_metadata.file_block_start")
    return text_df.select(*metadata_cols, "value").toDF(*_SPLIT, "raw_text")


def with_read_order(export_df: DataFrame) -> DataFrame:
    """Add ``read_order`` unless ``line_no`` is present. The order is only known at scan time."""
    if "line_no" in export_df.columns:
        return export_df
    return export_df.withColumn("read_order", monotonically_increasing_id())


def with_line_no(subset_df: DataFrame, full_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` to a subset of ``full_df``, a saved :func:`with_read_order` table.

    Text files have no line numbers. They are derived from the line count of each split, so the
    file is never sorted or shuffled, regardless of its size.
    """
    if "line_no" in subset_df.columns:
        return subset_df
    splits = full_df.groupBy(*_SPLIT).agg(
        count("*").alias("size"), F.min("read_order").alias("first")
    )
    end_line = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = splits.select(
        *_SPLIT, (end_line - col("size") + 1 - col("first")).alias("shift")
    )
    joined = lookup_join(subset_df, {_SPLIT: materialize(offsets)})
    return joined.withColumn("line_no", col("read_order") + col("shift"))
