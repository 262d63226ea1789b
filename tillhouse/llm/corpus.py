"""Shared helpers for preparing operator inputs and handling intermediate results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    crc32,
    sort_array,
    struct,
)

from tillhouse.operators.frames import estimated_bytes, is_small, materialize, union_all
from tillhouse.operators.history import split_by_batch_keys
from tillhouse.operators.joins import lookup_join

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
LOOP_BYTES_PER_TASK = 2 * 2**20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the source directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def select_and_cast(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select the given columns and cast each to its specified type."""
    return df.select(
        *(col(name).cast(dtype).alias(name) for name, dtype in columns.items())
    )


def deduplicate_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Drop rows with null keys and keep the greatest row per key, comparing columns in order.

    The duplicate check reads only the key columns, so a table without duplicates is not shuffled.
    """
    valid_df = df.dropna(subset=list(key_cols))
    if (
        valid_df.groupBy(*key_cols)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .isEmpty()
    ):
        return valid_df
    return (
        valid_df.groupBy(*key_cols)
        .agg(F.max(struct("*")).alias("_row"))
        .select("_row.*")
    )


def documents(docs: DataFrame) -> DataFrame:
    """Conform the input to the ``documents`` schema and deduplicate by ``doc_id``."""
    return deduplicate_by_key(select_and_cast(docs, DOCUMENT_COLUMNS), "doc_id")


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return one (``doc_id``, ``text``) row per document, with null texts as empty strings."""
    df = deduplicate_by_key(
        select_and_cast(docs, {"doc_id": "bigint", "text": "string"}), "doc_id"
    )
    return df.fillna("", ["text"])


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a work table with one row per annotated document, avoiding a shuffle of the rest."""
    if is_small(annotations_df):
        return lookup_join(docs, {"doc_id": annotations_df}, how)
    candidates, unmatched = split_by_batch_keys(docs, annotations_df, "doc_id")
    return union_all([candidates.join(annotations_df, "doc_id", how), unmatched])


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``."""
    return join_annotations(docs, work_table(excluded.select("doc_id")), "left_anti")


def assign_fold(n_folds: int) -> Column:
    """Assign each document a zero-based fold determined only by a hash of its ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def work_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` by writing it to the shared directory and reading it back.

    Upstream shuffle files are no longer needed after the write and are cleaned up immediately.
    Some contain the whole corpus and would otherwise accumulate until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_setting = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)


def materialize_iteration(df: DataFrame) -> DataFrame:
    """Materialize one iteration's result and coalesce its partitions based on estimated size."""
    table = work_table(df)
    return table.coalesce(estimated_bytes(table) // LOOP_BYTES_PER_TASK + 1)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans (``doc_id``, ``start``, ``end``).

    Returns ``doc_id``, the sorted merged ``spans``, and their total length as ``covered``.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", col("start") > prev_max_end)
    with_group_ids = flagged.withColumn("number", count_if("opens").over(doc_window))
    merged = with_group_ids.groupBy("doc_id", "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("covered"),
    )


def empty_if_null(name: str) -> Column:
    """Replace nulls in an array column with empty arrays."""
    return coalesce(name, array()).alias(name)
