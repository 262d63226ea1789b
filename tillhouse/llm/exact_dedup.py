"""Sort-based exact deduplication of documents."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Iterable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    coalesce,
    col,
    desc,
    is_valid_utf8,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import prepare_texts, work_table
from tillhouse.llm.words import to_numpy_mask
from tillhouse.operators.joins import lookup_join

# Range partitioning uses a prefix of this size, so its sample stays small even for long texts.
SORT_PREFIX_BYTES = 16
# Matches an ASCII run starting with an uppercase letter, or a run of characters other than A-Z.
_CASE_SEGMENT_PATTERN = r"[A-Z][\x00-\x7F]*|[^A-Z]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged.

    ``lower`` also changes non-ASCII letters, so it is applied only to ASCII segments. A regex would
    corrupt invalid UTF-8 bytes, so texts containing them fall back to one replace pass per letter.
    """

    def lower_segment(segment: Column) -> Column:
        return when(
            F.ascii(segment).between(ord("A"), ord("Z")), lower(segment)
        ).otherwise(segment)

    segments = regexp_extract_all(text, lit(_CASE_SEGMENT_PATTERN), 0)
    fallback = text
    for letter in string.ascii_uppercase:
        fallback = replace(fallback, lit(letter), lit(letter.lower()))
    return (
        when(octet_length(text) == length(text), lower(text))
        .when(is_valid_utf8(text), array_join(transform(segments, lower_segment), ""))
        .otherwise(fallback)
    )


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
) -> DataFrame:
    """Group documents with identical normalised text and select one to keep per group.

    Returns ``doc_id``, ``keep_id`` (the group's smallest or largest id), ``group_size``, ``kept``
    and ``text_sha256``, the digest of the normalised text.

    Range partitioning and Spark's external sort make duplicates adjacent. Neighbouring rows are
    compared by full content, so hash collisions cannot cause false matches. The partition key
    includes the id to avoid skew from large duplicate groups. Runs split across partition or batch
    boundaries are merged afterwards, also by full content.

    Null and empty texts form one group. Rows are deduplicated by id, those with a null id are
    dropped, and extra columns are ignored. Empty input returns no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    id_order, id_agg = (asc, F.min) if keep == "smallest" else (desc, F.max)
    normalised = normalise(col("text")).cast("binary")
    contents = prepare_texts(docs).select("doc_id", normalised.alias("content"))
    keyed = contents.withColumns(
        {
            "lead": substring("content", 1, SORT_PREFIX_BYTES),
            "spread": xxhash64("content"),
        }
    )
    partitioned = keyed.repartitionByRange("lead", "spread", "doc_id")
    sorted_df = partitioned.sortWithinPartitions(
        "lead", "spread", "content", id_order("doc_id")
    )
    schema = "doc_id bigint, run_id bigint, run_size bigint, text_sha256 string, border binary"
    runs = work_table(sorted_df.mapInArrow(_label_duplicate_runs, schema))

    boundary_runs = runs.filter(isnotnull("border"))
    groups = boundary_runs.groupBy("border").agg(
        id_agg("run_id").alias("keep_id"), F.sum("run_size").alias("group_size")
    )
    merged_runs = work_table(
        lookup_join(boundary_runs.select("run_id", "border"), {"border": groups}).drop(
            "border"
        )
    )
    keep_id = coalesce("keep_id", "run_id")
    return lookup_join(runs.drop("border"), {"run_id": merged_runs}, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("doc_id") == keep_id).alias("kept"),
        "text_sha256",
    )


def _label_duplicate_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each run of consecutive duplicates with the ``doc_id`` of its first row.

    A run at a batch boundary may continue in another batch, so its first row stores the content
    in ``border`` for the later merge.
    """
    for batch in filter(len, batches):
        content, hashes = batch["content"], batch["spread"].to_numpy()
        is_run_start = np.append(
            True, to_numpy_mask(pc.not_equal(content[1:], content[:-1]))
        )
        run_starts, run_indices = (
            np.flatnonzero(is_run_start),
            np.cumsum(is_run_start) - 1,
        )
        digests = [
            hashlib.sha256(content[start].as_py()).hexdigest() for start in run_starts
        ]
        at_boundary = is_run_start & np.isin(hashes, hashes[[0, -1]])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "run_id": batch["doc_id"].take(run_starts[run_indices]),
                "run_size": np.bincount(run_indices)[run_indices],
                "text_sha256": pa.array(digests).take(run_indices),
                "border": content.take(
                    pa.array(np.arange(len(batch)), mask=~at_boundary)
                ),
            }
        )
