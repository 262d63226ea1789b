"""Build a training mix from raw documents: filter, deduplicate, decontaminate and sample.

Each stage takes the output of the previous stage and returns a DataFrame with the ``documents``
schema. All stages handle dirty input the same way: rows with a null id are dropped, rows are
deduplicated by id, extra columns are dropped, and empty input produces empty output. Null text is
evaluated as an empty string; other nulls pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.corpus import (
    DOCUMENT_COLUMNS,
    documents,
    read_table,
    exclude_documents,
    work_table,
)
from tillhouse.llm.decontamination import find_benchmark_overlap
from tillhouse.llm.jobs import MIX_TARGETS, MIX_TOKEN_SHARE, read_trusted_doc_ids
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.mixing import describe_documents, mix_documents
from tillhouse.llm.quality import score_quality
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.operators.history import prune_history


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all those with no words."""
    docs = documents(docs)
    return exclude_documents(
        docs,
        score_quality(docs, read_trusted_doc_ids(spark, sf_dir)).filter("score < 0.5"),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, then drop any documents left blank."""
    docs = documents(docs)
    deduped = dedup_lines(docs).filter("has_lines").join(docs.drop("text"), "doc_id")
    return deduped.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster."""
    docs = documents(docs)
    clusters = find_near_duplicates(docs, shingle_words=4, max_distance=4)
    return exclude_documents(docs, clusters.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have n-gram overlap with the benchmark."""
    docs = documents(docs)
    overlap = find_benchmark_overlap(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )
    return exclude_documents(docs, overlap.filter("n_hit > 0"))


def sample_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mix, adding ``topic`` and ``probability`` columns."""
    docs = documents(docs)
    mix = mix_documents(describe_documents(docs), MIX_TARGETS, MIX_TOKEN_SHARE)
    selected = work_table(
        mix.filter("selected").select("doc_id", "topic", "probability")
    )
    return prune_history(docs, selected, "doc_id").join(selected, "doc_id")


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", sample_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = work_table(stage(spark, docs, sf_dir))
    return docs
