"""Jobs that run each operator on the tables in a source directory with production settings.

Each job returns one row per document or conversation. Text and list outputs are summarized as
counts and digests that can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from tillhouse.llm.chat import format_conversations, parse_conversations
from tillhouse.llm.corpus import assign_fold, read_table
from tillhouse.llm.decontamination import find_benchmark_overlap
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.language_model import score_documents, train_language_model
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.mixing import describe_documents, mix_documents
from tillhouse.llm.pii import find_personal_data
from tillhouse.llm.pii_labelers import DETECTORS
from tillhouse.llm.quality import score_quality
from tillhouse.llm.reply_trees import to_reply_chains
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.substring_dedup import remove_duplicate_substrings

# Exponents applied to the observed proportions, which downweight the largest sources the most.
MIX_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.9}
MIX_TOKEN_SHARE = 0.5

# Matches any whitespace run other than a single space.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the newest (largest id) as kept."""
    return find_exact_duplicates(
        read_table(spark, source_dir, "documents"), keep="largest"
    )


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and remove passages of 50 or more words that also appear in an earlier document."""
    deduped = remove_duplicate_substrings(
        read_table(spark, source_dir, "documents"), min_words=50
    )
    normalised_text = trim(regexp_replace("text", _IRREGULAR_WHITESPACE, " "))
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag the documents that share ten consecutive words with a benchmark item."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_benchmark_overlap(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of four."""
    docs = read_table(spark, source_dir, "documents")
    groups = find_near_duplicates(docs, shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels for evaluation."""
    docs = read_table(spark, source_dir, "documents")
    return score_quality(docs, read_trusted_doc_ids(spark, source_dir)).select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each document's PII spans and count the base spans by kind."""
    pii_df = find_personal_data(read_table(spark, source_dir, "documents"))
    pii_df = pii_df.withColumn("base", F.filter("spans", lambda span: span["is_base"]))

    def count_base_spans(kind: str) -> Column:
        matching_spans = F.filter("base", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(col_name: str) -> Column:
        labels = transform(
            col_name, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    return pii_df.select(
        "doc_id",
        *(
            count_base_spans(detector.kind)
            for detector in DETECTORS
            if detector.is_base
        ),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, source_dir, "documents"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a language model on 90% of the documents and score all of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = assign_fold(10) == 0
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and topics."""
    doc_features = describe_documents(read_table(spark, source_dir, "documents"))
    return mix_documents(doc_features, MIX_TARGETS, MIX_TOKEN_SHARE)


def chat_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format every conversation as one training text with its loss mask."""
    return format_conversations(
        to_reply_chains(read_table(spark, source_dir, "conversations"))
    )


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Round-trip conversations through formatting and parsing, and return counts and digests."""
    parsed = parse_conversations(format_conversations(to_reply_chains(conversations)))
    turns = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(turns, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def read_trusted_doc_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the ids marked as high quality in ``labels``, excluding the held-out evaluation set."""
    labels = read_table(spark, source_dir, "labels")
    return labels.filter((col("quality") == 1) & ~_label_is_held_out()).select("doc_id")


def _label_is_held_out() -> Column:
    return assign_fold(3) == 1


JOBS = (
    exact_dedup,
    substring_dedup,
    line_dedup,
    simhash_dedup,
    decontamination,
    personal_data,
    quality_scores,
    language_model_scores,
    source_mix,
    chat_format,
)
