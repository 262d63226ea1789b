"""Detect benchmark contamination in training documents using winnowing fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
)

from tillhouse.llm.corpus import merge_spans, empty_if_null, prepare_texts, work_table
from tillhouse.llm.words import (
    WITHOUT_PUNCTUATION,
    TokenizedTexts,
    to_list_array,
    find_runs,
    slice_batches,
)
from tillhouse.operators.joins import lookup_join

# The benchmark fingerprint bitmap is capped at 32 MB. Above four million fingerprints its false
# positive rate rises, but results are unaffected because the join removes false positives.
BITMAP_BITS_PER_FINGERPRINT = 64
MIN_BITMAP_BITS = 2**23
MAX_BITMAP_BITS = 2**28

_SEEDS = (
    "array<struct<fingerprint: bigint, length: bigint, start: bigint, context: string>>"
)


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find every sequence of ``window`` words that a document shares with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. A shorter item is treated as one window. ASCII case
    and punctuation are ignored. Returns ``doc_id``, ``n_words``, ``n_hit`` (words in matching
    windows), the merged ``spans`` as word offsets, and the sorted ``item_ids``.

    Both sides fingerprint each window with its minimum n-gram hash (n = ``gram``), so matching
    windows always share a fingerprint. After a join on fingerprints, each hit is expanded to the
    windows that selected it, which are verified by exact phrase match. The corpus is scanned once
    and never shuffled, and a phrase common to many documents and items causes no many-to-many join.

    Null and empty texts have no words on either side. Items with a null id produce hits but are
    not listed, and duplicate items are listed once. Documents are deduplicated by id, those with a
    null id are dropped, and extra columns are ignored. An empty benchmark produces no hits.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    windows = _build_benchmark_windows(benchmark, window, gram)
    fingerprints = work_table(windows.select("fingerprint", "length").distinct())
    length_counts = dict(fingerprints.groupBy("length").count().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_fingerprint_bitmap(fingerprints, sum(length_counts.values()))
    )
    scan = partial(
        _find_seeds, lengths=sorted(length_counts) or [window], gram=gram, bitmap=bitmap
    )
    scanned = work_table(
        prepare_texts(docs).mapInArrow(
            scan, f"doc_id bigint, n_words bigint, seeds {_SEEDS}"
        )
    )

    hits = lookup_join(
        scanned.select("doc_id", inline("seeds")),
        {("fingerprint", "length"): fingerprints},
    )
    matches = work_table(
        lookup_join(
            _expand_hits_to_windows(hits),
            {"phrase": windows.select("phrase", "item_ids")},
        )
    )
    spans = merge_spans(matches.select("doc_id", "start", "end"))
    doc_items = matches.select("doc_id", explode("item_ids").alias("item_id"))
    items = doc_items.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return scanned.join(spans.join(items, "doc_id", "left"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        coalesce("covered", lit(0)).alias("n_hit"),
        empty_if_null("spans"),
        empty_if_null("item_ids"),
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return ``phrase``, ``length``, ``fingerprint`` and ``item_ids`` per distinct window."""
    items = benchmark.select("item_id", col("text").cast("string")).filter(
        isnotnull("text")
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    windows = items.mapInArrow(
        partial(_extract_item_windows, window=window, gram=gram),
        f"item_id {id_type}, phrase string, length bigint, fingerprint bigint",
    )
    grouped = windows.groupBy("phrase", "length", "fingerprint")
    return work_table(grouped.agg(collect_set("item_id").alias("item_ids")))


def _build_fingerprint_bitmap(fingerprints: DataFrame, count: int) -> np.ndarray:
    """Build a bitmap of 64-bit words, setting the bit indexed by each fingerprint's low bits."""
    target_bits = 1 << (count * BITMAP_BITS_PER_FINGERPRINT).bit_length()
    bitmap = np.zeros(
        min(max(target_bits, MIN_BITMAP_BITS), MAX_BITMAP_BITS) // 64, np.int64
    )
    word_index = shiftright("fingerprint", 6).bitwiseAND(len(bitmap) - 1).alias("word")
    bits = expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits")
    nonzero_words = fingerprints.groupBy(word_index).agg(bits).toArrow()
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _expand_hits_to_windows(hits: DataFrame) -> DataFrame:
    """Explode each hit's context into sliding windows with ``phrase``, ``start`` and ``end``."""
    tokenized = hits.withColumn("words", split("context", " "))
    offsets = explode(sequence(lit(0), size("words") - col("length")))
    start = col("start") + col("shift")
    words = F.slice("words", (col("shift") + 1).cast("int"), col("length").cast("int"))
    return tokenized.withColumn("shift", offsets).select(
        "doc_id",
        start.alias("start"),
        (start + col("length")).alias("end"),
        array_join(words, " ").alias("phrase"),
    )


def _extract_item_windows(
    batches: Iterable[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts.split(batch["text"], WITHOUT_PUNCTUATION)
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts, _, fingerprints = words.winnow(length, min(gram, length))
            length_mask = lengths[words.text_of[starts]] == length
            starts = starts[length_mask]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(words.text_of[starts]),
                    "phrase": pa.array(
                        words.phrases(starts, starts + length), pa.string()
                    ),
                    "length": np.full(len(starts), length),
                    "fingerprint": fingerprints[length_mask],
                }
            )


def _find_seeds(
    batches: Iterable[pa.RecordBatch],
    lengths: Sequence[int],
    gram: int,
    bitmap: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's word count and the fingerprints that pass the bitmap prefilter."""
    for batch in slice_batches(batches):
        words = TokenizedTexts.split(batch["text"], WITHOUT_PUNCTUATION)
        candidates = pa.concat_batches(
            [
                _find_seeds_for_length(words, length, min(gram, length), bitmap.value)
                for length in lengths
            ]
        ).sort_by("row")
        seeds = candidates.drop_columns("row").to_struct_array()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "seeds": to_list_array(seeds, candidates["row"].to_numpy(), len(batch)),
            }
        )


def _find_seeds_for_length(
    words: TokenizedTexts, length: int, gram: int, bitmap: np.ndarray
) -> pa.RecordBatch:
    """Return the candidate fingerprints for one window length.

    Each fingerprint's ``context`` spans the consecutive windows that selected it.
    """
    starts, selected_positions, fingerprints = words.winnow(length, gram)
    run_starts, run_ends = find_runs(selected_positions)
    hashes = fingerprints[run_starts]
    is_candidate = (
        bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63) & 1
    ).astype(bool)
    begin = starts[run_starts[is_candidate]]
    end = starts[run_ends[is_candidate] - 1] + length
    return pa.record_batch(
        {
            "row": words.text_of[begin],
            "fingerprint": hashes[is_candidate],
            "length": np.full(len(begin), length),
            "start": words.place(begin),
            "context": pa.array(words.phrases(begin, end), pa.string()),
        }
    )
