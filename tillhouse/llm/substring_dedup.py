"""Cross-document substring deduplication using seed-and-extend matching."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
)

from tillhouse.llm.corpus import (
    SPANS_TYPE,
    merge_spans,
    empty_if_null,
    prepare_texts,
    join_annotations,
    work_table,
)
from tillhouse.llm.words import (
    HASH_BASES,
    TokenizedTexts,
    to_numpy_mask,
    expand_counts,
    find_runs,
    slice_batches,
    unnest,
)
from tillhouse.operators.history import prune_history
from tillhouse.operators.joins import lookup_join

# Source text around a seed is fetched in blocks of this many words, to avoid shuffling whole texts.
BLOCK_WORDS = 64

_WORD_AND_WHITESPACE = re.compile(rb"\S+\s*")


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Remove runs of at least ``min_words`` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim. All matches are found in the original
    input, and repeats within a single document are kept. Returns ``doc_id``, ``n_words``,
    ``n_removed``, the maximal ``repeats`` as word positions, and the remaining ``text`` with its
    original whitespace.

    1. Winnowing selects an anchor of ``anchor_words`` words in every window of ``min_words``.
    2. Each document containing an anchor is joined only with the earliest one (the source), so a
       passage in a million documents yields a million seeds rather than all pairs.
    3. Seeds are extended word by word in both directions, and sufficiently long matches are kept.
    4. If an anchor occurs three or more times, two later documents may share a window that the
       source lacks. That anchor's unmatched windows become seeds themselves, and are joined on a
       128-bit hash of all their words.

    Null and empty texts have no words. Rows with a null id are dropped, rows are deduplicated by
    id, extra columns are ignored, and empty input returns no rows.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    corpus = prepare_texts(docs)
    seeds = _find_shared_anchors(corpus, min_words, anchor_words)
    blocks = _align_source_blocks(corpus, seeds, min_words, anchor_words)
    frequent_seeds = seeds.filter("occurrences > 2").groupBy("doc_id")
    extension_inputs = blocks.join(
        frequent_seeds.agg(collect_list("anchor").alias("anchors")), "doc_id", "full"
    )
    candidate_docs = prune_history(corpus, seeds.select("doc_id"), "doc_id").join(
        extension_inputs, "doc_id"
    )
    extend_fn = partial(_extend_seeds, window=min_words, gram=anchor_words)
    schema = "doc_id bigint, start bigint, end bigint, high bigint, low bigint"
    spans = work_table(candidate_docs.mapInArrow(extend_fn, schema))

    matches = spans.filter(isnull("high"))
    unmatched_windows = spans.filter(isnotnull("high"))
    hash_matches = _filter_shared_keys(unmatched_windows, "high", "low").filter(
        "doc_id > source"
    )
    duplicate_spans = merge_spans(
        matches.unionByName(hash_matches.select(matches.columns))
    )
    annotated = join_annotations(corpus, work_table(duplicate_spans)).select(
        "doc_id",
        "text",
        coalesce("covered", lit(0)).alias("covered"),
        empty_if_null("spans"),
    )
    return annotated.mapInArrow(
        _remove_spans_from_batches,
        f"doc_id bigint, n_words bigint, n_removed bigint, repeats {SPANS_TYPE}, text string",
    )


def _find_shared_anchors(corpus: DataFrame, window: int, gram: int) -> DataFrame:
    """Return one row per document and anchor, for anchors that occur in multiple documents."""
    schema = "doc_id bigint, anchor bigint, place bigint, times bigint"
    anchors = work_table(
        corpus.mapInArrow(partial(_extract_anchors, window=window, gram=gram), schema)
    )
    return work_table(
        _filter_shared_keys(anchors, "anchor", occurrences=F.sum("times"))
    )


def _filter_shared_keys(df: DataFrame, *key_cols: str, **aggregations) -> DataFrame:
    """Keep rows whose key occurs in multiple documents, adding the smallest id as ``source``."""
    key_stats = df.groupBy(*key_cols).agg(
        F.min("doc_id").alias("source"),
        F.max("doc_id").alias("latest"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    shared_keys = work_table(key_stats.filter("source < latest").drop("latest"))
    return lookup_join(
        prune_history(df, shared_keys, *key_cols),
        {key_cols: shared_keys},
        counted_on=df,
    )


def _align_source_blocks(
    corpus: DataFrame, seeds: DataFrame, window: int, gram: int
) -> DataFrame:
    """Collect the source ``blocks`` that each later document needs to extend its seeds.

    The source word at position ``p`` aligns with the later document's word at ``p + shift``.
    """
    source_positions = seeds.filter("doc_id = source").select(
        "anchor", col("place").alias("origin")
    )
    target_seeds = lookup_join(
        seeds.filter("doc_id > source"), {"anchor": source_positions}
    )
    word_range = (
        greatest(col("origin") - (window - gram), lit(0)),
        col("origin") + window - 1,
    )
    block = explode(
        sequence(*(floor(position / BLOCK_WORDS) for position in word_range))
    )
    shift = col("place") - col("origin")
    requests = work_table(
        target_seeds.select(
            "doc_id", "source", shift.alias("shift"), block.alias("block")
        ).distinct()
    )
    requested_blocks = requests.select(col("source").alias("doc_id"), "block")
    blocks_by_source = requested_blocks.groupBy("doc_id").agg(
        collect_set("block").alias("blocks")
    )
    sources = prune_history(corpus, requested_blocks, "doc_id").join(
        blocks_by_source, "doc_id"
    )
    blocks = work_table(
        sources.mapInArrow(
            _extract_blocks, "source bigint, block bigint, phrase string"
        )
    )
    blocks_by_target = lookup_join(requests, {("source", "block"): blocks}).groupBy(
        "doc_id"
    )
    sorted_blocks = sort_array(
        collect_list(struct("source", "shift", "block", "phrase"))
    )
    return blocks_by_target.agg(sorted_blocks.alias("blocks"))


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield distinct anchors per document with first position (``place``) and count (``times``)."""
    for batch in slice_batches(batches):
        words = TokenizedTexts.split(batch["text"])
        _, anchor_starts, hashes = words.winnow(window, gram)
        anchor_idx, _ = find_runs(anchor_starts)
        anchor_idx = anchor_idx[
            np.lexsort((hashes[anchor_idx], words.text_of[anchor_starts[anchor_idx]]))
        ]
        anchor_starts = anchor_starts[anchor_idx]
        hashes = hashes[anchor_idx]
        run_starts, run_ends = find_runs(words.text_of[anchor_starts], hashes)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(
                    words.text_of[anchor_starts[run_starts]]
                ),
                "anchor": hashes[run_starts],
                "place": words.place(anchor_starts[run_starts]),
                "times": run_ends - run_starts,
            }
        )


def _extract_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts.split(batch["text"])
        blocks, row_idx = unnest(batch["blocks"])
        starts = words.bounds[row_idx] + blocks.to_numpy() * BLOCK_WORDS
        ends = np.minimum(starts + BLOCK_WORDS, words.bounds[row_idx + 1])
        in_bounds = starts < ends
        yield pa.record_batch(
            {
                "source": batch["doc_id"].take(row_idx[in_bounds]),
                "block": blocks.filter(in_bounds),
                "phrase": pa.array(
                    words.phrases(starts[in_bounds], ends[in_bounds]), pa.string()
                ),
            }
        )


def _extend_seeds(
    batches: Iterable[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield extended seed matches, plus the unmatched windows of frequent anchors with hashes."""
    for batch in slice_batches(batches):
        words = TokenizedTexts.split(batch["text"])
        starts, ends = _find_matching_runs(words, batch["blocks"], window)
        null_hashes = pa.nulls(len(starts), pa.int64())
        yield _spans_to_batch(
            batch, words, starts, ends - starts, [null_hashes, null_hashes]
        )

        start_counts = np.bincount(starts, minlength=len(words) + 1)
        end_counts = np.bincount(ends - window + 1, minlength=len(words) + 1)
        is_matched = np.cumsum(start_counts - end_counts) > 0
        starts, _, anchors = words.winnow(window, gram)
        is_frequent = to_numpy_mask(pc.is_in(anchors, batch["anchors"].flatten()))
        starts = starts[is_frequent & ~is_matched[starts]]
        hashes = [
            words.gram_hashes(window, base)[starts].view(np.int64)
            for base in HASH_BASES
        ]
        yield _spans_to_batch(batch, words, starts, window, hashes)


def _find_matching_runs(
    words: TokenizedTexts, block_lists: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of at least ``window`` words that match one source."""
    blocks, row_idx = unnest(block_lists)
    source, shift, block_number = (
        blocks.field(name).to_numpy() for name in ("source", "shift", "block")
    )
    source_words = TokenizedTexts.split(blocks.field("phrase"))
    block_idx, offsets = expand_counts(source_words.counts)
    target_idx = (words.bounds[row_idx] + block_number * BLOCK_WORDS + shift)[
        block_idx
    ] + offsets
    in_bounds = (target_idx >= words.bounds[row_idx][block_idx]) & (
        target_idx < words.bounds[row_idx + 1][block_idx]
    )
    target_idx = target_idx[in_bounds]
    block_idx = block_idx[in_bounds]
    is_match = to_numpy_mask(
        pc.equal(words.strings.take(target_idx), source_words.strings.filter(in_bounds))
    )
    target_idx = target_idx[is_match]
    block_idx = block_idx[is_match]
    run_starts, run_ends = find_runs(
        row_idx[block_idx],
        source[block_idx],
        shift[block_idx],
        target_idx - np.arange(len(target_idx)),
    )
    is_long = run_ends - run_starts >= window
    return target_idx[run_starts[is_long]], target_idx[run_ends[is_long] - 1] + 1


def _spans_to_batch(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    hashes: list,
) -> pa.RecordBatch:
    positions = words.place(starts)
    columns = [
        batch["doc_id"].take(words.text_of[starts]),
        positions,
        positions + lengths,
        *hashes,
    ]
    return pa.record_batch(columns, names=["doc_id", "start", "end", "high", "low"])


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        deduplicated_texts = map(_remove_spans, texts, batch["spans"].to_pylist())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": TokenizedTexts.split(batch["text"]).counts,
                "n_removed": batch["covered"],
                "repeats": batch["spans"],
                "text": pa.array(deduplicated_texts, pa.binary()).view(pa.string()),
            }
        )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove the words in ``spans``, and their trailing whitespace, from ``text``."""
    if not spans:
        return text
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    words = _WORD_AND_WHITESPACE.findall(text)
    for span in reversed(spans):
        del words[span["start"] : span["end"]]
    return leading_whitespace + b"".join(words)
