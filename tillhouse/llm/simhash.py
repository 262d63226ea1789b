"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing" (CVPR 2012). It is exact: no pair within the Hamming distance threshold is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from tillhouse.llm.corpus import prepare_texts, work_table
from tillhouse.llm.union_find import find_roots, with_roots
from tillhouse.llm.words import (
    LOWER_CASE,
    TokenizedTexts,
    expand_counts,
    slice_batches,
    unnest,
)
from tillhouse.operators.joins import lookup_join

BITS = 64
SHINGLE_SEED = 42
# Each index bucket (the "cell" column) is split into pages of about this many fingerprints.
PAGE_SIZE = 128

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, n_segments: int = 3
) -> DataFrame:
    """Cluster documents whose fingerprints are within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint`` (64 bits as a bigint) and ``component_id``, the smallest
    id in the connected component. ``n_segments`` affects only performance; two segments are
    cheaper than three above roughly a billion distinct fingerprints.

    Null texts and texts without words have fingerprint 0 and are matched like any other. Rows with
    a null id are dropped, rows are deduplicated by id, extra columns are ignored, and empty input
    returns no rows.
    """
    fingerprints = work_table(compute_fingerprints(docs, shingle_words))
    nodes = work_table(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = find_roots(find_hamming_edges(nodes, max_distance, n_segments))
    labelled = lookup_join(
        fingerprints, {"fingerprint": with_roots(nodes, "node", roots)}
    )
    return labelled.select("doc_id", "fingerprint", col("root").alias("component_id"))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute each document's SimHash ``fingerprint``, the bitwise majority of its shingle hashes.

    Words are lower-cased and every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` is treated as a single shingle. Tied bits are 0.
    """
    fingerprint_fn = partial(_compute_fingerprint_batches, shingle_words=shingle_words)
    return prepare_texts(docs).mapInArrow(
        fingerprint_fn, "doc_id bigint, fingerprint bigint"
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, n_segments: int
) -> DataFrame:
    """Find edges (``a``, ``b``) connecting (``node``, ``fingerprint``) rows within the distance.

    Two fingerprints within ``max_distance`` are within a smaller radius in at least one segment.
    Each fingerprint is indexed by its segment values and probes a small Hamming ball around each.
    Skewed buckets are split into pages that different tasks fetch, and each task emits only a
    spanning forest of its verified edges rather than all pairs.
    """
    if not 2 <= n_segments <= BITS or max_distance < 0:
        raise ValueError("needs 2 to 64 segments and a distance that is not negative")
    entries = fingerprints.select(
        "node", "fingerprint", inline(_build_segment_probes(max_distance, n_segments))
    )
    page_counts = entries.groupBy("cell").agg(
        ceil(count("*") / PAGE_SIZE).alias("pages")
    )
    skewed_buckets = work_table(page_counts.filter("pages > 1"))
    entries = lookup_join(entries, {"cell": skewed_buckets}, "left").fillna(
        1, ["pages"]
    )
    page = pmod(xxhash64("fingerprint"), "pages").alias("page")
    members = collect_list(struct("node", "fingerprint")).alias("members")
    index = work_table(entries.groupBy("cell", page).agg(members))

    # Hamming distance is symmetric, so only probe buckets with an equal or smaller key.
    probe_key = col("cell").bitwiseXOR(col("flip"))
    hamming_ball = entries.select(
        "node", "fingerprint", "cell", explode("flips").alias("flip")
    )
    probes = hamming_ball.filter(probe_key <= col("cell")).select(
        "node", "fingerprint", probe_key.alias("cell")
    )
    all_pages = explode(sequence(lit(0), coalesce("pages", lit(1)) - 1))
    probes = lookup_join(probes, {"cell": skewed_buckets}, "left").withColumn(
        "page", all_pages
    )
    joined = lookup_join(probes, {("cell", "page"): index})
    candidates = joined.filter(
        (size("members") > 1) | (col("members")[0]["node"] != col("node"))
    )
    verify_fn = partial(_verify_candidate_edges, max_distance=max_distance)
    return candidates.select("node", "fingerprint", "members").mapInArrow(
        verify_fn, "a bigint, b bigint"
    )


def _build_segment_probes(max_distance: int, n_segments: int) -> Column:
    """Build each segment's bucket key (``cell``) and the XOR masks (``flips``) of its Hamming ball.

    The sum of ``radius + 1`` over the segments is ``max_distance + 1``, so by the pigeonhole
    principle a pair outside every ball differs in more than ``max_distance`` bits.
    """
    probes = []
    for segment in range(min(n_segments, max_distance + 1)):
        start_bit, end_bit = (
            segment * BITS // n_segments,
            (segment + 1) * BITS // n_segments,
        )
        radius = (max_distance - segment) // n_segments
        bits = [1 << bit for bit in range(end_bit - start_bit)]
        flip_masks = [
            sum(subset)
            for n_flips in range(radius + 1)
            for subset in combinations(bits, n_flips)
        ]
        value = shiftrightunsigned("fingerprint", start_bit).bitwiseAND(sum(bits))
        hamming_ball = lit(flip_masks).cast("array<bigint>")
        probes.append(
            struct((value + (segment << 32)).alias("cell"), hamming_ball.alias("flips"))
        )
    return array(*probes)


def _compute_fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts.split(batch["text"], LOWER_CASE)
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        text_idx, offsets = expand_counts(shingle_counts)
        starts = words.bounds[text_idx] + offsets
        shingles = words.phrases(
            starts, np.minimum(starts + shingle_words, words.bounds[text_idx + 1])
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        byte_histograms = (
            np.bincount(text_idx * 256 + byte, minlength=len(batch) * 256).reshape(
                -1, 256
            )
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        )
        bit_counts = np.hstack(
            [histogram @ _BITS_OF_BYTE for histogram in byte_histograms]
        )
        packed = np.packbits(
            2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": packed.view("<i8").ravel()}
        )


def _verify_candidate_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, probe_idx = unnest(batch["members"])
        diff_bits = (
            batch["fingerprint"].to_numpy()[probe_idx]
            ^ members.field("fingerprint").to_numpy()
        )
        is_match = np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        a = batch["node"].to_numpy()[probe_idx[is_match]]
        b = members.field("node").to_numpy()[is_match]
        yield pa.record_batch(list(_spanning_forest(a, b)), names=["a", "b"])


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[parent]
    return nodes[is_non_root], nodes[parent[is_non_root]]
