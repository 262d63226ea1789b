"""Character shingles, MinHash bands and Jaccard similarity as built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    bit_count,
    ceil,
    col,
    collect_list,
    concat,
    encode,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Hash this many shingles per row to amortise the group lookup during aggregation.
SHINGLES_PER_ROW = 32
# At least two bits per shingle, so sketches are as selective for long lines as for short ones.
SHINGLES_PER_SKETCH_WORD = 32

# UTF-32 is fixed-width, so a shingle can be sliced without scanning the preceding characters.
_SHINGLE_WIDTH = 4
# Prevents floating-point error from rejecting a pair exactly at the threshold.
_EPSILON = 1e-12


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate line detection.

    A pair with Jaccard similarity J shares a band with probability 1 - (1 - J ** rows) ** bands.
    By default that is 99.7% at the threshold and 99.997% at 0.9.
    """

    shingle_chars: int = 9
    threshold: float = 0.8
    bands: int = 8
    rows: int = 3

    def shingles(self, line: Column) -> Column:
        """Return distinct 64-bit shingle hashes. A line shorter than a shingle is hashed whole."""
        shingle_bytes = self.shingle_chars * _SHINGLE_WIDTH

        def hash_shingles(encoded: Column) -> Column:
            offsets = sequence(lit(1), self._last_place(encoded), lit(_SHINGLE_WIDTH))
            return transform(
                offsets,
                lambda offset: xxhash64(substring(encoded, offset, shingle_bytes)),
            )

        # Passing the line as a lambda argument encodes it once instead of once per shingle.
        return array_distinct(
            transform(array(encode(line, "UTF-32")), hash_shingles)[0]
        )

    def verified(self, pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""
        shingle_sets = pairs.withColumns(
            {name: self.shingles(col(name)) for name in (left_col, right_col)}
        )
        jaccard = (size(left_col) + size(right_col)) / size(
            array_union(left_col, right_col)
        ) - 1
        # The explode blocks predicate pushdown, which would recompute the sets for every reference.
        scored = shingle_sets.withColumn("_jaccard", explode(array(jaccard)))
        matches = scored.filter(col("_jaccard") >= self.threshold - _EPSILON)
        return matches.drop(left_col, right_col, "_jaccard")

    def sketches(
        self, lines: DataFrame, line_col: str, key_cols: Sequence[str]
    ) -> DataFrame:
        """Build a ``sketch`` per key: the shingle count and a bitmap where each shingle flips a bit.

        See Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins with
        bitwise operations" (Information Systems, 2020).
        """
        shingle_sets = lines.select(
            *key_cols, self.shingles(col(line_col)).alias("_set")
        )
        width = F.pow(2, ceil(log2(ceil(size("_set") / SHINGLES_PER_SKETCH_WORD))))
        shingle_sets = shingle_sets.withColumns(
            {"_size": size("_set"), "_top": width.cast("bigint") - 1}
        )
        # Flipping a bit twice in each word is a no-op that ensures every word has a row.
        word_indices = sequence(lit(0), "_top")
        bit_flips = shingle_sets.withColumn(
            "_all", concat("_set", word_indices, word_indices)
        )
        bit_flips = bit_flips.select(
            *key_cols, "_size", "_top", explode_outer("_all").alias("_hash")
        )
        words = bit_flips.groupBy(
            *key_cols, "_size", expr("_hash & _top AS _word")
        ).agg(
            expr("bit_xor(shiftleft(1L, int(shiftrightunsigned(_hash, 58)))) AS _bits")
        )
        bitmap = sort_array(collect_list(struct("_word", "_bits")))["_bits"].alias(
            "bitmap"
        )
        sketch = struct(F.max("_size").alias("size"), bitmap)
        return words.groupBy(*key_cols).agg(sketch.alias("sketch"))

    def may_be_alike(self, left: Column, right: Column) -> Column:
        """Check whether two sketches could meet the threshold, with no false negatives.

        Shared shingles cancel under XOR, so each differing bit implies a shingle unique to one
        line. A bitmap twice as wide as the other is folded by XORing its halves.
        """
        sizes, (a, b) = (left["size"], right["size"]), (left["bitmap"], right["bitmap"])
        width = least(size(a), size(b))

        def fold_bitmap(bitmap: Column) -> Column:
            halves = (F.slice(bitmap, start, width) for start in (lit(1), width + 1))
            folded = zip_with(*halves, lambda low, high: low.bitwiseXOR(high))
            return when(size(bitmap) == width, bitmap).otherwise(folded)

        word_distances = zip_with(
            fold_bitmap(a), fold_bitmap(b), lambda x, y: bit_count(x.bitwiseXOR(y))
        )
        hamming_distance = aggregate(
            word_distances, lit(0), lambda acc, bits: acc + bits
        )
        max_distance = ((1 - self.threshold) / (1 + self.threshold) + _EPSILON) * sum(
            sizes
        )
        similar_size = least(*sizes) >= (self.threshold - _EPSILON) * greatest(*sizes)
        return similar_size & (
            (size(a) + size(b) > 3 * width) | (hamming_distance <= max_distance)
        )

    def band_keys(
        self, lines: DataFrame, line_col: str, key_cols: Sequence[str]
    ) -> DataFrame:
        """Compute each line's LSH ``buckets``, one per band. ``key_cols`` must be a unique key.

        Each shingle is hashed once, and each permutation XORs that hash with a mask. The masks are
        evenly spaced so that their minima come from different shingles where possible.
        No shuffle is needed if ``lines`` is partitioned by a subset of ``key_cols``.
        """
        shingle_bytes = self.shingle_chars * _SHINGLE_WIDTH
        encoded = lines.select(*key_cols, encode(line_col, "UTF-32").alias("_wide"))
        encoded = encoded.withColumn("_last", self._last_place(col("_wide")))
        chunk_starts = sequence(lit(1), "_last", lit(SHINGLES_PER_ROW * _SHINGLE_WIDTH))
        offsets = (
            least(col("_at") + n * _SHINGLE_WIDTH, "_last")
            for n in range(SHINGLES_PER_ROW)
        )
        shingles = (substring("_wide", offset, shingle_bytes) for offset in offsets)
        hashes = {f"_hash{n}": xxhash64(shingle) for n, shingle in enumerate(shingles)}
        hashed = encoded.withColumn("_at", explode(chunk_starts)).withColumns(hashes)

        n_permutations = self.bands * self.rows
        masks = (i * 2**64 // n_permutations - 2**63 for i in range(n_permutations))
        permuted = (
            ", ".join(f"{name} ^ ({mask}L)" for name in hashes) for mask in masks
        )
        signature = [expr(f"min(least({values}))") for values in permuted]
        buckets = (
            xxhash64(lit(n), *signature[n :: self.bands]) for n in range(self.bands)
        )
        return hashed.groupBy(*key_cols).agg(array(*buckets).alias("buckets"))

    def _last_place(self, encoded: Column) -> Column:
        return greatest(
            length(encoded) - self.shingle_chars * _SHINGLE_WIDTH + 1, lit(1)
        )
