"""Vectorised tokenization, hashing and winnowing of the texts in an Arrow batch."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
# Slice size that keeps the intermediate arrays in the CPU cache.
SLICE_BYTES = 2**19
# Odd multipliers of two independent polynomial hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


# Tokenization modes, as byte translation tables. Lower-casing applies to ASCII letters only.
PRESERVE_CASE = _build_translation_table(string.whitespace, lower_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower_case=True)
WITHOUT_PUNCTUATION = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()),
    lower_case=True,
)


@dataclass
class TokenizedTexts:
    """The words of several texts in one contiguous buffer. Word indices span all the texts."""

    data: np.ndarray
    """The UTF-8 bytes of the words, each followed by one space."""
    offsets: np.ndarray
    """The start offset of each word in ``data``, followed by the end offset of the last word."""
    bounds: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    @classmethod
    def split(
        cls, texts: pa.Array, translation_table: bytes = PRESERVE_CASE
    ) -> TokenizedTexts:
        contents = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(
            b" ".join([*contents, b""]).translate(translation_table), np.uint8
        )
        in_word = data != SPACE
        is_word_end = np.zeros_like(in_word)
        is_word_end[1:] = in_word[:-1] & ~in_word[1:]
        text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        packed = data[in_word | is_word_end]
        return cls(
            packed,
            np.append(0, np.flatnonzero(packed == SPACE) + 1),
            np.searchsorted(np.flatnonzero(is_word_end), text_starts),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def strings(self) -> pa.Array:
        """The words as an Arrow string array."""
        offsets = (self.offsets - np.arange(len(self.offsets))).astype(np.int32)
        word_bytes = self.data[self.data != SPACE]
        return pa.StringArray.from_buffers(
            len(self), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks."""
        starts = self.offsets[:-1]
        sizes = np.diff(self.offsets)
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(
            chunk_starts: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            return splitmix64(
                uint64_view[chunk_starts]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )

        hashes = hash_chunks(starts, sizes)
        word_idx, chunk_idx = expand_counts((sizes - 1) >> 3)
        chunk_offsets = 8 * (chunk_idx + 1)
        tail_hashes = hash_chunks(
            starts[word_idx] + chunk_offsets, sizes[word_idx] - chunk_offsets
        )
        np.add.at(
            hashes, word_idx, splitmix64(tail_hashes + chunk_offsets.view(np.uint64))
        )
        return hashes

    def place(self, word_indices: np.ndarray) -> np.ndarray:
        """Convert global word indices to positions within each word's text."""
        return word_indices - self.bounds[self.text_of[word_indices]]

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the space-joined words of each ``[start, end)`` range."""
        data = self.data.tobytes()
        spans = zip(
            self.offsets[starts].tolist(),
            (self.offsets[ends] - 1).tolist(),
            strict=True,
        )
        return [data[start:end] for start, end in spans]

    def gram_hashes(self, size: int, base: int = HASH_BASES[0]) -> np.ndarray:
        """Hash every n-gram of ``size`` words, including those that cross a text boundary."""
        if size == 1:
            return self.hashes
        half = size // 2
        half_hashes = self.gram_hashes(half, base)
        combined = (
            half_hashes[:-half] * np.uint64(pow(base, half, 2**64)) + half_hashes[half:]
        )
        return (
            combined[:-1] * np.uint64(base) + self.hashes[size - 1 :]
            if size % 2
            else combined
        )

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every ``size``-word window that lies within a single text."""
        end_text_idx = self.text_of[size - 1 :]
        return np.flatnonzero(self.text_of[: len(end_text_idx)] == end_text_idx)

    def winnow(
        self, window: int, gram: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint each sliding window of ``window`` words by its minimum-hash n-gram.

        Returns the window starts, the starts of the selected n-grams and their hashes.
        The selection depends only on the window's words, so identical windows select the same
        n-gram at the same offset (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003).
        """
        ngram_hashes = splitmix64(self.gram_hashes(gram))
        rolling_min = (ngram_hashes & ~_LOW_32_BITS_MASK) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width, ngrams_per_window = 1, window - gram + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        starts = self.window_starts(window)
        selected_idx = (rolling_min[starts] & _LOW_32_BITS_MASK).view(np.int64)
        return starts, selected_idx, ngram_hashes[selected_idx].view(np.int64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` of ``text`` each. Longer texts are never split."""
    for batch in batches:
        text_offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in zip(*find_runs(text_offsets // target_bytes), strict=True):
            yield batch.slice(start, end - start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every index pair (i, j) with ``j < counts[i]``, in order, as two arrays."""
    parent_idx = np.repeat(np.arange(len(counts)), counts)
    return parent_idx, np.arange(len(parent_idx)) - sizes_to_offsets(counts)[parent_idx]


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the runs in which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def to_list_array(values: pa.Array, row_indices: np.ndarray, num_rows: int) -> pa.Array:
    """Group values into one list per row. The values must be sorted by row index."""
    offsets = sizes_to_offsets(np.bincount(row_indices, minlength=num_rows)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, values)


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array and return the values with their source row indices."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), sizes)


def to_numpy_mask(flags: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy mask."""
    return flags.to_numpy(zero_copy_only=False)
