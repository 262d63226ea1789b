"""Exact corpus token counts, and the size-bounded vocabulary that is broadcast to every task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, log2, octet_length, when

from tillhouse.llm.corpus import work_table
from tillhouse.llm.words import LOWER_CASE, TokenizedTexts, splitmix64, slice_batches

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
# Additive smoothing, so that unseen tokens have non-zero probability.
SMOOTHING = 0.1
SPELLING_CLASSES = 128
# Longer tokens are never broadcast, however frequent, which bounds the vocabulary's size in bytes.
MAX_FREQUENT_BYTES = 64
# Bytes of text per token lookup, large enough to amortise building the hash table.
LOOKUP_BYTES = 2**22


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens, ``END_TOKEN`` first, and their mapping to model token ids.

    A token that is too rare for its own id falls back to the id of its spelling class.
    """

    tokens: pa.Array
    counts: np.ndarray
    input_words: int
    output_words: int
    masses: np.ndarray
    """For each output id, the sum of the smoothed counts of all tokens that map to it."""
    total: int
    distinct: int

    def ranks(self, words: TokenizedTexts) -> np.ndarray:
        """Return the index of each word in ``tokens``, or -1 if it is out of vocabulary."""
        return pc.index_in(words.strings, self.tokens).fill_null(-1).to_numpy()

    def examples(
        self, words: TokenizedTexts, ranks: np.ndarray, context_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context input ids and target output id of every word and end-of-text token."""
        spelling = spelling_classes(words)
        # Each text is left-padded with a full context of end tokens and followed by one end token.
        word_positions = (
            np.arange(len(words)) + (context_size + 1) * words.text_of + context_size
        )
        end_positions = (
            words.bounds[1:]
            + (context_size + 1) * np.arange(len(words.counts))
            + context_size
        )

        def encode(vocab_size: int) -> np.ndarray:
            token_ids = np.zeros(end_positions[-1] + 1, np.int32)
            token_ids[word_positions] = np.where(
                (ranks >= 0) & (ranks < vocab_size), ranks, vocab_size + spelling
            )
            return token_ids

        target_positions = np.insert(word_positions, words.bounds[1:], end_positions)
        input_ids = encode(self.input_words)
        contexts = np.stack(
            [input_ids[target_positions - lag] for lag in range(1, context_size + 1)],
            axis=1,
        )
        return contexts, encode(self.output_words)[target_positions]


def spelling_classes(words: TokenizedTexts) -> np.ndarray:
    """Bucket each word by a hash of its first two bytes and whether it ends a sentence."""
    first_byte, second_byte = (
        words.data[words.offsets[:-1] + i].astype(np.uint64) for i in (0, 1)
    )
    ends_sentence = np.isin(words.data[words.offsets[1:] - 2], list(b".!?"))
    return (
        splitmix64(first_byte << 9 | second_byte << 1 | ends_sentence)
        % SPELLING_CLASSES
    ).astype(np.int32)


def count_tokens(corpus: DataFrame) -> DataFrame:
    """Return every distinct ``token`` with its ``spelling`` class and exact ``count``."""
    partial_counts = corpus.select("text").mapInArrow(
        _count, "token string, spelling int, count bigint"
    )
    return work_table(
        partial_counts.groupBy("token", "spelling").agg(F.sum("count").alias("count"))
    )


def build_vocabulary(
    counts: DataFrame, vocab_size: int, input_words: int, output_words: int
) -> Vocabulary:
    """Collect the top ``vocab_size`` tokens from :func:`count_tokens`, and totals for the rest."""
    is_end = col("token") == END_TOKEN
    class_totals = counts.groupBy(when(~is_end, col("spelling"))).agg(
        F.sum("count"), count("*")
    )
    totals_by_class = {
        spelling: (total, distinct)
        for spelling, total, distinct in class_totals.collect()
    }
    eligible = counts.filter(~is_end & (octet_length("token") <= MAX_FREQUENT_BYTES))
    top_tokens = _get_top_tokens(eligible, vocab_size - 1)
    vocab_counts = np.append(
        totals_by_class.get(None, (0, 0))[0], top_tokens["count"].to_numpy()
    )

    output_words = min(output_words, len(vocab_counts))
    token_masses = vocab_counts[:output_words] + SMOOTHING
    class_counts = np.array(
        [totals_by_class.get(spelling, (0, 0)) for spelling in range(SPELLING_CLASSES)]
    )
    # Each class's mass covers its observed tokens plus one unseen token.
    class_masses = class_counts[:, 0] + SMOOTHING * (class_counts[:, 1] + 1)
    np.subtract.at(
        class_masses,
        top_tokens["spelling"].to_numpy()[: output_words - 1],
        token_masses[1:],
    )
    return Vocabulary(
        tokens=pa.concat_arrays(
            [pa.array([END_TOKEN]), *top_tokens["token"].cast(pa.string()).chunks]
        ),
        counts=vocab_counts,
        input_words=min(input_words, len(vocab_counts)),
        output_words=output_words,
        masses=np.append(token_masses, class_masses),
        total=sum(total for total, _ in totals_by_class.values()),
        distinct=sum(distinct for _, distinct in totals_by_class.values()),
    )


def _get_top_tokens(counts: DataFrame, k: int) -> pa.Table:
    """Collect the ``k`` most frequent tokens.

    Pre-filters with a cut-off from a histogram of the counts, so tasks do not each send a full top k.
    """
    count_bin = floor(8 * log2("count"))
    min_bin, cumulative_tokens = 0, 0
    for min_bin, n_tokens in sorted(
        counts.groupBy(count_bin).agg(count("*")).collect(), reverse=True
    ):
        cumulative_tokens += n_tokens
        if cumulative_tokens >= k:
            break
    return (
        counts.filter(count_bin >= min_bin)
        .orderBy(desc("count"), "token")
        .limit(k)
        .toArrow()
    )


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 2 * LOOKUP_BYTES):
        words = TokenizedTexts.split(batch["text"], LOWER_CASE)
        encoded = pc.dictionary_encode(words.strings)
        token_idx = encoded.indices.to_numpy()
        spelling = np.zeros(len(encoded.dictionary) + 1, np.int32)
        spelling[token_idx] = spelling_classes(words)
        yield pa.record_batch(
            {
                "token": pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN])]),
                "spelling": spelling,
                "count": np.append(np.bincount(token_idx), len(batch)),
            }
        )
