"""Train a neural language model on a full corpus and use it to score documents."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log10, pmod, xxhash64

from tillhouse.llm.corpus import prepare_texts, work_table
from tillhouse.llm.log_bilinear import LogBilinear
from tillhouse.llm.vocabulary import (
    LOOKUP_BYTES,
    SMOOTHING,
    SPELLING_CLASSES,
    Vocabulary,
    build_vocabulary,
    count_tokens,
)
from tillhouse.llm.words import (
    LOWER_CASE,
    TokenizedTexts,
    to_list_array,
    sizes_to_offsets,
    slice_batches,
)
from tillhouse.operators.joins import lookup_join

# Per-task model weights are split into this many shards, which are summed independently.
STATE_SHARDS = 64


@dataclass(frozen=True)
class LanguageModel:
    """A class-based language model whose network predicts each token's symbol (its class).

    Tokens that share a symbol split its probability in proportion to their smoothed counts, so
    every token has a probability and the probabilities sum to 1.
    """

    counts: DataFrame
    vocabulary: Vocabulary
    network: LogBilinear


def train_language_model(
    docs: DataFrame,
    context_size: int = 3,
    embedding_dim: int = 16,
    input_words: int = 2_048,
    output_words: int = 128,
    merges: int = 3,
    broadcast_words: int = 2**18,
) -> LanguageModel:
    """Train on all tokens in ``docs``: ASCII-lowercased words plus one end token per text.

    The network predicts from the last ``context_size`` tokens using embeddings of size
    ``embedding_dim``. The most frequent ``input_words`` and ``output_words`` get dedicated
    embeddings; scoring time is proportional to the latter. Training runs in ``merges`` rounds, each
    on a separate split of the corpus. In each round every task trains a replica of the network,
    and the replicas are averaged, weighted by token count. Counts for ``broadcast_words`` tokens
    are broadcast; the remaining counts are looked up with a join and are also exact.

    A null or empty text is a single end token. Empty input leaves the network untrained.
    """
    corpus = prepare_texts(docs)
    counts = count_tokens(corpus)
    vocabulary = build_vocabulary(counts, broadcast_words, input_words, output_words)
    unigram_probs = vocabulary.masses / vocabulary.masses.sum()
    n_inputs = vocabulary.input_words + SPELLING_CLASSES
    network = LogBilinear.untrained(
        n_inputs, context_size, embedding_dim, unigram_probs
    )
    top_ranks = np.arange(max(vocabulary.input_words, vocabulary.output_words))
    train_vocabulary = replace(
        vocabulary,
        tokens=vocabulary.tokens.take(top_ranks),
        counts=vocabulary.counts[top_ranks],
    )
    for round_index in range(merges):
        round_docs = corpus.filter(pmod(xxhash64("doc_id"), lit(merges)) == round_index)
        network = _train_distributed(round_docs, train_vocabulary, network)
    return LanguageModel(counts, vocabulary, network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each document's log10 probability under the model and a unigram baseline.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` from
    the smoothed unigram counts, and the model's ``score``.

    A null or empty text is a single end token. Rows are deduplicated by id, those with a null id
    are dropped, and extra columns are ignored. Empty input returns no rows.
    """
    vocabulary = model.vocabulary
    broadcast_fields = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    schema = """doc_id bigint, n_tokens bigint, n_frequent bigint, log_counts double,
        log_shares double, rare array<string>"""
    score_batches = partial(_score, fields=broadcast_fields, network=model.network)
    scored = work_table(prepare_texts(docs).mapInArrow(score_batches, schema))

    rare_tokens = scored.select("doc_id", explode("rare").alias("token"))
    rare_counts = lookup_join(
        rare_tokens, {"token": model.counts.select("token", "count")}
    )
    rare_stats = rare_counts.groupBy("doc_id").agg(
        count("*").alias("n_rare"),
        F.sum(log10(col("count") + SMOOTHING)).alias("log_rare"),
    )
    joined = scored.join(rare_stats, "doc_id", "left").fillna(0, ["n_rare", "log_rare"])
    n_tokens = col("n_tokens")
    n_known = col("n_frequent") + col("n_rare")
    oov_log_counts = (n_tokens - n_known) * math.log10(SMOOTHING)
    log_counts = col("log_counts") + col("log_rare") + oov_log_counts
    log_total = math.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1))
    return joined.select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (log_counts - n_tokens * log_total).alias("base_score"),
        (log_counts + col("log_shares")).alias("score"),
    )


def _train_distributed(
    corpus: DataFrame, vocabulary: Vocabulary, network: LogBilinear
) -> LogBilinear:
    schema = "piece bigint, tokens bigint, weighted binary"
    shards = corpus.mapInArrow(
        partial(_train_partition, vocabulary=vocabulary, network=network), schema
    )
    sums = sorted(shards.repartition("piece").mapInArrow(_sum_shards, schema).collect())
    if not sums:
        return network
    mean = np.concatenate(
        [np.frombuffer(weighted) / n_tokens for _, n_tokens, weighted in sums]
    )
    return replace(network, state=mean.astype(np.float32).reshape(network.state.shape))


def _train_partition(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, network: LogBilinear
) -> Iterator[pa.RecordBatch]:
    """Train a replica on one partition and yield its state shards, weighted by token count."""
    replica, n_tokens = replace(network, state=network.state.copy()), 0
    for batch in slice_batches(batches, LOOKUP_BYTES):
        words = TokenizedTexts.split(batch["text"], LOWER_CASE)
        contexts, targets = vocabulary.examples(
            words, vocabulary.ranks(words), network.context
        )
        # Seed from the data so that a retried task draws the same noise samples.
        replica.learn(
            contexts, targets, np.random.default_rng(abs(batch["doc_id"][0].as_py()))
        )
        n_tokens += len(targets)
    if n_tokens:
        shards = np.array_split(
            replica.state.ravel().astype(float) * n_tokens, STATE_SHARDS
        )
        yield _shards_to_batch(
            {shard_id: (n_tokens, shard) for shard_id, shard in enumerate(shards)}
        )


def _sum_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for row in batch.to_pylist():
            n_tokens, weighted = sums.get(row["piece"], (0, 0.0))
            sums[row["piece"]] = n_tokens + row["tokens"], weighted + np.frombuffer(
                row["weighted"]
            )
    if sums:
        yield _shards_to_batch(sums)


def _shards_to_batch(shards: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [
            {"piece": shard_id, "tokens": n_tokens, "weighted": weighted.tobytes()}
            for shard_id, (n_tokens, weighted) in shards.items()
        ]
    )


def _score(
    batches: Iterable[pa.RecordBatch], fields: Broadcast, network: LogBilinear
) -> Iterator[pa.RecordBatch]:
    """Compute partial document scores and list the ``rare`` tokens with no broadcast count.

    A token's probability is its smoothed count times its share: the probability of its symbol
    divided by that symbol's mass.
    """
    vocabulary = Vocabulary(**fields.value)
    is_known = vocabulary.counts > 0
    # Rare tokens have rank -1, which indexes the appended zero.
    log_counts = np.append(np.log10(vocabulary.counts + SMOOTHING) * is_known, 0)
    for batch in slice_batches(batches, LOOKUP_BYTES):
        words = TokenizedTexts.split(batch["text"], LOWER_CASE)
        ranks = vocabulary.ranks(words)
        contexts, targets = vocabulary.examples(words, ranks, network.context)
        log_shares = (
            network.log_probabilities(contexts, targets)
            - np.log(vocabulary.masses)[targets]
        )
        n_tokens = words.counts + 1
        rare_doc_indices = words.text_of[ranks < 0]
        n_rare = np.bincount(rare_doc_indices, minlength=len(batch))
        doc_log_counts = np.bincount(words.text_of, log_counts[ranks], len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "n_frequent": words.counts - n_rare + is_known[0],
                "log_counts": doc_log_counts + log_counts[0],
                "log_shares": np.add.reduceat(
                    log_shares, sizes_to_offsets(n_tokens)[:-1]
                )
                / np.log(10),
                "rare": to_list_array(
                    words.strings.filter(ranks < 0), rare_doc_indices, len(batch)
                ),
            }
        )
