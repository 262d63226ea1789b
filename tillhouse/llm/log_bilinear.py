"""A log-bilinear model for next-symbol prediction, trained by noise-contrastive estimation (NCE).

See Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models"
(ICML 2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BATCH_TOKENS = 2_048
# Tokens in a group share their negative samples, so one matrix multiplication scores them all.
GROUP_TOKENS = 64
NEGATIVE_SAMPLES = 16
LEARNING_RATE = 0.2
SCORING_BATCH_SIZE = 512


@dataclass
class LogBilinear:
    """P(symbol | context) is proportional to unigram(symbol) * exp(prediction . output + bias).

    The prediction is a linear projection of the context symbols' embeddings.
    """

    inputs: int
    context: int
    width: int
    unigram: np.ndarray
    """Relative frequency of each output symbol in the training text; also the noise distribution."""
    state: np.ndarray
    """Two rows: the flattened weights, and their accumulated squared gradients for Adagrad."""

    @classmethod
    def untrained(
        cls, vocab_size: int, context_size: int, embedding_dim: int, unigram: np.ndarray
    ) -> LogBilinear:
        """Initialise a model that predicts exactly the unigram probabilities."""
        random_weights = np.random.default_rng(0).normal(
            0, 0.2, (vocab_size + context_size * embedding_dim) * embedding_dim
        )
        weights = np.append(
            random_weights, np.zeros(len(unigram) * (embedding_dim + 1))
        )
        state = np.stack([weights, np.ones_like(weights)]).astype(np.float32)
        return cls(vocab_size, context_size, embedding_dim, unigram, state)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, normalised over all symbols."""
        outputs = self._tables(self.state[0])[2]
        outputs_t = np.ascontiguousarray(outputs.T)
        unigram = self.unigram.astype(np.float32)
        log_probs = np.log(self.unigram)[targets]
        for start in range(0, len(targets), SCORING_BATCH_SIZE):
            batch = slice(start, start + SCORING_BATCH_SIZE)
            scores = self._predict(contexts[batch])[1] @ outputs_t
            log_probs[batch] += scores[np.arange(len(scores)), targets[batch]]
            # Training keeps this sum near one, so the log-sum-exp shift is unnecessary.
            log_probs[batch] -= np.log(np.exp(scores, out=scores) @ unigram)
        return log_probs

    def learn(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one epoch of mini-batch Adagrad over the given tokens, in shuffled order."""
        n_groups = -(-len(targets) // GROUP_TOKENS)
        order = np.resize(rng.permutation(len(targets)), (n_groups, GROUP_TOKENS))
        noise = rng.choice(
            len(self.unigram), (n_groups, NEGATIVE_SAMPLES), p=self.unigram
        )
        weights, sum_squared_grads = self.state
        for start in range(0, n_groups, step := BATCH_TOKENS // GROUP_TOKENS):
            batch = order[start : start + step].ravel()
            grad = self.gradient(
                contexts[batch], targets[batch], noise[start : start + step]
            )
            sum_squared_grads += grad * grad
            weights -= LEARNING_RATE * grad / np.sqrt(sum_squared_grads)

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the NCE loss gradient. ``noise`` has one row of negative samples per group."""
        _, projection, outputs = self._tables(self.state[0])
        embedded, predicted = self._predict(contexts)
        grouped = predicted.reshape(len(noise), -1, self.width + 1)
        positives = outputs.take(targets, axis=0)
        negatives = outputs.take(noise, axis=0)

        def nce_posterior(scores: np.ndarray) -> np.ndarray:
            return 1 / (1 + noise.shape[1] * np.exp(-scores))

        pos_error = (
            nce_posterior(np.einsum("ij,ij->i", predicted, positives))[:, None] - 1
        )
        neg_error = nce_posterior(grouped @ negatives.transpose(0, 2, 1))
        grad_predicted = (
            pos_error * positives + (neg_error @ negatives).reshape(positives.shape)
        )[:, :-1]
        grad_outputs = _sum_rows_by_symbol(targets, pos_error * predicted, len(outputs))
        grad_outputs += _sum_rows_by_symbol(
            noise, neg_error.transpose(0, 2, 1) @ grouped, len(outputs)
        )
        grad_inputs = _sum_rows_by_symbol(
            contexts, grad_predicted @ projection.T, self.inputs
        )
        grad_projection = (embedded.T @ grad_predicted).ravel()
        return np.concatenate(
            [grad_inputs, grad_projection, grad_outputs], dtype=np.float32
        )

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings, and the predictions with a 1 for the bias."""
        embeddings, projection, _ = self._tables(self.state[0])
        embedded = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = np.ones((len(contexts), self.width + 1), np.float32)
        predicted[:, :-1] = embedded @ projection
        return embedded, predicted

    def _tables(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the input embeddings, context matrices and output embeddings with bias."""
        output_offset = (self.inputs + self.context * self.width) * self.width
        input_weights = weights[:output_offset].reshape(-1, self.width)
        outputs = weights[output_offset:].reshape(-1, self.width + 1)
        return input_weights[: self.inputs], input_weights[self.inputs :], outputs


def _sum_rows_by_symbol(
    symbols: np.ndarray, rows: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Sum the rows for each of ``n_symbols`` symbols and flatten the result."""
    symbols = symbols.ravel()
    columns = np.ascontiguousarray(rows.reshape(len(symbols), -1).T, float)
    return np.stack(
        [np.bincount(symbols, column, n_symbols) for column in columns], axis=1
    ).ravel()
