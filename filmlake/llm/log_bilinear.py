"""A log-bilinear language model (Mnih and Hinton, 2007) trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the two preceding symbols are summed into a context vector. A symbol's logit is its log
frequency, plus a bias, plus the dot product of its output embedding and the context vector.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

UNSEEN, END = 0, 1

_BATCH_SIZE = 1_024
_GROUP_SIZE = 32
_NOISE_SAMPLES_PER_GROUP = 8
_LEARNING_RATE = 0.1
_SCORING_BATCH_SIZE = 2**13
_CONTEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class LogBilinear:
    """A trigram model whose ``weights`` stack the embedding tables for the target, previous and second-previous symbols.

    In the context tables, the first ``context_sizes`` symbols get their own rows, and the rest are assigned
    round-robin to up to as many shared rows. ``END`` pads the start of each text. The last element of a context
    vector is always 1, so that column acts as the bias. ``squares`` is AdaGrad's per-row squared gradient sum.
    """

    frequencies: np.ndarray
    context_sizes: tuple[int, int]
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(
        cls,
        counts: np.ndarray,
        context_sizes: tuple[int, int],
        embedding_dim: int,
        seed: int,
    ) -> LogBilinear:
        """Initialize a model that predicts the unigram distribution of ``counts``, which must be positive."""
        sizes = tuple(min(size, len(counts)) for size in context_sizes)
        weights = np.zeros(
            (
                len(counts)
                + sum(_count_context_rows(size, len(counts)) for size in sizes),
                embedding_dim,
            ),
            np.float32,
        )
        weights[: len(counts), :-1] = np.random.default_rng(seed).normal(
            0, 0.1, (len(counts), embedding_dim - 1)
        )
        return cls(
            counts / counts.sum(), sizes, weights, np.ones(len(weights), np.float32)
        )

    @property
    def previous_rows(self) -> int:
        """The number of previous-symbol rows in both ``weights`` and ``log_normalizers``."""
        return _count_context_rows(self.context_sizes[0], len(self.frequencies))

    @property
    def _first_rows(self) -> tuple[int, int]:
        """The row offsets in ``weights`` of the previous and second-previous symbol embeddings."""
        num_symbols = len(self.frequencies)
        return num_symbols, num_symbols + self.previous_rows

    def copy(self) -> LogBilinear:
        """Return a copy that can be trained independently."""
        # An unpickled array has its own dtype instance, which makes np.add.at 20x slower. The view resets it.
        return replace(
            self,
            weights=self.weights.view(np.float32).copy(),
            squares=self.squares.view(np.float32).copy(),
        )

    def learn(
        self, symbols: np.ndarray, offsets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one shuffled AdaGrad epoch in place over all symbols of the texts delimited by ``offsets``."""
        examples = self._examples(symbols, offsets)[:, rng.permutation(len(symbols))]
        noise_cdf = np.cumsum(self.frequencies)
        for start in range(0, len(symbols), _BATCH_SIZE):
            batch = examples[:, start : start + _BATCH_SIZE]
            num_groups = (
                _BATCH_SIZE // _GROUP_SIZE
                if batch.shape[1] == _BATCH_SIZE
                else batch.shape[1]
            )
            self._step(
                batch,
                np.searchsorted(
                    noise_cdf[:-1], rng.random((num_groups, _NOISE_SAMPLES_PER_GROUP))
                ),
            )

    def log_normalizers(self, rows: slice = slice(None)) -> np.ndarray:
        """Compute the exact log softmax denominator for each pair of context rows, optionally limited to ``rows``.

        A logit is a sum of one term per context symbol, so its exponential factorizes. The sums over
        all symbols for all pairs can therefore be computed as a single matrix product.
        """
        output_weights, prev_weights, prev2_weights = np.split(
            self.weights, self._first_rows
        )
        prev_weights = prev_weights[rows]
        prior = (np.log(self.frequencies) + output_weights[:, -1]).astype(np.float32)
        prev2_exp, prev2_shifts = _shifted_exponentials(
            prev2_weights[:, :-1] @ output_weights[:, :-1].T
        )
        normalizers = np.empty((len(prev_weights), len(prev2_weights)), np.float32)
        for start in range(0, len(prev_weights), _CONTEXT_BATCH_SIZE):
            logits = (
                prev_weights[start : start + _CONTEXT_BATCH_SIZE, :-1]
                @ output_weights[:, :-1].T
                + prior
            )
            prev_exp, prev_shifts = _shifted_exponentials(logits)
            normalizers[start : start + _CONTEXT_BATCH_SIZE] = (
                np.log(prev_exp @ prev2_exp.T) + prev_shifts + prev2_shifts.T
            )
        return normalizers

    def log_probabilities(
        self, symbols: np.ndarray, offsets: np.ndarray, log_normalizers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given the two preceding symbols in its text."""
        examples = self._examples(symbols, offsets)
        prev_offset, prev2_offset = self._first_rows
        logits = np.log(self.frequencies)[symbols]
        for start in range(0, len(symbols), _SCORING_BATCH_SIZE):
            target_vectors, context_vectors = self._vectors(
                examples[:, start : start + _SCORING_BATCH_SIZE]
            )
            logits[start : start + _SCORING_BATCH_SIZE] += np.einsum(
                "nd,nd->n", target_vectors, context_vectors
            )
        return (
            logits
            - log_normalizers[examples[1] - prev_offset, examples[2] - prev2_offset]
        )

    def _examples(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the row indices in ``weights`` of each symbol and its two preceding symbols."""
        prev_symbols = np.roll(symbols, 1)
        prev_symbols[offsets[:-1]] = END
        prev2_symbols = np.roll(prev_symbols, 1)
        prev2_symbols[offsets[:-1]] = END
        row_indices = [symbols.astype(np.int32)]
        symbol_ids = np.arange(len(self.frequencies), dtype=np.int32)
        for context, size, row_offset in zip(
            (prev_symbols, prev2_symbols), self.context_sizes, self._first_rows
        ):
            row_indices.append(
                (row_offset + np.minimum(symbol_ids, size + symbol_ids % size)).take(
                    context
                )
            )
        return np.stack(row_indices)

    def _vectors(self, examples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        target_vectors, context_vectors, prev2_vectors = self.weights.take(
            examples, axis=0
        )
        context_vectors += prev2_vectors
        context_vectors[:, -1] = 1
        return target_vectors, context_vectors

    def _step(self, examples: np.ndarray, noise_samples: np.ndarray) -> None:
        """Apply one NCE update against unigram noise. Each row of ``noise_samples`` is shared by a group of examples.

        The log frequency in a logit cancels with the noise log probability, leaving only the dot products.
        """
        embedding_dim = self.weights.shape[1]
        target_vectors, context_vectors = self._vectors(examples)
        grouped_contexts = context_vectors.reshape(
            len(noise_samples), -1, embedding_dim
        )
        noise_vectors = self.weights.take(noise_samples, axis=0)
        target_errors = (
            1 - _data_posterior(np.einsum("nd,nd->n", target_vectors, context_vectors))
        )[:, None]
        noise_errors = -_data_posterior(grouped_contexts @ noise_vectors.mT)
        context_grads = target_errors * target_vectors + (
            noise_errors @ noise_vectors
        ).reshape(-1, embedding_dim)
        context_grads[:, -1] = 0

        row_indices = np.concatenate([examples.ravel(), noise_samples.ravel()])
        gradients = np.concatenate(
            [
                target_errors * context_vectors,
                context_grads,
                context_grads,
                (noise_errors.mT @ grouped_contexts).reshape(-1, embedding_dim),
            ]
        )
        np.add.at(
            self.squares,
            row_indices,
            np.einsum("nd,nd->n", gradients, gradients) / embedding_dim,
        )
        gradients *= (_LEARNING_RATE / np.sqrt(self.squares.take(row_indices)))[:, None]
        np.add.at(
            self.weights.reshape(-1),
            (row_indices[:, None] * embedding_dim + np.arange(embedding_dim)).ravel(),
            gradients.ravel(),
        )


def _count_context_rows(context_size: int, num_symbols: int) -> int:
    return min(2 * context_size, num_symbols)


def _data_posterior(scores: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each scored symbol came from the data rather than the noise."""
    return 1 / (1 + _NOISE_SAMPLES_PER_GROUP * np.exp(-scores.clip(-30, 30)))


def _shifted_exponentials(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shifts = logits.max(axis=1, keepdims=True)
    logits -= shifts
    return np.exp(logits, out=logits), shifts
