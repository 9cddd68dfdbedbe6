"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks that cover it fully. Each chunk goes through a byte
embedding, a convolution, max pooling and a hidden layer. The hidden activations are averaged over
the chunks to produce one probability per text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelrank.llm.batches import offsets, local_indices

CHUNK_BYTES, FILTER_BYTES = 128, 8
EMBEDDING_SIZE, N_FILTERS, HIDDEN_SIZE = 6, 24, 16

# Chunks overlap just enough for every filter window to fit entirely within one chunk.
STRIDE = CHUNK_BYTES - FILTER_BYTES + 1

# Padding for short texts. This byte never occurs in valid UTF-8.
PADDING = b"\xff"

# Chunks per convolution batch, small enough to fit in the CPU cache.
CHUNKS_PER_BATCH = 128

# Each training step samples this many texts per label, and this many chunks per text.
TEXTS_PER_STEP, CHUNKS_PER_TEXT = 16, 6
LEARNING_RATE, WEIGHT_DECAY = 0.02, 0.02


class Chunks(NamedTuple):
    """Text chunks as rows of bytes, with the chunk count of each text (always at least one)."""

    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Chunks":
        """Split texts into chunks, aligning the last chunk with the end of its text."""
        padded = [text.ljust(CHUNK_BYTES, PADDING) for text in texts]
        sizes = np.array([len(text) for text in padded])
        counts = 1 + -((CHUNK_BYTES - sizes) // STRIDE)
        starts = np.minimum(
            local_indices(counts) * STRIDE, np.repeat(sizes - CHUNK_BYTES, counts)
        )
        windows = sliding_window_view(
            np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES
        )
        return cls(windows[starts + np.repeat(offsets(sizes)[:-1], counts)], counts)


class ByteNetwork(NamedTuple):
    """The network's parameters."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int, log_odds: float = 0.0) -> "ByteNetwork":
        """Randomly initialize a network that predicts the same probability for every text."""
        normal = np.random.default_rng(seed).normal
        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        parameters = [
            normal(0, 0.3, (256, EMBEDDING_SIZE)),
            normal(0, fan_in**-0.5, (N_FILTERS, fan_in)),
            normal(0, N_FILTERS**-0.5, (N_FILTERS, HIDDEN_SIZE)),
            np.zeros(HIDDEN_SIZE),
            np.zeros(HIDDEN_SIZE),
            np.array([log_odds]),
        ]
        return cls(*(param.astype(np.float32) for param in parameters))

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        batches = np.split(
            chunks.rows, range(CHUNKS_PER_BATCH, len(chunks.rows), CHUNKS_PER_BATCH)
        )
        pooled = np.concatenate(
            [self._convolve(rows).max(axis=0).T for rows in batches]
        )
        return self._combine(self._read(pooled), chunks.counts)

    def gradient(self, chunks: Chunks, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        feature_maps = self._convolve(chunks.rows)
        pooled = feature_maps.max(axis=0).T
        max_positions = feature_maps.argmax(axis=0)
        activations = self._read(pooled)
        grad_logits = (self._combine(activations, chunks.counts) - labels) / len(labels)
        grad_chunks = np.repeat(grad_logits / chunks.counts, chunks.counts)
        grad_hidden = grad_chunks[:, None] * self.output * (1 - activations**2)
        grad_pooled = self.hidden @ grad_hidden.T
        # Max pooling propagates the gradient only to each filter's argmax window.
        windows = sliding_window_view(chunks.rows, FILTER_BYTES, axis=1)
        max_windows = windows[np.arange(len(chunks.rows)), max_positions]
        bins = (
            np.arange(N_FILTERS * FILTER_BYTES).reshape(N_FILTERS, 1, -1) * 256
            + max_windows
        )
        bin_weights = np.repeat(grad_pooled, FILTER_BYTES)
        n_bins = N_FILTERS * FILTER_BYTES * 256
        grad_by_byte = np.bincount(bins.ravel(), bin_weights, n_bins).reshape(-1, 256)
        return ByteNetwork(
            embedding=grad_by_byte.T @ self.filters.reshape(-1, EMBEDDING_SIZE),
            filters=(grad_by_byte @ self.embedding).reshape(N_FILTERS, -1),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_chunks @ activations,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _convolve(self, rows: np.ndarray) -> np.ndarray:
        """Return (position, filter, chunk) feature maps. This layout avoids copying the windows."""
        embedded = (
            self.embedding.take(rows.T, axis=0)
            .transpose(0, 2, 1)
            .reshape(-1, len(rows))
        )
        windows = sliding_window_view(embedded, self.filters.shape[1], axis=0)[
            ::EMBEDDING_SIZE
        ]
        return self.filters @ windows.transpose(0, 2, 1)

    def _read(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled.astype(np.float64) @ self.hidden + self.hidden_bias)

    def _combine(self, activations: np.ndarray, counts: np.ndarray) -> np.ndarray:
        mean_logits = (
            np.add.reduceat(activations @ self.output, offsets(counts)[:-1]) / counts
        )
        return 1 / (1 + np.exp(-mean_logits - self.output_bias))


def fit_network(
    chunks: Chunks, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train the network with AdamW on class-balanced mini-batches."""
    network = ByteNetwork.untrained(seed)
    rng = np.random.default_rng(seed)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    starts = offsets(chunks.counts)
    moments = [np.zeros((2, *param.shape)) for param in network]
    for step in range(1, steps + 1):
        text_idx = np.concatenate(
            [rng.choice(idx, TEXTS_PER_STEP) for idx in class_indices]
        )
        chunk_to_text = np.repeat(text_idx, CHUNKS_PER_TEXT)
        sampled_rows = chunks.rows[
            rng.integers(starts[chunk_to_text], starts[chunk_to_text + 1])
        ]
        batch = Chunks(sampled_rows, np.full(len(text_idx), CHUNKS_PER_TEXT))
        lr = LEARNING_RATE * min(1, 2 * (1 - step / steps))
        grads = network.gradient(batch, labels[text_idx])
        for param, grad, (exp_avg, exp_avg_sq) in zip(network, grads, moments):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8
            param -= lr * (exp_avg / (1 - 0.9**step) / denom + WEIGHT_DECAY * param)
    return network
