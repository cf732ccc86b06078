"""A small byte-level convolutional text classifier implemented in NumPy.

Each text is split into overlapping chunks. Each chunk's byte embeddings are convolved, max-pooled and passed through
one hidden layer. The length-weighted mean of that layer over all chunks gives one probability per text.
Pooling per chunk lets the network detect what a passage lacks, such as variety, as well as what it contains.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from mirrorlog.llm.arrays import lengths_to_offsets, concat_ranges

CHUNK_BYTES = 64
FILTER_BYTES = 4
# Chunks overlap enough that every convolution window lies entirely within one chunk.
STRIDE = CHUNK_BYTES - FILTER_BYTES + 1

_EMBEDDING, _FILTERS, _HIDDEN = 8, 48, 32
# Number of hidden layer inputs in addition to the max-pooled activations.
_NUM_CHUNK_STATS = 3
# This byte never occurs in UTF-8.
_PADDING = 0xFF
# Sized so that a batch's activations fit in one CPU core's cache.
_CHUNK_BATCH_SIZE = 32

_BATCH_TEXTS, _BATCH_CHUNKS = 64, 4
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.05


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded chunks covering every byte, and the chunk count per text. An empty text gets one chunk."""
    counts = np.maximum(1, -((FILTER_BYTES - 1 - np.diff(offsets)) // STRIDE))
    starts = np.repeat(offsets[:-1], counts) + STRIDE * concat_ranges(
        np.zeros_like(counts), counts
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    last = lengths_to_offsets(counts)[1:] - 1
    chunks[last] = np.where(
        np.arange(CHUNK_BYTES) < (offsets[1:] - starts[last])[:, None],
        chunks[last],
        _PADDING,
    )
    return chunks, counts


@dataclass
class ByteNetwork:
    """Model weights. Save with `numpy.savez(path, **vars(network))`; load with `ByteNetwork(**numpy.load(path))`."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return (scale * rng.standard_normal(shape)).astype(np.float32)

        fan_in = FILTER_BYTES * _EMBEDDING
        hidden = init_normal(_FILTERS**-0.5, _FILTERS + _NUM_CHUNK_STATS, _HIDDEN)
        return cls(
            embedding=init_normal(1, 256, _EMBEDDING),
            filters=init_normal(fan_in**-0.5, fan_in, _FILTERS),
            hidden=hidden - hidden.mean(axis=0),
            hidden_bias=init_normal(0, _HIDDEN),
            output=init_normal(0, _HIDDEN),
            output_bias=init_normal(0, 1),
        )

    def probabilities(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text, given the output of `split_into_chunks`."""
        batches = (
            chunks[start : start + _CHUNK_BATCH_SIZE]
            for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
        )
        features = np.concatenate(
            [
                _extract_features(self._convolved(_windows(batch)), batch)
                for batch in batches
            ]
        )
        return self._combined(features, _compute_chunk_weights(chunks, counts), counts)[
            1
        ]

    def gradients(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "ByteNetwork":
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        windows = _windows(chunks)
        chunk_weights = _compute_chunk_weights(chunks, counts)
        convolved = self._convolved(windows)
        features = _extract_features(convolved, chunks)
        hidden, probabilities = self._combined(features, chunk_weights, counts)

        grad_logits = ((probabilities - labels) / len(labels)).astype(hidden.dtype)
        grad_chunk_logits = np.repeat(grad_logits, counts) * chunk_weights
        grad_hidden = np.outer(grad_chunk_logits, self.output) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden[:_FILTERS].T
        # Max pooling backpropagates only to the argmax window. Sum by (byte value, offset in window, filter).
        max_windows = windows[
            convolved.argmax(axis=0), np.arange(len(chunks))[:, None]
        ].astype(np.int64)
        bins = (
            max_windows * FILTER_BYTES + np.arange(FILTER_BYTES)
        ) * _FILTERS + np.arange(_FILTERS)[:, None]
        grad_sums = np.bincount(
            bins.ravel(),
            np.repeat(grad_pooled, FILTER_BYTES),
            256 * FILTER_BYTES * _FILTERS,
        )
        grad_sums = grad_sums.reshape(256, FILTER_BYTES, _FILTERS).astype(hidden.dtype)
        return ByteNetwork(
            embedding=np.einsum(
                "bpf,pef->be",
                grad_sums,
                self.filters.reshape(FILTER_BYTES, _EMBEDDING, _FILTERS),
            ),
            filters=np.einsum("bpf,be->pef", grad_sums, self.embedding).reshape(
                self.filters.shape
            ),
            hidden=features.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_chunk_logits @ hidden,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _convolved(self, windows: np.ndarray) -> np.ndarray:
        return (
            self.embedding.take(windows, axis=0).reshape(*windows.shape[:2], -1)
            @ self.filters
        )

    def _combined(
        self, features: np.ndarray, chunk_weights: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations for each chunk and the probability for each text."""
        hidden = np.maximum(
            np.einsum("cf,fh->ch", features, self.hidden) + self.hidden_bias, 0
        )
        weighted_logits = (hidden * self.output).sum(
            axis=1, dtype=np.float64
        ) * chunk_weights
        logits = (
            np.add.reduceat(weighted_logits, lengths_to_offsets(counts)[:-1])
            + self.output_bias
        )
        return hidden, (1 + np.tanh(logits / 2)) / 2


def fit_network(
    chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam on class-balanced batches, sampling a few random chunks per text.

    If only one class is present, the model always predicts it. With no examples, it always predicts 1.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        network.output_bias[:] = -np.inf if len(class_indices[0]) else np.inf
        return network

    chunk_offsets = lengths_to_offsets(counts)
    moments = {
        name: (np.zeros_like(weights), np.zeros_like(weights))
        for name, weights in vars(network).items()
    }
    for step in range(1, steps + 1):
        text_idx = np.concatenate(
            [rng.choice(indices, _BATCH_TEXTS // 2) for indices in class_indices]
        )
        chunk_idx = chunk_offsets[text_idx, None] + rng.integers(
            counts[text_idx, None], size=(len(text_idx), _BATCH_CHUNKS)
        )
        gradients = network.gradients(
            chunks[chunk_idx.ravel()],
            np.full(len(text_idx), _BATCH_CHUNKS),
            labels[text_idx],
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for name, weights in vars(network).items():
            gradient, (first_moment, second_moment) = (
                getattr(gradients, name),
                moments[name],
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    # Restore the class prior, which balanced sampling removes.
    network.output_bias += np.log(len(class_indices[1]) / len(class_indices[0]))
    return network


def _windows(chunks: np.ndarray) -> np.ndarray:
    """Return byte windows with axes (position, chunk, offset in window), so pooling reads contiguous memory."""
    return sliding_window_view(chunks, FILTER_BYTES, axis=1).swapaxes(0, 1)


def _compute_fill_ratios(chunks: np.ndarray) -> np.ndarray:
    return (
        np.maximum(np.count_nonzero(chunks != _PADDING, axis=1), 1).astype(np.float32)
        / CHUNK_BYTES
    )


def _extract_features(convolved: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Return each chunk's max-pooled activations, repetition score and fill ratio features.

    Equal maxima in both halves of a chunk indicate repetition, regardless of which words repeat. The fill ratio
    accounts for short chunks having lower maxima regardless of their content.
    """
    left_max, right_max = (half.max(axis=0) for half in np.array_split(convolved, 2))
    fill_ratios = _compute_fill_ratios(chunks)
    repetition_scores = (
        fill_ratios
        * (left_max == right_max).sum(axis=1, dtype=np.float32)
        / _FILTERS**0.5
    )
    return np.column_stack(
        [
            np.maximum(left_max, right_max),
            repetition_scores,
            1 - fill_ratios,
            np.log(fill_ratios),
        ]
    )


def _compute_chunk_weights(chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    fill_ratios = _compute_fill_ratios(chunks)
    return fill_ratios / np.repeat(
        np.add.reduceat(fill_ratios, lengths_to_offsets(counts)[:-1]), counts
    )
