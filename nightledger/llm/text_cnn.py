"""A convolutional text classifier in NumPy: hashed word embeddings, filters of several widths and max pooling.

See Kim, "Convolutional Neural Networks for Sentence Classification" (2014).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from nightledger.llm.arrays import sizes_to_offsets, mix64, sigmoid, to_bucket
from nightledger.llm.words import normalize_words

BUCKET_BITS = 20
DIMENSIONS = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# A word's vector sums two embedding rows for the whole word, to limit the impact of a single hash collision, and one
# row for each of these prefix lengths in bytes, so that inflected forms are also recognized.
STEM_BYTES = (5, 7)

_WIDEST = max(FILTER_WIDTHS)
_ROWS_PER_WORD = 2 + len(STEM_BYTES)
# The last embedding row stays zero and is used as padding around each text.
_PADDING = np.full((_WIDEST - 1, _ROWS_PER_WORD), 1 << BUCKET_BITS, np.int32)
# All filters are zero-padded to the maximum filter width.
_FILTER_MASK = (
    np.arange(_WIDEST * DIMENSIONS)
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None] * DIMENSIONS
)

_EPOCHS, _LEAST_STEPS, _BATCH_TEXTS = 3, 400, 16
_DENSE_RATE = 0.1
_EMBEDDING_RATE = 0.02
_WORD_DROPOUT = 0.1


def encode(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as the embedding row indices of its words."""
    words = normalize_words(texts)
    hashes = words.hashes()
    keys = [
        hashes,
        mix64(hashes),
        *(mix64(words.prefixes(size) | np.uint64(size << 56)) for size in STEM_BYTES),
    ]
    row_ids = np.stack(
        [to_bucket(key, BUCKET_BITS) for key in keys], axis=1, dtype=np.int32
    )
    return [row_ids[start:end] for start, end in pairwise(words.bounds)]


@dataclass(frozen=True)
class TextNetwork:
    """A text CNN. ``output`` holds the weights of the pooled filters, the log text length and the intercept."""

    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray

    def scores(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each encoded text."""
        row_ids, offsets = _pad_texts(texts)
        pooled = np.maximum.reduceat(
            self.filters @ self._windows(row_ids).T, offsets[:-1], axis=1
        ).T
        return sigmoid(self._features(pooled, offsets) @ self.output)

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, "TextNetwork"]:
        """Compute the gradient of the summed log loss. The embedding gradient covers only the returned row indices."""
        row_ids, offsets = _pad_texts(texts)
        windows = self._windows(row_ids)
        feature_maps = self.filters @ windows.T
        max_indices = np.array(
            [
                start + feature_maps[:, start:end].argmax(axis=1)
                for start, end in pairwise(offsets)
            ]
        )
        features = self._features(
            feature_maps[np.arange(len(feature_maps)), max_indices], offsets
        )

        errors = sigmoid(features @ self.output) - labels
        pooled_grad = errors[:, None] * self.output[:-2] * (features[:, :-2] > 0)
        word_grad = (pooled_grad[:, :, None] * self.filters).reshape(-1, 1, DIMENSIONS)
        active_rows, inverse = np.unique(
            row_ids[max_indices[:, :, None] + np.arange(_WIDEST)], return_inverse=True
        )
        embedding_grad = np.zeros((len(active_rows), DIMENSIONS))
        np.add.at(embedding_grad, inverse.reshape(-1, _ROWS_PER_WORD), word_grad)
        embedding_grad[active_rows == _PADDING[0, 0]] = 0
        filter_grad = (
            np.einsum("tf,tfw->fw", pooled_grad, windows[max_indices]) * _FILTER_MASK
        )
        return active_rows, TextNetwork(
            embedding_grad, filter_grad, pooled_grad.sum(axis=0), errors @ features
        )

    def _windows(self, row_ids: np.ndarray) -> np.ndarray:
        vectors = sum(self.embeddings.take(column, axis=0) for column in row_ids.T)
        return sliding_window_view(vectors.ravel(), _WIDEST * DIMENSIONS)[
            ::DIMENSIONS
        ].copy()

    def _features(self, pooled: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        # Max-pooled values grow with text length; the length feature lets the output layer correct for that.
        log_length = np.log(np.diff(offsets)) / 4
        return np.column_stack(
            [np.maximum(pooled + self.biases, 0), log_length, np.ones(len(pooled))]
        )


def train_network(
    texts: Sequence[np.ndarray], labels: np.ndarray, seed: int = 0
) -> TextNetwork:
    """Train all layers with AdaGrad. Unless both classes are present, the network gives every text the same score."""
    rng = np.random.default_rng(seed)
    network = TextNetwork(
        np.zeros(((1 << BUCKET_BITS) + 1, DIMENSIONS), np.float32),
        (rng.normal(0, 0.3, _FILTER_MASK.shape) * _FILTER_MASK).astype(np.float32),
        np.zeros(len(_FILTER_MASK)),
        np.zeros(len(_FILTER_MASK) + 2),
    )
    network.output[-1] = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1))
    if len(set(labels)) < 2:
        return network

    network.embeddings[:-1, 0] = _label_posteriors(texts, labels)
    accumulators = {
        name: np.full(getattr(network, name).shape, 1e-2)
        for name in ("filters", "biases", "output")
    }
    row_accumulator = np.full((len(network.embeddings), 1), 1e-2, np.float32)
    epochs = max(_EPOCHS, _LEAST_STEPS * _BATCH_TEXTS // len(texts))
    for batch in batched(
        np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)]),
        _BATCH_TEXTS,
    ):
        dropout_texts = [
            texts[index][rng.random(len(texts[index])) >= _WORD_DROPOUT]
            for index in batch
        ]
        active_rows, gradient = network.gradients(dropout_texts, labels[list(batch)])
        for name, accumulator in accumulators.items():
            accumulator += getattr(gradient, name) ** 2
            getattr(network, name)[...] -= (
                _DENSE_RATE * getattr(gradient, name) / np.sqrt(accumulator)
            )
        row_accumulator[active_rows] += (gradient.embeddings**2).mean(
            axis=1, keepdims=True
        )
        network.embeddings[active_rows] -= (
            _EMBEDDING_RATE
            * gradient.embeddings
            / np.sqrt(row_accumulator[active_rows])
        )
    return network


def _pad_texts(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts concatenated with padding around each, and the offsets of each text's windows."""
    row_ids = np.concatenate(
        [_PADDING, *(segment for text in texts for segment in (text, _PADDING))]
    )
    return row_ids, sizes_to_offsets([len(text) + len(_PADDING) for text in texts])


def _label_posteriors(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    purity: float = 0.95,
    prior: float = 1e-4,
) -> np.ndarray:
    """Return each embedding row's posterior probability of indicating label 1 rather than being independent of it.

    Max pooling passes gradients through one window in thousands, so a randomly initialized network memorizes rare words
    long before it finds the predictive ones. Initializing one dimension from these counts steers the filters to them.
    """
    weighted_counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for text, label in zip(texts, labels):
        row_ids, frequencies = np.unique(text, return_counts=True)
        # Repetition within a text is weak evidence, so its weight always stays below that of three texts.
        weighted_counts[label, row_ids] += 3 - 2 / np.sqrt(frequencies)
    base_rate = (weighted_counts[1].sum() + 1) / (weighted_counts.sum() + 2)
    return sigmoid(
        weighted_counts[1] * np.log(purity / base_rate)
        + weighted_counts[0] * np.log((1 - purity) / (1 - base_rate))
        + np.log(prior)
    )
