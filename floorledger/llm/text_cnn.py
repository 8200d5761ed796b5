"""A convolutional text classifier over hashed word embeddings, in NumPy (Kim, 2014)."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np

from floorledger.llm.training import Adam, sigmoid

STEM_LENGTH = 4
_WORD = re.compile(r"\w+")
_WORDS_AT_ONCE = 1 << 14
_TRAIN_BATCH_SIZE = 32


def hashed_words(text: str | None) -> np.ndarray:
    """Hash each word and its stem to 32-bit buckets, with shape (2, words). Stems generalise to unseen word forms."""
    words = _WORD.findall((text or "").lower())
    stem_hashes = [crc32(word[:STEM_LENGTH].encode(), 1) for word in words]
    return np.array([list(map(crc32, map(str.encode, words))), stem_hashes], np.uint32)


@dataclass(frozen=True)
class TextCnn:
    """Convolutions of several widths over word embeddings, followed by max pooling and a linear output layer.

    ``embeddings`` has one row per entry in the sorted ``buckets``, plus a final zero row for unknown buckets.
    ``filters`` has shape (filters, max width, dimensions), and ``mask`` zeroes weights beyond each filter's width.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    mask: np.ndarray
    filter_bias: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    def logit(self, hashes: np.ndarray) -> float:
        """Return the log-odds of the positive class, using the full text without truncation."""
        pooled, _ = self._pooled(self.rows(hashes))
        return float(pooled @ self.outputs + self.bias[0])

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to embedding indices, padded so the widest filter fits at every word and once past the end."""
        unknown_index = len(self.buckets)
        indices = np.full((2, hashes.shape[1] + self.filters.shape[1]), unknown_index)
        if unknown_index:
            candidates = np.minimum(
                self.buckets.searchsorted(hashes), unknown_index - 1
            )
            indices[:, : hashes.shape[1]] = np.where(
                self.buckets[candidates] == hashes, candidates, unknown_index
            )
        return indices

    @property
    def dense_weights(self) -> list[np.ndarray]:
        """All weights except the embeddings, in the order used by ``gradients``."""
        return [self.filters, self.filter_bias, self.outputs, self.bias]

    def gradients(
        self, indices: np.ndarray, label: int
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the dense cross-entropy gradients, the max-pooled embedding indices, and their gradients."""
        pooled, positions = self._pooled(indices)
        error = sigmoid(pooled @ self.outputs + self.bias) - label
        conv_grad = error * self.outputs * (pooled > 0)
        selected = indices[:, positions[:, None] + np.arange(self.filters.shape[1])]
        grad_3d = conv_grad[:, None, None]
        dense_grads = [
            grad_3d * self.embeddings[selected].sum(axis=0) * self.mask,
            conv_grad,
            error * pooled,
            error,
        ]
        return dense_grads, selected, grad_3d * self.filters

    def _pooled(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and its position."""
        n_filters, width, _ = self.filters.shape
        maxima = np.full(n_filters, -np.inf, self.filters.dtype)
        positions = np.zeros(n_filters, np.intp)
        for start in range(0, indices.shape[1] - width + 1, _WORDS_AT_ONCE):
            vectors = self.embeddings.take(
                indices[:, start : start + _WORDS_AT_ONCE + width - 1], axis=0
            ).sum(axis=0)
            n_windows = len(vectors) - width + 1
            feature_maps = sum(
                self.filters[:, i] @ vectors[i : i + n_windows].T for i in range(width)
            )
            argmax = feature_maps.argmax(axis=1)
            chunk_max = feature_maps[np.arange(n_filters), argmax]
            maxima, positions = np.maximum(maxima, chunk_max), np.where(
                chunk_max > maxima, start + argmax, positions
            )
        return np.maximum(maxima + self.filter_bias, 0), positions


def init_cnn(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    widths: Sequence[int],
    size: int,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialise a model with ``size`` dimensions and ``size`` filters per width, for buckets in two or more texts.

    Max pooling updates few words per step, and with random initialisation it overfits to rare ones. The first
    embedding dimension is therefore seeded with each bucket's count-based label score, which the first filter reads.
    """
    buckets, label_scores = _compute_bucket_label_scores(texts, labels)
    embeddings = rng.normal(0, 0.02, (len(buckets) + 1, size)).astype(np.float32)
    embeddings[:-1, 0], embeddings[-1] = label_scores, 0
    mask = (np.arange(max(widths)) < np.repeat(sorted(widths), size)[:, None])[
        :, :, None
    ]
    filters = (
        rng.normal(0, 0.1, (len(mask), max(widths), size)).astype(np.float32) * mask
    )
    outputs = rng.normal(0, 0.1, len(mask)).astype(np.float32)
    filters[0, 0, 0] = outputs[0] = 4
    return TextCnn(
        buckets,
        embeddings,
        filters,
        mask,
        np.zeros_like(outputs),
        outputs,
        np.full(1, -4, np.float32),
    )


def train_cnn(
    model: TextCnn,
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place with class-balanced sampling, using Adam for the dense weights and SGD for the embeddings."""
    optimizer = Adam(model.dense_weights, rate=0.05, steps=steps)
    sample_weights = 1 / np.bincount(labels)[labels]
    for _ in range(steps if len(texts) else 0):
        batch = rng.choice(
            len(texts), _TRAIN_BATCH_SIZE, p=sample_weights / sample_weights.sum()
        )
        dense, indices, sparse = zip(
            *(model.gradients(model.rows(texts[i]), int(labels[i])) for i in batch)
        )
        optimizer.step([np.mean(gradients, axis=0) for gradients in zip(*dense)])
        np.subtract.at(
            model.embeddings,
            np.stack(indices, axis=1),
            0.05 / _TRAIN_BATCH_SIZE * np.stack(sparse),
        )
        model.embeddings[-1] = 0


def _compute_bucket_label_scores(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets found in two or more texts and how far each one's positive rate exceeds the base rate.

    With many rare words, some appear in positive texts by chance. The excess is therefore shrunk according to its
    log-likelihood ratio, with a multiple-testing correction for the number of buckets.
    """
    doc_buckets = [np.unique(text) for text in texts]
    empty = np.empty(0, np.uint32)
    buckets, doc_freq = np.unique(
        np.concatenate([empty, *doc_buckets]), return_counts=True
    )
    pos_buckets = np.concatenate(
        [empty, *(hashes for hashes, label in zip(doc_buckets, labels) if label)]
    )
    pos_freq = np.bincount(buckets.searchsorted(pos_buckets), minlength=len(buckets))
    buckets, doc_freq, pos_freq = (
        buckets[doc_freq > 1],
        doc_freq[doc_freq > 1],
        pos_freq[doc_freq > 1],
    )

    base_rate = (pos_freq.sum() + 1) / (doc_freq.sum() + 2)
    rate = (pos_freq + 0.1 * base_rate) / (doc_freq + 0.1)
    log_ratio = pos_freq * np.log(rate / base_rate) + (doc_freq - pos_freq) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    return buckets, np.maximum(rate - base_rate, 0) * sigmoid(
        log_ratio - np.log1p(len(buckets))
    )
