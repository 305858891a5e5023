"""A convolutional text classifier in NumPy (Kim, 2014), over hashed word embeddings.

A word's vector is the sum of the embeddings of the word and of its byte prefixes, which let the
model generalise to other forms of the word. Filters of several widths are convolved over the whole
text, followed by global max pooling and a logistic output layer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from scoreyard.llm.arrays import mix64
from scoreyard.llm.words import Words

# Prefix length in bytes for each feature type; None means the whole word.
_FEATURE_BYTE_LENGTHS = (None, 4, 6)


def extract_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word feature hashes, one row per feature type, and each text's offsets."""
    words = Words.normalised(texts)
    lengths = enumerate(_FEATURE_BYTE_LENGTHS)
    return (
        np.stack([mix64(words.hashes(n) + np.uint64(i)) for i, n in lengths]),
        words.bounds,
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class EncodedBatch:
    """Texts as embedding indices. Each text is right-padded so that no filter spans two texts."""

    rows: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TextCnn:
    """A text CNN where `filters[n]` has shape (width, dimensions, filters), with a bias per filter.

    Features are hashed into buckets, and `owners` records the feature each bucket was trained on.
    All other features map to the zero embedding at row 0, so out-of-vocabulary words can't collide
    with known ones.
    """

    owners: np.ndarray
    embeddings: np.ndarray
    filters: tuple[np.ndarray, ...]
    biases: tuple[np.ndarray, ...]
    weights: np.ndarray
    intercept: np.ndarray

    @property
    def padding(self) -> int:
        """The number of padding positions after each text, equal to the maximum filter width."""
        return max(map(len, self.filters))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict each text's probability of label 1. Empty text scores like one unknown word."""
        encoded = self.encode(*extract_word_features(texts))
        vectors = self.vectors(encoded)
        pooled = [
            np.maximum.reduceat(
                self.responses(vectors, n, encoded), encoded.bounds[:-1], axis=1
            )
            for n in range(len(self.filters))
        ]
        return sigmoid(self.margins(np.concatenate(pooled)).astype(np.float64))

    def buckets(self, features: np.ndarray) -> np.ndarray:
        """Return the embedding index that each feature hashes to."""
        return np.maximum(features.view(np.int64) & (len(self.owners) - 1), 1)

    def encode(self, features: np.ndarray, offsets: np.ndarray) -> EncodedBatch:
        """Map features to embedding indices and pad each text."""
        buckets = self.buckets(features)
        indices = np.where(self.owners[buckets] == features, buckets, 0).astype(
            np.int32
        )
        padded = np.insert(indices, np.repeat(offsets[1:], self.padding), 0, axis=1)
        return EncodedBatch(padded, offsets + self.padding * np.arange(len(offsets)))

    def vectors(self, encoded: EncodedBatch) -> np.ndarray:
        """Sum the feature embeddings at each position."""
        return sum(self.embeddings.take(indices, axis=0) for indices in encoded.rows)

    def responses(
        self, vectors: np.ndarray, n: int, encoded: EncodedBatch
    ) -> np.ndarray:
        """Compute the feature map of each filter of the `n`th width, indexed by window start."""
        feature_maps = self.filters[n][0].T @ vectors.T + self.biases[n][:, None]
        for shift, weights in enumerate(self.filters[n][1:], start=1):
            feature_maps[:, :-shift] += weights.T @ vectors[shift:].T
            feature_maps[:, encoded.bounds[1:] - shift] = -np.inf
        return feature_maps

    def margins(self, pooled: np.ndarray) -> np.ndarray:
        """Compute each text's logit from its max-pooled feature maps."""
        return self.weights @ np.maximum(pooled, 0) + self.intercept
