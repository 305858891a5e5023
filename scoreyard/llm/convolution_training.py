"""Train the convolutional text classifier on a sample that fits in memory."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scoreyard.llm.arrays import mix64, owners, run_bounds
from scoreyard.llm.convolution import (
    EncodedBatch,
    TextCnn,
    sigmoid,
    extract_word_features,
)

# Pseudocount of negative texts added for every feature, which downweights rare features.
_PRIOR_PSEUDOCOUNT = 1.0
_EM_ITERATIONS = 30

# Batches of texts with their labels.
LabelledBatches = list[tuple[pa.Array, np.ndarray]]


class _FeatureTextCounts(NamedTuple):
    """Sparse counts as parallel arrays of feature index, text index and occurrence count."""

    feature: np.ndarray
    text: np.ndarray
    uses: np.ndarray


@dataclass(frozen=True)
class CnnConfig:
    """Model and Adam hyperparameters. Training runs for `epochs`, but at least `min_steps`."""

    bucket_bits: int = 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    batch_size: int = 64
    epochs: int = 4
    min_steps: int = 300
    learning_rate: float = 0.01
    embedding_rate: float = 0.1
    dropout: float = 0.2
    seed: int = 0


def fit_text_cnn(
    texts: pa.Array | pa.ChunkedArray,
    labels: np.ndarray,
    config: CnnConfig = CnnConfig(),
) -> TextCnn:
    """Fit the classifier by minimising log loss on shuffled texts with labels 0 and 1.

    If only one class is present, the model always predicts it. With no data, it predicts 0.
    """
    rng = np.random.default_rng(config.seed)
    model = _init_random_model(config, rng)
    if len(np.unique(labels)) < 2:
        model.intercept[:] = 6.0 if labels.any() else -6.0
        return model
    offsets = [*range(0, len(labels), config.batch_size), len(labels)]
    text_batches = [(texts[a:b], labels[a:b]) for a, b in pairwise(offsets)]
    _warm_start_embeddings(model, text_batches, rng)
    batches = [(model.encode(*extract_word_features(x)), y) for x, y in text_batches]

    adam = _Adam([*model.filters, *model.biases, model.weights, model.intercept])
    n_epochs = max(config.epochs, math.ceil(config.min_steps / len(batches)))
    order = np.concatenate([rng.permutation(len(batches)) for _ in range(n_epochs)])
    for batch_idx, lr_scale in zip(order, np.linspace(1.0, 0.1, len(order))):
        encoded, batch_labels = batches[batch_idx]
        keep_mask = rng.random(encoded.rows.shape, np.float32) >= config.dropout
        masked = EncodedBatch(encoded.rows * keep_mask, encoded.bounds)
        dense_grads, rows, embedding_grads = compute_gradients(
            model, masked, batch_labels
        )
        adam.step(dense_grads, lr_scale * config.learning_rate)
        np.subtract.at(
            model.embeddings, rows, lr_scale * config.embedding_rate * embedding_grads
        )
        model.embeddings[0] = 0
    return model


def compute_gradients(
    model: TextCnn, encoded: EncodedBatch, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Compute the gradients of the mean log loss.

    Returns the dense gradients (filters, biases, weights and intercept), the embedding row indices,
    and the gradients for those rows. Max pooling only backpropagates through each filter's argmax
    window, so the embedding gradients are sparse.
    """
    vectors = model.vectors(encoded)
    argmaxes, max_values = [], []
    for n in range(len(model.filters)):
        feature_maps = model.responses(vectors, n, encoded)
        pos = np.stack(
            [a + feature_maps[:, a:b].argmax(1) for a, b in pairwise(encoded.bounds)], 1
        )
        argmaxes.append(pos)
        max_values.append(np.take_along_axis(feature_maps, pos, axis=1))
    pooled = np.concatenate(max_values)
    errors = (sigmoid(model.margins(pooled)) - labels) / len(labels)
    pooled_grads = np.split(
        np.outer(model.weights, errors) * (pooled > 0), len(argmaxes)
    )

    filter_grads, rows, embedding_grads = [], [], []
    for filters, pos, upstream in zip(model.filters, argmaxes, pooled_grads):
        windows = pos + np.arange(len(filters))[:, None, None]
        filter_grads.append(np.einsum("wftd,ft->wdf", vectors[windows], upstream))
        vector_grads = np.einsum("wdf,ft->wftd", filters, upstream).reshape(
            -1, vectors.shape[1]
        )
        for indices in encoded.rows:
            rows.append(indices[windows.ravel()])
            embedding_grads.append(vector_grads)
    bias_grads = [upstream.sum(axis=1) for upstream in pooled_grads]
    dense = [
        *filter_grads,
        *bias_grads,
        np.maximum(pooled, 0) @ errors,
        errors.sum(keepdims=True),
    ]
    return dense, np.concatenate(rows), np.concatenate(embedding_grads)


def _init_random_model(config: CnnConfig, rng: np.random.Generator) -> TextCnn:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.2, shape).astype(np.float32)

    n_filters = config.filters_per_width
    return TextCnn(
        owners=np.zeros(1 << config.bucket_bits, np.uint64),
        embeddings=np.zeros((1 << config.bucket_bits, config.dimensions), np.float32),
        filters=tuple(
            init_weights(width, config.dimensions, n_filters) for width in config.widths
        ),
        biases=tuple(np.zeros(n_filters, np.float32) for _ in config.widths),
        weights=np.abs(init_weights(n_filters * len(config.widths))),
        intercept=np.array([-3.0], np.float32),
    )


def _warm_start_embeddings(
    model: TextCnn, batches: LabelledBatches, rng: np.random.Generator
) -> None:
    """Assign buckets to features in two or more texts, with their noisy-OR strength in dimension 0.

    Max pooling backpropagates to only one window per filter, so with random initialisation the
    network would overfit long texts before learning the rare predictive word in each.
    """
    features, doc_freqs, positive_counts = _count_features(batches)
    strengths = _fit_noisy_or(positive_counts, doc_freqs)
    ranked = np.lexsort((-doc_freqs, -strengths.round(2)))
    ranked = ranked[doc_freqs[ranked] > 1]
    buckets, first_idx = np.unique(model.buckets(features[ranked]), return_index=True)
    model.owners[buckets] = features[ranked[first_idx]]
    model.embeddings[buckets] = rng.normal(
        0, 0.02, (len(buckets), model.embeddings.shape[1])
    )
    model.embeddings[buckets, 0] = strengths[ranked[first_idx]]
    model.filters[0][0, 0, 0], model.weights[0] = 3.0, 3.0


def _count_features(
    batches: LabelledBatches,
) -> tuple[np.ndarray, np.ndarray, _FeatureTextCounts]:
    """Return sorted features, their document frequencies, and their counts per positive text."""
    hashes, positives, n_texts = [], [], 0
    for texts, labels in batches:
        features, offsets = extract_word_features(texts)
        text_ids = np.tile(owners(offsets), len(features))
        pair_keys = features.ravel() + mix64(text_ids.view(np.uint64))
        _, first_idx, counts = np.unique(
            pair_keys, return_index=True, return_counts=True
        )
        hashes.append(features.ravel()[first_idx])
        is_pos = labels[text_ids[first_idx]] == 1
        positives.append(
            (hashes[-1][is_pos], n_texts + text_ids[first_idx][is_pos], counts[is_pos])
        )
        n_texts += len(texts)
    hashes = np.concatenate(hashes)
    hashes.sort()
    runs = run_bounds(hashes)
    features, (pos_hashes, *rest) = hashes[runs[:-1]], map(
        np.concatenate, zip(*positives)
    )
    return (
        features,
        np.diff(runs),
        _FeatureTextCounts(np.searchsorted(features, pos_hashes), *rest),
    )


def _fit_noisy_or(counts: _FeatureTextCounts, doc_freqs: np.ndarray) -> np.ndarray:
    """Fit a noisy-OR model by EM, returning each feature's probability of causing label 1.

    Probabilities are per occurrence of the feature.
    """
    strengths = np.full(len(doc_freqs), 1e-3)
    for _ in range(_EM_ITERATIONS):
        log_failures = counts.uses * np.log1p(-strengths[counts.feature])
        positive_probs = -np.expm1(np.bincount(counts.text, log_failures))
        responsibilities = -np.expm1(log_failures) / positive_probs[counts.text]
        strengths = np.bincount(counts.feature, responsibilities, len(doc_freqs))
        strengths = strengths / (doc_freqs + _PRIOR_PSEUDOCOUNT)
    return strengths


class _Adam:
    """Adam optimiser that updates its parameters in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: list[np.ndarray]) -> None:
        self._parameters, self._n_steps = parameters, 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, grads: list[np.ndarray], learning_rate: float) -> None:
        self._n_steps += 1
        learning_rate *= math.sqrt(1 - 0.999**self._n_steps) / (1 - 0.9**self._n_steps)
        states = zip(self._parameters, self._means, self._squares, grads, strict=True)
        for param, first_moment, second_moment, grad in states:
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
