"""Logistic regression models for numeric and bag-of-words features."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat_ws
from pyspark.sql.types import DoubleType

from scoreyard.functions.formulas import weighted_sum
from scoreyard.layouts import Layout
from scoreyard.models.base import Model, ModelError, with_binary_prediction


@dataclass(frozen=True)
class _WeightedModel(Model):
    """Base class for models whose margin is a weighted sum of the features plus an intercept."""

    parameter_schema = "weights array<double>, intercept double"

    weights: Sequence[float]
    intercept: float

    def _validate(self) -> None:
        self._require(
            len(self.weights) == len(self.features), "it needs one weight per feature"
        )
        self._require_finite([*self.weights, self.intercept], "weights and intercept")


@dataclass(frozen=True)
class LinearModel(_WeightedModel):
    """Logistic regression on unscaled numeric features; class 1 is predicted above `threshold`."""

    kind = "linear"

    threshold: float = 0.5

    def score(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Add `margin`, `probability`, `prediction` and raw class scores `raw_0` and `raw_1`."""
        scored_df = with_binary_prediction(df, self.margin(layout), self.threshold)
        return scored_df.withColumns({"raw_0": -col("margin"), "raw_1": col("margin")})

    def margin(self, layout: Layout) -> Column:
        """Return the log odds of class 1."""
        return weighted_sum(self.inputs(layout), self.weights, self.intercept)

    def _validate(self) -> None:
        super()._validate()
        self._require(0 <= self.threshold <= 1, "its threshold is not a probability")


@dataclass(frozen=True)
class WordModel(_WeightedModel):
    """Bag-of-words logistic regression on token counts, with `features` as the vocabulary.

    Tokens are maximal runs of ASCII letters, lowercased.
    """

    kind = "words"

    def score(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Add `margin`, `probability` and `prediction` for the layout's concatenated text fields.

        Spark scans a map literal linearly, so its lookup cost would grow with the vocabulary.
        Arrow looks up a whole batch of tokens in a hash table instead.
        """
        lookup_weights = self._weigher()
        intercept = float(self.intercept)

        @arrow_udf(DoubleType())
        def word_margin(texts: pa.Array) -> pa.Array:
            normalized = pc.replace_substring_regex(
                pc.ascii_lower(texts), "[^a-z ]+", " "
            )
            tokens = pc.ascii_split_whitespace(normalized)
            row_indices = pc.list_parent_indices(tokens).to_numpy()
            sums = np.bincount(
                row_indices, lookup_weights(tokens.flatten()), len(texts)
            )
            return pa.array(sums + intercept)

        return with_binary_prediction(df, word_margin(concat_text_fields(layout)))

    def _weigher(self) -> Callable[[pa.Array], np.ndarray]:
        """Build a token-to-weight lookup that returns 0 for empty and out-of-vocabulary tokens."""
        weight_by_token: dict[str, float] = {}
        for token, weight in zip(self.features, self.weights, strict=True):
            weight_by_token[token] = weight_by_token.get(token, 0.0) + weight
        weight_by_token.pop("", None)
        vocab = pa.array(list(weight_by_token), pa.string())
        weights = np.array([*weight_by_token.values(), 0.0])
        return lambda tokens: weights[
            pc.index_in(tokens, vocab).fill_null(len(vocab)).to_numpy()
        ]


@dataclass(frozen=True)
class HashedWordModel(WordModel):
    """A `WordModel` with feature hashing: features are bucket IDs, `crc32(token) % n_buckets`."""

    kind = "hashed-words"
    parameter_schema = f"{WordModel.parameter_schema}, n_buckets int"

    n_buckets: int

    def _weigher(self) -> Callable[[pa.Array], np.ndarray]:
        buckets = np.array(self.features, np.int32)
        weights = np.array(self.weights)
        n_buckets = self.n_buckets

        def lookup_weights(tokens: pa.Array) -> np.ndarray:
            coefs = np.bincount(buckets, weights, n_buckets)
            encoded = tokens.dictionary_encode()
            vocab = encoded.dictionary.cast(pa.binary()).to_pylist()
            vocab_weights = [
                coefs[zlib.crc32(term) % n_buckets] if term else 0.0 for term in vocab
            ]
            return np.array(vocab_weights, float)[encoded.indices.to_numpy()]

        return lookup_weights

    def _validate(self) -> None:
        super()._validate()
        are_buckets = all(
            name.isdecimal() and int(name) < self.n_buckets for name in self.features
        )
        self._require(
            self.n_buckets > 0 and are_buckets, "a feature is not one of its buckets"
        )


def concat_text_fields(layout: Layout) -> Column:
    """Concatenate the layout's free-text fields with spaces, skipping nulls."""
    if not layout.texts:
        raise ModelError("a word model needs data with free text")
    return concat_ws(" ", *(layout.columns[name] for name in layout.texts))
