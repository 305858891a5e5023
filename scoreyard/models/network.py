"""A feed-forward neural network for binary classification."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from scoreyard.layouts import Layout
from scoreyard.models.base import Model, with_binary_prediction


@dataclass(frozen=True)
class NetworkModel(Model):
    """A multilayer perceptron with sigmoid hidden layers that outputs logits for classes 0 and 1.

    `layers` gives the number of units per layer, including the input layer. `weights` is flattened
    layer by layer: each input unit's weights to all output units, then the output units' biases.
    Class 1 is predicted when its probability exceeds `threshold`.
    """

    kind = "network"
    parameter_schema = "layers array<int>, weights array<double>"

    layers: Sequence[int]
    weights: Sequence[float]
    threshold: float = 0.5

    def score(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Add `raw_0`, `raw_1`, their difference `margin`, `probability` and `prediction`.

        As a Spark expression, even 150 weights exceed the JVM's method size limit for JIT
        compilation and run ten times slower than this vectorised UDF.
        """
        matrices = self.layer_matrices()

        @arrow_udf("raw_0 double, raw_1 double")
        def raw_scores(*inputs: pa.Array) -> pa.Array:
            activations = [column.to_numpy(zero_copy_only=False) for column in inputs]
            with np.errstate(over="ignore", invalid="ignore"):
                for *weights, biases in matrices:
                    # Avoid matmul: its rounding can depend on a row's position in the batch.
                    logits = (
                        sum(map(np.multiply.outer, weights, activations))
                        + biases[:, None]
                    )
                    activations = 1 / (1 + np.exp(-logits))
            return pa.StructArray.from_arrays(list(logits), ["raw_0", "raw_1"])

        scored_df = df.withColumn("_raw", raw_scores(*self.inputs(layout))).select(
            "*", "_raw.*"
        )
        return with_binary_prediction(
            scored_df.drop("_raw"), col("raw_1") - col("raw_0"), self.threshold
        )

    def layer_matrices(self) -> list[np.ndarray]:
        """Return one matrix per layer, with a row of weights per input unit and biases last."""
        parts = np.split(
            np.array(self.weights, float), np.cumsum(self._layer_sizes())[:-1]
        )
        return [
            part.reshape(-1, n) for part, n in zip(parts, self.layers[1:], strict=True)
        ]

    def _layer_sizes(self) -> list[int]:
        return [(n_inputs + 1) * n_units for n_inputs, n_units in pairwise(self.layers)]

    def _validate(self) -> None:
        self._require(
            len(self.layers) >= 2 and min(self.layers) > 0,
            "a layer is missing or empty",
        )
        self._require(
            self.layers[0] == len(self.features), "it needs one input unit per feature"
        )
        self._require(self.layers[-1] == 2, "it needs two output units")
        expected = sum(self._layer_sizes())
        self._require(
            len(self.weights) == expected, f"its layers need {expected} weights"
        )
        self._require_finite(self.weights, "weights")
        self._require(0 <= self.threshold <= 1, "its threshold is not a probability")
