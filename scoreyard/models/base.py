"""Base class and shared helpers for all model types."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any, ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from scoreyard.functions.numbers import sigmoid
from scoreyard.layouts import Layout


class ModelError(ValueError):
    """Raised when a model is missing, malformed or incompatible with the input data."""


@dataclass(frozen=True)
class Model(ABC):
    """A named model with ordered input features. Its fields map to columns when it is saved."""

    kind: ClassVar[str]
    parameter_schema: ClassVar[str]

    model_name: str
    features: Sequence[str]

    def __post_init__(self) -> None:
        self._require(
            all(isinstance(name, str) for name in self.features),
            "a feature has no name",
        )
        self._validate()

    @abstractmethod
    def score(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Add the model's outputs to a DataFrame with the layout's columns, without a shuffle.

        Rows with non-finite inputs are kept, but their outputs are undefined.
        """

    @abstractmethod
    def _validate(self) -> None:
        """Raise `ModelError` if the parameters are incomplete or invalid."""

    def inputs(self, layout: Layout) -> list[str]:
        """Return the input columns, matched by name and in the model's feature order."""
        if missing := [name for name in self.features if name not in layout.features]:
            raise ModelError(
                f"model {self.model_name} needs {missing}, which the data lacks"
            )
        return [layout.columns[name] for name in self.features]

    def to_record(self) -> dict[str, Any]:
        """Return the model as a JSON-serialisable dict."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Self:
        """Build a model from `to_record` output or a row of a model table."""
        field_names = {field.name for field in fields(cls)}
        try:
            return cls(
                **{name: value for name, value in record.items() if name in field_names}
            )
        except (KeyError, TypeError) as error:
            raise ModelError(
                f"model {record.get('model_name')} is malformed: {error!r}"
            ) from error

    def _require(self, condition: bool, message: str) -> None:
        if not condition:
            raise ModelError(f"model {self.model_name} is malformed: {message}")

    def _require_finite(self, values: Iterable[Any], name: str) -> None:
        all_finite = all(
            isinstance(v, (int, float)) and math.isfinite(v) for v in values
        )
        self._require(all_finite, f"{name} must be finite numbers")


def with_binary_prediction(
    df: DataFrame, margin: Column, threshold: float = 0.5
) -> DataFrame:
    """Add a binary classifier's `margin` and the derived class 1 `probability` and `prediction`.

    The prediction is 1.0 where the probability is above the threshold.
    """
    probability = sigmoid(col("margin"))
    # At a threshold of 0.5, compare the margin directly: tiny margins round to probability 0.5.
    is_positive = col("margin") > 0 if threshold == 0.5 else probability > threshold
    outputs = {"probability": probability, "prediction": is_positive.cast("double")}
    return df.withColumn("margin", margin).withColumns(outputs)
