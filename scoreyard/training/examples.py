"""Validation of training data before fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame


class NoTrainingRowsError(ValueError):
    """There are no usable rows, so nothing is fitted and a saved model stays as it is."""

    def __init__(self, model_name: str) -> None:
        super().__init__(f"there are no usable rows to fit {model_name} to")


def require_rows(df: DataFrame, model_name: str) -> DataFrame:
    """Return `df`, or raise if it is empty, since MLlib's own error is much less informative."""
    if df.isEmpty():
        raise NoTrainingRowsError(model_name)
    return df
