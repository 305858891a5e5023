"""Quantile (equal-frequency) binning of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx, posexplode

from scoreyard.functions.formulas import constant_array
from scoreyard.functions.numbers import is_finite
from scoreyard.functions.rows import item_at, unpivot_columns

# Accuracy for `percentile_approx`: a boundary's rank error is at most row count / _ACCURACY.
_ACCURACY = 1000


def compute_quantile_bins(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute approximate equal-frequency bin boundaries over each column's finite values.

    Returns `feature`, a 1-based `boundary_no` and `boundary`, using a single scan with one
    quantile sketch per column.
    """
    probabilities = constant_array(i / n_bins for i in range(1, n_bins))
    value = col("value").cast("double")
    return (
        df.select(unpivot_columns(columns))
        .filter(is_finite("value"))
        .groupBy("feature_no")
        .agg(percentile_approx(value, probabilities, _ACCURACY).alias("boundaries"))
        .select("feature_no", posexplode("boundaries").alias("position", "boundary"))
        .select(
            item_at(columns, "feature_no").alias("feature"),
            (col("position") + 1).alias("boundary_no"),
            "boundary",
        )
    )
