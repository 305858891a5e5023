"""Summary statistics and drift metrics for finite numeric feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_samp,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from scoreyard.functions.rows import item_at, unpivot_columns
from scoreyard.operators.ordering import with_running_totals
from scoreyard.operators.shaping import fill_missing_indices


def compute_feature_moments(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Compute count, mean, sample standard deviation, range and label correlation per `feature`.

    The correlation is null if the feature or the label is constant.
    """
    both_vary = (F.min("value") < F.max("value")) & (F.min(label) < F.max(label))
    stddev_product = stddev_samp("value") * stddev_samp(label)
    correlation = when(
        both_vary, try_divide(covar_samp("value", label), stddev_product)
    )
    stats_df = (
        df.select(label, unpivot_columns(columns))
        .groupBy("feature_no")
        .agg(
            count("*").alias("n_rows"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std_dev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            correlation.alias("correlation"),
        )
    )
    return _fill_missing_features(stats_df, columns).fillna(0, "n_rows")


def compute_distribution_drift(
    history_df: DataFrame, live_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare historical and live data, returning counts, means and `largest_gap` per `feature`.

    `largest_gap` is the exact Kolmogorov-Smirnov statistic, computed from cumulative counts over
    the distinct values.
    """
    value_counts_df = (
        history_df.select(unpivot_columns(columns), lit(False).alias("is_live"))
        .unionByName(
            live_df.select(unpivot_columns(columns), lit(True).alias("is_live"))
        )
        .groupBy("feature_no", "value")
        .agg(
            count_if(~col("is_live")).alias("history"),
            count_if("is_live").alias("live"),
        )
    )

    def empirical_cdf(dataset: str) -> Column:
        return try_divide(f"{dataset}_so_far", f"{dataset}_total")

    def mean(dataset: str) -> Column:
        return try_divide(F.sum(col("value") * col(dataset)), F.sum(dataset))

    stats_df = (
        with_running_totals(
            value_counts_df, ["feature_no"], ["value"], ["history", "live"]
        )
        .groupBy("feature_no")
        .agg(
            F.sum("history").alias("n_history"),
            F.sum("live").alias("n_live"),
            mean("history").alias("history_mean"),
            mean("live").alias("live_mean"),
            F.max(F.abs(empirical_cdf("history") - empirical_cdf("live"))).alias(
                "largest_gap"
            ),
        )
    )
    return _fill_missing_features(stats_df, columns).fillna(0, ["n_history", "n_live"])


def _fill_missing_features(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    filled_df = fill_missing_indices(stats_df, "feature_no", len(columns))
    return filled_df.select(item_at(columns, "feature_no").alias("feature"), "*").drop(
        "feature_no"
    )
