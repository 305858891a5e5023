"""Binary classification metrics. Input rows must have finite features and a 0/1 label column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from scoreyard.functions.numbers import softplus
from scoreyard.layouts import Layout
from scoreyard.models import Model
from scoreyard.models.comparison import model_name_column, score_models_long
from scoreyard.operators.ordering import with_running_totals
from scoreyard.operators.shaping import create_small_df, fill_missing_indices

_CONFUSION_COLUMNS = ["true_pos", "false_pos", "true_neg", "false_neg"]


def evaluate_classifiers(
    df: DataFrame, models: Sequence[Model], layout: Layout, label_col: str
) -> DataFrame:
    """Compute the confusion matrix, `accuracy`, `log_loss` and exact `auc` per `model_name`.

    AUC is computed from the number of negatives below each distinct margin. Using a running total
    avoids both pairwise row comparisons and score binning.
    """
    counts_by_margin = (
        score_models_long(df, models, layout, ["margin"])
        .groupBy("model_no", "margin")
        .agg(*_class_counts(label_col))
    )
    margin = col("margin")
    positives = col("positives")
    negatives = col("negatives")
    n_rows = F.sum(positives + negatives)
    total_loss = F.sum(positives * softplus(-margin) + negatives * softplus(margin))
    mann_whitney_u = F.sum(positives * (col("negatives_so_far") - negatives / 2))
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    metrics = (
        with_running_totals(counts_by_margin, ["model_no"], ["margin"], ["negatives"])
        .groupBy("model_no")
        .agg(
            _sum_if(margin > 0, positives).alias("true_pos"),
            _sum_if(margin > 0, negatives).alias("false_pos"),
            _sum_if(margin <= 0, negatives).alias("true_neg"),
            _sum_if(margin <= 0, positives).alias("false_neg"),
            (F.sum(when(margin > 0, positives).otherwise(negatives)) / n_rows).alias(
                "accuracy"
            ),
            (total_loss / n_rows).alias("log_loss"),
            try_divide(mann_whitney_u, n_pairs).alias("auc"),
        )
    )
    return (
        fill_missing_indices(metrics, "model_no", len(models))
        .fillna(0, _CONFUSION_COLUMNS)
        .select(
            model_name_column(models),
            *_CONFUSION_COLUMNS,
            "accuracy",
            "log_loss",
            "auc",
        )
    )


def compute_roc_curve(scored: DataFrame, label_col: str) -> DataFrame:
    """Compute true/false positive counts, rates and precision for each `threshold_pct` (1 to 99).

    A row is predicted positive when its `probability` exceeds the threshold. Pre-aggregating by
    the highest threshold exceeded reduces the input to about a hundred rows.
    """
    probability = col("probability")
    nearest_pct = (probability * 100 + 0.5).cast("int")
    highest_pct = when(probability > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    bin_counts = scored.groupBy(highest_pct.alias("highest_pct")).agg(
        *_class_counts(label_col)
    )
    empty_bin = create_small_df(
        scored.sparkSession,
        [(0, 0, 0)],
        "highest_pct int, positives bigint, negatives bigint",
    )
    predicted_positive = col("highest_pct") >= col("threshold_pct")
    true_pos = _sum_if(predicted_positive, col("positives"))
    false_pos = _sum_if(predicted_positive, col("negatives"))
    return (
        bin_counts.unionByName(empty_bin)
        .withColumn("threshold_pct", explode(sequence(lit(1), lit(99))))
        .groupBy("threshold_pct")
        .agg(
            true_pos.alias("true_pos"),
            false_pos.alias("false_pos"),
            try_divide(true_pos, F.sum("positives")).alias("true_pos_rate"),
            try_divide(false_pos, F.sum("negatives")).alias("false_pos_rate"),
            try_divide(true_pos, true_pos + false_pos).alias("flagged_precision"),
        )
    )


def compute_calibration(
    df: DataFrame,
    models: Sequence[Model],
    layout: Layout,
    label_col: str,
    n_bins: int = 10,
) -> DataFrame:
    """Compute `n_rows`, `mean_probability` and `positive_share` per model and probability bin."""
    bin_index = least((col("probability") * n_bins).cast("int"), lit(n_bins - 1))
    return (
        score_models_long(df, models, layout, ["probability"])
        .groupBy("model_no", bin_index.alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            avg("probability").alias("mean_probability"),
            avg(label_col).alias("positive_share"),
        )
        .select(
            model_name_column(models),
            "band",
            "n_rows",
            "mean_probability",
            "positive_share",
        )
    )


def _class_counts(label_col: str) -> list[Column]:
    return [
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    ]


def _sum_if(condition: Column, count: Column) -> Column:
    return F.sum(when(condition, count).otherwise(0))
