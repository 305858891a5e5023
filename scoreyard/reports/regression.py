"""Regression metrics for tree models. Input features and labels must be finite."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from scoreyard.functions.formulas import bucket_index, constant_array
from scoreyard.functions.numbers import root_mean_square
from scoreyard.functions.rows import explode_records, unpivot_columns
from scoreyard.layouts import Layout
from scoreyard.models import TreeModel
from scoreyard.models.comparison import model_name_column, score_models_long
from scoreyard.operators.array_sums import sum_arrays
from scoreyard.operators.shaping import create_small_df, fill_missing_indices
from scoreyard.storage.scratch import checkpoint_rows

# Sentinel feature index for the baseline, where no feature is permuted.
_UNSHUFFLED = -1


def evaluate_regressors(
    df: DataFrame, models: Sequence[TreeModel], layout: Layout, label: str
) -> DataFrame:
    """Compute `n_rows`, `rmse`, `mae`, `bias` and `r2` per `model_name`.

    `r2` is null if the label is constant.
    """
    error = col("prediction") - col(label)
    variance = when(F.min(label) < F.max(label), var_pop(label))
    metrics_df = (
        score_models_long(df, models, layout, ["prediction"])
        .groupBy("model_no")
        .agg(
            count("*").alias("n_rows"),
            root_mean_square(error).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
            avg(error).alias("bias"),
            (1 - try_divide(avg(error * error), variance)).alias("r2"),
        )
    )
    return (
        fill_missing_indices(metrics_df, "model_no", len(models))
        .fillna(0, "n_rows")
        .select(model_name_column(models), "n_rows", "rmse", "mae", "bias", "r2")
    )


def compute_error_by_tree_count(
    df: DataFrame, model: TreeModel, layout: Layout, label: str
) -> DataFrame:
    """Compute `rmse` and `mae` of the first `n_trees` trees, for every tree count, in one scan.

    Errors are aggregated within each task, so the per-row staged predictions are never shuffled.
    """
    lookup_leaves = model.leaf_lookup()
    last_terms = model.last_terms
    n_trees = len(last_terms)

    def sum_error_powers(columns: list[np.ndarray]) -> np.ndarray:
        """Sum the absolute errors raised to the powers 0, 1 and 2 for each tree count."""
        labels, sums = columns[0], np.zeros((3, n_trees))
        for terms in lookup_leaves(columns[1:]):
            actual, labels = np.split(labels, [len(terms)])
            errors = np.abs(terms.cumsum(axis=1)[:, last_terms] - actual[:, None])
            sums += [
                np.full(n_trees, len(terms)),
                errors.sum(0),
                np.square(errors).sum(0),
            ]
        return sums

    def power_sum(power: int) -> Column:
        return F.sum(when(floor(col("position") / n_trees) == power, col("total")))

    metrics_df = (
        sum_arrays(df.select(label, *model.inputs(layout)), sum_error_powers)
        .groupBy((col("position") % n_trees).cast("int").alias("tree_no"))
        .agg(
            sqrt(power_sum(2) / power_sum(0)).alias("rmse"),
            (power_sum(1) / power_sum(0)).alias("mae"),
        )
    )
    return fill_missing_indices(metrics_df, "tree_no", n_trees).select(
        (col("tree_no") + 1).alias("n_trees"), "rmse", "mae"
    )


def compute_permutation_importance(
    df: DataFrame, model: TreeModel, layout: Layout, label: str
) -> DataFrame:
    """Compute `n_rows`, baseline `rmse` and post-permutation `shuffled_rmse` per `feature`.

    `shuffled_rmse` is exact over all pairs of a row and a donor row that supplies the feature's
    value. Values between adjacent split thresholds are equivalent to the model, so one scan
    aggregates the rows by those buckets. Each group is then scored with every bucket of the
    permuted feature, weighted by the bucket's frequency.
    """
    columns = layout.feature_columns
    inputs = model.inputs(layout)
    buckets_df = checkpoint_rows(_aggregate_by_interval(df, model, layout, label))
    baseline_df = buckets_df.filter(col("shuffled") == _UNSHUFFLED)
    # Safe to broadcast: the row count is bounded by the model's split thresholds.
    donors_df = (
        baseline_df.select(unpivot_columns(columns), "n")
        .groupBy("feature_no", "value")
        .sum("n")
    )
    pairs_df = buckets_df.join(
        broadcast(donors_df.toDF("shuffled", "donated", "n_donors")), "shuffled", "left"
    )
    error = model.predictor()(*(coalesce(name, "donated") for name in inputs)) - col(
        "mean"
    )
    n_pairs = col("n").cast("double") * coalesce("n_donors", lit(1))
    rmse = sqrt(F.sum(n_pairs * (error * error + col("variance"))) / F.sum(n_pairs))
    metrics_df = pairs_df.groupBy("shuffled").agg(
        F.sum("n"), rmse, F.min("donated") < F.max("donated")
    )
    metrics = {feature_no: values for feature_no, *values in metrics_df.collect()}

    n_rows, baseline_rmse, _ = metrics.pop(_UNSHUFFLED, (0, None, None))
    permuted_rmse = {
        columns[i]: value for i, (_, value, varies) in metrics.items() if varies
    }
    report = [
        (name, n_rows, baseline_rmse, permuted_rmse.get(name, baseline_rmse))
        for name in columns
    ]
    schema = "feature string, n_rows bigint, rmse double, shuffled_rmse double"
    return create_small_df(df.sparkSession, report, schema)


def _aggregate_by_interval(
    df: DataFrame, model: TreeModel, layout: Layout, label: str
) -> DataFrame:
    """Compute the row count `n` and label `mean` and `variance` per combination of feature buckets.

    Buckets are identified by their upper bound. Rows are grouped once by all features, and once
    more per feature with that feature set to null and its index in `shuffled`.
    """
    columns = layout.feature_columns
    inputs = model.inputs(layout)
    splits = [node for node in model.nodes if node.get("left_no") is not None]

    def bucket_upper_bound(name: str) -> Column:
        thresholds = sorted(
            {node["threshold"] for node in splits if inputs[node["feature_no"]] == name}
        )
        return constant_array([*thresholds, math.inf])[
            bucket_index(name, thresholds)
        ].alias(name)

    masked_features = explode_records(
        {"shuffled": lit(masked_index)}
        | {
            name: when(lit(i != masked_index), col(name))
            for i, name in enumerate(columns)
        }
        for masked_index in (_UNSHUFFLED, *range(len(columns)))
    )
    return (
        df.select(label, *map(bucket_upper_bound, columns))
        .select(label, masked_features)
        .groupBy("shuffled", *columns)
        .agg(count("*"), avg(label), var_pop(label))
        .toDF("shuffled", *columns, "n", "mean", "variance")
    )
