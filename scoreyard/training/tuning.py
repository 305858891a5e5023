"""Tune the regularisation penalty of an elastic-net logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, lit, pmod, when

from scoreyard.functions.numbers import softplus
from scoreyard.functions.rows import explode_records
from scoreyard.layouts import Layout
from scoreyard.operators.shaping import create_small_df
from scoreyard.training.elastic_net import NO_FOLD, fit_candidates


def fit_regularisation_path(
    rows: DataFrame,
    layout: Layout,
    label: str,
    penalties: Sequence[float],
    l1_share: float,
) -> DataFrame:
    """Return the `coefficient` per `penalty` and `term`; empty unless both classes are present."""
    examples = rows.withColumns({"label": col(label), "fold": lit(0)})
    models = fit_candidates(examples, layout, penalties, l1_share, [NO_FOLD])
    terms = ["intercept", *layout.feature_columns]
    path = [
        (penalty, term, value)
        for (penalty, _), model in models.items()
        for term, value in zip(terms, [model.intercept, *model.weights], strict=True)
    ]
    return create_small_df(
        rows.sparkSession, path, "penalty double, term string, coefficient double"
    )


def cross_validate(
    rows: DataFrame,
    layout: Layout,
    label: str,
    group_column: str,
    n_folds: int,
    penalties: Sequence[float],
    l1_share: float,
) -> DataFrame:
    """Cross-validate, returning `n_test`, `log_loss` and `is_best` per `penalty` and test `fold`.

    A row's fold is its integer `group_column` modulo `n_folds`, so no group leaks between train and
    test sets. Rows with a null group are dropped, as are folds with a single-class training set.
    `is_best` marks the penalty with the lowest mean loss; ties go to the largest penalty.
    """
    examples = rows.filter(isnotnull(group_column)).withColumns(
        {"label": col(label), "fold": pmod(group_column, n_folds).cast("int")}
    )
    models = fit_candidates(examples, layout, penalties, l1_share, range(n_folds))

    def out_of_fold_margin(penalty: float) -> Column:
        margins = (
            when(col("fold") == fold, models[penalty, fold].margin(layout))
            for fold in range(n_folds)
            if (penalty, fold) in models
        )
        return coalesce(*margins, lit(None).cast("double"))

    penalty_margins = explode_records(
        {"penalty": lit(float(penalty)), "margin": out_of_fold_margin(penalty)}
        for penalty in penalties
    )
    loss = softplus((1 - 2 * col("label")) * col("margin"))
    fold_losses = sorted(
        examples.select("fold", "label", penalty_margins)
        .filter(isnotnull("margin"))
        .groupBy("penalty", "fold")
        .agg(count("*").alias("n_test"), avg(loss).alias("log_loss"))
        .collect()
    )

    def mean_loss(penalty: float) -> float:
        return fmean(row.log_loss for row in fold_losses if row.penalty == penalty)

    best_penalty = min(
        (row.penalty for row in reversed(fold_losses)), key=mean_loss, default=None
    )
    schema = "penalty double, fold int, n_test bigint, log_loss double, is_best boolean"
    return create_small_df(
        rows.sparkSession,
        [(*row, row.penalty == best_penalty) for row in fold_losses],
        schema,
    )
