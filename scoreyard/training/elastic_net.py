"""Fit multiple elastic-net logistic regressions to convergence using shared passes over the data.

The objective matches MLlib's: mean log loss + penalty * (l1_share * sum|b| + (1 - l1_share) / 2 *
sum(b^2)), where b is a weight times its feature's sample standard deviation.

MLlib would need dozens of passes per hyperparameter candidate. With few features, a single pass can
aggregate the gradient and Hessian of every candidate, and Newton steps on those sums converge in
about ten passes in total (Friedman, Hastie and Tibshirani, J. Stat. Software 33, 2010).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, sqrt, when

from scoreyard.layouts import Layout
from scoreyard.models import LinearModel
from scoreyard.operators.array_sums import collect_sums
from scoreyard.storage.scratch import checkpoint_rows

NO_FOLD = -1

_MAX_PASSES = 100
_MAX_SWEEPS = 10_000
# Newton's method converges roughly quadratically, so little error remains after a step this small.
_CONVERGENCE_TOLERANCE = 1e-4


def fit_candidates(
    examples: DataFrame,
    layout: Layout,
    penalties: Sequence[float],
    l1_share: float,
    held_out_folds: Sequence[int],
) -> dict[tuple[float, int], LinearModel]:
    """Fit a model of `label` per (penalty, held-out fold), training on every other `fold`.

    A fold is skipped if its training set has only one class. Pass `NO_FOLD` to train on all rows.
    """
    # Discrete features produce many duplicates, so deduplicate once and weight rows by `count`.
    deduped_df = checkpoint_rows(
        examples.groupBy("label", "fold", *layout.feature_columns).count()
    )
    candidates = [
        _Candidate(fold_stats, penalty, l1_share)
        for fold_stats in _compute_fold_stats(
            deduped_df, layout.feature_columns, held_out_folds
        )
        for penalty in penalties
    ]
    for _ in range(_MAX_PASSES):
        active = [candidate for candidate in candidates if not candidate.converged]
        if not active:
            return {
                (c.penalty, c.held_out): c.model(layout.features) for c in candidates
            }
        for candidate, loss_terms in zip(
            active, _aggregate_loss_terms(deduped_df, active), strict=True
        ):
            candidate.step(loss_terms)
    raise ArithmeticError(f"the fit has not converged after {_MAX_PASSES} passes")


class _Candidate:
    """Optimiser state for one model. Coefficients are the intercept, then standardised weights."""

    def __init__(self, fold_stats: Row, penalty: float, l1_share: float) -> None:
        self.penalty = penalty
        self.held_out = fold_stats.held_out
        self.n_rows = fold_stats.n_rows
        self.means = np.array(fold_stats.means)
        self.scales = np.array(
            [1 / stddev if stddev else 0.0 for stddev in fold_stats.spreads]
        )
        coefficient_penalties = np.r_[0.0, np.full(len(self.means), penalty)]
        self.l1 = coefficient_penalties * l1_share
        self.l2 = coefficient_penalties * (1 - l1_share)
        log_odds = np.log(fold_stats.positive_share / (1 - fold_stats.positive_share))
        self.coefficients = self.best = np.r_[log_odds, np.zeros(len(self.means))]
        self.best_objective = np.inf
        self.converged = False

    def step(self, loss_terms: np.ndarray) -> None:
        """Take a Newton step from the current loss terms, or halve the last step if it overshot."""
        current = self.coefficients
        size = len(self.coefficients)
        (loss,), gradient, hessian = np.split(loss_terms / self.n_rows, [1, 1 + size])
        objective = loss + self.l1 @ np.abs(current) + self.l2 @ np.square(current) / 2
        if objective > self.best_objective + 1e-12:
            self.coefficients = (current + self.best) / 2
            return
        self.best, self.best_objective = current, objective
        self.coefficients = self._minimise_quadratic(
            gradient, hessian.reshape(size, size)
        )
        self.converged = (
            np.abs(self.coefficients - current).max() < _CONVERGENCE_TOLERANCE
        )

    def model(self, features: Sequence[str]) -> LinearModel:
        """Convert the coefficients to a model that expects unscaled features."""
        weights = self.coefficients[1:] * self.scales + 0.0
        intercept = float(self.coefficients[0] - weights @ self.means)
        return LinearModel(
            f"penalty_{self.penalty}", features, weights.tolist(), intercept
        )

    def _minimise_quadratic(
        self, gradient: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        """Run coordinate descent on the quadratic loss approximation plus the exact penalty."""
        solution = self.coefficients.copy()
        current_gradient = gradient.copy()
        for _ in range(_MAX_SWEEPS):
            previous = solution.copy()
            for j in np.flatnonzero(hessian.diagonal()):
                linear_term = hessian[j, j] * solution[j] - current_gradient[j]
                soft_thresholded = linear_term - min(
                    max(linear_term, -self.l1[j]), self.l1[j]
                )
                value = soft_thresholded / (hessian[j, j] + self.l2[j])
                current_gradient += hessian[j] * (value - solution[j])
                solution[j] = value
            if np.abs(solution - previous).max() < 1e-10:
                break
        return solution


def _compute_fold_stats(
    examples: DataFrame, columns: Sequence[str], folds: Sequence[int]
) -> list[Row]:
    """Return the training set's size and moments per held-out fold, skipping single-class sets."""
    n_rows = F.sum("count")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("count")) / n_rows

    def weighted_stddev(value: Column) -> Column:
        variance = greatest(
            weighted_mean(value * value) - weighted_mean(value) ** 2, lit(0.0)
        )
        return when(F.min(value) < F.max(value), sqrt(variance * n_rows / (n_rows - 1)))

    features = [col(name) for name in columns]
    stats_df = (
        examples.withColumn("held_out", explode(lit(list(folds))))
        .filter(col("fold") != col("held_out"))
        .groupBy("held_out")
        .agg(
            n_rows.alias("n_rows"),
            weighted_mean(col("label")).alias("positive_share"),
            array(*map(weighted_mean, features)).alias("means"),
            array(*map(weighted_stddev, features)).alias("spreads"),
        )
    )
    return [stats for stats in stats_df.collect() if 0 < stats.positive_share < 1]


def _aggregate_loss_terms(
    examples: DataFrame, candidates: Sequence[_Candidate]
) -> np.ndarray:
    """Return one flat row per candidate with its summed training log loss, gradient and Hessian."""
    candidate_params = [
        (c.held_out, c.means, c.scales, c.coefficients) for c in candidates
    ]
    size = len(candidates[0].coefficients)

    def aggregate_batch(columns: list[np.ndarray]) -> np.ndarray:
        labels, folds, *features, counts = columns
        unscaled = np.array(features)
        inputs = np.ones((size, len(labels)))
        sums = []
        for held_out, means, scales, coefficients in candidate_params:
            inputs[1:] = (unscaled - means[:, None]) * scales[:, None]
            margins = coefficients @ inputs
            sample_weights = counts * (folds != held_out)
            softplus = np.maximum(margins, 0) + np.log1p(np.exp(-np.abs(margins)))
            probabilities = np.exp(margins - softplus)
            loss = sample_weights @ (softplus - labels * margins)
            gradient = inputs @ (sample_weights * (probabilities - labels))
            hessian = (
                inputs
                * (sample_weights * probabilities * (1 - probabilities))
                @ inputs.T
            )
            sums.append(np.concatenate([loss, gradient, hessian], axis=None))
        return np.array(sums)

    return collect_sums(
        examples, aggregate_batch, (len(candidate_params), 1 + size + size * size)
    )
