"""Euclidean k-means: fit one model, fit several at once, or refine a saved model.

In this module, `totals` is an array with one row per cluster: its point count, followed by the sum
of each feature over its points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, log, rand, try_divide

from scoreyard.layouts import Layout
from scoreyard.models import ClusterModel
from scoreyard.models.mllib import from_mllib
from scoreyard.operators.array_sums import collect_sums
from scoreyard.operators.preparation import feature_vector
from scoreyard.storage.scratch import checkpoint_rows
from scoreyard.training.examples import NoTrainingRowsError, require_rows

_OVERSAMPLING_ROUNDS = 3


def fit_kmeans(
    points: DataFrame,
    layout: Layout,
    name: str,
    k: int,
    seed: int,
    max_iterations: int = 5,
) -> ClusterModel:
    """Fit `k` centres with MLlib, or fewer if there are fewer than `k` distinct points."""
    train_df = require_rows(points, name).select(feature_vector(layout.feature_columns))
    mllib_model = KMeans(k=k, maxIter=max_iterations, seed=seed).fit(train_df)
    return from_mllib(mllib_model, name, layout.features)


def fit_kmeans_for_each(
    points: DataFrame,
    layout: Layout,
    name: str,
    counts: Sequence[int],
    seed: int,
    iterations: int = 5,
) -> list[ClusterModel]:
    """Fit a model `<name>_k<k>` with up to k centres for each k in `counts`, using shared scans.

    MLlib would cache the points and scan them a dozen times for each k. Instead, candidate centres
    are sampled once and merged down to each k, and every iteration updates all models together.
    """
    point_counts = _count_by_point(points, layout)
    candidates = _sample_candidate_centres(
        point_counts, layout, name, max(counts), seed
    )
    (totals,) = _compute_cluster_totals(point_counts, [candidates], layout)
    models = [
        ClusterModel(f"{name}_k{k}", layout.features, _merge_clusters(totals, k))
        for k in counts
    ]
    for _ in range(iterations):
        models = list(
            map(
                moved_to_means,
                models,
                _compute_cluster_totals(point_counts, models, layout),
            )
        )
    return models


def refine_centres(
    points: DataFrame, model: ClusterModel, layout: Layout, iterations: int
) -> ClusterModel:
    """Run `iterations` steps of Lloyd's algorithm from the model's centres, preserving cluster IDs.

    MLlib's DataFrame API doesn't accept initial centres.
    """
    point_counts = _count_by_point(points, layout)
    for _ in range(iterations):
        model = moved_to_means(
            model, *_compute_cluster_totals(point_counts, [model], layout)
        )
    return model


def moved_to_means(model: ClusterModel, totals: np.ndarray) -> ClusterModel:
    """Return the model with each centre set to its cluster mean; empty clusters are unchanged."""
    centres = [
        (total[1:] / total[0]).tolist() if total[0] else centre
        for centre, total in zip(model.centres, totals, strict=True)
    ]
    return replace(model, centres=centres)


def _count_by_point(points: DataFrame, layout: Layout) -> DataFrame:
    """Deduplicate the points, adding a `count` column, and checkpoint the result.

    Coordinates have fixed precision, so larger tables have proportionally more duplicates, which
    later passes don't have to read.
    """
    return checkpoint_rows(points.groupBy(*layout.feature_columns).count())


def _compute_cluster_totals(
    point_counts: DataFrame, models: Sequence[ClusterModel], layout: Layout
) -> list[np.ndarray]:
    """Compute every model's cluster totals in one pass. The models must have the same features."""
    input_columns = models[0].inputs(layout)
    centre_sets = [model.centres for model in models]
    end_offsets = np.cumsum([len(centres) for centres in centre_sets])

    def aggregate_batch(columns: list[np.ndarray]) -> np.ndarray:
        weights, *coordinates = columns
        weighted_columns = [weights, *(weights * values for values in coordinates)]
        totals = []
        for centres in centre_sets:
            nearest, min_distance = np.zeros(len(weights), "intp"), np.full(
                len(weights), np.inf
            )
            for cluster_id, centre in enumerate(centres):
                distance = sum(map(np.square, map(np.subtract, coordinates, centre)))
                np.putmask(nearest, distance < min_distance, cluster_id)
                np.minimum(min_distance, distance, out=min_distance)
            totals.append(
                [
                    np.bincount(nearest, column, len(centres))
                    for column in weighted_columns
                ]
            )
        return np.hstack(totals).T

    shape = (end_offsets[-1], 1 + len(input_columns))
    return np.split(
        collect_sums(
            point_counts.select("count", *input_columns), aggregate_batch, shape
        ),
        end_offsets[:-1],
    )


def _sample_candidate_centres(
    point_counts: DataFrame,
    layout: Layout,
    name: str,
    samples_per_round: int,
    seed: int,
) -> ClusterModel:
    """Sample points in proportion to their squared distance from previously sampled centres.

    This is the oversampling step of k-means|| (Bahmani et al., VLDB 2012). Ranking by weight divided
    by an exponential variate gives a weighted sample without normalising, so a round takes one pass.
    """
    centres: dict[tuple[float, ...], None] = {}
    scored_df = point_counts.withColumn("squared_distance", lit(1.0))
    for round_no in range(_OVERSAMPLING_ROUNDS):
        if centres:
            scored_df = ClusterModel(name, layout.features, list(centres)).score(
                point_counts, layout
            )
        cost = col("count") * col("squared_distance")
        priority = try_divide(cost, -log(rand(seed + round_no)))
        priority_df = scored_df.select(
            *layout.feature_columns, priority.alias("_priority")
        )
        centres |= {
            row[:-1]: None
            for row in priority_df.orderBy(desc("_priority")).take(samples_per_round)
        }
        if not centres:
            raise NoTrainingRowsError(name)
    return ClusterModel(name, layout.features, list(centres))


def _merge_clusters(totals: np.ndarray, k: int) -> list[list[float]]:
    """Return at most `k` centres by repeatedly merging the lowest-cost pair (Ward's method)."""
    totals = totals[totals[:, 0] > 0]
    while True:
        sizes = totals[:, :1]
        means = totals[:, 1:] / totals[:, :1]
        if len(totals) <= k:
            return means.tolist()
        first, second = np.triu_indices(len(totals), 1)
        costs = np.square(means[first] - means[second]) / (
            1 / sizes[first] + 1 / sizes[second]
        )
        best_index = costs.sum(axis=1).argmin()
        pair = [first[best_index], second[best_index]]
        totals = np.vstack([np.delete(totals, pair, axis=0), totals[pair].sum(axis=0)])
