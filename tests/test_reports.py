"""Check reports against brute-force calculations over all rows and row pairs."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from scoreyard.layouts import ENERGY, TRIP, numeric_layout
from scoreyard.models import ClusterModel, LinearModel
from scoreyard.operators.shaping import create_small_df
from scoreyard.reports import classifiers, clusters, features, regression, topics
from tests.samples import JULY_FIRST, STUMP_MODEL, ZONE_MODEL, collect_tuples, values

IDENTITY_MODEL = LinearModel("identity", ["x"], [1.0], 0.0)
LOCATION_SCHEMA = "lat double, lon double"
READING_SCHEMA = "lat double, lon double, energy_restante double, used double"


@pytest.fixture
def draw():
    return np.random.default_rng(2)


def test_auc_gives_tied_pairs_half_weight(spark, draw):
    margins = draw.integers(-3, 4, 120).astype(float)
    labels = margins + draw.normal(0, 2, 120) > 0
    df = create_small_df(
        spark, np.c_[margins, labels].tolist(), "x double, label double"
    )

    metrics = classifiers.evaluate_classifiers(
        df, [IDENTITY_MODEL], numeric_layout("x"), "label"
    ).first()

    margin_diffs = np.subtract.outer(margins[labels], margins[~labels])
    assert metrics.auc == pytest.approx(np.mean((np.sign(margin_diffs) + 1) / 2))
    assert metrics.false_neg == np.sum(labels & (margins <= 0))
    assert metrics.accuracy == pytest.approx(np.mean(labels == (margins > 0)))


def test_roc_curve_treats_probability_at_threshold_as_negative(spark):
    thresholds = np.arange(101) / 100
    probabilities = np.r_[thresholds, np.nextafter(thresholds, 1)]
    scored_df = create_small_df(
        spark, [(p, 1) for p in probabilities], "probability double, label int"
    )
    roc_df = classifiers.compute_roc_curve(scored_df, "label")
    assert sorted(
        collect_tuples(roc_df, "threshold_pct", "true_pos", "false_pos_rate")
    ) == [
        (percent, np.sum(probabilities > percent / 100), None)
        for percent in range(1, 100)
    ]


def test_calibration_puts_probability_one_in_top_bin(spark):
    df = create_small_df(
        spark, [(800, 1), (800, 0), (0, 0), (-800, 0)], "x double, label double"
    )
    calibration_df = classifiers.compute_calibration(
        df, [IDENTITY_MODEL], numeric_layout("x"), "label"
    )
    assert sorted(collect_tuples(calibration_df, "band", "positive_share")) == [
        (0, 0),
        (5, 0),
        (9, 0.5),
    ]


def test_cluster_migration_breaks_ties_by_lowest_cluster_id(spark):
    old_model = ClusterModel("old", ZONE_MODEL.features, [[5.0, 5.0]])
    df = create_small_df(
        spark, [(9, 0), (9, 0), (0, 9), (0, 9), (0, 0)], LOCATION_SCHEMA
    )
    assert sorted(
        collect_tuples(
            clusters.compute_cluster_migration(df, old_model, ZONE_MODEL, TRIP)
        )
    ) == [
        (0, 0, 1, 0.2, False),
        (0, 1, 2, 0.4, True),
        (0, 2, 2, 0.4, False),
    ]


def test_silhouette_matches_pairwise_calculation(spark, draw):
    points = np.r_[draw.uniform(-2, 2, (30, 2)), [[0, 9], [0, 9], [1, 5.5], [10, 0]]]
    sparse_model = ClusterModel(
        "sparse", ZONE_MODEL.features, [[99.0, 99.0], *ZONE_MODEL.centres]
    )
    single_model = ClusterModel(
        "single", ZONE_MODEL.features, [[0.0, 0.0], [99.0, 99.0]]
    )
    assignments = (
        np.square(points[:, None] - ZONE_MODEL.centres).sum(axis=2).argmin(axis=1)
    )
    silhouettes = []
    for cluster, sq_dists in zip(
        assignments, np.square(points[:, None] - points).sum(axis=2), strict=True
    ):
        n_neighbours = np.sum(assignments == cluster) - 1
        intra_dist = sq_dists[assignments == cluster].sum() / max(n_neighbours, 1)
        inter_dist = min(
            sq_dists[assignments == other].mean()
            for other in set(assignments) - {cluster}
        )
        silhouettes.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if n_neighbours
            else 0
        )

    df = create_small_df(spark, points.tolist(), LOCATION_SCHEMA)

    assert collect_tuples(
        clusters.compute_mean_silhouette(df, [sparse_model, single_model], TRIP)
    ) == [
        ("sparse", 3, pytest.approx(np.mean(silhouettes))),
        ("single", 1, None),
    ]


def test_farthest_locations_handle_ties_and_duplicates(spark, draw):
    points = [
        tuple(point) for point in draw.integers(-4, 5, (500, 2)).astype(float).tolist()
    ]
    counts = Counter(points)
    farthest = sorted(
        counts, key=lambda location: (-np.dot(location, location), location)
    )[:6]
    df = create_small_df(spark, [*points, (0.0, 10.0)], LOCATION_SCHEMA)

    result_df = clusters.find_farthest_locations(df, ZONE_MODEL, TRIP, 6).drop(
        "distance"
    )

    assert sorted(collect_tuples(result_df)) == [
        *(
            (0, rank, *location, counts[location])
            for rank, location in enumerate(farthest, 1)
        ),
        (1, 1, 0.0, 10.0, 1),
    ]


def test_correlation_is_null_for_constant_feature(spark):
    rows = [(0.1, 1.0, 0.0), (0.1, 2.0, 0.0), (0.1, 6.0, 1.0)]
    df = create_small_df(spark, rows, "flat double, rising double, label double")
    moments_df = features.compute_feature_moments(df, ["flat", "rising"], "label")
    assert dict(collect_tuples(moments_df, "feature", "correlation")) == {
        "flat": None,
        "rising": pytest.approx(np.corrcoef([1, 2, 6], [0, 0, 1])[0, 1]),
    }


def test_drift_matches_kolmogorov_smirnov_statistic(spark, draw):
    old = draw.normal(size=200)
    new = draw.normal(0.5, 1, 100)
    history_df = create_small_df(
        spark, np.c_[old, np.arange(200) % 2].tolist(), "a double, b double"
    )
    live_df = create_small_df(
        spark, np.c_[new, np.arange(100) % 2].tolist(), "a double, b double"
    )
    ks_stat = max(
        abs(np.mean(old <= value) - np.mean(new <= value)) for value in np.r_[old, new]
    )
    drift_df = features.compute_distribution_drift(history_df, live_df, ["a", "b"])
    assert dict(collect_tuples(drift_df, "feature", "largest_gap")) == {
        "a": pytest.approx(ks_stat),
        "b": 0,
    }


def test_r2_is_null_for_constant_label(spark):
    df = create_small_df(
        spark, [(0, 0, 5, 0.1), (0, 0, 50, 0.1), (0, 0, 5, 0.1)], READING_SCHEMA
    )
    assert values(
        regression.evaluate_regressors(df, [STUMP_MODEL], ENERGY, "used"), "r2"
    ) == [None]


def test_permutation_importance_matches_pairwise_rmse(spark, draw):
    credits = draw.exponential(8, 2000)
    predicted = np.where(credits <= 10, 2, 4)
    usage = predicted + draw.normal(0, 0.1, 2000)
    rows = np.c_[np.ones(2000), draw.normal(size=2000), credits, usage].tolist()
    baseline_rmse = np.sqrt(np.mean(np.square(predicted - usage)))
    pairwise_rmse = np.sqrt(np.mean(np.square(np.subtract.outer(predicted, usage))))

    df = create_small_df(spark, rows, READING_SCHEMA)
    importance_df = regression.compute_permutation_importance(
        df, STUMP_MODEL, ENERGY, "used"
    )

    assert collect_tuples(importance_df) == [
        ("lat", 2000, pytest.approx(baseline_rmse), pytest.approx(baseline_rmse)),
        ("lon", 2000, pytest.approx(baseline_rmse), pytest.approx(baseline_rmse)),
        (
            "energy_restante",
            2000,
            pytest.approx(baseline_rmse),
            pytest.approx(pairwise_rmse),
        ),
    ]


@pytest.mark.parametrize("n_rows", [0, 400_000])
def test_permutation_importance_weights_rare_values_by_frequency(spark, n_rows):
    is_rare = col("id") % 2500 == 0
    frequency = 1 / 2500
    credit = when(is_rare, 50.0).otherwise(1.0)
    usage = when(is_rare, 4.0).otherwise(2.0)
    coordinate = lit(0.0)
    df = spark.range(n_rows).select(coordinate, coordinate, credit, usage)
    df = df.toDF(*ENERGY.feature_columns, "used")
    expected = (
        (0.0, 2 * np.sqrt(2 * frequency * (1 - frequency))) if n_rows else (None, None)
    )
    importance_df = regression.compute_permutation_importance(
        df, STUMP_MODEL, ENERGY, "used"
    )
    assert collect_tuples(importance_df)[2] == pytest.approx(
        ("energy_restante", n_rows, *expected)
    )


@pytest.mark.parametrize("block_bits", [0, 4, 20])
def test_late_messages_are_counted_across_blocks(spark, draw, block_bits):
    offsets = np.sort(draw.choice(400, 100, replace=False)).tolist()
    hours = (np.arange(100) + draw.integers(-4, 5, 100)).tolist()
    rows = [
        ("t", 0, offset, JULY_FIRST + timedelta(hours=hour))
        for offset, hour in zip(offsets, hours, strict=True)
    ]
    schema = "topic string, partition_no int, msg_offset bigint, sent_at timestamp"
    n_late = sum(max(hours[:n]) - hours[n] > 1 for n in range(1, 100))
    start, end = offsets[0], offsets[-1] + 1

    progress_df = topics.compute_offset_progress(
        create_small_df(spark, rows[::-1], schema), block_bits=block_bits
    )

    assert collect_tuples(progress_df) == [
        ("t", 0, 100, start, end, end - start - 100, n_late)
    ]


def test_delivery_audit_finds_missing_and_duplicate_results(spark):
    received_df = create_small_df(
        spark,
        [("in", 0, msg_id, 10 * msg_id) for msg_id in range(1, 6)],
        "topic string, partition_no int, msg_id bigint, msg_offset bigint",
    )
    results = [
        (1, {"source_topic": "in"}),
        (99, {"source_topic": "in", "source_id": "1"}),
        (2, {"source_topic": "in", "reason": "unreadable"}),
        (3, {"source_topic": "another"}),
        (4, {"source_topic": "in"}),
    ]
    published_df = spark.createDataFrame(
        results, "msg_id bigint, headers map<string, string>"
    )
    assert collect_tuples(topics.audit_delivery(received_df, published_df)) == [
        ("in", 0, 5, 2, 1, 2, 1, 30)
    ]
