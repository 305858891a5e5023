"""Tests for the invariants and held-out accuracy of randomised or sketch-based plans."""

from __future__ import annotations

import json
import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from scoreyard.plans import (
    biopsies,
    biopsies_sql,
    energy,
    energy_sql,
    inputs_sql,
    patients,
    patients_sql,
    reviews,
    topics,
    trips,
    trips_sql,
)
from tests.compare import assert_same_rows, run_sql
from tests.solvers import fit_reference_elastic_net, log_loss

MEASURES = list(inputs_sql.MEASURE_FIELDS)
PLACE = ["lat", "lon"]
CENTRE = ["centre_lat", "centre_lon"]
METER_FEATURES = [*PLACE, "energy_restante"]


@pytest.fixture
def run(spark, tables):
    return lambda plan: plan(spark, tables).toArrow().to_pandas()


@pytest.fixture
def sql(tables):
    return lambda statement: run_sql(tables, statement).to_pandas()


def filter_finite(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    return df[np.isfinite(df[columns]).all(axis=1)]


def join_one_to_one(
    result_df: pd.DataFrame, input_df: pd.DataFrame, key: str
) -> pd.DataFrame:
    """Join results to inputs on `key`, asserting there is exactly one result per input row."""
    assert sorted(result_df[key]) == sorted(input_df[key])
    return result_df.merge(input_df, on=key, suffixes=("", "_input"))


def get_train_test_rows(
    df: pd.DataFrame, train_fraction: float
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the train and test rows, asserting their sizes are consistent with `train_fraction`."""
    train_df = df[df.split == "train"]
    test_df = df[df.split == "test"]
    assert len(train_df) + len(test_df) == len(df)
    assert abs(len(train_df) - train_fraction * len(df)) < 4 * math.sqrt(
        train_fraction * (1 - train_fraction) * len(df)
    )
    return train_df, test_df


def rmse(df: pd.DataFrame, predicted: pd.Series | float) -> float:
    return math.sqrt(np.mean(np.square(predicted - df.energy_consomme)))


def squared_distances(
    points_df: pd.DataFrame, centroids_df: pd.DataFrame
) -> np.ndarray:
    return np.square(
        points_df[PLACE].to_numpy()[:, None] - centroids_df[CENTRE].to_numpy()
    ).sum(axis=2)


def unexplained_variance_ratio(clustered_df: pd.DataFrame) -> float:
    """Return mean k-means cost divided by total variance, asserting nearest-centroid assignment."""
    costs = np.square(
        clustered_df[PLACE].to_numpy() - clustered_df[CENTRE].to_numpy()
    ).sum(axis=1)
    assert costs == pytest.approx(
        squared_distances(clustered_df, clustered_df[CENTRE].drop_duplicates()).min(
            axis=1
        )
    )
    return costs.mean() / clustered_df[PLACE].var(ddof=0).sum()


def assert_is_quantile(
    values: pd.Series, estimate: float, quantile: float, tolerance: float
) -> None:
    assert (values == estimate).any()
    assert (
        (values < estimate).mean() - tolerance
        <= quantile
        <= (values <= estimate).mean() + tolerance
    )


def test_random_split_is_complete_unbiased_and_deterministic(spark, odd_tables):
    first_split, second_split = (
        trips.split_trips_random(spark, odd_tables).toArrow() for _ in range(2)
    )
    assert_same_rows(first_split, second_split)
    assert_same_rows(
        first_split.drop_columns("split"), run_sql(odd_tables, "FROM trips")
    )
    for _, group_df in first_split.to_pandas().groupby("base"):
        if len(group_df) >= 1000:
            get_train_test_rows(group_df, 0.7)


def test_twenty_clusters_fit_train_and_test_trips(run, sql):
    valid_df = filter_finite(sql(trips_sql.TYPED_TRIPS), PLACE)
    train_df, test_df = get_train_test_rows(
        join_one_to_one(run(trips.train_trip_clusters), valid_df, "line_id"), 0.7
    )
    assert train_df.cluster_no.nunique() >= 18
    assert unexplained_variance_ratio(train_df) < 0.03
    assert unexplained_variance_ratio(test_df) < 0.04


def test_served_trips_are_assigned_nearest_of_four_new_clusters(run, sql):
    messages_df = sql(inputs_sql.TRIP_MESSAGES)
    clustered_df = join_one_to_one(
        run(trips.train_and_serve_trip_clusters), messages_df, "msg_id"
    )
    assert set(clustered_df.prediction) == {0, 1, 2, 3}
    assert unexplained_variance_ratio(clustered_df) < 0.5


def test_served_trips_preserve_input_fields(spark, odd_tables):
    expected = run_sql(odd_tables, inputs_sql.TRIP_MESSAGES).drop_columns("topic")
    served_df = trips.train_and_serve_trip_clusters(spark, odd_tables)
    assert_same_rows(served_df.select(*expected.column_names).toArrow(), expected)


def test_clustering_cost_decreases_as_k_increases(run, sql):
    points_df = sql(inputs_sql.LOCATED_TRIPS)
    costs = []
    for k, clusters_df in (
        run(trips.choose_trip_cluster_count).sort_values("cluster_no").groupby("k")
    ):
        sq_distances = squared_distances(points_df, clusters_df)
        assert (
            clusters_df.n_trips.tolist()
            == np.bincount(sq_distances.argmin(axis=1), minlength=k).tolist()
        )
        assert clusters_df.cost.sum() == pytest.approx(sq_distances.min(axis=1).sum())
        costs.append(
            clusters_df.cost.sum() / len(points_df) / points_df[PLACE].var(ddof=0).sum()
        )
    assert 0.5 > costs[0] > costs[1] > costs[2] > costs[3] > costs[4]
    assert costs[4] < 0.03


def test_cluster_count_selection_returns_no_rows_for_empty_input(spark, empty_tables):
    assert trips.choose_trip_cluster_count(spark, empty_tables).isEmpty()


def test_radius_percentiles_are_within_rank_error(run, sql):
    cluster_distances = sql(trips_sql.TRIPS_WITH_ZONE).groupby("cluster_no").distance
    radii_df = run(trips.cluster_radius_percentiles)
    assert len(radii_df) == 3 * cluster_distances.ngroups
    for row in radii_df.itertuples():
        assert row.n_trips == len(cluster_distances.get_group(row.cluster_no))
        assert_is_quantile(
            cluster_distances.get_group(row.cluster_no),
            row.radius,
            row.pct / 100,
            0.002,
        )


def test_about_one_percent_of_pickups_are_flagged_as_outliers(run, sql):
    alerts_df = run(trips.flag_unusual_pickups)
    assert (alerts_df.distance > alerts_df.radius).all()
    assert 0.003 < len(alerts_df) / len(sql(inputs_sql.TRIP_MESSAGES)) < 0.03


def test_csv_load_by_header_preserves_all_cells(spark, tables, sql):
    cells = sql(inputs_sql.csv_lines("biopsies")).query("line_no != 1").cells
    records_df = biopsies.load_biopsy_csv_by_header(spark, tables)
    *named_columns, extra_column = (
        records_df.drop("line_id", "malformed").toArrow().columns
    )
    for position, column in enumerate(named_columns):
        assert len(column.drop_null()) == cells.str[position].count()
    extra_cells = [
        cell for row in extra_column.drop_null().to_pylist() for cell in row if cell
    ]
    assert extra_cells and sorted(extra_cells) == sorted(
        cells.str[len(named_columns) :].explode().dropna()
    )


@pytest.mark.parametrize(
    "plan", [biopsies.train_biopsy_logistic, biopsies.train_biopsy_network]
)
def test_diagnosis_model_meets_minimum_held_out_accuracy(run, sql, plan):
    scored_df = join_one_to_one(
        run(plan), filter_finite(sql(biopsies_sql.TYPED_BIOPSIES), MEASURES), "line_id"
    )
    _, test_df = get_train_test_rows(scored_df, 0.7)
    assert (scored_df.label == (scored_df.class_code != 2)).all()
    assert (scored_df.prediction == (scored_df.probability > 0.5)).all()
    assert scored_df.groupby(MEASURES).probability.nunique().max() == 1
    # Strong regularisation lowers the logistic model's accuracy.
    min_accuracy = 0.9 if plan is biopsies.train_biopsy_network else 0.8
    assert (test_df.prediction == test_df.label).mean() > min_accuracy


def test_logistic_objective_is_within_one_percent_of_optimum(run, sql):
    valid_df = filter_finite(sql(biopsies_sql.TYPED_BIOPSIES), MEASURES)
    train_df, _ = get_train_test_rows(
        join_one_to_one(run(biopsies.train_biopsy_logistic), valid_df, "line_id"), 0.7
    )
    features = train_df[MEASURES].to_numpy()
    labels = train_df.label.to_numpy()
    log_odds = np.log(train_df.probability / (1 - train_df.probability))
    fitted_coefficients, residuals, *_ = np.linalg.lstsq(
        np.c_[np.ones(len(features)), features], log_odds
    )

    def objective(coefficients):
        scaled_weights = coefficients[1:] * features.std(axis=0, ddof=1)
        penalty = (
            0.24 * np.abs(scaled_weights).sum() + 0.03 * np.square(scaled_weights).sum()
        )
        return log_loss(features, labels, coefficients) + penalty

    assert residuals < 1e-12
    assert objective(fitted_coefficients) <= 1.01 * objective(
        fit_reference_elastic_net(features, labels, 0.3)
    )


def test_regularisation_path_matches_reference_solver(run, sql):
    biopsies_df = sql(inputs_sql.DIAGNOSED_BIOPSIES)
    path_df = run(biopsies.logistic_penalty_path)
    features = biopsies_df[MEASURES].to_numpy()
    labels = biopsies_df.malignant.to_numpy()
    expected = [
        [penalty, term, pytest.approx(value, abs=1e-5)]
        for penalty in (0.3, 0.1, 0.03, 0.01)
        for term, value in zip(
            ["intercept", *MEASURES],
            fit_reference_elastic_net(features, labels, penalty),
        )
    ]
    assert path_df.values.tolist() == expected


def test_cross_validation_losses_match_independent_fits(run, sql):
    biopsies_df = sql(
        f"FROM ({inputs_sql.DIAGNOSED_BIOPSIES}) WHERE sample_id IS NOT NULL"
    )
    features = biopsies_df[MEASURES].to_numpy()
    labels = biopsies_df.malignant.to_numpy()
    result_df = run(biopsies.cross_validate_biopsy_logistic)
    expected = []
    for penalty, fold in product((0.01, 0.1, 0.3), range(3)):
        held_out = biopsies_df.sample_id.to_numpy() % 3 == fold
        coefficients = fit_reference_elastic_net(
            features[~held_out], labels[~held_out], penalty
        )
        loss = log_loss(features[held_out], labels[held_out], coefficients)
        expected.append(
            [penalty, fold, held_out.sum(), pytest.approx(loss), penalty == 0.01]
        )
    assert result_df.values.tolist() == expected


def test_backlog_is_processed_in_ten_batches_in_offset_order(run):
    result_df = run(topics.catch_up_topic_backlog).sort_values("msg_offset")
    batch_sizes = result_df.batch_no.value_counts()
    assert len(batch_sizes) == 10 and batch_sizes.max() == math.ceil(
        len(result_df) / 10
    )
    assert result_df.groupby("partition_no").batch_no.is_monotonic_increasing.all()


def test_retrained_models_classify_unambiguous_cases(run, sql):
    messages_df = sql(inputs_sql.patient_messages("screenings", "consults"))
    served_df = join_one_to_one(
        run(patients.retrain_and_serve_patients), messages_df, "msg_id"
    )
    assert served_df.topic.equals(served_df.topic_input)
    for _, topic_df in served_df.groupby("topic"):
        feature_sum = topic_df[MEASURES].sum(axis=1)
        assert topic_df.prediction[feature_sum <= 20].mean() < 0.1
        assert topic_df.prediction[feature_sum >= 65].mean() > 0.9


def test_redacted_consults_preserve_scores_and_omit_patient_fields(run, sql):
    unredacted_df = sql(patients_sql.SCORED_CONSULTS)
    joined_df = join_one_to_one(
        run(patients.serve_consults_redacted), unredacted_df, "msg_id"
    )
    assert joined_df.probability.to_numpy() == pytest.approx(
        joined_df.probability_input.to_numpy()
    )
    assert joined_df.field_names.equals(joined_df.value.map(json.loads).map(",".join))
    assert not joined_df.field_names.str.contains("patient").any()


def test_approximate_patient_counts_are_close_to_exact_counts(run, sql):
    exact_df = sql(patients_sql.EXACT_PATIENTS_BY_TOWN)
    towns_df = join_one_to_one(
        run(patients.distinct_patients_by_town), exact_df, "town"
    )
    assert towns_df.n_screenings.equals(towns_df.n_screenings_input)
    for name in ("n_patients", "n_flagged"):
        assert towns_df[name].tolist() == pytest.approx(
            towns_df[f"{name}_input"].tolist(), rel=0.03
        )


def test_bin_boundaries_are_within_rank_error(run, sql):
    readings_df = sql("FROM energy_readings")
    bins_df = run(energy.energy_feature_bins)
    assert len(bins_df) == 3 * 31
    for row in bins_df.itertuples():
        values = filter_finite(readings_df, [row.feature])[row.feature]
        assert_is_quantile(values, row.boundary, row.boundary_no / 32, 0.002)


def test_trained_trees_beat_mean_baseline_on_held_out_records(run, sql):
    valid_df = filter_finite(
        sql(energy_sql.TYPED_READINGS), [*METER_FEATURES, "energy_consomme"]
    )
    train_df, test_df = get_train_test_rows(
        join_one_to_one(run(energy.train_energy_trees), valid_df, "line_id"), 0.8
    )
    assert rmse(test_df, test_df.prediction) < 0.6 * rmse(
        test_df, train_df.energy_consomme.mean()
    )


def test_continued_boosting_beats_released_model_on_held_out_readings(run, sql):
    result_df = run(energy.continue_energy_boosting)
    baseline_df = filter_finite(sql(energy_sql.SCORED_READINGS), ["energy_consomme"])
    assert np.sort(result_df.old_prediction) == pytest.approx(
        np.sort(baseline_df.prediction)
    )
    _, test_df = get_train_test_rows(result_df, 0.8)
    assert rmse(test_df, test_df.prediction) < 0.92 * rmse(
        test_df, test_df.old_prediction
    )


def test_retrained_trees_beat_mean_baseline_on_later_messages(run, sql):
    messages_df = sql(inputs_sql.ENERGY_MESSAGES)
    served_df = join_one_to_one(
        run(energy.retrain_and_serve_energy), messages_df, "msg_id"
    )
    labelled_df = filter_finite(served_df, ["energy_consomme"])
    mean_consumption = filter_finite(
        sql(inputs_sql.USABLE_READINGS), ["energy_consomme"]
    ).energy_consomme.mean()
    assert rmse(labelled_df, labelled_df.prediction) < 0.7 * rmse(
        labelled_df, mean_consumption
    )


def test_model_with_lower_held_out_rmse_is_served(run):
    comparison_df = run(energy.challenge_energy_trees).sort_values("rmse")
    assert comparison_df[["role", "is_served"]].values.tolist() == [
        ["challenger", True],
        ["incumbent", False],
    ]


def test_permutation_importance_baseline_matches_exact_rmse(run, sql):
    exact_metrics = (
        sql(energy_sql.MODEL_ERRORS).set_index("model_name").loc["energy_trees"]
    )
    importance_df = run(energy.energy_feature_importance)
    assert importance_df.feature.tolist() == METER_FEATURES
    assert importance_df.n_rows.tolist() == [exact_metrics.n_rows] * 3
    assert importance_df.rmse.tolist() == pytest.approx([exact_metrics.rmse] * 3)
    assert importance_df.shuffled_rmse.max() > exact_metrics.rmse


def test_sentiment_model_meets_minimum_held_out_auc(run, sql):
    lines_sql = inputs_sql.with_json_doc(
        "(SELECT line_id, encode(line_text) AS payload FROM review_lines)"
    )
    ratings_df = sql(
        f"SELECT line_id, {inputs_sql.json_number('overall')} AS overall FROM ({lines_sql})"
    )
    scored_df = join_one_to_one(
        run(reviews.train_review_sentiment),
        filter_finite(ratings_df, ["overall"]),
        "line_id",
    )
    assert (scored_df.label == (scored_df.overall >= 4)).all()
    assert (scored_df.prediction == (scored_df.probability > 0.5)).all()
    _, test_df = get_train_test_rows(scored_df, 0.7)
    positive_scores, negative_scores = (
        test_df.probability[test_df.label == label].to_numpy() for label in (1, 0)
    )
    assert np.greater.outer(positive_scores, negative_scores).mean() > 0.75
