"""Check model training against MLlib, brute-force calculations and held-out data."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, lit

from scoreyard.layouts import REVIEW, numeric_layout
from scoreyard.models import ClusterModel, WordModel
from scoreyard.models.store import load_model, save_model
from scoreyard.operators.preparation import feature_vector
from scoreyard.operators.shaping import create_small_df
from scoreyard.training.boosting import (
    BoostingParams,
    extend_boosted_trees,
    fit_boosted_trees,
)
from scoreyard.training.classifiers import fit_logistic, fit_network
from scoreyard.training.clusters import fit_kmeans, fit_kmeans_for_each, refine_centres
from scoreyard.training.examples import NoTrainingRowsError
from scoreyard.training.tuning import cross_validate, fit_regularisation_path
from scoreyard.training.words import fit_word_model
from tests.samples import collect_tuples, values
from tests.solvers import fit_reference_elastic_net

XY_LAYOUT = numeric_layout("x", "y")
CORNERS = np.array([[0, 0], [0, 10], [10, 0], [10, 10]])
METHODS = ["mllib", "histogram"]
REVIEW_SCHEMA = "summary string, review_text string, label double"


@pytest.fixture
def draw():
    return np.random.default_rng(11)


@pytest.fixture
def table_of(spark):
    """Return a function that builds a two-partition DataFrame from points and labels."""

    def build_df(points, labels=0.0):
        rows = np.column_stack([points, np.broadcast_to(labels, len(points))]).astype(
            float
        )
        indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows.tolist())]
        return create_small_df(
            spark, indexed_rows, "id int, x double, y double, label double"
        ).coalesce(2)

    return build_df


def make_logistic_examples(rng, n_rows=300):
    points = rng.integers(1, 11, (n_rows, 2)).astype(float)
    return points, (points @ [1.0, 0.1] + rng.logistic(size=n_rows) > 7).astype(float)


def test_kmeans_finds_well_separated_clusters(table_of, draw):
    df = table_of(np.repeat(CORNERS, 25, axis=0) + draw.normal(0, 0.1, (100, 2)))
    model = fit_kmeans(df, XY_LAYOUT, "m", 4, seed=1)
    assert sorted(np.rint(model.centres).tolist()) == CORNERS.tolist()


def test_kmeans_for_each_finds_small_clusters_in_skewed_data(table_of, draw):
    points = np.repeat(CORNERS, [2000, 5, 5, 5], axis=0) + draw.normal(
        0, 0.05, (2015, 2)
    )
    model_k1, model_k4 = fit_kmeans_for_each(
        table_of(points), XY_LAYOUT, "m", [1, 4], seed=1
    )
    assert (model_k1.model_name, model_k4.model_name) == ("m_k1", "m_k4")
    assert model_k1.centres[0] == pytest.approx(points.mean(axis=0))
    assert sorted(np.rint(model_k4.centres).tolist()) == CORNERS.tolist()


def test_kmeans_returns_fewer_centres_when_k_exceeds_distinct_points(table_of):
    df = table_of(np.repeat(CORNERS[:2], 10, axis=0))
    (multi_k_model,) = fit_kmeans_for_each(
        df, XY_LAYOUT, "m", [5], seed=1, iterations=1
    )
    for model in (multi_k_model, fit_kmeans(df, XY_LAYOUT, "m", 5, seed=1)):
        assert sorted(model.centres) == CORNERS[:2].tolist()


def test_refine_centres_matches_lloyds_algorithm_and_keeps_empty_clusters(
    table_of, draw
):
    points = draw.integers(0, 9, (200, 2))
    centres = np.array([[1.0, 1.0], [3.0, 3.0], [500.0, 500.0], [1.0, 5.0]])
    initial_model = ClusterModel("m", ["x", "y"], centres.tolist())
    for _ in range(3):
        assignments = np.square(points[:, None] - centres).sum(axis=2).argmin(axis=1)
        for cluster in set(assignments):
            centres[cluster] = points[assignments == cluster].mean(axis=0)
    refined_model = refine_centres(
        table_of(points), initial_model, XY_LAYOUT, iterations=3
    )
    assert np.array(refined_model.centres) == pytest.approx(centres)


def test_both_logistic_solvers_reach_the_elastic_net_minimum(table_of, draw):
    points, labels = make_logistic_examples(draw)
    df = table_of(points, labels)
    coefficients = values(
        fit_regularisation_path(df, XY_LAYOUT, "label", [0.3, 0.01], 0.8), "coefficient"
    )
    model = fit_logistic(
        df, XY_LAYOUT, "label", "m", 0.01, 0.8, max_iterations=100, tolerance=1e-10
    )
    expected = np.r_[
        fit_reference_elastic_net(points, labels, 0.3),
        fit_reference_elastic_net(points, labels, 0.01),
    ]
    assert coefficients == pytest.approx(expected, abs=1e-6)
    assert coefficients[2] == 0
    assert [model.intercept, *model.weights] == pytest.approx(expected[3:], abs=1e-4)


def test_separable_classes_converge_and_constant_feature_has_zero_weight(table_of):
    df = table_of([[1, 0.1], [2, 0.1], [1000, 0.1]], [0, 1, 1])
    coefficients = dict(
        collect_tuples(
            fit_regularisation_path(df, XY_LAYOUT, "label", [0.001], 0.8),
            "term",
            "coefficient",
        )
    )
    assert coefficients["x"] > 0
    assert coefficients["y"] == 0


def test_single_class_yields_empty_regularisation_path_and_constant_model(table_of):
    df = table_of(CORNERS, 1.0)
    assert fit_regularisation_path(df, XY_LAYOUT, "label", [0.1], 0.8).isEmpty()
    model = fit_logistic(df, XY_LAYOUT, "label", "m", 0.1, 0.8, max_iterations=5)
    assert values(model.score(df, XY_LAYOUT), "probability") == [1.0] * 4


def test_cross_validation_computes_held_out_log_loss_per_fold(table_of, draw):
    points, labels = make_logistic_examples(draw)
    folds, expected = -np.arange(len(labels)) % 3, []
    for penalty in (0.01, 0.3):
        for fold in range(3):
            held_out = folds == fold
            intercept, *weights = fit_reference_elastic_net(
                points[~held_out], labels[~held_out], penalty
            )
            losses = np.logaddexp(0, (1 - 2 * labels) * (points @ weights + intercept))[
                held_out
            ]
            expected.append(
                (penalty, fold, 100, pytest.approx(losses.mean()), penalty == 0.01)
            )
    df = table_of(points, labels).withColumn("id", -col("id"))
    null_id_df = table_of(CORNERS).withColumn("id", lit(None))

    cv_df = cross_validate(
        df.union(null_id_df), XY_LAYOUT, "label", "id", 3, [0.3, 0.01], 0.8
    )

    assert sorted(collect_tuples(cv_df)) == expected


def test_cross_validation_breaks_ties_by_largest_penalty(table_of, draw):
    cv_df = cross_validate(
        table_of(*make_logistic_examples(draw)),
        XY_LAYOUT,
        "label",
        "id",
        3,
        [5, 9, 7],
        0.8,
    )
    assert values(cv_df.filter("is_best"), "penalty") == [9.0] * 3


def test_network_learns_nonlinear_boundary_from_unscaled_features(table_of, draw):
    unit_points = draw.uniform(-1, 1, (900, 2))
    points = unit_points * [1e-3, 1e4] + [5, 1e6]
    labels = unit_points[:, 1] > 2 * unit_points[:, 0] ** 2 - 0.7
    model = fit_network(
        table_of(points[:600], labels[:600]), XY_LAYOUT, "label", "m", [6], seed=1
    )
    predicted = values(model.score(table_of(points[600:]), XY_LAYOUT), "prediction")
    assert np.mean(predicted == labels[600:]) > 0.95


def test_histogram_boosting_matches_mllib(table_of, draw):
    points = draw.integers(0, 8, (400, 2))
    df = table_of(points, np.sin(points[:, 0]) * points[:, 1] + draw.normal(size=400))
    features_df = df.select("label", feature_vector(["x", "y"]))
    expected_df = (
        GBTRegressor(maxIter=5, maxDepth=3, seed=1)
        .fit(features_df)
        .transform(features_df)
    )

    model = fit_boosted_trees(
        df, XY_LAYOUT, "label", "m", BoostingParams(5, max_depth=3, method="histogram")
    )

    predicted = values(model.score(df, XY_LAYOUT), "prediction")
    assert predicted == pytest.approx(values(expected_df, "prediction"))


def test_rare_values_get_separate_bins_in_skewed_data(table_of):
    points = np.repeat([[0, 0], [1, 0], [2, 0], [3, 0]], [297, 1, 1, 1], axis=0)
    df = table_of(points, points[:, 0])
    model = fit_boosted_trees(
        df, XY_LAYOUT, "label", "m", BoostingParams(n_trees=1, method="histogram")
    )
    assert values(model.score(df, XY_LAYOUT), "prediction") == points[:, 0].tolist()


@pytest.mark.parametrize("method", METHODS)
def test_trees_are_fitted_to_four_features_and_extended(spark, method):
    rows = [
        (*bits, float(np.dot(bits, [8, 4, 2, 1])))
        for bits in product([0.0, 1.0], repeat=4)
    ]
    df = create_small_df(
        spark, rows, "a double, b double, c double, d double, label double"
    )
    layout = numeric_layout(*"abcd")
    params = BoostingParams(n_trees=1, step=0.5, method=method)
    model = fit_boosted_trees(df.coalesce(1), layout, "label", "m", params)
    assert values(model.score(df, layout), "prediction") == list(range(16))
    tripled_df = df.withColumn("label", 3 * col("label")).coalesce(1)
    extended_model = extend_boosted_trees(
        tripled_df, model, layout, "label", "m", params
    )
    assert values(extended_model.score(df, layout), "prediction") == list(
        range(0, 48, 3)
    )


def test_oversized_histogram_requires_mllib_method(table_of):
    df = table_of(CORNERS, [1, 2, 3, 4])
    params = BoostingParams(n_trees=1, max_depth=2, max_bins=2000)
    with pytest.raises(ValueError, match="need the method 'mllib'"):
        fit_boosted_trees(
            df, XY_LAYOUT, "label", "m", replace(params, method="histogram")
        )
    model = fit_boosted_trees(df, XY_LAYOUT, "label", "m", params)
    assert values(model.score(df, XY_LAYOUT), "prediction") == [1, 2, 3, 4]


@pytest.mark.parametrize("method", METHODS)
def test_extending_keeps_existing_trees_and_reduces_residual_by_20_percent_per_tree(
    table_of, method
):
    old_df = table_of(CORNERS, [1, 2, 3, 4])
    new_df = table_of(CORNERS, [2, 2, 3, 0])
    base_model = fit_boosted_trees(
        old_df, XY_LAYOUT, "label", "old", BoostingParams(1, method=method)
    )
    extended_model = extend_boosted_trees(
        new_df, base_model, XY_LAYOUT, "label", "new", BoostingParams(3, method=method)
    )
    assert extended_model.nodes[: len(base_model.nodes)] == base_model.nodes
    assert extended_model.tree_weights == [1.0, 0.1, 0.1, 0.1]
    predicted = values(extended_model.score(new_df, XY_LAYOUT), "prediction")
    residual_fraction = 0.8**3
    assert predicted == pytest.approx(
        [2 - residual_fraction, 2, 3, 4 * residual_fraction]
    )


def test_word_model_generalises_to_unseen_text(spark):
    rows = [("Great", "the fit is fine", 1.0), (None, "the fit is AWFUL", 0.0)] * 5
    model = fit_word_model(
        create_small_df(spark, rows, REVIEW_SCHEMA).coalesce(1), REVIEW, "label", "m"
    )
    unseen_df = create_small_df(
        spark, [("so great!", None, 1.0), ("Awful.", "novel", 0.0)], REVIEW_SCHEMA
    )
    assert values(model.score(unseen_df, REVIEW), "prediction") == [1.0, 0.0]


def test_word_model_matches_mllib_naive_bayes(spark):
    examples = [("a a a b", 1.0), ("A, c rare", 1.0), ("b b c", 0.0), ("", 0.0)]
    df = create_small_df(
        spark, [(None, *example) for example in examples], REVIEW_SCHEMA
    ).coalesce(1)
    tokenizer = RegexTokenizer(
        inputCol="review_text", outputCol="words", pattern="[^a-z]"
    )
    vectorizer = CountVectorizer(inputCol="words", outputCol="features")
    features_df = vectorizer.fit(tokenizer.transform(df)).transform(
        tokenizer.transform(df)
    )
    expected = values(
        NaiveBayes().fit(features_df).transform(features_df),
        vector_to_array("probability"),
    )

    model = fit_word_model(df, REVIEW, "label", "m")

    assert len(model.features) == 4
    probabilities = values(model.score(df, REVIEW), "probability")
    assert probabilities == pytest.approx(
        [positive_prob for _, positive_prob in expected]
    )


def test_rare_word_affects_margin_with_large_vocabulary(spark, tmp_path):
    common_text = " ".join(map("".join, product("abcdefghijklmnop", repeat=4)))
    rows = [
        (None, common_text, 1.0),
        (None, common_text, 0.0),
        ("zestful", None, 1.0),
        (None, None, 0.0),
    ]
    fitted_model = fit_word_model(
        create_small_df(spark, rows, REVIEW_SCHEMA), REVIEW, "label", "m"
    )
    save_model(spark, fitted_model, str(tmp_path))
    model = load_model(spark, str(tmp_path), WordModel)
    rare_margin, empty_margin = values(
        model.score(create_small_df(spark, rows[2:], REVIEW_SCHEMA), REVIEW), "margin"
    )
    assert len(model.features) > 50_000
    assert rare_margin - empty_margin == pytest.approx(np.log(2), abs=1e-4)


def test_word_model_predicts_majority_class_for_text_without_tokens(spark):
    df = create_small_df(
        spark, [("", None, 1.0), ("5/5", "!", 1.0), (None, None, 0.0)], REVIEW_SCHEMA
    )
    model = fit_word_model(df, REVIEW, "label", "m")
    assert values(model.score(df, REVIEW), "prediction") == [1.0] * 3


@pytest.mark.parametrize(
    ("fit", "arguments"),
    [
        (fit_kmeans, ("m", 2, 0)),
        (fit_kmeans_for_each, ("m", [2], 0)),
        (fit_logistic, ("label", "m", 0.1, 0.8, 5)),
        (fit_network, ("label", "m", [2], 0)),
        *(
            (fit_boosted_trees, ("label", "m", BoostingParams(1, method=method)))
            for method in METHODS
        ),
    ],
)
def test_fit_raises_on_empty_training_data(table_of, fit, arguments):
    with pytest.raises(NoTrainingRowsError):
        fit(table_of(np.empty((0, 2))), XY_LAYOUT, *arguments)
