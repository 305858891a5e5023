"""Tests for model scoring, MLlib import and export, and the model store."""

from __future__ import annotations

import math
import random
from dataclasses import replace
from itertools import count

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col

from scoreyard.layouts import ENERGY, REVIEW, TRIP, numeric_layout
from scoreyard.models import (
    ClusterModel,
    LinearModel,
    ModelError,
    NetworkModel,
    TreeModel,
)
from scoreyard.models.export import export_model
from scoreyard.models.mllib import load_mllib_model, open_mllib_model
from scoreyard.models.store import load_model, load_notes, read_model_table, save_model
from scoreyard.operators.preparation import feature_vector
from scoreyard.operators.shaping import create_small_df
from tests.samples import (
    LOGISTIC_MODEL,
    NETWORK_MODEL,
    SENTIMENT_MODEL,
    STUMP_MODEL,
    ZONE_MODEL,
    collect_tuples,
    values,
)

XY_LAYOUT = numeric_layout("x", "y")


def random_tree(rng: random.Random, tree_no: int, depth: int) -> dict[int, dict]:
    """Return tree nodes keyed by number. Integer thresholds produce ties and unreachable leaves."""
    nodes, node_counter = {}, count()

    def build_subtree(remaining_depth: int) -> int:
        node_no = next(node_counter)
        node = nodes[node_no] = {"tree_no": tree_no, "node_no": node_no}
        if remaining_depth == 0 or rng.random() < 0.05:
            node["leaf_value"] = rng.uniform(-1, 1)
        else:
            node.update(feature_no=rng.randrange(2), threshold=float(rng.randrange(12)))
            node.update(
                left_no=build_subtree(remaining_depth - 1),
                right_no=build_subtree(remaining_depth - 1),
            )
        return node_no

    build_subtree(depth)
    return nodes


def predict_leaf_value(tree: dict[int, dict], point: tuple[float, ...]) -> float:
    node = tree[0]
    while "left_no" in node:
        child_key = (
            "left_no" if point[node["feature_no"]] <= node["threshold"] else "right_no"
        )
        node = tree[node[child_key]]
    return node["leaf_value"]


def test_equidistant_point_is_assigned_lowest_cluster_number(spark):
    points = [(0.0, 5.0), (9.0, 9.0), (11.0, 0.0), (1e200, 0.0)]
    scored_df = ZONE_MODEL.score(
        create_small_df(spark, points, "lat double, lon double"), TRIP
    )
    assert collect_tuples(scored_df, "cluster_no", "squared_distance") == [
        (0, 25.0),
        (1, 82.0),
        (2, 1.0),
        (0, math.inf),
    ]


def test_features_match_by_name_and_zero_margin_predicts_negative_class(spark):
    model = LinearModel("m", ["y", "x"], [1.0, -2.0], 0.0)
    scored_df = model.score(
        create_small_df(spark, [(1.0, 2.0), (0.0, 800.0)], "x double, y double"),
        XY_LAYOUT,
    )
    assert collect_tuples(scored_df, "margin", "probability", "prediction") == [
        (0, 0.5, 0),
        (800, 1, 1),
    ]
    with pytest.raises(ModelError, match="lacks"):
        model.inputs(TRIP)


def test_tree_scores_match_reference_traversal_at_any_depth(spark):
    rng = random.Random(7)
    trees = [
        random_tree(rng, tree_no, depth)
        for tree_no, depth in enumerate([0, 1, 5, 8, 3])
    ]
    weights = [rng.random() for _ in trees]
    nodes = [node for tree in trees for node in tree.values()]
    model = TreeModel("m", ["x", "y"], weights, rng.sample(nodes, len(nodes)))
    points = [(x / 2, y / 2) for x in range(-1, 25) for y in range(-1, 25)]

    scored_df = model.score(
        create_small_df(spark, points, "x double, y double").coalesce(1), XY_LAYOUT
    )

    expected = [
        np.dot(weights, [predict_leaf_value(tree, point) for tree in trees])
        for point in points
    ]
    assert values(scored_df, "prediction") == pytest.approx(expected)


def test_network_scores_are_independent_of_row_position(spark):
    weights = np.random.default_rng(3).normal(size=113).tolist()
    model = NetworkModel("m", ["x", "y"], [2, 5, 12, 2], weights)
    points = [(0.3, 0.7), (-1e9, 1e9), (None, math.nan)] * 333
    scored_df = model.score(
        create_small_df(spark, points, "x double, y double"), XY_LAYOUT
    )
    assert scored_df.dropna(subset="x").select("x", "margin").distinct().count() == 2


def test_sentiment_model_scores_all_tokens_in_both_text_columns(spark):
    cases = {
        ("GOOD, good!", "not-bad"): 0.5,
        ("goo", "d"): 0.5,
        (None, None): 0.5,
        ("goodness", "ébadé"): -1.5,
        ("", "filler " * 50_000 + "good"): 1.5,
    }
    reviews_df = create_small_df(
        spark, list(cases), "summary string, review_text string"
    ).coalesce(1)
    assert values(SENTIMENT_MODEL.score(reviews_df, REVIEW), "margin") == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("model", "damage"),
    [
        (ZONE_MODEL, {"centres": []}),
        (ZONE_MODEL, {"centres": [[1.0]]}),
        (ZONE_MODEL, {"centres": [[1.0, None]]}),
        (LOGISTIC_MODEL, {"weights": [1.0]}),
        (LOGISTIC_MODEL, {"intercept": math.nan}),
        (NETWORK_MODEL, {"layers": [9, 2, 2]}),
        (NETWORK_MODEL, {"layers": [9, 1, 1]}),
        (STUMP_MODEL, {"tree_weights": [1.0, 1.0]}),
        (STUMP_MODEL, {"nodes": STUMP_MODEL.nodes[:2]}),
        (
            STUMP_MODEL,
            {"nodes": [STUMP_MODEL.nodes[0] | {"left_no": 0}, *STUMP_MODEL.nodes[1:]]},
        ),
        (
            STUMP_MODEL,
            {
                "nodes": [
                    STUMP_MODEL.nodes[0] | {"feature_no": 3},
                    *STUMP_MODEL.nodes[1:],
                ]
            },
        ),
        (STUMP_MODEL, {"nodes": [{"tree_no": 0, "node_no": 0}]}),
    ],
)
def test_malformed_model_is_rejected(model, damage):
    with pytest.raises(ModelError, match="malformed"):
        model.from_record(model.to_record() | damage)


@pytest.mark.parametrize(
    ("estimator_type", "settings", "output"),
    [
        (KMeans, {"k": 3, "seed": 1}, "cluster_no"),
        (LogisticRegression, {"regParam": 0.1}, "probability"),
        (
            MultilayerPerceptronClassifier,
            {"layers": [2, 3, 4, 2], "seed": 1},
            "probability",
        ),
        (LogisticRegression, {"regParam": 0.1, "threshold": 0.3}, "prediction"),
        (LogisticRegression, {"regParam": 0.1, "thresholds": [0.2, 0.6]}, "prediction"),
        (
            MultilayerPerceptronClassifier,
            {"layers": [2, 2], "thresholds": [4, 1]},
            "prediction",
        ),
        (GBTRegressor, {"maxDepth": 3, "seed": 1}, "prediction"),
    ],
)
def test_imported_model_matches_mllib_scores(
    spark, tmp_path, estimator_type, settings, output
):
    samples = np.random.default_rng(5).normal(size=(80, 2)).tolist()
    rows = [(x, y, float(x * y + x > 0)) for x, y in samples]
    points_df = create_small_df(
        spark, rows, "x double, y double, label double"
    ).coalesce(1)
    vectors_df = points_df.select("label", feature_vector(["x", "y"]))
    estimator = estimator_type(maxIter=3)
    for name, value in settings.items():
        estimator.set(estimator.getParam(name), value)
    mllib_model = estimator.fit(vectors_df)
    mllib_model.save(f"{tmp_path}/saved")

    model = load_mllib_model(spark, f"{tmp_path}/saved", "imported", ["x", "y"])

    mllib_output_col = (
        vector_to_array("probability")[1] if output == "probability" else "prediction"
    )
    expected = values(mllib_model.transform(vectors_df), mllib_output_col)
    assert values(model.score(points_df, XY_LAYOUT), output) == pytest.approx(expected)


@pytest.mark.parametrize(
    "model", [ZONE_MODEL, LOGISTIC_MODEL, NETWORK_MODEL, SENTIMENT_MODEL, STUMP_MODEL]
)
def test_model_save_and_load_round_trip(spark, tmp_path, model):
    save_model(spark, model, str(tmp_path), {"rmse": 0.1})
    assert load_model(spark, str(tmp_path)) == model
    assert load_notes(spark, str(tmp_path)) == {"rmse": 0.1}


@pytest.mark.parametrize(
    "model",
    [
        ZONE_MODEL,
        LOGISTIC_MODEL,
        STUMP_MODEL,
        *(replace(m, threshold=0.375) for m in (LOGISTIC_MODEL, NETWORK_MODEL)),
    ],
)
def test_mllib_export_and_reimport_preserve_predictions(spark, tmp_path, model):
    layout = numeric_layout(*model.features)
    path = f"{tmp_path}/export"
    feature_cols = [(col("id") - n).cast("double") for n in range(len(model.features))]
    df = spark.range(24, numPartitions=1).select(*feature_cols).toDF(*model.features)
    export_model(spark, model, path)
    mllib_scored_df = open_mllib_model(spark, path).transform(
        df.select(feature_vector(model.features))
    )
    output_col = "cluster_no" if model is ZONE_MODEL else "prediction"
    for native_model in (model, load_mllib_model(spark, path, "again", model.features)):
        predictions = values(native_model.score(df, layout), output_col)
        assert (
            len(set(predictions)) > 1
            and values(mllib_scored_df, "prediction") == predictions
        )


def test_export_replaces_only_previous_export_and_archives_it(spark, tmp_path):
    path = f"{tmp_path}/store/model"
    export_model(spark, STUMP_MODEL, path)
    export_model(spark, ZONE_MODEL, path)
    with pytest.raises(ModelError, match="other models"):
        export_model(spark, ZONE_MODEL, f"{tmp_path}/store")
    with pytest.raises(ModelError, match="no counterpart"):
        export_model(spark, SENTIMENT_MODEL, path)
    assert len(KMeansModel.load(path).clusterCenters()) == 3
    assert open_mllib_model(spark, f"{path}.earlier/v000001").treeWeights == [0.5]


def test_save_updates_one_model_and_never_overwrites_store(spark, tmp_path):
    newer_model = replace(ZONE_MODEL, model_name="newer")
    for model_dir, model in [
        ("zones", ZONE_MODEL),
        ("trees", STUMP_MODEL),
        ("zones", newer_model),
    ]:
        save_model(spark, model, f"{tmp_path}/{model_dir}")
    with pytest.raises(ModelError, match="other models"):
        save_model(spark, ZONE_MODEL, str(tmp_path))
    with pytest.raises(ModelError, match="holds a trees model"):
        save_model(spark, ZONE_MODEL, f"{tmp_path}/trees")
    assert load_model(spark, f"{tmp_path}/zones") == newer_model
    assert load_model(spark, f"{tmp_path}/zones/v000001") == ZONE_MODEL
    assert load_model(spark, f"{tmp_path}/trees") == STUMP_MODEL


def test_load_returns_previous_version_after_interrupted_save(spark, tmp_path):
    save_model(spark, ZONE_MODEL, str(tmp_path))
    (tmp_path / "v000002").mkdir()
    assert load_model(spark, str(tmp_path)) == ZONE_MODEL


def test_missing_model_or_wrong_model_type_raises(spark, tables, tmp_path):
    with pytest.raises(ModelError, match="no model has been saved"):
        load_model(spark, str(tmp_path))
    save_model(spark, STUMP_MODEL, str(tmp_path))
    with pytest.raises(ModelError, match="not a ClusterModel"):
        load_model(spark, str(tmp_path), ClusterModel)
    with pytest.raises(ModelError, match="has no model absent"):
        read_model_table(spark, f"{tables}/tree_models.parquet", TreeModel, ["absent"])
    with pytest.raises(ModelError, match="free text"):
        SENTIMENT_MODEL.score(spark.range(1), ENERGY)
