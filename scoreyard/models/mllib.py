"""Convert fitted or saved Spark MLlib models to this package's models."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import count
from typing import Any

from pyspark.ml import Model as MLlibModel
from pyspark.ml.classification import (
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
)
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from scoreyard.models import (
    ClusterModel,
    LinearModel,
    Model,
    ModelError,
    NetworkModel,
    TreeModel,
)

_SAVED_TYPES = {
    model_type.__name__: model_type
    for model_type in (
        KMeansModel,
        LogisticRegressionModel,
        MultilayerPerceptronClassificationModel,
        GBTRegressionModel,
    )
}
# MLlib fits an infinite intercept to single-class labels; this value also saturates the sigmoid.
_SATURATION_MARGIN = 745.0
_TREE_NODE = re.compile(r"If \(feature (\d+) (\S+) (.+)\)|Predict: (\S+)")


def load_mllib_model(
    spark: SparkSession, path: str, name: str, features: Sequence[str]
) -> Model:
    """Load and convert a saved MLlib model. MLlib doesn't store feature names, so pass them in."""
    return from_mllib(open_mllib_model(spark, path), name, features)


def open_mllib_model(spark: SparkSession, path: str) -> MLlibModel:
    """Load a saved MLlib model using the class named in its metadata."""
    class_name = spark.read.schema("class string").json(f"{path}/metadata").first()[0]
    model_type = _SAVED_TYPES.get(class_name.rpartition(".")[2])
    if model_type is None:
        raise ModelError(f"{path} holds an unsupported {class_name}")
    return model_type.load(path)


def from_mllib(model: MLlibModel, name: str, features: Sequence[str]) -> Model:
    """Convert a fitted MLlib model to an equivalent `Model`, given `features` in vector order."""
    if isinstance(model, KMeansModel) and model.getDistanceMeasure() == "euclidean":
        return ClusterModel(
            name, features, [centre.tolist() for centre in model.clusterCenters()]
        )
    if isinstance(model, LogisticRegressionModel):
        return LinearModel(
            name, features, *_get_logistic_parameters(model), _get_threshold(model)
        )
    if isinstance(model, MultilayerPerceptronClassificationModel):
        weights = model.weights.toArray().tolist()
        return NetworkModel(
            name, features, model.getLayers(), weights, _get_threshold(model)
        )
    if isinstance(model, GBTRegressionModel) and model.numFeatures == len(features):
        weights = model.treeWeights
        matches = _TREE_NODE.finditer(model.toDebugString)
        nodes = [
            node
            for i in range(len(weights))
            for node in _parse_subtree(matches, i, count())
        ]
        return TreeModel(name, features, weights, nodes)
    raise ModelError(f"can't convert {model} to a model over {list(features)}")


def _get_logistic_parameters(
    model: LogisticRegressionModel,
) -> tuple[list[float], float]:
    """Return a binary logistic regression's weights and intercept, capping infinite intercepts."""
    intercept = model.intercept
    if abs(intercept) == float("inf"):
        intercept = _SATURATION_MARGIN if intercept > 0 else -_SATURATION_MARGIN
    return model.coefficients.toArray().tolist(), intercept


def _get_threshold(classifier: MLlibModel) -> float:
    """Return the decision threshold for class 1.

    With per-class thresholds, MLlib predicts the class with the highest `probability / threshold`.
    """
    if classifier.isSet("thresholds"):
        return classifier.getThresholds()[1] / sum(classifier.getThresholds())
    return classifier.getThreshold() if classifier.hasParam("threshold") else 0.5


def _parse_subtree(
    matches: Iterator[re.Match], tree_no: int, counter: Iterator[int]
) -> list[dict]:
    """Parse the next subtree from the pre-order debug string, PySpark's only view of the nodes."""
    feature, operator, threshold, leaf_value = next(matches).groups()
    node: dict[str, Any] = {"tree_no": tree_no, "node_no": next(counter)}
    if leaf_value is not None:
        return [node | {"leaf_value": float(leaf_value)}]
    if operator != "<=":
        raise ModelError("trees that split on categories are not supported")
    left = _parse_subtree(matches, tree_no, counter)
    right = _parse_subtree(matches, tree_no, counter)
    node |= {"feature_no": int(feature), "threshold": float(threshold)}
    return [
        node | {"left_no": left[0]["node_no"], "right_no": right[0]["node_no"]},
        *left,
        *right,
    ]
