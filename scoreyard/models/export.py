"""Export models in MLlib's persistence format, which any Spark application can load natively.

MLlib has no API to build a model from its parameters, so the directory is written directly: one
line of JSON metadata, and the parameters as Parquet.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.ml.linalg import DenseMatrix, MatrixUDT, Vectors, VectorUDT
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from scoreyard.models import (
    ClusterModel,
    LinearModel,
    Model,
    ModelError,
    NetworkModel,
    TreeModel,
)
from scoreyard.storage import files
from scoreyard.storage.versions import get_next_version

HISTORY_SUFFIX = ".earlier"

_FOLDERS = {"metadata", "data", "treesMetadata"}
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double,"
    " impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int,"
    " split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)
# MLlib's sentinel for a node's missing child, feature index or category count.
_NONE = -1


class _SerializedModel(NamedTuple):
    """A model's metadata, and the rows and schema of each of its Parquet directories."""

    metadata: dict[str, Any]
    tables: Mapping[str, tuple[list[tuple], StructType | str]]


def export_model(spark: SparkSession, model: Model, path: str) -> None:
    """Export a model for MLlib's `load`. The loaded model takes a vector of its features in order.

    Once the new export is complete, any previous one is moved to a versioned directory under
    `<path>.earlier`. Raises `ModelError` if the path holds anything else, such as other models.
    """
    path = path.rstrip("/")
    names = set(files.list_names(spark, path))
    if names and not {"metadata"} <= names <= _FOLDERS:
        raise ModelError(f"{path} holds other models or files than an earlier export")
    serialized = _serialize_model(model, spark.version)
    staging_path = f"{path}.draft-{uuid.uuid4().hex}"
    files.write_json(spark, f"{staging_path}/metadata/part-00000", serialized.metadata)
    for name, (rows, schema) in serialized.tables.items():
        spark.createDataFrame(rows, schema).repartition(1).write.parquet(
            f"{staging_path}/{name}"
        )
    if files.exists(spark, path):
        files.move(spark, path, get_next_version(spark, path + HISTORY_SUFFIX))
    files.move(spark, staging_path, path)


def _serialize_model(model: Model, spark_version: str) -> _SerializedModel:
    def build_metadata(mllib_class: str, **parameters: Any) -> dict[str, Any]:
        return {
            "class": f"org.apache.spark.ml.{mllib_class}",
            "timestamp": time.time_ns() // 1_000_000,
            "sparkVersion": spark_version,
            "uid": model.model_name,
            "paramMap": parameters,
            "defaultParamMap": {},
            "featureNames": list(model.features),
        }

    match model:
        case ClusterModel(centres=centres):
            schema = (
                StructType()
                .add("clusterIdx", "integer")
                .add("clusterCenter", VectorUDT())
            )
            rows = list(enumerate(map(Vectors.dense, centres)))
            metadata = build_metadata("clustering.KMeansModel", k=max(len(centres), 2))
            return _SerializedModel(metadata, {"data": (rows, schema)})
        case LinearModel(weights=weights):
            schema = StructType.fromDDL("numClasses int, numFeatures int")
            schema.add("interceptVector", VectorUDT()).add(
                "coefficientMatrix", MatrixUDT()
            )
            matrix = DenseMatrix(1, len(weights), weights, isTransposed=True)
            rows = [(2, len(weights), Vectors.dense([model.intercept]), matrix, False)]
            metadata = build_metadata(
                "classification.LogisticRegressionModel", threshold=model.threshold
            )
            return _SerializedModel(
                metadata, {"data": (rows, schema.add("isMultinomial", "boolean"))}
            )
        case NetworkModel(layers=layers, threshold=threshold):
            metadata = build_metadata(
                "classification.MultilayerPerceptronClassificationModel",
                layers=list(layers),
                thresholds=[1.0 - threshold, float(threshold)],
            )
            schema = StructType().add("weights", VectorUDT())
            return _SerializedModel(
                metadata, {"data": ([(Vectors.dense(model.weights),)], schema)}
            )
        case TreeModel(tree_weights=weights):
            metadata = build_metadata(
                "regression.GBTRegressionModel", maxIter=len(weights)
            )
            metadata |= {"numFeatures": len(model.features), "numTrees": len(weights)}
            metadata["defaultParamMap"]["impurity"] = "variance"
            tree_metadata = json.dumps(
                build_metadata("regression.DecisionTreeRegressionModel")
            )
            trees = [
                (tree_no, tree_metadata, float(weight))
                for tree_no, weight in enumerate(weights)
            ]
            tables = {"treesMetadata": (trees, "_1 int, _2 string, _3 double")}
            return _SerializedModel(
                metadata, tables | {"data": (_build_node_rows(model), _NODE_SCHEMA)}
            )
    raise ModelError(
        f"MLlib has no counterpart of {model.model_name}, a {model.kind} model"
    )


def _build_node_rows(model: TreeModel) -> list[tuple]:
    """Build node rows with MLlib's pre-order ids. Training statistics are unknown and set to zero."""
    nodes = {(node["tree_no"], node["node_no"]): node for node in model.nodes}
    statistics = (0.0, [0.0, 0.0, 0.0], 0, 0.0)

    def flatten_subtree(tree_no: int, node_no: int, preorder_id: int) -> list[tuple]:
        node = nodes[tree_no, node_no]
        if node.get("left_no") is None:
            no_split = (_NONE, [], _NONE)
            return [
                (
                    preorder_id,
                    float(node["leaf_value"]),
                    *statistics,
                    _NONE,
                    _NONE,
                    no_split,
                )
            ]
        left = flatten_subtree(tree_no, node["left_no"], preorder_id + 1)
        right = flatten_subtree(tree_no, node["right_no"], preorder_id + 1 + len(left))
        split = (node["feature_no"], [float(node["threshold"])], _NONE)
        return [
            (preorder_id, 0.0, *statistics, left[0][0], right[0][0], split),
            *left,
            *right,
        ]

    return [
        (i, node)
        for i in range(len(model.tree_weights))
        for node in flatten_subtree(i, 0, 0)
    ]
