"""Nearest-centre clustering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, col

from scoreyard.functions.formulas import constant_array, squared_distance
from scoreyard.functions.rows import evaluate_once
from scoreyard.layouts import Layout
from scoreyard.models.base import Model


@dataclass(frozen=True)
class ClusterModel(Model):
    """Assigns each point the index of its nearest centre. Ties go to the lowest index."""

    kind = "clusters"
    parameter_schema = "centres array<array<double>>"

    centres: Sequence[Sequence[float]]

    def score(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Add `cluster_no` and the `squared_distance` to that cluster's centre.

        The distances are a common subexpression within one projection, so Spark's codegen moves
        them to a separate method. This keeps multi-model stages small enough for the JVM to compile.
        """
        inputs = self.inputs(layout)
        distances = array(
            *(squared_distance(inputs, centre) for centre in self.centres)
        )
        min_distance = array_min(distances)
        nearest = array_position(distances, min_distance).cast("int") - 1
        outputs = {"cluster_no": col("_nearest"), "squared_distance": col("_least")}
        scored = df.drop(*outputs).withColumns(
            {"_nearest": nearest, "_least": min_distance}
        )
        return scored.select("*", evaluate_once(outputs)).drop("_nearest", "_least")

    def centre_columns(self, cluster_col: str = "cluster_no") -> list[Column]:
        """Return each row's cluster centre as one `centre_<feature>` column per feature."""
        return [
            constant_array(values)[col(cluster_col)].alias(f"centre_{feature}")
            for feature, *values in zip(self.features, *self.centres, strict=True)
        ]

    def centre_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per centre, with `cluster_no` and the `centre_columns`."""
        return spark.range(len(self.centres), numPartitions=1).select(
            col("id").cast("int").alias("cluster_no"), *self.centre_columns("id")
        )

    def _validate(self) -> None:
        self._require(
            bool(self.features and self.centres), "it has no features or centres"
        )
        for centre in self.centres:
            self._require(
                len(centre) == len(self.features), "a centre doesn't match the features"
            )
            self._require_finite(centre, "centres")
