"""Shared operator helpers for small DataFrames, unions and repartitioning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, that needs no Python worker to read."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def fill_missing_indices(df: DataFrame, index_col: str, n_indices: int) -> DataFrame:
    """Return one row per index in `range(n_indices)`, with nulls for indices missing from `df`.

    `df` must have at most one row per index.
    """
    indices_df = df.sparkSession.range(n_indices, numPartitions=1)
    return indices_df.select(col("id").cast("int").alias(index_col)).join(
        broadcast(df), index_col, "left"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name; all must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition before expensive work if a scan would leave at least half the cores idle.

    A large input already has more partitions than cores and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = parallelism > 1 and 2 * df.rdd.getNumPartitions() <= parallelism
    return df.repartition(parallelism) if needs_repartition else df
