"""Sum hundreds of statistics over all rows in a single scan.

Spark would take seconds to plan and compile that many aggregate columns, and an iterative fit
would repeat that cost for each new set of parameters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps a batch's numeric columns to its partial sums, which must have the same shape in every batch.
BatchSums = Callable[[list[np.ndarray]], np.ndarray]


def sum_arrays(df: DataFrame, sum_batch: BatchSums) -> DataFrame:
    """Return the `total` at each `position` of the flattened batch sums; empty for empty input.

    Batches are pre-aggregated within each partition, so only one array per task is shuffled.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            batch_sums = sum_batch(
                [column.to_numpy() for column in batch.columns]
            ).ravel()
            sums = batch_sums if sums is None else sums + batch_sums
        if sums is not None:
            yield pa.record_batch({"position": np.arange(sums.size), "subtotal": sums})

    subtotals_df = df.mapInArrow(sum_partition, "position bigint, subtotal double")
    return subtotals_df.groupBy("position").agg(F.sum("subtotal").alias("total"))


def collect_sums(
    df: DataFrame, sum_batch: BatchSums, shape: tuple[int, ...]
) -> np.ndarray:
    """Collect the result of `sum_arrays` as an array of the given shape; zeros for empty input."""
    totals = sum_arrays(df, sum_batch).toArrow()
    sums = np.zeros(shape)
    sums.flat[totals["position"].to_numpy()] = totals["total"].to_numpy()
    return sums
