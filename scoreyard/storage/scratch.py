"""Working space that outlives any executor: the folder named in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scoreyard.storage import files


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    active_folder = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or active_folder
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = files.make_temporary_folder(spark, tempfile.gettempdir(), "scoreyard")
    if active_folder is None:
        sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession) -> str:
    """Create an empty shared folder for one run's outputs, deleted when the application exits."""
    return files.make_temporary_folder(
        spark, get_checkpoint_folder(spark), "scoreyard-run"
    )


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame so that executor loss can't change its contents."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as compressed Parquet.

    Use instead of `checkpoint_rows` for wide DataFrames that benefit from column pruning.
    """
    return _write_and_reload(rows, new_run_folder(rows.sparkSession))


@contextmanager
def stored_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize_parquet`, but delete the files on block exit, for long-running jobs."""
    folder = new_run_folder(rows.sparkSession)
    try:
        yield _write_and_reload(rows, folder)
    finally:
        files.remove_own_folder(rows.sparkSession, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse within the block. Spark recomputes any lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
