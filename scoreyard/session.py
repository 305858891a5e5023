"""Spark session setup and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings affect only performance, storage use and timestamp display, not results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM won't JIT-compile methods above this size, which codegen for large models can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Most outputs have few partitions (e.g. accepted and rejected), so write them without a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Let Spark clean up checkpoints of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording each Column's call site doubles the time that it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. `spark-submit` sets the master and resources."""
    settings = SETTINGS | dict(overrides or {})
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    )


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run the jobs concurrently and return their results in input order.

    An iterative fit leaves executors idle at the end of each pass; other fits can use them.
    """
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inherit_session(job)) for job in jobs]
        return [future.result() for future in futures]
