"""Versioned Parquet output tables with full or per-partition overwrite."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreyard.storage import files
from scoreyard.storage.versions import (
    list_complete_versions,
    get_latest_version,
    get_next_version,
    parse_version_number,
)

SUCCESS_MARKER = "_SUCCESS"

_INDEX_FILE = "_partitions.json"
_VERSIONS_PER_INDEX = 32

logger = logging.getLogger(__name__)


def write_new_version(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> str:
    """Write the data and then the success marker to a new version folder, and return its path."""
    version_path = get_next_version(df.sparkSession, path)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(version_path, partitionBy=list(partition_by) or None)
    logger.info("wrote %s", version_path)
    return version_path


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame as a new table version and read it back.

    Partition columns come last in the result.
    """
    version_path = write_new_version(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete version from `write_table`, falling back to plain Parquet."""
    return spark.read.parquet(get_latest_version(spark, path, SUCCESS_MARKER) or path)


def replace_partitions(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Atomically overwrite the table partitions present in `df` and return the written rows.

    The other partitions are neither read nor rewritten. Read the table with `read_partitions`.
    """
    spark = df.sparkSession
    version_path = write_new_version(df, path, [partition_column])
    if parse_version_number(version_path) % _VERSIONS_PER_INDEX == 0:
        files.write_json(
            spark, f"{version_path}/{_INDEX_FILE}", _get_partition_versions(spark, path)
        )
    return spark.read.schema(df.schema).parquet(version_path)


def read_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the latest version of each partition written by `replace_partitions`."""
    latest_path = get_latest_version(spark, path, SUCCESS_MARKER)
    if latest_path is None:
        raise FileNotFoundError(f"no table has been written to {path}")
    partition_versions = _get_partition_versions(spark, path)
    partition_paths = [
        f"{path}/{version}/{name}" for name, version in partition_versions.items()
    ]
    # Without ignoreInvalidPartitionPaths, Spark treats each version folder as a separate table.
    reader = spark.read.schema(schema).options(
        basePath=path, ignoreInvalidPartitionPaths=True
    )
    return reader.parquet(*(partition_paths or [latest_path]))


def _get_partition_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each partition to its latest version, using the latest index and any newer versions."""
    versions: dict[str, str] = {}
    for version_path in list_complete_versions(spark, path, SUCCESS_MARKER):
        names = files.list_names(spark, version_path)
        if _INDEX_FILE in names:
            return files.read_json(spark, f"{version_path}/{_INDEX_FILE}") | versions
        versions = {
            name: version_path.rpartition("/")[2] for name in names if "=" in name
        } | versions
    return versions
