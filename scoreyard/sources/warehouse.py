"""Schemas and loaders for the input tables, stored in one folder as `<name>.parquet`."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, xxhash64

from scoreyard.storage import files

SCHEMAS = {
    "trips": "dt timestamp, lat double, lon double, base string",
    "biopsies": (
        "sample_id bigint, thickness int, cell_size int, shape int, madh int, epsize int,"
        " bnuc string, bchrom int, nnuc int, mit int, class_code int"
    ),
    "energy_readings": (
        "date_text string, lat double, lon double, energy_restante double, energy_consomme double"
    ),
    "reviews": "review_key string, overall double, summary string, review_text string",
    "csv_lines": "line_id bigint, feed string, file_name string, line_no bigint, line_text string",
    "review_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "result_messages": (
        "result_id bigint, source_topic string, source_msg_id bigint, outcome string,"
        " partition_no int, published_at timestamp, payload binary"
    ),
}
# Characters that are not percent-encoded in a URI path.
_UNESCAPED_IN_PATHS = "/:@!$&'()*+,;="


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def with_row_id(df: DataFrame, root: str = "/") -> DataFrame:
    """Add a surrogate key, `row_id`, to a Parquet table.

    The key is a hash of the file path relative to `root` and the row index. Unlike a counter, it
    is stable regardless of how the scan is partitioned or where `root` is moved.
    """
    prefix = quote(files.qualified(df.sparkSession, root), safe=_UNESCAPED_IN_PATHS)
    relative_path = replace("_metadata.file_path", lit(prefix))
    return df.withColumn("row_id", xxhash64(relative_path, "_metadata.row_index"))


def load_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Load the lines of one CSV feed, with the same columns as `read_lines`."""
    return (
        load_table(spark, folder, "csv_lines").filter(col("feed") == feed).drop("feed")
    )
