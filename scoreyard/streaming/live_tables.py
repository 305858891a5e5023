"""Tables maintained by streaming queries, with writes that are idempotent on batch replay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scoreyard.operators.quarantine import with_outcome
from scoreyard.storage import files
from scoreyard.streaming.keyed_table import KeyedTable
from scoreyard.streaming.subscriptions import Subscription

_SCHEMA_FILE = "_schema.json"


def append_by_outcome(
    flagged_df: DataFrame, subscription: Subscription, path: str
) -> StreamingQuery:
    """Start a query that appends flagged messages, partitioned by `outcome`.

    Rejected messages keep their payload. Spark's file sink commits each batch atomically, so a
    replayed batch adds no rows.
    """
    spark = flagged_df.sparkSession
    output_df = with_outcome(flagged_df.drop("headers", "readable"), "payload")
    subscription.claim(spark, path)
    if not files.exists(spark, f"{path}/{_SCHEMA_FILE}"):
        files.write_json(spark, f"{path}/{_SCHEMA_FILE}", output_df.schema.jsonValue())
    writer = (
        output_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", path)
    )
    return subscription.run(writer)


def read_outcome(
    spark: SparkSession, path: str, outcome: str = "accepted"
) -> DataFrame:
    """Read the `accepted` or `rejected` rows committed by `append_by_outcome`, if any."""
    schema = StructType.fromJson(files.read_json(spark, f"{path}/{_SCHEMA_FILE}"))
    df = spark.read.schema(schema).parquet(path)
    return df.filter(col("outcome") == outcome).drop("outcome")


def upsert_aggregates(
    agg_df: DataFrame, subscription: Subscription, path: str, key: Sequence[str]
) -> StreamingQuery:
    """Start a query that upserts the groups of a streaming aggregation updated by each batch.

    No watermark is set, because messages must be counted however late they arrive. State holds one
    row per group, so it grows with the number of groups rather than the number of messages.
    """
    table = KeyedTable(agg_df.sparkSession, path, key)
    subscription.claim(table.spark, path)

    def upsert_batch(batch_df: DataFrame, _batch_no: int) -> None:
        table.upsert(batch_df)

    return subscription.run(
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    )


def read_totals(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame:
    """Read the current rows of a table maintained by `upsert_aggregates`."""
    return KeyedTable(spark, path, key).read()
