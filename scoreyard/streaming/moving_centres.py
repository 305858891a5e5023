"""Streaming k-means: update cluster centroids incrementally, without retraining."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from scoreyard.layouts import Layout
from scoreyard.models import ClusterModel
from scoreyard.models.store import load_model, load_notes, save_model
from scoreyard.storage.tables import read_partitions, replace_partitions
from scoreyard.streaming.serving import parse_valid_messages
from scoreyard.streaming.subscriptions import Subscription
from scoreyard.training.clusters import moved_to_means


def follow_stream(
    spark: SparkSession,
    subscription: Subscription,
    layout: Layout,
    slot: str,
    table: str,
) -> StreamingQuery:
    """Start a query that updates the model in `slot` and writes cluster assignments to `table`.

    Each message in a batch is permanently assigned to its nearest current centroid. Each centroid
    is then set to the mean of all messages ever assigned to it, and the model is saved.

    The running totals and batch number are saved atomically with the centroids as the last step, so
    a replayed batch is either detected and skipped, or scored against the same centroids as before.
    """
    subscription.claim(spark, table)
    stream_id = subscription.identity(spark)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        model = load_model(spark, slot, ClusterModel)
        progress = load_notes(spark, slot)
        totals = np.zeros((len(model.centres), 1 + len(model.features)))
        if progress.get("stream") == stream_id:
            if batch_no <= progress["batch_no"]:
                return
            totals += progress["totals"]
        assignments_df = model.score(batch_df, layout).withColumn(
            "batch_no", lit(batch_no)
        )
        stored_df = replace_partitions(
            assignments_df.drop("squared_distance"), table, "batch_no"
        )
        agg_df = stored_df.groupBy("cluster_no").agg(
            count("*"), *map(F.sum, model.inputs(layout))
        )
        for cluster_no, *batch_totals in agg_df.collect():
            totals[cluster_no] += batch_totals
        progress = {
            "stream": stream_id,
            "batch_no": batch_no,
            "totals": totals.tolist(),
        }
        save_model(spark, moved_to_means(model, totals), slot, progress)

    valid_df = parse_valid_messages(subscription.messages(spark), layout.features_and())
    features_df = valid_df.select("msg_id", *layout.feature_columns)
    return subscription.run(features_df.writeStream.foreachBatch(process_batch))


def read_assignments(spark: SparkSession, table: str, layout: Layout) -> DataFrame:
    """Read the assignments from `follow_stream`: `msg_id`, features, `cluster_no`, `batch_no`."""
    features_ddl = ", ".join(f"{column} double" for column in layout.feature_columns)
    schema = f"msg_id bigint, {features_ddl}, cluster_no int, batch_no bigint"
    return read_partitions(spark, table, schema)
