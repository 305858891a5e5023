"""Health reports over a stored message log."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    shiftright,
    unix_micros,
    when,
)

from scoreyard.layouts import Layout
from scoreyard.sources.json_records import json_keys


def compute_field_usage(
    messages_df: DataFrame, layouts: Mapping[str, Layout]
) -> DataFrame:
    """Report the usage of each top-level JSON key per `topic`, and whether it is in the layout."""
    in_schema = lit(False)
    for topic, layout in layouts.items():
        in_schema |= (col("topic") == topic) & col("field_name").isin(*layout.columns)
    return (
        messages_df.withColumn("field_name", explode(json_keys(col("payload"))))
        .groupBy("topic", "field_name")
        .agg(
            in_schema.alias("in_schema"),
            count("*").alias("n_messages"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
    )


def compute_offset_progress(
    messages_df: DataFrame,
    late_after: timedelta = timedelta(hours=1),
    block_bits: int = 16,
) -> DataFrame:
    """Report the offset range, skipped offsets and late messages per `topic` and `partition_no`.

    A message is late if one at a lower offset was sent more than `late_after` later. Partitions
    may be heavily skewed, so the running maximum send time is computed in blocks of
    `2 ** block_bits` offsets, and the partition-wide window processes only one row per block.
    """
    partition_keys = ["topic", "partition_no"]
    block_keys = [*partition_keys, "block_no"]
    frame = (Window.unboundedPreceding, -1)
    partition_window = (
        Window.partitionBy(*partition_keys).orderBy("block_no").rowsBetween(*frame)
    )
    block_window = (
        Window.partitionBy(*block_keys).orderBy("msg_offset").rowsBetween(*frame)
    )

    offsets_df = messages_df.select(
        *partition_keys,
        shiftright("msg_offset", block_bits).alias("block_no"),
        "msg_offset",
        unix_micros("sent_at").alias("sent"),
    )
    prior_blocks_max_df = (
        offsets_df.groupBy(*block_keys)
        .agg(F.max("sent").alias("sent"))
        .select(
            *block_keys, F.max("sent").over(partition_window).alias("sent_before_block")
        )
    )
    max_prior_sent = greatest("sent_before_block", F.max("sent").over(block_window))
    first_offset = F.min("msg_offset")
    next_offset = F.max("msg_offset") + 1
    return (
        offsets_df.join(prior_blocks_max_df, block_keys)
        .withColumn("delay", max_prior_sent - col("sent"))
        .groupBy(*partition_keys)
        .agg(
            count("*").alias("n_messages"),
            first_offset.alias("first_offset"),
            next_offset.alias("next_offset"),
            (next_offset - first_offset - count("*")).alias("n_skipped"),
            count_if(col("delay") > late_after // timedelta(microseconds=1)).alias(
                "n_late"
            ),
        )
    )


def audit_delivery(received_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Check that a job published exactly one output for each message it received.

    Per `topic` and `partition_no`, `n_received` is broken down into `n_answered` (has a result),
    `n_rejected` (dead-lettered) and `n_missing` (no output). `n_repeated` counts messages with
    multiple outputs, and `first_missing` is the lowest offset to replay from.
    """
    # Folder output preserves the source message ID; Kafka output carries it in a header.
    source_id = coalesce(col("headers.source_id").try_cast("bigint"), "msg_id")
    output_counts_df = published_df.groupBy(
        col("headers.source_topic").alias("topic"), source_id.alias("msg_id")
    ).agg(
        count_if(isnull("headers.reason")).alias("n_results"),
        count("*").alias("n_outputs"),
    )
    is_missing = isnull("n_outputs")
    return (
        received_df.join(output_counts_df, ["topic", "msg_id"], "left")
        .groupBy("topic", "partition_no")
        .agg(
            count("*").alias("n_received"),
            count_if(col("n_results") > 0).alias("n_answered"),
            count_if(col("n_results") == 0).alias("n_rejected"),
            count_if(is_missing).alias("n_missing"),
            count_if(col("n_outputs") > 1).alias("n_repeated"),
            F.min(when(is_missing, col("msg_offset"))).alias("first_missing"),
        )
    )
