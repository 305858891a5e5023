"""Remove duplicate messages caused by at-least-once delivery.

Duplicates share a topic, send time and payload, and may arrive arbitrarily far apart. Streaming
state would have to hold every message ever seen, so digests are stored in a keyed table instead.
The table is compacted into a few parts sorted by send time, so each batch reads only the digests
in its own time ranges.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    sha2,
    unhex,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from scoreyard.operators.joins import broadcast_if_small
from scoreyard.operators.ordering import get_latest_per_key
from scoreyard.operators.shaping import union_all
from scoreyard.storage import files
from scoreyard.storage.scratch import cached
from scoreyard.streaming.keyed_table import KeyedTable
from scoreyard.streaming.subscriptions import Subscription

_DEDUP_KEY = ["sent_micros", "topic", "digest"]
_DEDUP_KEY_SCHEMA = "sent_micros bigint, topic string, digest binary"
_MICROS_PER_MINUTE = 60_000_000
_MAX_RANGES = 64


def drop_resends(
    spark: SparkSession, subscription: Subscription, log: str
) -> StreamingQuery:
    """Start a query that appends deduplicated messages to `log`, readable by `FolderBroker`.

    Within a batch, the duplicate with the lowest `msg_id` is kept. Each task deduplicates locally
    before the shuffle, so a heavily duplicated message doesn't cause skew.

    A crash can leave a batch in the log but not in the digest table. Only the first batch of a run
    can be such a replay, so it is also checked against the log.
    """
    digest_table = KeyedTable(spark, f"{log}/_digests", _DEDUP_KEY)
    may_be_replay = files.exists(spark, log)

    def append_batch(batch_df: DataFrame, _batch_no: int) -> None:
        nonlocal may_be_replay
        seen_dfs = [digest_table.read(superseded=True)] if digest_table.exists() else []
        if may_be_replay:
            seen_dfs.append(
                spark.read.schema(_DEDUP_KEY_SCHEMA).parquet(log).fillna("", "topic")
            )
        deduped_df = get_latest_per_key(
            _with_dedup_key(batch_df), _DEDUP_KEY, [bitwise_not("msg_id")]
        )
        with cached(deduped_df):
            new_df = (
                deduplicate_messages(deduped_df, union_all(seen_dfs))
                if seen_dfs
                else deduped_df
            )
            new_df.write.parquet(log, mode="append", partitionBy="topic")
            digest_table.upsert(deduped_df.select(*_DEDUP_KEY))
        may_be_replay = False

    return subscription.run(
        subscription.messages(spark).writeStream.foreachBatch(append_batch)
    )


def deduplicate_messages(batch_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the messages whose (`sent_micros`, `topic`, `digest`) key is not in `seen_df`."""
    keys_df = batch_df.select(*_DEDUP_KEY)
    hinted_keys_df = broadcast_if_small(keys_df, octet_length("topic") + 80)
    # Spark can't broadcast the left side of an anti join. Running a semi join first avoids
    # shuffling the stored digests when the batch is small.
    duplicates_df = seen_df.filter(_time_range_filter(keys_df)).join(
        hinted_keys_df, _DEDUP_KEY, "semi"
    )
    return batch_df.join(duplicates_df.hint("shuffle_hash"), _DEDUP_KEY, "anti")


def _with_dedup_key(messages: DataFrame) -> DataFrame:
    digest = coalesce(unhex(sha2("payload", 256)), lit(b""))
    return messages.withColumns(
        {"digest": digest, "sent_micros": unix_micros("sent_at")}
    )


def _time_range_filter(batch_df: DataFrame) -> Column:
    """Build a Parquet pushdown predicate covering the batch's time range per topic and minute.

    The time buckets are widened if the batch would need more than `_MAX_RANGES` ranges.
    """
    time_col = col("sent_micros")
    bucket_width = _MICROS_PER_MINUTE
    while bucket_width < 1 << 60:
        ranges_df = batch_df.groupBy("topic", floor(time_col / bucket_width)).agg(
            F.min(time_col), F.max(time_col)
        )
        if len(ranges := ranges_df.take(_MAX_RANGES + 1)) <= _MAX_RANGES:
            predicates = (
                (col("topic") == topic) & time_col.between(*bounds)
                for topic, _, *bounds in ranges
            )
            return reduce(or_, predicates, lit(False))
        bucket_width *= 60
    return lit(True)
