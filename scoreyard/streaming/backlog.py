"""Process a topic's backlog in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, map_concat
from pyspark.sql.streaming import StreamingQuery

from scoreyard.operators.ordering import with_running_totals
from scoreyard.storage import files
from scoreyard.storage.scratch import stored_for_now
from scoreyard.storage.versions import (
    get_latest_version,
    get_next_version,
    parse_version_number,
)
from scoreyard.streaming.brokers import MAX_BATCH_MESSAGES, Broker
from scoreyard.streaming.subscriptions import Subscription

_POSITION_COLUMNS = ["topic", "partition_no", "msg_offset"]
_RANGE_FILE = "range.json"


def process_backlog(
    spark: SparkSession,
    subscription: Subscription,
    transform: Callable[[DataFrame], DataFrame],
    destination: Broker,
    limit: int = MAX_BATCH_MESSAGES,
) -> StreamingQuery:
    """Start a query that transforms at most `limit` messages at a time and publishes the results.

    Sources deliver whole files or approximate batch sizes, so each micro-batch is split into offset
    ranges that are published sequentially with a `batch_no` header. Each range is recorded in the
    checkpoint before processing. On restart, the last recorded range is completed and the remaining
    messages are split again using the current limit.
    """
    if limit < 1:
        raise ValueError(f"a batch must be allowed at least one message, not {limit}")
    publish = subscription.publisher(spark, destination)
    ranges_path = f"{subscription.checkpoint}/ranges"

    def process_range(
        messages_df: DataFrame, version_path: str, after: list | None, until: list
    ) -> None:
        batch_no = parse_version_number(version_path)
        results_df = transform(messages_df.filter(_is_after(after) & ~_is_after(until)))
        headers = map_concat("headers", create_map(lit("batch_no"), lit(str(batch_no))))
        publish(results_df.withColumn("headers", headers), batch_no)

    def process_micro_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        # Materialize a sorted copy so that range filters benefit from Parquet data skipping.
        with stored_for_now(batch_df.orderBy(*_POSITION_COLUMNS)) as messages_df:
            version_path, cursor = (
                get_latest_version(spark, ranges_path, _RANGE_FILE),
                None,
            )
            last_range = (
                files.read_json(spark, f"{version_path}/{_RANGE_FILE}")
                if version_path
                else {}
            )
            if last_range.get("delivery_no") == micro_batch_id:
                process_range(
                    messages_df,
                    version_path,
                    last_range["after"],
                    cursor := last_range["until"],
                )
            for until in _iter_range_ends(messages_df.filter(_is_after(cursor)), limit):
                version_path = get_next_version(spark, ranges_path)
                offset_range = {
                    "delivery_no": micro_batch_id,
                    "after": cursor,
                    "until": until,
                }
                files.write_json(spark, f"{version_path}/{_RANGE_FILE}", offset_range)
                process_range(messages_df, version_path, cursor, until)
                cursor = until

    rate_limited = replace(
        subscription, broker=subscription.broker.in_offset_order(limit)
    )
    return rate_limited.run(
        rate_limited.messages(spark).writeStream.foreachBatch(process_micro_batch)
    )


def _iter_range_ends(messages_df: DataFrame, limit: int) -> Iterator[list]:
    """Lazily fetch the position of every `limit`th message and of the last message."""
    positions_df = messages_df.select(*_POSITION_COLUMNS, lit(1).alias("n"))
    numbered_df = with_running_totals(positions_df, [], _POSITION_COLUMNS, ["n"])
    row_no = col("n_so_far")
    ends_df = numbered_df.filter((row_no % limit == 0) | (row_no == col("n_total")))
    return map(
        list,
        ends_df.select(*_POSITION_COLUMNS)
        .orderBy(*_POSITION_COLUMNS)
        .toLocalIterator(),
    )


def _is_after(position: list | None) -> Column:
    """Build a predicate matching messages after `position`, or all messages if it is None.

    Columns are compared individually because struct comparisons can't be pushed down to Parquet.
    """
    if position is None:
        return lit(True)
    is_after = lit(False)
    for name, value in reversed(list(zip(_POSITION_COLUMNS, position, strict=True))):
        is_after = (col(name) > value) | ((col(name) == value) & is_after)
    return is_after
