"""Message brokers backed by Kafka or by a log stored as a directory of Parquet files.

Both expose the same schema (`msg_id`, `partition_no`, `msg_offset`, `sent_at`, `msg_key`,
`payload`, `headers` and `topic`), so every job can run on either.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta
from itertools import count
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    current_timestamp,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    monotonically_increasing_id,
    reverse,
    spark_partition_id,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from scoreyard.functions.rows import struct_of
from scoreyard.operators.shaping import create_small_df
from scoreyard.storage import files

KAFKA_PREFIX = "kafka://"
MAX_PARTITIONS = 1 << 20

# A log may be partitioned by topic. Spark puts partition columns last, and a stream started on an
# empty directory fails if the column later appears in a different position.
_LOG_SCHEMA = (
    "msg_id bigint, partition_no int, msg_offset bigint, sent_at timestamp, msg_key string,"
    " payload binary, headers map<string, string>, topic string"
)
_OUTGOING_SCHEMA = (
    "msg_key string, payload binary, headers map<string, string>, topic string"
)
# Cap the micro-batch size so that a failure on a large backlog doesn't lose all progress.
MAX_BATCH_MESSAGES = 100_000_000
_BATCH_LIMIT = {"maxBytesPerTrigger": str(256 << 30)}
# `monotonically_increasing_id` stores the per-task row index in its lower 33 bits.
_MAX_ROWS_PER_TASK = 1 << 33

# Starting position of the first run: the oldest message, after the newest, or a timestamp.
Start = Literal["earliest", "latest"] | datetime
# Topic names, or None for all topics.
Topics = Sequence[str] | None


@dataclass(frozen=True)
class FolderBroker:
    """A message log stored as Parquet files, with exactly-once streaming writes.

    `options` are passed through to Spark's file stream source.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, topics: Topics = None) -> DataFrame:
        """Read the messages published so far, optionally filtered by topic."""
        return _filter_by_topics(
            spark.read.schema(_LOG_SCHEMA).parquet(self.path), topics
        )

    def publish(self, messages: DataFrame) -> None:
        """Append rows with a `topic` and `payload`, and optionally a `msg_key` and `headers`.

        Each task writes to its own partition, at offsets above the log's current maximum.
        """
        spark = messages.sparkSession
        self.require_shareable(spark)
        task_row_index = monotonically_increasing_id() % _MAX_ROWS_PER_TASK
        df = _select_producer_columns(messages).select(
            spark_partition_id().alias("partition_no"),
            (task_row_index + self._next_offset(spark)).alias("msg_offset"),
            current_timestamp().alias("sent_at"),
            "*",
        )
        output_df = df.select(
            _message_id_from_offset("partition_no", "msg_offset").alias("msg_id"), "*"
        )
        output_df.write.parquet(self.path, mode="append", partitionBy="topic")

    def require_shareable(self, spark: SparkSession) -> None:
        """Raise if files added to a topic's partition directory would be invisible to readers."""
        names = files.list_names(spark, self.path)
        if "_spark_metadata" in names:
            raise FileExistsError(
                f"a stream writes to {self.path}, so readers would ignore others"
            )
        if not all(name.startswith(("topic=", "_", ".")) for name in names):
            raise FileExistsError(
                f"{self.path} holds files that aren't in a topic's subfolder"
            )

    def in_offset_order(self, limit: int) -> FolderBroker:
        """Return a broker that reads all pending files at once, as they aren't in offset order."""
        options = {
            name: value
            for name, value in self.options.items()
            if "PerTrigger" not in name
        }
        return replace(self, options=options | {"maxBytesPerTrigger": str(1 << 62)})

    def start_position(self, spark: SparkSession, topics: Topics, start: Start) -> Any:
        """Return the starting offset of each existing partition as JSON-serializable data."""
        if start == "earliest" or not files.exists(spark, self.path):
            return []
        in_range = (
            lit(False)
            if start == "latest"
            else unix_micros("sent_at") >= _to_epoch_micros(start)
        )
        first_offset = F.min(when(in_range, col("msg_offset")))
        partitions = (
            self.read(spark, topics)
            .groupBy("topic", "partition_no")
            .agg(coalesce(first_offset, F.max("msg_offset") + 1))
            .take(MAX_PARTITIONS + 1)
        )
        if len(partitions) > MAX_PARTITIONS:
            raise ValueError(f"{self.path} has more than {MAX_PARTITIONS} partitions")
        return [list(partition) for partition in partitions]

    def subscribe(
        self, spark: SparkSession, topics: Topics, position: Any
    ) -> DataFrame:
        """Stream the topics from a `start_position`. Partitions created later are read in full."""
        limit = {} if "maxFilesPerTrigger" in self.options else _BATCH_LIMIT
        reader = spark.readStream.schema(_LOG_SCHEMA).options(
            **{**limit, **self.options}
        )
        messages = _filter_by_topics(reader.parquet(self._stream_path(spark)), topics)
        if not position:
            return messages
        # `start_position` caps the partition count, so the offsets are small enough to broadcast.
        offsets_df = create_small_df(
            spark, position, "topic string, partition_no int, first_offset bigint"
        )
        return (
            messages.filter(_min_offset_filter(topics, position))
            .join(broadcast(offsets_df), ["topic", "partition_no"], "left")
            .filter(isnull("first_offset") | (col("msg_offset") >= col("first_offset")))
            .select(*messages.columns)
        )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a Parquet stream writer that partitions by `topic` and keeps source offsets."""
        writer = messages.writeStream.format("parquet").partitionBy("topic")
        return writer.option("path", self.path)

    def _next_offset(self, spark: SparkSession) -> int:
        if not files.exists(spark, self.path):
            return 0
        return self.read(spark).agg(zeroifnull(F.max("msg_offset") + 1)).first()[0]

    def _stream_path(self, spark: SparkSession) -> str:
        """Return a path Spark can stream: a glob for one file, or a directory created as needed."""
        if files.is_file(spark, self.path):
            parent, separator, name = self.path.rpartition("/")
            return f"{parent}{separator}{{{name}}}"
        if not files.exists(spark, self.path):
            files.make_folder(spark, self.path)
        return self.path


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster accessed through Spark's connector, with at-least-once writes.

    `options`, such as `kafka.security.protocol`, are passed through to the connector.
    """

    servers: str
    group: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, topics: Topics = None) -> DataFrame:
        """Read the messages retained by the cluster, optionally filtered by topic."""
        options = self.subscription_options(
            topics, self.start_position(spark, topics, "earliest")
        )
        return from_kafka(spark.read.format("kafka").options(**options).load())

    def publish(self, messages: DataFrame) -> None:
        """Send rows with a `topic` and `payload`, and optionally a `msg_key` and `headers`."""
        self.send(_select_producer_columns(messages))

    def send(self, messages: DataFrame) -> None:
        """Write a batch of messages that already have all producer columns to Kafka."""
        to_kafka(messages).write.format("kafka").options(
            **self.connection_options()
        ).save()

    def in_offset_order(self, limit: int) -> KafkaBroker:
        """Return a broker with batches of about `limit` messages; Kafka guarantees offset order."""
        return replace(
            self, options={**self.options, "maxOffsetsPerTrigger": str(limit)}
        )

    def start_position(self, spark: SparkSession, topics: Topics, start: Start) -> Any:
        """Return the connector options that set the starting offsets of the first run."""
        if isinstance(start, datetime):
            return {
                "startingTimestamp": str(_to_epoch_micros(start) // 1000),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {"startingOffsets": start}

    def subscribe(
        self, spark: SparkSession, topics: Topics, position: Any
    ) -> DataFrame:
        """Stream the topics from a `start_position`."""
        limit = {"maxOffsetsPerTrigger": str(MAX_BATCH_MESSAGES)}
        options = limit | self.subscription_options(topics, position)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a Kafka stream writer that sends each message to its `topic`."""
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self.connection_options())
        )

    def connection_options(self) -> dict[str, str]:
        """Return the connector options shared by reads and writes."""
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def subscription_options(self, topics: Topics, position: Any) -> dict[str, str]:
        """Return the connector's read options. Reading all topics skips internal `__` topics."""
        topic_options = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "(?!__).*"}
        )
        group = {"kafka.group.id": self.group} if self.group else {}
        return (
            self.connection_options()
            | topic_options
            | group
            | position
            | {"includeHeaders": "true"}
        )


Broker = FolderBroker | KafkaBroker


def open_broker(
    address: str, group: str | None = None, options: Mapping[str, str] | None = None
) -> Broker:
    """Return a `KafkaBroker` for `kafka://host:port,...`, or a `FolderBroker` for any other path."""
    if address.startswith(KAFKA_PREFIX):
        return KafkaBroker(address.removeprefix(KAFKA_PREFIX), group, options or {})
    return FolderBroker(address, options or {})


def parse_start(text: str) -> Start:
    """Parse a user-supplied starting position: `earliest`, `latest` or an ISO 8601 timestamp."""
    return text if text in ("earliest", "latest") else datetime.fromisoformat(text)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `msg_id` is unique per topic and stable on replay."""
    # Kafka allows duplicate header keys but a map doesn't, so keep the last value for each key.
    reversed_headers = reverse("headers")
    unique_headers = F.filter(
        reversed_headers,
        lambda header, i: array_position(reversed_headers.key, header.key) == i + 1,
    )
    return records.select(
        _message_id_from_offset("partition", "offset").alias("msg_id"),
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("sent_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("payload"),
        map_from_entries(unique_headers).cast("map<string, string>").alias("headers"),
        "topic",
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema.

    If present, `msg_id` is sent as the `source_id` header so consumers can detect duplicates.
    """
    headers = coalesce(map_entries("headers"), array())
    if "msg_id" in messages.columns:
        source_id = struct_of(
            {"key": lit("source_id"), "value": col("msg_id").cast("string")}
        )
        headers = concat(headers, array(source_id))
    return messages.select(
        "topic",
        col("msg_key").alias("key"),
        col("payload").alias("value"),
        headers.cast("array<struct<key string, value binary>>").alias("headers"),
    )


def _filter_by_topics(messages: DataFrame, topics: Topics) -> DataFrame:
    if topics is None:
        # An empty string used as a partition value is read back as null.
        return messages.fillna("", "topic")
    return messages.filter(col("topic").isin(*topics))


def _min_offset_filter(topics: Topics, position: Any) -> Column:
    """Build a coarse starting-offset predicate that pushes down to Parquet to skip the backlog."""
    if topics is None:
        return lit(True)
    known_partitions = {(topic, partition_no) for topic, partition_no, _ in position}
    first_new_partition = next(
        i
        for i in count()
        if any((topic, i) not in known_partitions for topic in topics)
    )
    may_be_new = (col("partition_no") < 0) | (
        col("partition_no") >= first_new_partition
    )
    return may_be_new | (col("msg_offset") >= min(offset for *_, offset in position))


def _select_producer_columns(messages: DataFrame) -> DataFrame:
    """Conform messages to the producer schema, filling missing optional columns with nulls."""
    encoded_df = messages.withColumn("payload", col("payload").cast("binary"))
    return encoded_df.to(StructType.fromDDL(_OUTGOING_SCHEMA))


def _message_id_from_offset(partition_col: str, offset_col: str) -> Column:
    return col(offset_col) * MAX_PARTITIONS + col(partition_col)


def _to_epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the epoch, treating naive values as UTC."""
    tz_aware = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return (tz_aware - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)
