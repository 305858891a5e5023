"""Subscriptions that define a streaming job's input topics, starting position and checkpoint."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreyard.storage import files
from scoreyard.streaming.brokers import Broker, FolderBroker, Start, Topics
from scoreyard.streaming.publishing import STAGING_FOLDER, BatchPublisher

_SUBSCRIPTION_FILE = "subscription.json"
_OWNER_FILE = "_owner.json"


class CheckpointMismatchError(RuntimeError):
    """Raised when a checkpoint or output directory belongs to another job."""


@dataclass(frozen=True)
class Subscription:
    """A job's subscription to a set of topics. `start` applies only to a new checkpoint.

    The job runs until stopped, triggering micro-batches back to back or once per `interval`, such
    as "1 minute". With `stop_when_caught_up`, it stops after processing the messages available at
    startup.
    """

    broker: Broker
    topics: Topics
    checkpoint: str
    start: Start = "earliest"
    stop_when_caught_up: bool = False
    interval: str | None = None

    def __post_init__(self) -> None:
        if self.topics is not None and (
            isinstance(self.topics, str) or not self.topics
        ):
            raise ValueError(
                "topics must be a list of one or more names, or None for all"
            )
        if not isinstance(self.start, datetime) and self.start not in (
            "earliest",
            "latest",
        ):
            raise ValueError(
                f"start must be 'earliest', 'latest' or a time, not {self.start!r}"
            )

    def messages(self, spark: SparkSession) -> DataFrame:
        """Return the message stream. Raise if the checkpoint was created for different topics."""
        return self.broker.subscribe(
            spark, self.topics, self._registration(spark)["position"]
        )

    def identity(self, spark: SparkSession) -> str:
        """Return an ID that is unique to this checkpoint and stable across restarts."""
        return self._registration(spark)["id"]

    def run(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query over `messages` with this subscription's checkpoint and trigger."""
        if self.stop_when_caught_up:
            writer = writer.trigger(availableNow=True)
        elif self.interval:
            writer = writer.trigger(processingTime=self.interval)
        return writer.option("checkpointLocation", self.checkpoint).start()

    def publish(self, messages: DataFrame, destination: Broker) -> StreamingQuery:
        """Start publishing a stream derived from `messages`, routing each row by its `topic`.

        A destination directory is shared if the job also reads from it or other jobs already share
        it. Any other directory is claimed exclusively and written with Spark's file sink, which
        avoids moving files.
        """
        spark = messages.sparkSession
        if isinstance(destination, FolderBroker):
            if self._shares(spark, destination):
                publish_batch = self.publisher(spark, destination)
                return self.run(messages.writeStream.foreachBatch(publish_batch))
            self.claim(spark, destination.path)
        return self.run(destination.stream_writer(messages))

    def publisher(self, spark: SparkSession, destination: Broker) -> BatchPublisher:
        """Create a `BatchPublisher` for a broker that may be shared with other jobs."""
        if isinstance(destination, FolderBroker):
            destination.require_shareable(spark)
            files.make_folder(spark, f"{destination.path}/{STAGING_FOLDER}")
        return BatchPublisher(destination, self.identity(spark))

    def claim(self, spark: SparkSession, path: str) -> None:
        """Make this checkpoint the owner of an output directory that tracks batch numbers.

        Another checkpoint would number its batches from zero again, and they would silently be
        treated as replays of batches already written to the directory.
        """
        owner = {"subscription": self.identity(spark)}
        names = [
            name for name in files.list_names(spark, path) if not name.startswith(".")
        ]
        if not names:
            files.write_json(spark, f"{path}/{_OWNER_FILE}", owner)
        elif (
            _OWNER_FILE not in names
            or files.read_json(spark, f"{path}/{_OWNER_FILE}") != owner
        ):
            raise CheckpointMismatchError(
                f"{path} wasn't written under checkpoint {self.checkpoint}"
            )

    def _shares(self, spark: SparkSession, destination: FolderBroker) -> bool:
        is_source = isinstance(self.broker, FolderBroker) and (
            files.qualified(spark, self.broker.path)
            == files.qualified(spark, destination.path)
        )
        return is_source or files.exists(spark, f"{destination.path}/{STAGING_FOLDER}")

    def _registration(self, spark: SparkSession) -> dict:
        """Load the subscription metadata from the checkpoint, creating it on the first run."""
        path = f"{self.checkpoint}/{_SUBSCRIPTION_FILE}"
        topics = None if self.topics is None else sorted(self.topics)
        if files.exists(spark, path):
            registration = files.read_json(spark, path)
            if registration["topics"] != topics:
                raise CheckpointMismatchError(
                    f"{self.checkpoint} belongs to topics {registration['topics']}, not {topics}"
                )
            return registration
        if files.exists(spark, f"{self.checkpoint}/offsets"):
            raise CheckpointMismatchError(
                f"{self.checkpoint} belongs to a job with unknown topics"
            )
        position = self.broker.start_position(spark, topics, self.start)
        registration = {"id": uuid.uuid4().hex, "topics": topics, "position": position}
        files.write_json(spark, path, registration)
        return registration


@contextmanager
def stopping_together() -> Iterator[list[StreamingQuery]]:
    """Yield a list for tracking started queries, and stop them all on exit."""
    queries: list[StreamingQuery] = []
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def await_all(queries: Sequence[StreamingQuery], poll_seconds: float = 0.1) -> None:
    """Wait for all queries to terminate, raising the exception of the first one that fails.

    This polls from Python because Ctrl-C during a JVM call breaks the Py4J connection.
    """
    running = list(queries)
    while running:
        time.sleep(poll_seconds)
        for terminated_query in [query for query in running if not query.isActive]:
            terminated_query.awaitTermination()
            running.remove(terminated_query)
