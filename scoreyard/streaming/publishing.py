"""Publish micro-batches to a broker that has concurrent readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scoreyard.storage import files
from scoreyard.storage.tables import SUCCESS_MARKER, write_new_version
from scoreyard.storage.versions import get_latest_version
from scoreyard.streaming.brokers import Broker, FolderBroker

STAGING_FOLDER = "_staging"


class BatchPublisher:
    """Publishes numbered batches of messages, preserving their IDs, partitions and offsets.

    Writes to a `FolderBroker` are exactly-once. Each batch is written to a staging directory hidden
    from readers, then its files are moved into the topic partitions. A replay reuses the staged
    batch and moves only the remaining files. With Kafka, a replayed batch is sent again.
    """

    def __init__(self, destination: Broker, producer_id: str) -> None:
        self._destination = destination
        self._sender = producer_id
        self._own_staging: dict[int, str] = {}

    def __call__(self, messages: DataFrame, batch_no: int) -> None:
        """Publish a batch, assuming that earlier batches will no longer be replayed."""
        spark = messages.sparkSession
        broker = self._destination
        if not isinstance(broker, FolderBroker):
            broker.send(messages)
            return
        for committed_batch_no in [
            number for number in self._own_staging if number < batch_no
        ]:
            files.remove_own_folder(spark, self._own_staging.pop(committed_batch_no))

        staging_path = f"{broker.path}/{STAGING_FOLDER}/{self._sender}-{batch_no}"
        if not files.exists(spark, staging_path):
            self._own_staging[batch_no] = staging_path
        version_path = get_latest_version(spark, staging_path, SUCCESS_MARKER)
        version_path = version_path or write_new_version(
            messages, staging_path, ["topic"]
        )
        for topic_dir in set(files.list_names(spark, version_path)) - {SUCCESS_MARKER}:
            for name in files.list_names(spark, f"{version_path}/{topic_dir}"):
                files.move(
                    spark,
                    f"{version_path}/{topic_dir}/{name}",
                    f"{broker.path}/{topic_dir}/{name}",
                )
