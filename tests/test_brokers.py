"""Broker and subscription tests. Hosts and messages are synthetic; no test connects to Kafka."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest

from scoreyard.operators.shaping import create_small_df
from scoreyard.streaming.brokers import (
    FolderBroker,
    from_kafka,
    open_broker,
    parse_start,
    to_kafka,
)
from scoreyard.streaming.subscriptions import CheckpointMismatchError, stopping_together
from tests.samples import JULY_FIRST, collect_tuples, values

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,"
    " headers array<struct<key string, value binary>>"
)


@pytest.fixture
def forward(spark, output):
    """Forward a subscription's messages to the output and return all output message IDs."""

    def run(subscription):
        subscription.publish(subscription.messages(spark), output).awaitTermination()
        return sorted(values(output.read(spark), "msg_id"))

    return run


def test_later_messages_get_higher_offsets_and_unique_ids(spark, output):
    for payloads in (["a", "b", "c"], ["later"]):
        rows = [("t", payload) for payload in payloads]
        output.publish(create_small_df(spark, rows, "topic string, payload string"))
    published_df = output.read(spark, ["t"]).orderBy("msg_offset", "payload")
    assert values(published_df, "payload") == [b"a", b"b", b"c", b"later"]
    assert len(set(values(published_df, "msg_id"))) == 4


def test_stream_started_before_log_exists_receives_all_messages(spark, log, output):
    source = FolderBroker(f"{log.folder}/not-yet")
    consumer = replace(
        log.subscription(start="latest"), broker=source, stop_when_caught_up=False
    )
    input_df = create_small_df(
        spark, [("in", "a"), ("other", "b")], "topic string, payload string"
    )
    with stopping_together() as queries:
        queries.append(consumer.publish(consumer.messages(spark), output))
        source.publish(input_df)
        queries[0].processAllAvailable()
    assert collect_tuples(output.read(spark), "topic", "payload") == [("in", b"a")]


def test_latest_start_position_applies_only_to_first_run(log, forward):
    log.send({}, {})
    assert forward(log.subscription(start="latest")) == []
    log.send({})
    assert forward(log.subscription(start="latest")) == [3]
    log.send({})
    assert forward(log.subscription(start="earliest")) == [3, 4]


def test_partition_added_after_subscribing_is_read_from_earliest_offset(log, forward):
    log.n_sent = 100
    log.send({}, partition_no=0)
    log.send({}, partition_no=2)
    assert forward(log.subscription(start="latest")) == []
    log.n_sent = 0
    log.send({}, partition_no=1)
    log.send({}, partition_no=3)
    assert forward(log.subscription(start="latest")) == [1, 2]


def test_batch_publish_to_streaming_sink_raises(spark, log, forward, output):
    log.send({})
    forward(log.subscription())
    with pytest.raises(FileExistsError, match="a stream writes to"):
        output.publish(log.broker.read(spark))


def test_start_timestamp_resolves_to_offset_and_includes_late_messages(log, forward):
    for day in (0, 5, 1):
        log.send({}, day=day)
    assert forward(log.subscription(start=JULY_FIRST + timedelta(days=5))) == [2, 3]


def test_checkpoint_must_match_topics_and_output(log, forward, tmp_path):
    log.send({})
    forward(log.subscription())
    with pytest.raises(CheckpointMismatchError, match="belongs to topics"):
        forward(log.subscription(["other"]))
    with pytest.raises(CheckpointMismatchError, match="wasn't written under"):
        forward(replace(log.subscription(), checkpoint=f"{tmp_path}/new"))


@pytest.mark.parametrize(
    "fault", [{"topics": "in"}, {"topics": []}, {"start": "newest"}]
)
def test_subscription_rejects_invalid_arguments(log, fault):
    with pytest.raises(ValueError, match="must be"):
        log.subscription(**fault)


def test_consumer_group_and_start_position_map_to_kafka_options(spark):
    kafka = open_broker(
        "kafka://a.invalid:9092", "readers", {"maxOffsetsPerTrigger": "10"}
    )
    position = kafka.start_position(spark, ["x", "y"], parse_start("latest"))
    assert kafka.subscription_options(["x", "y"], position) == {
        "kafka.bootstrap.servers": "a.invalid:9092",
        "kafka.group.id": "readers",
        "maxOffsetsPerTrigger": "10",
        "subscribe": "x,y",
        "startingOffsets": "latest",
        "includeHeaders": "true",
    }
    timestamp_position = kafka.start_position(
        spark, None, parse_start("1970-01-01T00:00:02")
    )
    assert timestamp_position["startingTimestamp"] == "2000"


def test_converts_kafka_records_to_and_from_messages(spark):
    headers = [("h", b"first"), ("h", b"last")]
    records = [
        (b"k", b"\xff", "t", 0, 1, JULY_FIRST, headers),
        (None, None, "t", 1, 0, JULY_FIRST, None),
    ]
    messages_df = from_kafka(spark.createDataFrame(records, KAFKA_RECORD_SCHEMA))
    assert collect_tuples(messages_df) == [
        (2**20, 0, 1, JULY_FIRST, "k", b"\xff", [("h", "last")], "t"),
        (1, 1, 0, JULY_FIRST, None, None, None, "t"),
    ]
    assert to_kafka(messages_df).collect() == [
        ("t", "k", b"\xff", [("h", b"last"), ("source_id", b"1048576")]),
        ("t", None, None, [("source_id", b"1")]),
    ]
