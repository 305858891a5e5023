"""Tests for shared brokers, backlogs, and result collection and repair. All messages are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from scoreyard.jobs.results import (
    collect_predictions,
    repair_results,
    score_and_collect,
)
from scoreyard.jobs.scorers import Deployment, build_topic_scorer
from scoreyard.models.store import save_model
from scoreyard.operators.shaping import create_small_df
from scoreyard.sources.warehouse import SCHEMAS
from scoreyard.storage import files
from scoreyard.streaming.backlog import process_backlog
from scoreyard.streaming.live_tables import read_outcome
from scoreyard.streaming.serving import extract_dead_letters, result_messages
from scoreyard.streaming.subscriptions import Subscription, stopping_together
from tests.samples import (
    JULY_FIRST,
    LOGISTIC_MODEL,
    STUMP_MODEL,
    ZONE_MODEL,
    make_meter_message,
    make_patient_message,
    collect_tuples,
    values,
)

MODELS = {"trips": ZONE_MODEL, "energy": STUMP_MODEL, "screenings": LOGISTIC_MODEL}


@pytest.fixture
def scorers(spark, output, tmp_path):
    """Return three scorer deployments that share one broker directory for input and output."""
    for kind, model in MODELS.items():
        save_model(spark, model, f"{tmp_path}/{kind}/model")
    return [
        Deployment(
            kind=kind,
            broker=output.path,
            topic=kind,
            model=f"{tmp_path}/{kind}/model",
            output_broker=output.path,
            output_topic=f"{kind}.scored",
            checkpoint=f"{tmp_path}/{kind}/checkpoint",
            start="earliest",
        )
        for kind in MODELS
    ]


@pytest.fixture
def send(spark, output):
    def publish(*messages):
        rows = [(topic, json.dumps(fields)) for topic, fields in messages]
        output.publish(
            create_small_df(spark, rows, "topic string, payload string").coalesce(1)
        )

    return publish


@pytest.fixture
def crash_at_move(monkeypatch):
    """Return a function that makes only the nth move of a published file fail."""

    def inject_failure(n):
        original_move = files.move
        attempts = iter(range(1, 10**6))

        def failing_move(*args):
            if next(attempts) == n:
                raise OSError("crash")
            original_move(*args)

        monkeypatch.setattr(files, "move", failing_move)

    return inject_failure


def test_subscriber_started_before_scorers_receives_all_results(
    spark, output, scorers, send, tmp_path
):
    table_path = f"{tmp_path}/table"
    topics = [scorer.output_topic for scorer in scorers]
    with stopping_together() as queries:
        subscription = Subscription(output, topics, f"{tmp_path}/checkpoint")
        queries.append(collect_predictions(spark, subscription, table_path))
        queries.extend(scorer.launch(spark) for scorer in scorers)
        send(
            ("trips", {"lat": 0.1, "lon": 9}),
            ("energy", make_meter_message(50, lat=1e7, lon=-1e-4)),
            ("screenings", make_patient_message(5, lat=" 1.50", lon=-3)),
            ("screenings", make_patient_message(5, lat="1,2", lon="3")),
            ("trips", {"lat": 1}),
        )
        for query in reversed(queries):
            query.processAllAvailable()
    predictions_df = read_outcome(spark, table_path).orderBy("msg_id")
    assert collect_tuples(predictions_df.drop("msg_id", "payload", "reason")) == [
        ("trips", 1.0, None, 0.1, 9.0),
        ("energy", 4.0, None, 1e7, -1e-4),
        ("screenings", 0.0, 0.5, 1.5, -3.0),
        ("screenings", 0.0, 0.5, None, None),
    ]
    assert collect_tuples(
        extract_dead_letters(output.read(spark)), "topic", "bad_field"
    ) == [("trips", "lon")]


def test_results_are_delivered_exactly_once_after_publish_crash(
    spark, output, scorers, send, crash_at_move, tmp_path
):
    def run():
        score_and_collect(
            spark, scorers[:1], f"{tmp_path}/table", f"{tmp_path}/at", True
        )

    send(("trips", {"lat": 0, "lon": 9}), ("trips", {}))
    crash_at_move(2)
    with pytest.raises(StreamingQueryException, match="crash"):
        run()
    send(("trips", {"lat": 9, "lon": 0}))
    run()
    run()
    topic_counts = Counter(values(output.read(spark), "topic"))
    assert topic_counts == {"trips": 3, "trips.scored": 2, "trips.scored.rejected": 1}
    assert sorted(values(read_outcome(spark, f"{tmp_path}/table"), "prediction")) == [
        1,
        2,
    ]


def test_log_without_topic_directories_cannot_be_shared(spark, log):
    log.send({})
    subscription = log.subscription()
    with pytest.raises(FileExistsError, match="subfolder"):
        subscription.publish(subscription.messages(spark), log.broker)


def test_interrupted_backlog_resumes_without_gaps_or_duplicates(
    spark, log, output, crash_at_move
):
    def run(limit):
        def score_batch(batch_df):
            return result_messages(
                batch_df, build_topic_scorer("trips"), ZONE_MODEL, "out"
            )

        throttled_broker = replace(log.broker, options={"maxFilesPerTrigger": "1"})
        subscription = replace(log.subscription(), broker=throttled_broker)
        process_backlog(
            spark, subscription, score_batch, output, limit
        ).awaitTermination()

    def read_published():
        return sorted(collect_tuples(output.read(spark), "msg_id", "headers.batch_no"))

    for log.n_sent, partition_no in [(100, 0), (50, 1), (0, 0)]:
        log.send(*[{"lat": 1, "lon": 1}] * 3, partition_no=partition_no)
    crash_at_move(2)
    with pytest.raises(StreamingQueryException, match="crash"):
        run(limit=2)
    assert read_published() == [(1, "1"), (2, "1")]
    log.n_sent = 200
    log.send(b"junk")
    run(limit=4)
    assert read_published() == list(
        zip([1, 2, 3, 51, 52, 53, 101, 102, 103, 201], "1123342335")
    )


def test_repair_keeps_earliest_valid_result_and_rescores_missing(spark, log, tmp_path):
    log.send(b"junk", make_meter_message(1), make_meter_message(50), b"\xff")
    log.send(make_meter_message(1), topic="other")
    existing_results = [
        ("in", 1, "scored", 2, 7),
        ("in", 1, "scored", 1, 8),
        ("in", 1, "scored", 1, 9),
        ("in", 1, "scored", 0, "NaN"),
        ("in", 2, "rejected", 0, 5),
        ("other", 3, "scored", 0, 5),
        ("in", None, "scored", 0, 5),
    ]
    rows = [
        (
            result_id,
            *fields,
            0,
            JULY_FIRST + timedelta(day),
            json.dumps({"prediction": value}).encode(),
        )
        for result_id, (*fields, day, value) in enumerate(existing_results)
    ]
    results_df = create_small_df(spark, rows, SCHEMAS["result_messages"])
    for _ in range(2):
        scorers = {"in": (build_topic_scorer("energy"), STUMP_MODEL)}
        repaired_df = repair_results(
            log.broker.read(spark), results_df, scorers, f"{tmp_path}/table"
        )
        assert sorted(
            collect_tuples(
                repaired_df, "msg_id", "status", "result_id", "prediction", "payload"
            )
        ) == [
            (1, "kept", 1, 8.0, None),
            (2, "rescored", None, 2.0, None),
            (3, "rescored", None, 4.0, None),
            (4, "rejected", None, None, b"\xff"),
        ]
