"""Tests for scorer output, invalid message handling, crash recovery and concurrent scorers.

The patients, their phone numbers and the corrupted payloads are synthetic test data.
"""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from scoreyard.jobs.scorers import (
    Deployment,
    build_redacted_scorer,
    run_scorers,
    build_topic_scorer,
)
from scoreyard.jobs.trips import build_pickup_outlier_alerts, compute_percentile_radii
from scoreyard.layouts import ENERGY, TRIP
from scoreyard.models import ModelError
from scoreyard.models.store import save_model
from scoreyard.operators.quarantine import OnInvalid
from scoreyard.operators.shaping import create_small_df
from scoreyard.streaming.serving import (
    extract_dead_letters,
    result_messages,
    serve,
    validate_messages,
)
from tests.samples import (
    LOGISTIC_MODEL,
    NETWORK_MODEL,
    STUMP_MODEL,
    ZONE_MODEL,
    make_meter_message,
    make_patient_message,
    collect_tuples,
    values,
)


@pytest.fixture
def answer(spark, log):
    """Return a function that scores one message and returns the result's JSON key-value pairs.

    If present, `agent_timestamp` is checked to be recent and replaced with "now".
    """

    def score_message(scorer, model, message):
        log.send(message)
        published_df = result_messages(log.broker.read(spark), scorer, model, "out")
        (result,) = map(json.loads, values(published_df, "payload"))
        if timestamp := result.get("agent_timestamp"):
            processed_at = datetime.strptime(
                timestamp, "%Y-%m-%dT%H:%M:%S.%fZ"
            ).replace(tzinfo=UTC)
            assert (
                timedelta(0) <= datetime.now(UTC) - processed_at < timedelta(minutes=5)
            )
            result["agent_timestamp"] = "now"
        return list(result.items())

    return score_message


def make_dense_vector(*elements):
    return {"type": 1, "values": list(elements)}


def test_trip_result_includes_features_and_omits_processing_time(answer):
    trip = {"dt": "2024-07-01 02:00:00+02:00", "lat": 0, "lon": 9, "unknown": 1}
    assert answer(build_topic_scorer("trips"), ZONE_MODEL, trip) == [
        ("dt", "2024-07-01T00:00:00.000Z"),
        ("lat", 0),
        ("lon", 9),
        ("features", make_dense_vector(0, 9)),
        ("prediction", 1),
    ]


def test_meter_result_omits_coordinate_fields_and_actual_usage(answer):
    assert answer(
        build_topic_scorer("energy"),
        STUMP_MODEL,
        make_meter_message(10, Date="d", Energy_consomme=3),
    ) == [
        ("Date", "d"),
        ("Energy_restante", 10),
        ("prediction", 2),
        ("agent_timestamp", "now"),
        ("location", "1.0,2.0"),
    ]


@pytest.mark.parametrize(
    ("kind", "model"), [("screenings", LOGISTIC_MODEL), ("consults", NETWORK_MODEL)]
)
def test_diagnosis_is_appended_to_input_fields(answer, kind, model):
    assert answer(
        build_topic_scorer(kind),
        model,
        make_patient_message(5, lon="-3", lat=1.50, medecin_user="x"),
    ) == [
        *make_patient_message(5, lat="1.5", lon="-3").items(),
        ("rawPrediction", make_dense_vector(0, 0)),
        ("probability", make_dense_vector(0.5, 0.5)),
        ("prediction", 0),
        ("agent_timestamp", "now"),
        ("location", "1.5,-3"),
    ]


def test_vectors_can_be_plain_arrays(answer):
    result = dict(
        answer(
            build_topic_scorer("screenings", plain_arrays=True),
            LOGISTIC_MODEL,
            make_patient_message(9),
        )
    )
    assert (result["rawPrediction"], result["prediction"]) == ([-4.5, 4.5], 1)
    assert "location" not in result


def test_redacted_fields_are_absent_from_all_output(spark, log):
    pii_fields = {
        "nom_patient": "PRIVATE",
        "telephone_patient": "PRIVATE",
        "Nom_Patient": "PRIVATE",
    }
    log.send(
        make_patient_message(9, ville="Town", **pii_fields),
        pii_fields,
        b'{"nom_patient":"PRIVATE',
    )
    published_df = result_messages(
        log.broker.read(spark), build_redacted_scorer(), NETWORK_MODEL, "out"
    )
    assert values(published_df, "topic") == ["out", "out.rejected", "out.rejected"]
    output_text = repr(collect_tuples(published_df))
    assert "Town" in output_text
    assert "PRIVATE" not in output_text
    assert "sender" not in output_text


def test_redacting_unknown_field_raises(spark):
    with pytest.raises(KeyError, match="phone"):
        build_redacted_scorer(withheld=["phone"])


def test_scorer_rejects_wrong_model_type(spark, log):
    with pytest.raises(ModelError, match="corners"):
        result_messages(
            log.broker.read(spark), build_topic_scorer("energy"), ZONE_MODEL, "out"
        )


def test_batch_replay_does_not_duplicate_results_or_dead_letters(spark, log, output):
    def run():
        scorer = build_topic_scorer("energy")
        serve(
            spark, log.subscription(), scorer, STUMP_MODEL, output, "out"
        ).awaitTermination()

    log.send(make_meter_message(1), b"\xff{", make_meter_message("1"))
    run()
    log.lose_last_commit()
    log.send(make_meter_message(2))
    run()

    assert sorted(values(output.read(spark, ["out"]), "msg_id")) == [1, 4]
    dead_letters_df = extract_dead_letters(output.read(spark)).orderBy("msg_id")
    assert collect_tuples(
        dead_letters_df, "topic", "reason", "bad_field", "payload"
    ) == [
        ("in", "unreadable", None, b"\xff{"),
        (
            "in",
            "bad_feature",
            "Energy_restante",
            json.dumps(make_meter_message("1")).encode(),
        ),
    ]


def test_job_resumes_with_skip_policy_after_failing_on_invalid_message(
    spark, log, output
):
    def run(policy):
        scorer = build_topic_scorer("trips")
        serve(
            spark, log.subscription(), scorer, ZONE_MODEL, output, "out", policy
        ).awaitTermination()

    log.send({"lat": 1, "lon": 1}, {"lat": 1})
    with pytest.raises(
        StreamingQueryException, match="message 2 of topic in .* bad_feature lon"
    ):
        run(OnInvalid.ERROR)
    run(OnInvalid.SKIP)
    assert collect_tuples(output.read(spark), "msg_id", "topic") == [(1, "out")]


def test_each_topic_is_validated_by_its_own_layout(spark, log):
    for topic in ("a", "b", "ignored"):
        log.send({"lat": 1, "lon": 2, "dt": []}, None, topic=topic)
    routed_df = validate_messages(
        log.broker.read(spark), {"a": TRIP, "b": ENERGY}
    ).orderBy("msg_id")
    assert collect_tuples(
        routed_df, "topic", "headers.reason", "headers.bad_field"
    ) == [
        ("a.valid", None, None),
        ("a.rejected", "unreadable", None),
        ("b.rejected", "bad_feature", "Energy_restante"),
        ("b.rejected", "unreadable", None),
    ]


def test_pickups_outside_historical_zone_radius_trigger_alerts(spark, log):
    history_df = create_small_df(
        spark, [(0.0, 1.0), (0.0, 2.0), (None, 4.0)], "lat double, lon double"
    )
    log.send({"lat": 2, "lon": 0}, {"lat": 3, "lon": 0}, {"lat": 9, "lon": 0}, b"junk")
    radii = compute_percentile_radii(history_df, ZONE_MODEL)
    alerts_df = build_pickup_outlier_alerts(
        log.broker.read(spark), ZONE_MODEL, radii, "alerts"
    )
    assert values(alerts_df.filter("topic = 'alerts.rejected'"), "payload") == [b"junk"]
    assert list(
        map(json.loads, values(alerts_df.filter("topic = 'alerts'"), "payload"))
    ) == [
        {"lat": 3, "lon": 0, "cluster_no": 0, "distance": 3, "radius": 2},
        {"lat": 9, "lon": 0, "cluster_no": 2, "distance": 1, "radius": 0},
    ]


def test_run_scorers_rejects_shared_checkpoint_and_stops_all_on_failure(
    spark, log, tmp_path
):
    def make_deployment(topic):
        return Deployment(
            kind="trips",
            broker=log.broker.path,
            topic=topic,
            model=f"{tmp_path}/model",
            output_broker=f"{tmp_path}/{topic}/output",
            output_topic="out",
            checkpoint=f"{tmp_path}/{topic}/checkpoint",
            on_invalid="error",
        )

    save_model(spark, ZONE_MODEL, f"{tmp_path}/model")
    log.send(b"junk", topic="failing")
    idle = make_deployment("quiet")
    failing = make_deployment("failing")
    with pytest.raises(ValueError, match="checkpoint of its own"):
        run_scorers(spark, [idle, replace(failing, checkpoint=f"{idle.checkpoint}/")])
    with pytest.raises(StreamingQueryException, match="unreadable"):
        run_scorers(spark, [idle, failing])
    assert not spark.streams.active
