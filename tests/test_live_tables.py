"""Tests for streaming tables across restarts, replayed batches and late-arriving messages.

All messages, including the corrupted ones, are synthetic test data.
"""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import timedelta
from itertools import permutations
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from scoreyard.jobs import energy, patients, reviews, trips
from scoreyard.layouts import TRIP
from scoreyard.models.store import load_model, save_model
from scoreyard.operators.shaping import create_small_df
from scoreyard.storage import files
from scoreyard.storage.tables import write_new_version
from scoreyard.storage.versions import get_next_version
from scoreyard.streaming.deduplication import drop_resends, deduplicate_messages
from scoreyard.streaming.keyed_table import ConcurrentWriteError, KeyedTable
from scoreyard.streaming.live_tables import read_outcome, read_totals
from scoreyard.streaming.moving_centres import follow_stream, read_assignments
from scoreyard.streaming.subscriptions import Subscription, stopping_together
from tests.samples import (
    JULY_FIRST,
    LOGISTIC_MODEL,
    SENTIMENT_MODEL,
    STUMP_MODEL,
    ZONE_MODEL,
    make_meter_message,
    make_patient_message,
    collect_tuples,
    values,
)

VERSIONED_SCHEMA = "key string, version int"
FIRST_DAY = JULY_FIRST.date()


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def crash_between(spark, log):
    """Run a job on one batch, simulate a pre-commit crash, then restart with a day-late batch."""

    def run(job, *args, first, late):
        log.send(*first, day=1)
        job(spark, log.subscription(), *args).awaitTermination()
        log.lose_last_commit()
        log.send(*late, day=0)
        job(spark, log.subscription(), *args).awaitTermination()

    return run


def test_upserts_are_order_independent(spark, tmp_path):
    batches = [[("a", 2), ("b", 1)], [("a", 1), ("b", 3)]]
    for index, ordered_batches in enumerate(permutations(batches)):
        table = KeyedTable(spark, f"{tmp_path}/{index}", ["key"], ["version"])
        for batch in ordered_batches:
            table.upsert(create_small_df(spark, batch, VERSIONED_SCHEMA))
        assert sorted(collect_tuples(table.read())) == [("a", 2), ("b", 3)]


def test_latest_upsert_wins_on_equal_precedence(spark, path):
    table = KeyedTable(spark, path, ["key"], max_parts=2)
    for version in (3, 1, 4, 2):
        table.upsert(create_small_df(spark, [(None, version)], VERSIONED_SCHEMA))
        assert collect_tuples(table.read()) == [(None, version)]


def test_upsert_fails_instead_of_overwriting_concurrent_write(spark, path, monkeypatch):
    table = KeyedTable(spark, path, ["key"])

    def write_after_concurrent_upsert(df, output_path):
        monkeypatch.undo()
        table.upsert(create_small_df(spark, [("other", 1)], VERSIONED_SCHEMA))
        return write_new_version(df, output_path)

    monkeypatch.setattr(
        "scoreyard.streaming.keyed_table.write_new_version",
        write_after_concurrent_upsert,
    )
    with pytest.raises(ConcurrentWriteError):
        table.upsert(create_small_df(spark, [("own", 1)], VERSIONED_SCHEMA))
    assert collect_tuples(table.read()) == [("other", 1)]


def test_compaction_does_not_affect_large_part_or_open_readers(spark, path):
    table = KeyedTable(spark, path, ["key"], ["version"], max_parts=3)
    table.upsert(
        create_small_df(
            spark, [(str(n), 0) for n in range(5000)], VERSIONED_SCHEMA
        ).coalesce(1)
    )
    snapshot_df = table.read()
    for version in range(1, 6):
        table.upsert(
            create_small_df(
                spark, [(str(version % 2), version)], VERSIONED_SCHEMA
            ).coalesce(1)
        )

    current_df = table.read()
    assert sorted(collect_tuples(current_df.filter("version > 0"))) == [
        ("0", 4),
        ("1", 5),
    ]
    assert current_df.count() == 5000
    assert len(current_df.inputFiles()) <= 3
    assert set(snapshot_df.inputFiles()) < set(current_df.inputFiles())
    assert set(values(snapshot_df, "version")) == {0}


def test_retention_deletes_compacted_parts_except_from_previous_runs(spark, path):
    KeyedTable(spark, path, ["key"]).upsert(
        create_small_df(spark, [("earlier", 0)], VERSIONED_SCHEMA)
    )
    table = KeyedTable(spark, path, ["key"], max_parts=2, retention=timedelta(0))
    for version in range(6):
        table.upsert(create_small_df(spark, [("key", version)], VERSIONED_SCHEMA))
    assert sorted(collect_tuples(table.read())) == [("earlier", 0), ("key", 5)]
    version_dirs = sorted(version_dir.name for version_dir in Path(path).glob("v*"))
    assert version_dirs[0] == "v000001" and len(version_dirs) <= 3


def test_upsert_filesystem_calls_do_not_grow_with_version_count(
    spark, path, monkeypatch
):
    table = KeyedTable(spark, path, ["key"])
    call_counts = {}
    for name in ("list_names", "exists"):
        monkeypatch.setattr(files, name, Mock(wraps=getattr(files, name)))
    for n_versions in (50, 200):
        while len(list(Path(path).glob("v*"))) < n_versions:
            Path(get_next_version(spark, path)).mkdir(parents=True)
        for _ in range(2):
            files.list_names.reset_mock()
            files.exists.reset_mock()
            table.upsert(
                create_small_df(spark, [("key", n_versions)], VERSIONED_SCHEMA)
            )
        call_counts[n_versions] = (files.list_names.call_count, files.exists.call_count)
    assert call_counts[200] == call_counts[50] and call_counts[200][0] == 0


def test_read_ignores_data_without_manifest(spark, path):
    table = KeyedTable(spark, path, ["key"], ["version"])
    create_small_df(spark, [("half written", 9)], VERSIONED_SCHEMA).write.parquet(
        f"{path}/v000001"
    )
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(create_small_df(spark, [("a", 1)], VERSIONED_SCHEMA))
    assert collect_tuples(table.read()) == [("a", 1)]


def test_trips_are_stored_exactly_once(spark, crash_between, path):
    trip = {"lat": 9, "lon": 1}
    crash_between(
        trips.store_zoned_messages, ZONE_MODEL, path, first=[trip, b"junk"], late=[trip]
    )
    assert sorted(
        collect_tuples(read_outcome(spark, path), "msg_id", "cluster_no")
    ) == [(1, 2), (3, 2)]
    rejected_df = read_outcome(spark, path, "rejected")
    assert collect_tuples(rejected_df, "payload", "cluster_no") == [(b"junk", None)]


def test_hourly_counts_include_late_trips_without_double_counting(
    spark, crash_between, path
):
    def make_trip(minute):
        return {"dt": f"2024-07-01 00:{minute}:00", "lat": 0, "lon": 0}

    first = [make_trip(30), make_trip(99)]
    late = [make_trip(10)]
    crash_between(trips.keep_hourly_counts, ZONE_MODEL, path, first=first, late=late)
    assert collect_tuples(read_totals(spark, path, trips.HOURLY_COUNTS_KEY)) == [
        (JULY_FIRST, 0, 2, JULY_FIRST + timedelta(minutes=30))
    ]


def test_positive_rates_preserve_groups_from_earlier_batches(
    spark, crash_between, path
):
    first = [
        make_patient_message(9, ville=" Town"),
        make_patient_message(1, ville="TOWN "),
    ]
    late = [make_patient_message(9)]
    crash_between(
        patients.keep_positive_rates, LOGISTIC_MODEL, path, first=first, late=late
    )
    rates_df = read_totals(spark, path, patients.POSITIVE_RATES_KEY).drop(
        "mean_probability"
    )
    assert sorted(collect_tuples(rates_df)) == [
        ("", FIRST_DAY, 1, 1, 1.0),
        ("town", FIRST_DAY + timedelta(days=1), 2, 1, 0.5),
    ]


def test_daily_errors_are_null_without_actual_consumption(spark, crash_between, path):
    first = [make_meter_message(1, Energy_consomme=5), make_meter_message(1)]
    late = [make_meter_message(1, Energy_consomme="NaN")]
    crash_between(energy.keep_daily_errors, STUMP_MODEL, path, first=first, late=late)
    errors_df = read_totals(spark, path, energy.DAILY_ERRORS_KEY).orderBy("sent_day")
    assert collect_tuples(errors_df.drop("sent_day")) == [
        (1, 0, None, None),
        (2, 1, 3.0, -3.0),
    ]


def test_late_reading_does_not_overwrite_site_forecast(spark, crash_between, path):
    first = [make_meter_message(50), make_meter_message(20)]
    late = [make_meter_message(1), make_meter_message(6, lat=7)]
    crash_between(energy.keep_site_forecasts, STUMP_MODEL, path, first=first, late=late)
    forecasts_df = energy.forecast_table(spark, path).read()
    assert sorted(collect_tuples(forecasts_df, "lat", "msg_id", "days_left")) == [
        (1, 2, 5.0),
        (7, 4, 3.0),
    ]


def test_serve_reviews_keeps_latest_edit_and_rejects_missing_keys(
    spark, crash_between, path
):
    first = [{"_id": "a", "overall": 5}, {"_id": "a", "summary": "bad"}, {"overall": 1}]
    late = [{"_id": "a", "overall": 4}, {"_id": "A", "overall": 4}, b"{"]
    crash_between(reviews.serve_reviews, SENTIMENT_MODEL, path, first=first, late=late)
    current_df = reviews.review_table(spark, path).read()
    assert sorted(
        collect_tuples(current_df, "review_key", "msg_id", "label", "prediction")
    ) == [
        ("A", 5, 1.0, 1.0),
        ("a", 2, None, 0.0),
    ]
    rejected_df = reviews.rejected_reviews_table(spark, path).read()
    assert sorted(collect_tuples(rejected_df, "msg_id", "reason")) == [
        (3, "missing_value"),
        (6, "unreadable"),
    ]


def test_streaming_kmeans_applies_replayed_batch_once(
    spark, crash_between, path, tmp_path
):
    model_path = f"{tmp_path}/model"
    save_model(spark, ZONE_MODEL, model_path)
    # The late trip is closer to centroid 0 than to 1 only after the first trip updates centroid 0.
    first = [{"lat": 0, "lon": 4}, b"junk"]
    late = [{"lat": 0, "lon": 6}]
    crash_between(follow_stream, TRIP, model_path, path, first=first, late=late)
    assert load_model(spark, model_path).centres == [[0, 5], *ZONE_MODEL.centres[1:]]
    assignments_df = read_assignments(spark, path, TRIP)
    assert sorted(
        collect_tuples(assignments_df, "msg_id", "cluster_no", "batch_no")
    ) == [(1, 0, 0), (3, 0, 1)]


def test_duplicates_are_dropped_across_restarts_and_replays(
    spark, log, crash_between, output
):
    crash_between(drop_resends, output.path, first=[b"a", b"a", None, b""], late=[b"a"])
    log.send(b"a", None, b"", b"new", day=1)
    drop_resends(spark, log.subscription(), output.path).awaitTermination()
    deduplicated_rows = collect_tuples(
        output.read(spark).orderBy("msg_id"), "msg_id", "payload"
    )
    assert deduplicated_rows == [(1, b"a"), (3, None), (4, b""), (5, b"a"), (9, b"new")]


def test_crash_before_digest_upsert_produces_no_duplicates(
    spark, log, output, monkeypatch
):
    log.send(b"a", b"b")
    monkeypatch.setattr(KeyedTable, "upsert", Mock(side_effect=OSError("crash")))
    with pytest.raises(StreamingQueryException, match="crash"):
        drop_resends(spark, log.subscription(), output.path).awaitTermination()
    monkeypatch.undo()
    log.send(b"c", day=400)
    log.send(b"a")
    rate_limited_broker = replace(log.broker, options={"maxFilesPerTrigger": "1"})
    subscription = replace(log.subscription(), broker=rate_limited_broker)
    drop_resends(spark, subscription, output.path).awaitTermination()
    assert sorted(values(output.read(spark), "msg_id")) == [1, 2, 3]


@pytest.mark.parametrize("n_minutes", [1, 500])
def test_digest_scan_pushes_down_topic_and_time_filters(spark, path, capsys, n_minutes):
    def make_keys_df(minutes):
        rows = [(60_000_000 * minute + 7, "t", b"digest") for minute in minutes]
        return create_small_df(
            spark, rows, "sent_micros bigint, topic string, digest binary"
        )

    make_keys_df(range(1, 2000)).write.parquet(path)
    deduplicated_df = deduplicate_messages(
        make_keys_df(range(n_minutes)), spark.read.parquet(path)
    )
    deduplicated_df.explain("formatted")
    (pushed_filters,) = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert (
        "EqualTo(topic,t)" in pushed_filters
        and "GreaterThanOrEqual(sent_micros,7)" in pushed_filters
    )
    assert values(deduplicated_df, "sent_micros") == [7]


def test_running_downstream_job_consumes_deduplicated_log(
    spark, log, output, path, tmp_path
):
    downstream = Subscription(output, ["in"], f"{tmp_path}/downstream")
    with stopping_together() as queries:
        queries.append(trips.store_zoned_messages(spark, downstream, ZONE_MODEL, path))
        log.send(*[{"lat": 9, "lon": 1}] * 2)
        drop_resends(spark, log.subscription(), output.path).awaitTermination()
        queries[0].processAllAvailable()
    assert collect_tuples(read_outcome(spark, path), "msg_id", "cluster_no") == [(1, 2)]


def test_backfill_is_idempotent_and_overwrites_only_requested_days(spark, log, path):
    for day in range(3):
        log.send(make_meter_message(1), b"junk", day=day)
    messages_df = log.broker.read(spark)
    second_day = FIRST_DAY + timedelta(days=1)
    newer_model = replace(STUMP_MODEL, model_name="newer", tree_weights=[1.0])
    energy.score_days(messages_df, STUMP_MODEL, path)
    for _ in range(2):
        energy.score_days(messages_df, newer_model, path, second_day, second_day)
    scores_df = energy.read_scored_days(spark, path).drop("sent_day")
    assert sorted(collect_tuples(scores_df)) == [
        (1, "stump", 2.0),
        (3, "newer", 4.0),
        (5, "stump", 2.0),
    ]
