"""Tests for the physical plan properties that keep jobs fast on large inputs."""

from __future__ import annotations

import re

import pytest

from scoreyard.jobs import reviews
from scoreyard.jobs.scorers import build_topic_scorer
from scoreyard.layouts import BIOPSY, TOPIC_LAYOUTS, TRIP
from scoreyard.models import ClusterModel
from scoreyard.operators.joins import BROADCAST_LIMIT_KEY
from scoreyard.operators.quarantine import flag_invalid_records, with_outcome
from scoreyard.plans import biopsies, patients, trips
from scoreyard.plans.inputs import open_message_log, load_released_model
from scoreyard.plans.reviews import (
    find_five_star_product_reviews,
    find_true_negative_reviews,
)
from scoreyard.plans.topics import SERVED_MODELS
from scoreyard.sources.csv_records import parse_csv
from scoreyard.sources.warehouse import load_feed, load_table
from scoreyard.streaming.serving import (
    result_messages,
    parse_valid_messages,
    validate_messages,
)
from tests.samples import SENTIMENT_MODEL, values

# HotSpot interprets larger methods instead of JIT-compiling them, which is about 10x slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with AQE disabled so queries are fully planned before execution."""
    non_adaptive_session = spark.newSession()
    non_adaptive_session.conf.set("spark.sql.adaptive.enabled", "false")
    return non_adaptive_session


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def assert_compilable(generated_code: str) -> None:
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", generated_code)
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize("topic", SERVED_MODELS)
def test_scorer_avoids_shuffle_and_fits_jit_limit(session, tables, explain, topic):
    model = load_released_model(session, tables, *SERVED_MODELS[topic])
    messages_df = open_message_log(tables).read(session, [topic])
    results_df = result_messages(messages_df, build_topic_scorer(topic), model, "out")
    assert "Exchange" not in explain(results_df)
    assert f"EqualTo(topic,{topic})" in explain(results_df)
    assert_compilable(explain(results_df, "codegen"))


def test_filters_on_parsed_fields_do_not_reparse_json(session, tables, explain):
    valid_df = parse_valid_messages(
        open_message_log(tables).read(session), TOPIC_LAYOUTS["consults"]
    )
    assert explain(valid_df).count("from_json(StructField(thickness,DoubleType") == 1


def test_widest_csv_layout_is_split_once_and_fits_jit_limit(session, tables, explain):
    parsed_df = parse_csv(load_feed(session, tables, "biopsies"), BIOPSY, header=True)
    validated_df = with_outcome(flag_invalid_records(parsed_df, BIOPSY), "line_text")
    assert explain(validated_df).count("split(") == 1
    assert_compilable(explain(validated_df, "codegen"))


def test_validation_scans_log_once_for_all_topics(session, tables, explain):
    layouts = {topic: TOPIC_LAYOUTS[topic] for topic in SERVED_MODELS}
    routed_df = validate_messages(open_message_log(tables).read(session), layouts)
    assert explain(routed_df).count("FileScan") == 1
    assert_compilable(explain(routed_df, "codegen"))


@pytest.mark.parametrize(
    "plan",
    [
        trips.trip_cluster_profile,
        trips.trip_cluster_silhouette,
        trips.trip_cluster_migration,
        biopsies.biopsy_calibration,
        patients.patient_model_disagreements,
    ],
)
def test_multi_model_report_scans_once_and_fits_jit_limit(
    session, tables, explain, plan
):
    report_df = plan(session, tables)
    assert explain(report_df).count("FileScan") == 1
    assert explain(report_df).count("ArrowEvalPython") <= 1
    assert_compilable(explain(report_df, "codegen"))


def test_cluster_filter_does_not_recompute_distances(session, tables, explain):
    model = load_released_model(session, tables, ClusterModel, "trips_k20")
    df = model.score(load_table(session, tables, "trips"), TRIP)
    assert explain(df.filter("cluster_no = 3")).count("POWER") == explain(df).count(
        "POWER"
    )
    assert_compilable(explain(df, "codegen"))


def test_top_bases_prunes_columns_and_limits_before_final_shuffle(
    session, tables, explain
):
    plan = explain(trips.top_bases_per_cluster(session, tables))
    assert "ReadSchema: struct<lat:double,lon:double,base:string>" in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert plan.count("FileScan") == 1


def test_lookup_pushes_down_filters_and_avoids_global_sort(session, tables, explain):
    plan = explain(find_five_star_product_reviews(session, tables), "formatted")
    assert "EqualTo(overall,5.0), StringContains(review_key,PX7Q4K2Z)" in plan
    assert "LessThanOrEqual(review_key," in plan
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_keyed_table_shuffles_only_changed_keys_after_small_upsert(
    session, tables, explain, log, tmp_path
):
    table = reviews.review_table(session, f"{tmp_path}/reviews")
    reviews.store_reviews(
        load_table(session, tables, "reviews"), SENTIMENT_MODEL, table
    )
    assert "Exchange" not in explain(table.read())
    log.send({"_id": "k"})
    reviews.upsert_messages(
        log.broker.read(session).coalesce(1), SENTIMENT_MODEL, table
    )
    rows_plan, _, keys_plan = explain(table.read()).partition("Exchange")
    assert (
        re.search(r"BroadcastHashJoin .* LeftAnti", rows_plan)
        and "review_text" not in keys_plan
    )
    assert "EqualTo(review_key,k)" in explain(table.read().filter("review_key = 'k'"))


def test_report_prunes_text_columns_and_sorts_only_keys_after_large_upsert(
    spark, tables, explain, tmp_path
):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "1000")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = reviews.review_table(session, f"{tmp_path}/reviews")
    reviews.store_reviews(
        load_table(session, tables, "reviews"), SENTIMENT_MODEL, table
    )
    reviews.upsert_messages(
        open_message_log(tables).read(session, ["reviews"]), SENTIMENT_MODEL, table
    )

    plan = explain(reviews.sentiment_by_stars(table.read()), "formatted")
    assert (
        "Broadcast" not in plan and "summary" not in plan and "review_text" not in plan
    )
    (sort_column_count,) = re.findall(r"\) Sort.*\nInput \[(\d+)\]", plan)
    assert sort_column_count == "4"
    assert "EqualTo(overall,5.0)" in explain(
        table.read().filter("overall = 5"), "formatted"
    )
    keys = set(values(table.read(superseded=True), "review_key"))
    assert sorted(values(table.read(), "review_key")) == sorted(keys)


def test_true_negatives_query_pushes_down_rating_filter(session, tables, explain):
    plan = explain(find_true_negative_reviews(session, tables), "formatted")
    assert "LessThan(overall,4.0)" in plan
