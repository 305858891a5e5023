"""Plans for the screening and consult topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, json_object_keys

from scoreyard.jobs import patients as jobs
from scoreyard.jobs.biopsies import get_labelled_biopsies, retrain_diagnosis_models
from scoreyard.jobs.scorers import (
    build_redacted_scorer,
    run_scorers,
    build_topic_scorer,
)
from scoreyard.layouts import BIOPSY, CONSULT
from scoreyard.models import LinearModel, NetworkModel
from scoreyard.plans.inputs import (
    parse_results,
    parse_diagnosis_results,
    open_message_log,
    read_published_results,
    load_released_model,
    build_replay_subscription,
    build_replay_deployment,
    replay_and_score,
)
from scoreyard.reports.features import compute_distribution_drift
from scoreyard.sources.json_records import parse_json
from scoreyard.sources.warehouse import load_table, with_row_id
from scoreyard.storage.scratch import new_run_folder
from scoreyard.storage.tables import write_table
from scoreyard.streaming.live_tables import read_totals
from scoreyard.streaming.serving import parse_valid_messages

_PUBLISHED_COLUMNS = (
    "probability",
    "prediction",
    "location",
    "agent_timestamp",
    "value",
)


def parse_consult_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the consult topic into a typed table, keeping malformed messages with null fields."""
    consults = parse_json(open_message_log(tables).read(spark, ["consults"]), CONSULT)
    typed_df = consults.select("msg_id", "readable", *CONSULT.columns.values())
    return write_table(typed_df, f"{new_run_folder(spark)}/consults")


def serve_screenings_logistic(spark: SparkSession, tables: str) -> DataFrame:
    """Score the screening stream with the released logistic model and return published results."""
    scorer = build_topic_scorer("screenings")
    model = _load_logistic_model(spark, tables)
    results = replay_and_score(
        spark, tables, "screenings", scorer, model, new_run_folder(spark)
    )
    return parse_diagnosis_results(results).select(
        "msg_id", "ville", "margin", *_PUBLISHED_COLUMNS
    )


def serve_consults_network(spark: SparkSession, tables: str) -> DataFrame:
    """Score the consult stream with the released neural network and return published results."""
    scorer = build_topic_scorer("consults")
    model = _load_network_model(spark, tables)
    results = replay_and_score(
        spark, tables, "consults", scorer, model, new_run_folder(spark)
    )
    return parse_diagnosis_results(results).select(
        "msg_id", "doctor", *_PUBLISHED_COLUMNS
    )


def serve_consults_redacted(spark: SparkSession, tables: str) -> DataFrame:
    """Score the consult stream with the released network, redacting names and phone numbers."""
    scorer = build_redacted_scorer()
    model = _load_network_model(spark, tables)
    results = replay_and_score(
        spark, tables, "consults", scorer, model, new_run_folder(spark)
    )
    field_names = array_join(json_object_keys("value"), ",").alias("field_names")
    return parse_results(results, "probability double, prediction double").select(
        "msg_id", "probability", "prediction", field_names, "value"
    )


def retrain_and_serve_patients(spark: SparkSession, tables: str) -> DataFrame:
    """Retrain both models on historical biopsies, save them and score both streams with them."""
    run_dir = new_run_folder(spark)
    kind_by_topic = {"screenings": "logistic", "consults": "network"}
    model_paths = {kind: f"{run_dir}/models/{kind}" for kind in kind_by_topic.values()}
    retrain_diagnosis_models(
        with_row_id(load_table(spark, tables, "biopsies"), tables), model_paths
    )
    deployments = [
        build_replay_deployment(tables, topic, model_paths[kind], run_dir)
        for topic, kind in kind_by_topic.items()
    ]
    run_scorers(spark, deployments, stop_when_caught_up=True)
    return parse_diagnosis_results(read_published_results(spark, deployments)).select(
        "msg_id",
        col("headers.source_topic").alias("topic"),
        "probability",
        "prediction",
    )


def patient_model_disagreements(spark: SparkSession, tables: str) -> DataFrame:
    """Return messages that need a second opinion because the two released models disagree."""
    messages = open_message_log(tables).read(spark, ["screenings", "consults"])
    disagreements = jobs.find_model_disagreements(
        messages,
        _load_logistic_model(spark, tables),
        _load_network_model(spark, tables),
    )
    return disagreements.withColumnsRenamed(
        {
            "first_probability": "logistic_probability",
            "second_probability": "network_probability",
        }
    )


def screening_feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-feature distribution drift between historical biopsies and live screenings."""
    baseline_df = get_labelled_biopsies(load_table(spark, tables, "biopsies"))
    live_df = parse_valid_messages(
        open_message_log(tables).read(spark, ["screenings"]), jobs.MEASURES_LAYOUT
    )
    drift_df = compute_distribution_drift(baseline_df, live_df, BIOPSY.feature_columns)
    return drift_df.withColumnRenamed("feature", "measure")


def distinct_patients_by_town(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct counts of patients screened and ever predicted positive, per town."""
    screenings = open_message_log(tables).read(spark, ["screenings"])
    return jobs.count_patients_by_town(screenings, _load_logistic_model(spark, tables))


def stream_positive_rate_by_town(spark: SparkSession, tables: str) -> DataFrame:
    """Stream screenings into a live table of positive prediction rates by town and day."""
    run_dir = new_run_folder(spark)
    model = _load_logistic_model(spark, tables)
    subscription = build_replay_subscription(tables, ["screenings"], run_dir)
    output_path = f"{run_dir}/rates"
    jobs.keep_positive_rates(spark, subscription, model, output_path).awaitTermination()
    return read_totals(spark, output_path, jobs.POSITIVE_RATES_KEY)


def _load_logistic_model(spark: SparkSession, tables: str) -> LinearModel:
    return load_released_model(spark, tables, LinearModel, "biopsy_logistic")


def _load_network_model(spark: SparkSession, tables: str) -> NetworkModel:
    return load_released_model(spark, tables, NetworkModel, "biopsy_network")
