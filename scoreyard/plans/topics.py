"""Plans that operate on the entire message log."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, md5, when

from scoreyard.jobs.results import repair_results
from scoreyard.jobs.scorers import run_scorers, build_topic_scorer
from scoreyard.layouts import ENERGY, TOPIC_LAYOUTS
from scoreyard.models import ClusterModel, LinearModel, NetworkModel, TreeModel
from scoreyard.models.store import save_model
from scoreyard.plans.inputs import (
    parse_results,
    open_message_log,
    read_published_results,
    load_released_model,
    build_replay_subscription,
    build_replay_deployment,
)
from scoreyard.reports.topics import (
    audit_delivery,
    compute_field_usage,
    compute_offset_progress,
)
from scoreyard.sources.json_records import parse_json
from scoreyard.sources.warehouse import load_table
from scoreyard.storage.scratch import new_run_folder
from scoreyard.streaming.brokers import FolderBroker
from scoreyard.streaming.deduplication import drop_resends
from scoreyard.streaming.serving import extract_dead_letters, serve, validate_messages

SERVED_MODELS = {
    "trips": (ClusterModel, "trips_k4"),
    "energy": (TreeModel, "energy_trees"),
    "screenings": (LinearModel, "biopsy_logistic"),
    "consults": (NetworkModel, "biopsy_network"),
}
NEW_SUBSCRIBER_START = datetime(2024, 7, 16, tzinfo=UTC)
SMALLEST_BATCH = 100


def audit_message_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Report the JSON keys that producers send, to detect fields that the layouts silently drop."""
    return compute_field_usage(open_message_log(tables).read(spark), TOPIC_LAYOUTS)


def topic_offset_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Report each partition's offset range and its counts of skipped offsets and late messages."""
    return compute_offset_progress(open_message_log(tables).read(spark))


def route_bad_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the scoring topics as a stream and return dead letters with rejection reasons."""
    run_dir = new_run_folder(spark)
    layouts = {topic: TOPIC_LAYOUTS[topic] for topic in SERVED_MODELS}
    subscription = build_replay_subscription(tables, list(layouts), run_dir)
    output_broker = FolderBroker(f"{run_dir}/output")
    routed = validate_messages(subscription.messages(spark), layouts)
    subscription.publish(routed, output_broker).awaitTermination()
    dead_letters = extract_dead_letters(output_broker.read(spark)).withColumnRenamed(
        "bad_field", "feature"
    )
    return dead_letters.select(
        "msg_id", "topic", "partition_no", "msg_offset", "reason", "feature"
    )


def subscribe_from_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Return the energy messages read by a consumer that joins in mid-July and skips the backlog."""
    run_dir = new_run_folder(spark)
    subscription = build_replay_subscription(
        tables, ["energy"], run_dir, start=NEW_SUBSCRIBER_START
    )
    output_broker = FolderBroker(f"{run_dir}/output")
    subscription.publish(subscription.messages(spark), output_broker).awaitTermination()
    return parse_json(output_broker.read(spark), ENERGY.features_and()).select(
        "msg_id", "partition_no", "msg_offset", "sent_at", "energy_restante"
    )


def drop_resent_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all topics into a deduplicated log and return its messages."""
    run_dir = new_run_folder(spark)
    drop_resends(
        spark, build_replay_subscription(tables, None, run_dir), f"{run_dir}/log"
    ).awaitTermination()
    deduplicated = FolderBroker(f"{run_dir}/log").read(spark)
    return deduplicated.select(
        "topic", "sent_at", md5("payload").alias("payload_md5"), "msg_id"
    )


def serve_all_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Run the four scorers concurrently and return their published predictions."""
    run_dir = new_run_folder(spark)
    deployments = []
    for topic, (model_type, model_name) in SERVED_MODELS.items():
        model_path = f"{run_dir}/models/{topic}"
        save_model(
            spark,
            load_released_model(spark, tables, model_type, model_name),
            model_path,
        )
        deployments.append(build_replay_deployment(tables, topic, model_path, run_dir))
    run_scorers(spark, deployments, stop_when_caught_up=True)
    return parse_results(
        read_published_results(spark, deployments), "prediction double"
    ).select(
        "msg_id",
        col("headers.source_topic").alias("topic"),
        "headers.model_name",
        "prediction",
    )


def audit_scorer_delivery(spark: SparkSession, tables: str) -> DataFrame:
    """Run the trip scorer and check that every input message has exactly one output message."""
    run_dir = new_run_folder(spark)
    model = load_released_model(spark, tables, *SERVED_MODELS["trips"])
    subscription = build_replay_subscription(tables, ["trips"], run_dir)
    output_broker = FolderBroker(f"{run_dir}/output")
    serve(
        spark, subscription, build_topic_scorer("trips"), model, output_broker, "zoned"
    ).awaitTermination()
    return audit_delivery(
        open_message_log(tables).read(spark, ["trips"]), output_broker.read(spark)
    )


def repair_scorer_results(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate stored scorer output to one result per message and backfill missing results."""
    scorers = {
        topic: (
            build_topic_scorer(topic),
            load_released_model(spark, tables, *model_spec),
        )
        for topic, model_spec in SERVED_MODELS.items()
    }
    messages = open_message_log(tables).read(spark, list(scorers))
    results = load_table(spark, tables, "result_messages")
    repaired = repair_results(
        messages, results, scorers, f"{new_run_folder(spark)}/results"
    )
    return repaired.select("msg_id", "topic", "status", "result_id", "prediction")


def catch_up_topic_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Score the trip backlog, targeting ten batches, and return each trip's zone and batch."""
    run_dir = new_run_folder(spark)
    model = load_released_model(spark, tables, *SERVED_MODELS["trips"])
    save_model(spark, model, f"{run_dir}/model")
    batch_size = math.ceil(open_message_log(tables).read(spark, ["trips"]).count() / 10)
    deployment = build_replay_deployment(tables, "trips", f"{run_dir}/model", run_dir)
    rate_limited = replace(deployment, max_messages=max(batch_size, SMALLEST_BATCH))
    run_scorers(spark, [rate_limited], stop_when_caught_up=True)

    parsed_payload = from_json(col("payload").cast("string"), "prediction int")
    published = FolderBroker(deployment.output_broker).read(spark)
    return published.select(
        "msg_id",
        "partition_no",
        "msg_offset",
        when(
            col("topic") == deployment.output_topic, parsed_payload["prediction"]
        ).alias("cluster_no"),
        col("headers.batch_no").cast("bigint").alias("batch_no"),
    )
