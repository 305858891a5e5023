"""Helpers to load released models, replay the message log and parse the published results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline

from scoreyard.jobs.scorers import Deployment
from scoreyard.models import (
    ClusterModel,
    LinearModel,
    Model,
    NetworkModel,
    TreeModel,
    WordModel,
)
from scoreyard.models.store import M, read_model_table
from scoreyard.operators.shaping import union_all
from scoreyard.sources.warehouse import table_path
from scoreyard.streaming.brokers import FolderBroker, Start, Topics
from scoreyard.streaming.serving import Scorer, serve
from scoreyard.streaming.subscriptions import Subscription

MODEL_TABLES = {
    ClusterModel: "cluster_models",
    LinearModel: "linear_models",
    WordModel: "linear_models",
    NetworkModel: "network_models",
    TreeModel: "tree_models",
}

# Subset of the diagnosis message fields that plans return.
_DIAGNOSIS_SCHEMA = (
    "ville string, user string, rawPrediction struct<values array<double>>,"
    " probability struct<values array<double>>, prediction double, agent_timestamp string,"
    " location string"
)


def load_released_models(
    spark: SparkSession,
    tables: str,
    model_type: type[M],
    names: Sequence[str] | None = None,
) -> list[M]:
    """Load the released models of the given type, optionally filtered by name."""
    return read_model_table(
        spark, table_path(tables, MODEL_TABLES[model_type]), model_type, names
    )


def load_released_model(
    spark: SparkSession, tables: str, model_type: type[M], name: str
) -> M:
    """Load a released model by name."""
    return load_released_models(spark, tables, model_type, [name])[0]


def open_message_log(tables: str) -> FolderBroker:
    """Return a broker backed by the stored messages of all topics."""
    return FolderBroker(table_path(tables, "topic_messages"))


def build_replay_subscription(
    tables: str, topics: Topics, run_dir: str, start: Start = "earliest"
) -> Subscription:
    """Build a subscription that streams the topics' stored messages and stops once caught up."""
    return Subscription(
        open_message_log(tables),
        topics,
        f"{run_dir}/checkpoint",
        start,
        stop_when_caught_up=True,
    )


def replay_and_score(
    spark: SparkSession,
    tables: str,
    topic: str,
    scorer: Scorer,
    model: Model,
    run_dir: str,
) -> DataFrame:
    """Replay a topic through a scorer and return the published result messages.

    Stored messages are treated as arriving after startup, so none are skipped as backlog.
    """
    output_broker = FolderBroker(f"{run_dir}/output")
    serve(
        spark,
        build_replay_subscription(tables, [topic], run_dir),
        scorer,
        model,
        output_broker,
        "results",
    ).awaitTermination()
    return output_broker.read(spark, ["results"])


def build_replay_deployment(
    tables: str, topic: str, model_path: str, run_dir: str
) -> Deployment:
    """Build the `run_scorers` configuration that replays a topic into its own output directory."""
    return Deployment(
        kind=topic,
        broker=open_message_log(tables).path,
        topic=topic,
        start="earliest",
        model=model_path,
        output_broker=f"{run_dir}/output/{topic}",
        output_topic=f"{topic}.scored",
        checkpoint=f"{run_dir}/checkpoints/{topic}",
    )


def read_published_results(
    spark: SparkSession, deployments: Sequence[Deployment]
) -> DataFrame:
    """Read and union the result messages from each deployment's output topic."""
    return union_all(
        FolderBroker(deployment.output_broker).read(spark, [deployment.output_topic])
        for deployment in deployments
    )


def parse_results(results: DataFrame, schema: str) -> DataFrame:
    """Decode each payload into a string `value` and parse the JSON fields defined by `schema`."""
    decoded_df = results.select(
        "msg_id", "headers", col("payload").cast("string").alias("value")
    )
    return decoded_df.select("*", inline(array(from_json("value", schema))))


def parse_diagnosis_results(results: DataFrame) -> DataFrame:
    """Parse patient scorer results, extracting `margin` and `probability` as scalars."""
    return parse_results(results, _DIAGNOSIS_SCHEMA).withColumns(
        {
            "doctor": col("user"),
            "margin": col("rawPrediction.values")[1],
            "probability": col("probability.values")[1],
        }
    )
