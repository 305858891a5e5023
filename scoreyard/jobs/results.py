"""Collect scorer results into a table of geolocated predictions, and backfill missing results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    split,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scoreyard.functions.numbers import is_finite, to_number
from scoreyard.functions.rows import evaluate_once
from scoreyard.jobs.scorers import Deployment, run_scorers
from scoreyard.layouts import numeric_layout
from scoreyard.models import Model
from scoreyard.operators.joins import broadcast_if_small
from scoreyard.operators.ordering import get_latest_per_key
from scoreyard.operators.quarantine import is_accepted
from scoreyard.storage.scratch import checkpoint_rows, materialize_parquet
from scoreyard.storage.tables import write_table
from scoreyard.streaming.brokers import open_broker
from scoreyard.streaming.live_tables import append_by_outcome
from scoreyard.streaming.serving import Scorer, score_messages, parse_valid_messages
from scoreyard.streaming.subscriptions import Subscription, await_all, stopping_together

# The prediction and location fields of any scorer's JSON output.
_RESULT_SCHEMA = (
    "prediction double, probability struct<values array<double>>, lat string, lon string,"
    " location string"
)
_MESSAGE_KEY = ["topic", "msg_id"]


def parse_predictions(results: DataFrame) -> DataFrame:
    """Parse any scorer's results into the source `msg_id` and `topic`, prediction and location.

    `lat` and `lon` are null unless both are finite numbers. A message without a prediction gets a
    rejection `reason`.
    """
    location_parts = split("result.location", ",")
    coordinates = {
        name: to_number(coalesce(f"result.{name}", get(location_parts, index)))
        for index, name in enumerate(["lat", "lon"])
    }
    parsed = from_json(col("payload").cast("string"), _RESULT_SCHEMA)
    return (
        results.select("*", evaluate_once({"result": parsed}))
        .withColumns(coordinates)
        .select(
            coalesce(col("headers.source_id").try_cast("bigint"), "msg_id").alias(
                "msg_id"
            ),
            col("headers.source_topic").alias("topic"),
            "result.prediction",
            get("result.probability.values", 1).alias("probability"),
            *(
                when(is_finite(*coordinates), col(name)).alias(name)
                for name in coordinates
            ),
            "payload",
            when(isnull("result.prediction"), "unreadable").alias("reason"),
        )
    )


def collect_predictions(
    spark: SparkSession, subscription: Subscription, table: str
) -> StreamingQuery:
    """Start appending `parse_predictions` output for result topics; see `read_outcome`."""
    return append_by_outcome(
        parse_predictions(subscription.messages(spark)), subscription, table
    )


def score_and_collect(
    spark: SparkSession,
    deployments: Sequence[Deployment],
    table: str,
    checkpoint: str,
    stop_when_caught_up: bool = False,
) -> None:
    """Run scorers that share an output broker, and `collect_predictions` from their result topics.

    The collector runs concurrently with the scorers, or after them if `stop_when_caught_up` is set.
    """
    if len({deployment.output_broker for deployment in deployments}) != 1:
        raise ValueError("the scorers must publish on one broker")
    broker = open_broker(
        deployments[0].output_broker, options=deployments[0].broker_options
    )
    topics = [deployment.output_topic for deployment in deployments]
    subscription = Subscription(
        broker, topics, checkpoint, "earliest", stop_when_caught_up
    )
    if stop_when_caught_up:
        run_scorers(spark, deployments, stop_when_caught_up=True)
    with stopping_together() as queries:
        queries.append(collect_predictions(spark, subscription, table))
        if not stop_when_caught_up:
            run_scorers(spark, deployments, beside=queries)
        await_all(queries)


def repair_results(
    messages: DataFrame,
    results: DataFrame,
    scorers: Mapping[str, tuple[Scorer, Model]],
    table: str,
) -> DataFrame:
    """Write one result per message in the scorers' topics, partitioned by `status`.

    If a message has valid predictions in `results`, the earliest published one is `kept`. Other
    messages are `rescored` by their topic's model, or `rejected` with their payload and a reason;
    only these messages have their payloads parsed. Results with no matching message are ignored.
    """
    message_keys = messages.filter(col("topic").isin(*scorers)).select(*_MESSAGE_KEY)
    joined = materialize_parquet(
        message_keys.join(_get_earliest_predictions(results), _MESSAGE_KEY, "left")
    )
    unmatched_keys = checkpoint_rows(
        joined.filter(isnull("result_id")).select(*_MESSAGE_KEY)
    )
    unmatched_keys = broadcast_if_small(unmatched_keys, octet_length("topic") + 32)
    unscored_messages = messages.join(unmatched_keys, _MESSAGE_KEY, "semi")

    repaired = joined.filter(isnotnull("result_id")).withColumn("status", lit("kept"))
    for topic, (scorer, model) in scorers.items():
        scored = score_messages(
            unscored_messages.filter(col("topic") == topic), scorer, model
        ).select(
            *_MESSAGE_KEY,
            when(is_accepted(), scorer.result["prediction"])
            .cast("double")
            .alias("prediction"),
            when(is_accepted(), "rescored").otherwise("rejected").alias("status"),
            when(~is_accepted(), col("payload")).alias("payload"),
            "reason",
            "bad_field",
        )
        repaired = repaired.unionByName(scored, allowMissingColumns=True)
    return write_table(repaired, table, ["status"])


def _get_earliest_predictions(results: DataFrame) -> DataFrame:
    """Return the earliest finite prediction per message, deduplicating map-side first."""
    scored = results.filter(col("outcome") == "scored")
    predictions = parse_valid_messages(scored, numeric_layout("prediction")).select(
        col("source_topic").alias("topic"),
        col("source_msg_id").alias("msg_id"),
        *("published_at", "result_id", "prediction"),
    )
    inverted_order = [
        bitwise_not(unix_micros("published_at")),
        bitwise_not("result_id"),
    ]
    return get_latest_per_key(predictions, _MESSAGE_KEY, inverted_order).drop(
        "published_at"
    )
