"""Streaming commands that subscribe to topics and run until stopped."""

from __future__ import annotations

import json
from argparse import ArgumentTypeError, Namespace
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from scoreyard.cli.options import (
    BROKER,
    HISTORY,
    INPUT,
    MODEL,
    OUTPUT,
    OUTPUT_BROKER,
    OUTPUT_TOPIC,
    TABLE,
    TOPIC,
    create_broker,
    command,
    kind,
    optional_option,
    key_value_option,
    required_option,
)
from scoreyard.jobs import energy, patients, reviews, trips
from scoreyard.jobs.results import score_and_collect
from scoreyard.jobs.scorers import (
    SCORER_KINDS,
    Deployment,
    run_scorers,
    get_scorer_layout,
)
from scoreyard.layouts import TRIP
from scoreyard.models import ClusterModel, Model, TreeModel, WordModel
from scoreyard.models.store import load_model
from scoreyard.operators.quarantine import OnInvalid
from scoreyard.sources.lines import read_lines
from scoreyard.storage.tables import read_table
from scoreyard.streaming import deduplication
from scoreyard.streaming.brokers import Topics, parse_start
from scoreyard.streaming.moving_centres import follow_stream
from scoreyard.streaming.serving import validate_messages
from scoreyard.streaming.subscriptions import Subscription, await_all, stopping_together

# Maps each kind of live table to the job that maintains it and the model type it requires.
_STREAM_WRITERS = {
    "zoned-trips": (trips.store_zoned_messages, ClusterModel),
    "hourly-counts": (trips.keep_hourly_counts, ClusterModel),
    "positive-rates": (patients.keep_positive_rates, Model),
    "site-forecasts": (energy.keep_site_forecasts, TreeModel),
    "daily-errors": (energy.keep_daily_errors, TreeModel),
    "reviews": (reviews.serve_reviews, WordModel),
}

_UNTIL_CAUGHT_UP = optional_option(
    "--until-caught-up",
    "end after the messages that are there at the start",
    action="store_true",
)
_SUBSCRIPTION = (
    *BROKER,
    required_option(
        "--checkpoint", "shared folder in which the job records its progress"
    ),
    optional_option("--group", "Kafka consumer group"),
    optional_option(
        "--start", "where a first run starts: earliest, latest or an ISO 8601 time"
    ),
    optional_option("--interval", "time between batches, such as '1 minute'"),
    _UNTIL_CAUGHT_UP,
)
_ON_INVALID = optional_option(
    "--on-invalid",
    "keep unusable messages as dead letters, skip them, or end with an error",
    choices=[policy.value for policy in OnInvalid],
    default=OnInvalid.KEEP,
)


def _read_deployments(path: str) -> list[Deployment]:
    try:
        return [Deployment(**entry) for entry in json.loads(Path(path).read_bytes())]
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


@command(
    kind(
        SCORER_KINDS,
        "the kind of message; trips start at the oldest, the others at the newest",
    ),
    *_SUBSCRIPTION,
    TOPIC,
    MODEL,
    OUTPUT_BROKER,
    OUTPUT_TOPIC,
    _ON_INVALID,
    optional_option(
        "--withhold", "patient fields that no output may hold", nargs="+", default=()
    ),
    optional_option(
        "--plain-arrays", "publish vectors as plain JSON arrays", action="store_true"
    ),
    optional_option(
        "--max-messages", "work off a backlog in batches of at most this size", type=int
    ),
)
def serve(spark: SparkSession, args: Namespace) -> None:
    """Score a topic's messages with a saved model, and publish the results as JSON."""
    deployment = Deployment(
        kind=args.kind,
        broker=args.broker,
        topic=args.topic,
        model=args.model,
        output_broker=args.output_broker,
        output_topic=args.output_topic,
        checkpoint=args.checkpoint,
        group=args.group,
        start=args.start,
        interval=args.interval,
        on_invalid=args.on_invalid,
        withhold=args.withhold,
        plain_arrays=args.plain_arrays,
        broker_options=dict(args.broker_option),
        max_messages=args.max_messages,
    )
    run_scorers(spark, [deployment], args.until_caught_up)


@command(
    required_option(
        "--config", "JSON file with a list of scorers", type=_read_deployments
    ),
    _UNTIL_CAUGHT_UP,
)
def serve_all(spark: SparkSession, args: Namespace) -> None:
    """Run several scorers in one application, and exit with an error if any of them fails."""
    run_scorers(spark, args.config, args.until_caught_up)


@command(
    required_option(
        "--config",
        "JSON list of scorers that publish on one broker",
        type=_read_deployments,
    ),
    required_option(
        "--checkpoint",
        "shared folder for the progress of the subscriber to their results",
    ),
    TABLE,
    _UNTIL_CAUGHT_UP,
)
def serve_and_collect(spark: SparkSession, args: Namespace) -> None:
    """Run several scorers and decode their results into one table of predictions with locations."""
    score_and_collect(
        spark, args.config, args.table, args.checkpoint, args.until_caught_up
    )


@command(
    INPUT,
    MODEL,
    OUTPUT,
    *_SUBSCRIPTION,
    TOPIC,
    OUTPUT_BROKER,
    OUTPUT_TOPIC,
    optional_option("--zones", "number of zones", type=int, default=trips.LIVE_ZONES),
)
def train_and_serve(spark: SparkSession, args: Namespace) -> None:
    """Train and save a pickup zone model from trip files, then assign zones to a topic's trips."""
    query = trips.train_and_serve_zones(
        read_lines(spark, args.input),
        args.model,
        args.output,
        _build_subscription(args, [args.topic]),
        create_broker(args, args.output_broker),
        args.output_topic,
        args.zones,
    )
    _await_termination(query)


@command(
    kind(_STREAM_WRITERS, "the table to keep"), *_SUBSCRIPTION, TOPIC, MODEL, TABLE
)
def keep(spark: SparkSession, args: Namespace) -> None:
    """Score a topic's messages into a continuously updated table; use `show` to read it."""
    job, model_type = _STREAM_WRITERS[args.kind]
    model = load_model(spark, args.model, model_type)
    _await_termination(
        job(spark, _build_subscription(args, [args.topic]), model, args.table)
    )


@command(*_SUBSCRIPTION, TOPIC, MODEL, TABLE)
def follow_trips(spark: SparkSession, args: Namespace) -> None:
    """Update a saved model's centroids from a trip stream and write zone assignments to a table."""
    subscription = _build_subscription(args, [args.topic])
    _await_termination(follow_stream(spark, subscription, TRIP, args.model, args.table))


@command(*_SUBSCRIPTION, TOPIC, HISTORY, MODEL, OUTPUT_BROKER, OUTPUT_TOPIC)
def alert(spark: SparkSession, args: Namespace) -> None:
    """Publish an outlier alert for each trip outside its zone's historical percentile radius."""
    model = load_model(spark, args.model, ClusterModel)
    radii = trips.compute_percentile_radii(read_table(spark, args.history), model)
    subscription = _build_subscription(args, [args.topic])
    messages = subscription.messages(spark)
    alerts = trips.build_pickup_outlier_alerts(
        messages, model, radii, args.output_topic
    )
    _await_termination(
        subscription.publish(alerts, create_broker(args, args.output_broker))
    )


@command(
    *_SUBSCRIPTION,
    key_value_option(
        "--topic",
        "a topic and its kind of message; by default each kind's name is its topic",
    ),
    OUTPUT_BROKER,
    _ON_INVALID,
)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Route messages to <topic>.valid, or to <topic>.rejected if they would make a scorer fail."""
    kinds = dict(args.topic) or {name: name for name in SCORER_KINDS}
    layouts = {topic: get_scorer_layout(name) for topic, name in kinds.items()}
    subscription = _build_subscription(args, list(layouts))
    routed = validate_messages(subscription.messages(spark), layouts, args.on_invalid)
    _await_termination(
        subscription.publish(routed, create_broker(args, args.output_broker))
    )


@command(
    *_SUBSCRIPTION,
    optional_option("--topics", "the topics to read; by default all", nargs="+"),
    required_option("--log", "folder of the message log to append to"),
)
def drop_resends(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate messages and append them to a message log."""
    subscription = _build_subscription(args, args.topics)
    _await_termination(deduplication.drop_resends(spark, subscription, args.log))


def _build_subscription(args: Namespace, topics: Topics) -> Subscription:
    return Subscription(
        create_broker(args, args.broker),
        topics,
        args.checkpoint,
        parse_start(args.start or "earliest"),
        args.until_caught_up,
        args.interval,
    )


def _await_termination(query: StreamingQuery) -> None:
    with stopping_together() as queries:
        queries.append(query)
        await_all(queries)


COMMANDS = (
    serve,
    serve_all,
    serve_and_collect,
    train_and_serve,
    keep,
    follow_trips,
    alert,
    validate,
    drop_resends,
)
