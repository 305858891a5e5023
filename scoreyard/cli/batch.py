"""Batch commands for loading, training, scoring and publishing."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, col, count

from scoreyard.cli.options import (
    BROKER,
    HISTORY,
    INPUT,
    MODEL,
    OUTPUT,
    TABLE,
    TOPIC,
    create_broker,
    command,
    kind,
    optional_option,
    key_value_option,
    required_option,
)
from scoreyard.functions.numbers import root_mean_square
from scoreyard.jobs import biopsies, energy, reviews, trips
from scoreyard.jobs.results import repair_results
from scoreyard.jobs.scorers import build_topic_scorer
from scoreyard.models import ClusterModel, TreeModel, WordModel
from scoreyard.models.export import export_model
from scoreyard.models.mllib import load_mllib_model
from scoreyard.models.store import KINDS, load_model, read_model_table, save_model
from scoreyard.sources.lines import read_lines
from scoreyard.sources.warehouse import with_row_id
from scoreyard.storage.tables import read_table

_LOADERS = {
    "trips": trips.load_trips,
    "energy": energy.load_readings,
    "biopsies": biopsies.load_biopsies,
    "by-header": biopsies.load_by_header,
}
_MODEL_NAME_OPTION = required_option("--name", "the model's name")


@command(kind(_LOADERS, "the files' layout"), INPUT, TABLE)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files into a typed table."""
    _LOADERS[args.kind](read_lines(spark, args.input), args.table)


@command(
    kind(["zones", "logistic", "network", "trees", "sentiment"], "the model to train"),
    INPUT,
    MODEL,
    OUTPUT,
    optional_option("--zones", "number of zones", type=int, default=trips.REPORT_ZONES),
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model from raw files, save it, and print an evaluation metric for each split."""
    lines = read_lines(spark, args.input)
    model_path = args.model
    metric = avg((col("prediction") == col("label")).cast("double")).alias("accuracy")
    match args.kind:
        case "logistic" | "network":
            scored = biopsies.train_diagnosis_model(
                lines, model_path, args.output, args.kind
            )
        case "sentiment":
            scored = reviews.train_sentiment_model(lines, model_path, args.output)
        case "trees":
            scored = energy.train_consumption_model(lines, model_path, args.output)
            metric = root_mean_square(col("prediction") - col(energy.LABEL)).alias(
                "rmse"
            )
        case "zones":
            scored = trips.train_zones(lines, model_path, args.output, args.zones)
            metric = avg("squared_distance").alias("mean_squared_distance")
            read_table(spark, f"{args.output}/centres").show(args.zones)
    scored.groupBy("split").agg(count("*").alias("n_records"), metric).show()


@command(
    kind(
        ["zones", "logistic", "network", "trees", "more-trees", "trees-if-better"],
        "zones moves the saved centres, and more-trees extends the saved trees",
    ),
    HISTORY,
    MODEL,
)
def retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain a model on a history table and save it as a new version."""
    history = with_row_id(read_table(spark, args.history), args.history)
    model_path = args.model
    match args.kind:
        case "zones":
            trips.refresh_zones(
                history, load_model(spark, model_path, ClusterModel), model_path
            )
        case "logistic" | "network":
            biopsies.retrain_diagnosis_models(history, {args.kind: model_path})
        case "trees":
            energy.retrain_consumption_model(history, model_path)
        case "more-trees":
            energy.update_consumption_model(
                history, load_model(spark, model_path, TreeModel), model_path
            )
        case "trees-if-better":
            energy.retrain_and_promote_if_better(history, model_path).show()


@command(
    kind(["trips", "biopsies", "energy", "reviews"], "the subject"),
    HISTORY,
    MODEL,
    TABLE,
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score historical records and write the results to a table."""
    history = read_table(spark, args.history)
    match args.kind:
        case "trips":
            trips.assign_zones(
                history, load_model(spark, args.model, ClusterModel), args.table
            )
        case "biopsies":
            biopsies.score_biopsies(history, load_model(spark, args.model), args.table)
        case "energy":
            energy.score_readings(
                history, load_model(spark, args.model, TreeModel), args.table
            )
        case "reviews":
            table = reviews.review_table(spark, args.table)
            reviews.store_reviews(
                history, load_model(spark, args.model, WordModel), table
            )


@command(
    kind(["lines", "trips"], "lines of text files, or a trip table"),
    INPUT,
    *BROKER,
    TOPIC,
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each line or trip as one message."""
    broker = create_broker(args, args.broker)
    if args.kind == "lines":
        reviews.publish_lines(read_lines(spark, args.input), broker, args.topic)
    else:
        trips.publish_trips(read_table(spark, args.input), broker, args.topic)


@command(
    *BROKER,
    TOPIC,
    MODEL,
    TABLE,
    optional_option(
        "--first-day", "first UTC day to score, as 2024-07-10", type=date.fromisoformat
    ),
    optional_option("--last-day", "last UTC day to score", type=date.fromisoformat),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Score meter messages in an optional date range and overwrite those days in a table."""
    messages = create_broker(args, args.broker).read(spark, [args.topic])
    model = load_model(spark, args.model, TreeModel)
    energy.score_days(messages, model, args.table, args.first_day, args.last_day)


@command(*BROKER, TOPIC, MODEL, TABLE)
def merge_reviews(spark: SparkSession, args: Namespace) -> None:
    """Score a topic's new and edited reviews and upsert them into the review table."""
    messages = create_broker(args, args.broker).read(spark, [args.topic])
    model = load_model(spark, args.model, WordModel)
    reviews.upsert_messages(messages, model, reviews.review_table(spark, args.table))


@command(
    INPUT,
    _MODEL_NAME_OPTION,
    required_option("--features", "its input fields in order", nargs="+"),
    MODEL,
)
def import_mllib(spark: SparkSession, args: Namespace) -> None:
    """Import an MLlib k-means, logistic, perceptron or boosted-tree model into the model store."""
    save_model(
        spark, load_mllib_model(spark, args.input, args.name, args.features), args.model
    )


@command(kind(KINDS, "the kind of model"), INPUT, _MODEL_NAME_OPTION, MODEL)
def import_release(spark: SparkSession, args: Namespace) -> None:
    """Import a model from a Parquet table of released models into the model store."""
    (model,) = read_model_table(spark, args.input, KINDS[args.kind], [args.name])
    save_model(spark, model, args.model)


@command(
    MODEL,
    required_option(
        "--to", "folder for the export; an earlier one moves to <folder>.earlier"
    ),
)
def export_mllib(spark: SparkSession, args: Namespace) -> None:
    """Export a saved model in a format that MLlib can load without this package."""
    export_model(spark, load_model(spark, args.model), args.to)


@command(
    *BROKER,
    key_value_option("--model", "an input topic and the slot of its model"),
    key_value_option(
        "--kind", "a topic and its kind of message, if that isn't the topic's name"
    ),
    required_option("--results", "table or Parquet of the scorers' stored output"),
    TABLE,
)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate results, keeping the first published, and score messages that have no result."""
    kinds = dict(args.kind)
    scorers = {
        topic: (
            build_topic_scorer(kinds.get(topic, topic)),
            load_model(spark, model_path),
        )
        for topic, model_path in args.model
    }
    messages = create_broker(args, args.broker).read(spark, list(scorers))
    repaired = repair_results(
        messages, read_table(spark, args.results), scorers, args.table
    )
    repaired.groupBy("topic", "status").count().orderBy("topic", "status").show()


COMMANDS = (
    load,
    train,
    retrain,
    score,
    publish,
    backfill,
    merge_reviews,
    import_mllib,
    import_release,
    export_mllib,
    repair,
)
