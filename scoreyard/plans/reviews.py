"""Plans for the review files, table and topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoreyard.jobs import reviews as jobs
from scoreyard.layouts import REVIEW
from scoreyard.models import WordModel
from scoreyard.plans.inputs import (
    open_message_log,
    load_released_model,
    build_replay_subscription,
)
from scoreyard.reports.classifiers import evaluate_classifiers
from scoreyard.sources.warehouse import load_table
from scoreyard.storage.scratch import new_run_folder
from scoreyard.streaming.brokers import FolderBroker

FEATURED_PRODUCT = "PX7Q4K2Z"
N_SHOWN = 5


def train_review_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Train a sentiment model on the review files, save it, and return each rated line's score."""
    run_dir = new_run_folder(spark)
    scored = jobs.train_sentiment_model(
        load_table(spark, tables, "review_lines"), f"{run_dir}/model", run_dir
    )
    return scored.select("line_id", "label", "split", "probability", "prediction")


def publish_review_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each line of the review files and return the messages read back from the topic."""
    broker = FolderBroker(f"{new_run_folder(spark)}/log")
    jobs.publish_lines(load_table(spark, tables, "review_lines"), broker, "reviews")
    return broker.read(spark).select(
        col("headers.line_id").cast("bigint").alias("line_id"),
        "topic",
        col("payload").cast("string").alias("value"),
    )


def serve_reviews_to_table(spark: SparkSession, tables: str) -> DataFrame:
    """Score the review stream and upsert the latest version of each review into a table."""
    run_dir = new_run_folder(spark)
    model = _load_sentiment_model(spark, tables)
    table_path = f"{run_dir}/reviews"
    jobs.serve_reviews(
        spark,
        build_replay_subscription(tables, ["reviews"], run_dir),
        model,
        table_path,
    ).awaitTermination()
    review_cols = ("review_key", "msg_id", "overall", "summary", "review_text")
    reviews = jobs.review_table(spark, table_path).read()
    return reviews.select(*review_cols, "label", "probability", "prediction")


def merge_review_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Write scored reviews to a keyed table, then upsert new and edited reviews from the topic."""
    table = jobs.review_table(spark, f"{new_run_folder(spark)}/reviews")
    existing_reviews = load_table(spark, tables, "reviews")
    model = _load_sentiment_model(spark, tables)
    jobs.store_reviews(existing_reviews, model, table)
    jobs.upsert_messages(
        open_message_log(tables).read(spark, ["reviews"]), model, table
    )
    return table.read().select(
        "review_key", "origin", "overall", "summary", "prediction"
    )


def preview_scored_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first five scored reviews in key order."""
    reviews = load_table(spark, tables, "reviews")
    return jobs.score_first_reviews(
        reviews, _load_sentiment_model(spark, tables), N_SHOWN
    ).drop("probability")


def find_five_star_product_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Return the featured product's first five five-star reviews with their predicted sentiment."""
    matches = jobs.find_five_star_reviews(
        load_table(spark, tables, "reviews"), FEATURED_PRODUCT
    )
    preview = jobs.score_first_reviews(
        matches, _load_sentiment_model(spark, tables), N_SHOWN
    )
    return preview.select("review_key", "prediction", "summary")


def find_true_negative_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first five reviews whose star rating and prediction are both negative."""
    preview = (
        jobs.filter_true_negatives(_load_scored_reviews(spark, tables))
        .orderBy("review_key")
        .limit(N_SHOWN)
    )
    return preview.select("review_key", "summary", "review_text")


def review_sentiment_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate predicted sentiment and its agreement with star ratings by product."""
    return jobs.sentiment_by_product(_load_scored_reviews(spark, tables))


def evaluate_review_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the released model's confusion matrix, log loss and AUC against star ratings."""
    labelled = jobs.with_label(load_table(spark, tables, "reviews")).dropna(
        subset="label"
    )
    return evaluate_classifiers(
        labelled, [_load_sentiment_model(spark, tables)], REVIEW, "label"
    )


def _load_sentiment_model(spark: SparkSession, tables: str) -> WordModel:
    return load_released_model(spark, tables, WordModel, "review_sentiment")


def _load_scored_reviews(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.score_reviews(
        load_table(spark, tables, "reviews"), _load_sentiment_model(spark, tables)
    )
