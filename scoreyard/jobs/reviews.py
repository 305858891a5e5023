"""Product review jobs: train a sentiment model, upsert scored reviews, and report on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    isnotnull,
    lit,
    substring_index,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scoreyard.functions.numbers import is_finite
from scoreyard.jobs.records import store_and_split_records
from scoreyard.layouts import REVIEW
from scoreyard.models import WordModel
from scoreyard.models.store import save_model
from scoreyard.operators.lookup import limit_by_key
from scoreyard.operators.ordering import get_latest_per_key
from scoreyard.operators.quarantine import (
    is_accepted,
    flag_invalid_records,
    with_outcome,
)
from scoreyard.operators.shaping import repartition_if_needed
from scoreyard.operators.splitting import get_train_rows
from scoreyard.sources.json_records import parse_json
from scoreyard.storage.scratch import cached
from scoreyard.streaming.brokers import Broker
from scoreyard.streaming.keyed_table import KeyedTable
from scoreyard.streaming.serving import REJECTED_SUFFIX
from scoreyard.streaming.subscriptions import Subscription
from scoreyard.training.words import fit_word_model

MIN_POSITIVE_STARS = 4
TRAIN_FRACTION = 0.7
SEED = 5043

_VERSION_COLUMNS = ("sent_at", "msg_id")
_LOG_POSITION_COLUMNS = ("topic", "partition_no", "msg_offset")
_REJECT_COLUMNS = (*_LOG_POSITION_COLUMNS, *_VERSION_COLUMNS, "payload", "reason")


def with_label(reviews: DataFrame) -> DataFrame:
    """Add a `label` from the star rating: 1.0 if positive, 0.0 if negative, and null if unrated."""
    return reviews.withColumn(
        "label", (_star_rating() >= MIN_POSITIVE_STARS).cast("double")
    )


def score_reviews(reviews: DataFrame, model: WordModel) -> DataFrame:
    """Add the rating-based `label`, and the model's `probability` and `prediction`."""
    return model.score(with_label(reviews), REVIEW).drop("margin")


def train_sentiment_model(
    lines: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Train a sentiment classifier on JSON review lines, labelled by star rating, and save it.

    Writes the `records` table under `output_path`. Returns every rated review with its `label`,
    `split`, `probability` and `prediction`.
    """
    records = parse_json(repartition_if_needed(lines), REVIEW, "line_text")
    split_df = store_and_split_records(
        records, REVIEW, output_path, TRAIN_FRACTION, SEED, ["overall"]
    )
    model = fit_word_model(
        with_label(get_train_rows(split_df)), REVIEW, "label", "review_sentiment"
    )
    save_model(lines.sparkSession, model, model_path)
    return score_reviews(split_df, model)


def publish_lines(lines: DataFrame, broker: Broker, topic: str) -> None:
    """Publish every line as one message, byte for byte, with its `line_id` in a header."""
    messages = lines.select(
        lit(topic).alias("topic"),
        col("line_text").alias("payload"),
        create_map(lit("line_id"), col("line_id").cast("string")).alias("headers"),
    )
    broker.publish(messages)


def review_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table of each review's latest scored version, by send time."""
    return KeyedTable(spark, path, key=["review_key"], precedence=_VERSION_COLUMNS)


def rejected_reviews_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the dead-letter table of messages without a key for the `review_table` at `path`."""
    return KeyedTable(
        spark,
        path.rstrip("/") + REJECTED_SUFFIX,
        _LOG_POSITION_COLUMNS,
        _VERSION_COLUMNS,
    )


def store_reviews(reviews: DataFrame, model: WordModel, table: KeyedTable) -> None:
    """Score and upsert stored reviews, one per key, as a baseline that any message supersedes."""
    baseline = reviews.select(
        *REVIEW.columns.values(),
        lit(None).cast("timestamp").alias("sent_at"),
        lit(None).cast("bigint").alias("msg_id"),
        lit("kept").alias("origin"),
    )
    table.upsert(score_reviews(baseline, model))


def upsert_messages(messages: DataFrame, model: WordModel, table: KeyedTable) -> None:
    """Score the new and edited reviews in `messages`, and upsert them into the table.

    `origin` records whether a row is an unchanged baseline row (`kept`), was `updated`, or has a
    newly `inserted` key. This requires a scan of the table's keys, so streaming leaves it null.
    """
    latest = _get_latest_versions(parse_json(messages, REVIEW), table)
    if table.exists():
        prior_versions = table.read(superseded=True).filter(
            ~col("origin").eqNullSafe("inserted")
        )
        existing_keys = (
            prior_versions.select("review_key")
            .distinct()
            .withColumn("origin", lit("updated"))
        )
        latest = latest.drop("origin").join(existing_keys, "review_key", "left")
    table.upsert(score_reviews(latest.fillna("inserted", "origin"), model))


def serve_reviews(
    spark: SparkSession, subscription: Subscription, model: WordModel, path: str
) -> StreamingQuery:
    """Start scoring messages into `review_table`; keyless ones go to `rejected_reviews_table`."""
    table = review_table(spark, path)
    rejected_table = rejected_reviews_table(spark, path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.upsert(score_reviews(_get_latest_versions(batch_df, table), model))
            rejected_df = batch_df.filter(~is_accepted()).select(*_REJECT_COLUMNS)
            if batch_id == 0 or not rejected_df.isEmpty():
                rejected_table.upsert(rejected_df)

    flagged = flag_invalid_records(
        parse_json(subscription.messages(spark), REVIEW), REVIEW, ["_id"]
    )
    return subscription.run(
        with_outcome(flagged, "payload").writeStream.foreachBatch(upsert_batch)
    )


def find_five_star_reviews(reviews: DataFrame, product_code: str) -> DataFrame:
    """Return the five-star reviews whose key contains the product code."""
    return reviews.filter(
        (col("overall") == 5) & col("review_key").contains(product_code)
    )


def filter_true_negatives(scored: DataFrame) -> DataFrame:
    """Return the reviews whose label and prediction are both negative."""
    # The label implies this filter, but Parquet predicate pushdown only works on the raw column.
    low_rated = scored.filter(col("overall") < MIN_POSITIVE_STARS)
    return low_rated.filter((col("label") == 0) & (col("prediction") == 0))


def score_first_reviews(reviews: DataFrame, model: WordModel, limit: int) -> DataFrame:
    """Score the first `limit` reviews in key order, limiting first to avoid scoring the rest."""
    first_reviews = limit_by_key(reviews, "review_key", limit)
    return score_reviews(first_reviews, model).orderBy("review_key").limit(limit)


def sentiment_by_product(scored: DataFrame) -> DataFrame:
    """Aggregate sentiment, ratings and prediction-label agreement per product."""
    return scored.groupBy(substring_index("review_key", "_", 1).alias("product")).agg(
        count("*").alias("n_reviews"),
        count_if(col("prediction") == 1).alias("n_favourable"),
        count("label").alias("n_rated"),
        avg(_star_rating()).alias("mean_stars"),
        count_if(col("prediction") == col("label")).alias("n_agreeing"),
    )


def sentiment_by_stars(scored: DataFrame) -> DataFrame:
    """Aggregate predictions and the latest send time per star rating (null if unrated)."""
    return scored.groupBy(_star_rating().alias("stars")).agg(
        count("*").alias("n_reviews"),
        count_if(col("prediction") == 1).alias("n_favourable"),
        count_if(col("prediction") == col("label")).alias("n_agreeing"),
        avg("probability").alias("mean_probability"),
        F.max("sent_at").alias("last_sent"),
    )


def _star_rating() -> Column:
    return when(is_finite("overall"), col("overall"))


def _get_latest_versions(parsed: DataFrame, table: KeyedTable) -> DataFrame:
    keyed_reviews = parsed.filter(isnotnull("review_key")).select(
        *REVIEW.columns.values(), *_VERSION_COLUMNS
    )
    latest = get_latest_per_key(keyed_reviews, table.key, table.precedence)
    return latest.withColumn("origin", lit(None).cast("string"))
