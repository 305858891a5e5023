"""Streaming and ad hoc reports on diagnosis model predictions for patient messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from scoreyard.functions.rows import evaluate_once
from scoreyard.functions.text import normalize_town
from scoreyard.functions.times import utc_day
from scoreyard.layouts import SCREENING
from scoreyard.models import Model
from scoreyard.models.comparison import score_models_wide
from scoreyard.streaming.live_tables import upsert_aggregates
from scoreyard.streaming.serving import parse_valid_messages
from scoreyard.streaming.subscriptions import Subscription

# Screenings and consults have the same feature fields, so this layout parses both.
MEASURES_LAYOUT = SCREENING.features_and()
POSITIVE_RATES_KEY = ("town", "sent_day")

_PATIENT_FIELDS = ("nom", "prenom", "dateNaiss")
# A sketch of 2 ** 14 hashes is exact up to that many patients, and has 0.8% standard error beyond.
_SKETCH_LG_NOM_ENTRIES = 14


def find_model_disagreements(
    messages: DataFrame, first_model: Model, second_model: Model
) -> DataFrame:
    """Return the messages on which two models disagree; `flagged_by` names the positive model."""
    parsed = parse_valid_messages(messages, MEASURES_LAYOUT)
    output_columns = ["probability", "prediction"]
    diff = col("prediction_0") - col("prediction_1")
    comparison_columns = {
        "first_probability": col("probability_0"),
        "second_probability": col("probability_1"),
        "flagged_by": when(diff > 0, first_model.model_name).when(
            diff < 0, second_model.model_name
        ),
    }
    return (
        score_models_wide(
            parsed, [first_model, second_model], MEASURES_LAYOUT, output_columns
        )
        .select("msg_id", "topic", evaluate_once(comparison_columns))
        .filter(isnotnull("flagged_by"))
    )


def count_patients_by_town(screenings: DataFrame, model: Model) -> DataFrame:
    """Count screenings per town, and estimate distinct patients and those ever predicted positive.

    A theta sketch retains the smallest hashes, so its estimate depends only on the set of patients,
    not on duplicates or row order. Only sketches are shuffled, regardless of town size.
    """
    layout = SCREENING.features_and("ville", *_PATIENT_FIELDS)
    key_columns = [layout.columns[name] for name in _PATIENT_FIELDS]
    patient_hash = xxhash64(*key_columns)
    return (
        model.score(
            parse_valid_messages(screenings, layout).dropna(subset=key_columns), layout
        )
        .groupBy(_normalized_town())
        .agg(
            count("*").alias("n_screenings"),
            _approx_count_distinct(patient_hash).alias("n_patients"),
            _approx_count_distinct(when(col("prediction") == 1, patient_hash)).alias(
                "n_flagged"
            ),
        )
    )


def keep_positive_rates(
    spark: SparkSession, subscription: Subscription, model: Model, table: str
) -> StreamingQuery:
    """Start counting screenings and positive predictions per town and day; see `read_totals`."""
    layout = SCREENING.features_and("ville")
    rates = (
        model.score(parse_valid_messages(subscription.messages(spark), layout), layout)
        .groupBy(_normalized_town(), utc_day(col("sent_at")).alias("sent_day"))
        .agg(
            count("*").alias("n_screenings"),
            count_if(col("prediction") == 1).alias("n_positive"),
            avg("prediction").alias("positive_rate"),
            avg("probability").alias("mean_probability"),
        )
    )
    return upsert_aggregates(rates, subscription, table, POSITIVE_RATES_KEY)


def _normalized_town() -> Column:
    return normalize_town(col("ville")).alias("town")


def _approx_count_distinct(value: Column) -> Column:
    return theta_sketch_estimate(theta_sketch_agg(value, _SKETCH_LG_NOM_ENTRIES))
