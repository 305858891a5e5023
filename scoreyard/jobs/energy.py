"""Prepaid energy meter jobs: predict daily consumption from site location and remaining credit."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    dayofmonth,
    isnotnull,
    lit,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scoreyard.functions.numbers import is_finite, root_mean_square
from scoreyard.functions.rows import evaluate_once
from scoreyard.functions.times import to_meter_date, utc_day
from scoreyard.jobs.records import store_and_split_records
from scoreyard.layouts import ENERGY
from scoreyard.models import TreeModel
from scoreyard.models.comparison import score_models_wide
from scoreyard.models.store import load_model, save_model
from scoreyard.operators.ordering import get_latest_per_key
from scoreyard.operators.preparation import filter_finite_rows, require_schema
from scoreyard.operators.shaping import create_small_df
from scoreyard.operators.splitting import (
    get_test_rows,
    split_at_random,
    train_test_weights,
    get_train_rows,
)
from scoreyard.sources.csv_records import parse_csv
from scoreyard.sources.warehouse import SCHEMAS
from scoreyard.storage.tables import read_partitions, replace_partitions, write_table
from scoreyard.streaming.keyed_table import KeyedTable
from scoreyard.streaming.live_tables import upsert_aggregates
from scoreyard.streaming.serving import parse_valid_messages
from scoreyard.streaming.subscriptions import Subscription
from scoreyard.training.boosting import (
    BoostingParams,
    extend_boosted_trees,
    fit_boosted_trees,
)

LABEL = "energy_consomme"

# Energy model settings: the train/test split, and boosting parameters for training and updates.
TRAIN_FRACTION = 0.8
SEED = 100
TRAIN_PARAMS = BoostingParams(n_trees=90, method="histogram")
UPDATE_PARAMS = BoostingParams(n_trees=20, method="histogram")

DAILY_ERRORS_KEY = ("sent_day",)

_SCORED_DAYS_SCHEMA = (
    "msg_id bigint, model_name string, prediction double, sent_day date"
)


def get_labelled_readings(readings: DataFrame) -> DataFrame:
    """Return the readings whose features and label are all finite."""
    return filter_finite_rows(readings, [*ENERGY.feature_columns, LABEL])


def load_readings(lines: DataFrame, table: str) -> DataFrame:
    """Parse CSV lines, validate them against the `energy_readings` schema, and write the table."""
    readings = parse_csv(lines, ENERGY).select("line_id", *ENERGY.columns.values())
    expected_schema = f"line_id bigint, {SCHEMAS['energy_readings']}"
    return write_table(require_schema(readings, expected_schema), table)


def train_consumption_model(
    lines: DataFrame,
    model_path: str,
    output_path: str,
    params: BoostingParams = TRAIN_PARAMS,
) -> DataFrame:
    """Preview meter CSV records, fit boosted trees on the training split, and save the model.

    Writes the `records` table under `output_path`. Returns every valid record with its `split` and
    `prediction`.
    """
    records = parse_csv(lines, ENERGY)
    records.select(*ENERGY.columns.values()).show(5)
    split_df = store_and_split_records(
        records, ENERGY, output_path, TRAIN_FRACTION, SEED, ["Energy_consomme"]
    )
    model = _fit(split_df, params)
    save_model(lines.sparkSession, model, model_path)
    return model.score(split_df, ENERGY)


def retrain_consumption_model(
    readings: DataFrame, model_path: str, params: BoostingParams = TRAIN_PARAMS
) -> None:
    """Fit and save a model on the training split of `readings`, which must have a `row_id`."""
    save_model(
        readings.sparkSession, _fit(_split_history(readings), params), model_path
    )


def retrain_and_promote_if_better(
    readings: DataFrame, model_path: str, params: BoostingParams = TRAIN_PARAMS
) -> DataFrame:
    """Retrain on readings with a `row_id`, and replace the saved model only if test RMSE improves.

    Returns one row per `role` (`incumbent` and `challenger`) with the test set size (`n_test`), the
    model's test `rmse`, and whether it is now the served model (`is_served`).
    """
    spark = readings.sparkSession
    split_df = _split_history(readings)
    incumbent = load_model(spark, model_path, TreeModel)
    challenger = _fit(split_df, params)
    predictions = score_models_wide(
        get_test_rows(split_df), [incumbent, challenger], ENERGY, ["prediction"]
    )
    n_test, old_rmse, new_rmse = predictions.agg(
        count("*"),
        root_mean_square(col("prediction_0") - col(LABEL)),
        root_mean_square(col("prediction_1") - col(LABEL)),
    ).first()
    should_promote = n_test > 0 and new_rmse < old_rmse
    if should_promote:
        save_model(spark, challenger, model_path, {"n_test": n_test, "rmse": new_rmse})
    metrics = [
        ("incumbent", n_test, old_rmse, not should_promote),
        ("challenger", n_test, new_rmse, should_promote),
    ]
    return create_small_df(
        spark, metrics, "role string, n_test bigint, rmse double, is_served boolean"
    )


def update_consumption_model(
    readings: DataFrame,
    model: TreeModel,
    model_path: str,
    params: BoostingParams = UPDATE_PARAMS,
) -> DataFrame:
    """Extend the model with trees fitted on readings with a `row_id`, and save it to `model_path`.

    Returns the labelled readings with their `split`, `old_prediction` and new `prediction`.
    """
    split_df = _split_history(readings)
    model_name = f"{model.model_name}_extended"
    extended_model = extend_boosted_trees(
        get_train_rows(split_df), model, ENERGY, LABEL, model_name, params
    )
    save_model(readings.sparkSession, extended_model, model_path)
    return score_models_wide(
        split_df, [model, extended_model], ENERGY, ["prediction"]
    ).withColumnsRenamed(
        {"prediction_0": "old_prediction", "prediction_1": "prediction"}
    )


def score_readings(readings: DataFrame, model: TreeModel, table: str) -> DataFrame:
    """Score the readings that have finite features, and write them with their `prediction`."""
    return write_table(
        model.score(filter_finite_rows(readings, ENERGY.feature_columns), ENERGY), table
    )


def score_days(
    messages: DataFrame,
    model: TreeModel,
    table: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> None:
    """Score the messages sent in an inclusive date range, and overwrite their daily partitions."""
    if start_date is not None:
        messages = messages.filter(col("sent_at") >= _start_of_day(start_date))
    if end_date is not None:
        messages = messages.filter(
            col("sent_at") < _start_of_day(end_date + timedelta(days=1))
        )
    scored = model.score(
        parse_valid_messages(messages, ENERGY.features_and()), ENERGY
    ).select(
        "msg_id",
        lit(model.model_name).alias("model_name"),
        "prediction",
        utc_day(col("sent_at")).alias("sent_day"),
    )
    # Rebalance so that late messages don't make every task write a small file per day. Unlike
    # `repartition`, this also splits a skewed partition that is too large for one task.
    replace_partitions(scored.hint("rebalance", "sent_day"), table, "sent_day")


def read_scored_days(spark: SparkSession, table: str) -> DataFrame:
    """Read the table written by `score_days`."""
    return read_partitions(spark, table, _SCORED_DAYS_SCHEMA)


def aggregate_monthly_consumption(readings: DataFrame, model: TreeModel) -> DataFrame:
    """Sum actual and predicted kWh per site and month, over distinct readings with a valid date.

    Distinct days are counted with a bitmask, which holds a whole month and avoids another shuffle.
    """
    day = evaluate_once({"day": to_meter_date(col("date_text"))})
    dated_readings = (
        get_labelled_readings(readings).select("*", day).filter(isnotnull("day"))
    )
    day_bit = call_function("shiftleft", lit(1).cast("bigint"), dayofmonth("day"))
    return (
        model.score(dated_readings.distinct(), ENERGY)
        .groupBy("lat", "lon", trunc("day", "month").alias("month_start"))
        .agg(
            count("*").alias("n_readings"),
            bit_count(bit_or(day_bit)).cast("bigint").alias("n_days"),
            F.sum(LABEL).alias("actual_kwh"),
            F.sum("prediction").alias("predicted_kwh"),
        )
    )


def forecast_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table of each site's latest message and forecast."""
    return KeyedTable(spark, path, key=["lat", "lon"], precedence=["sent_at", "msg_id"])


def keep_site_forecasts(
    spark: SparkSession, subscription: Subscription, model: TreeModel, path: str
) -> StreamingQuery:
    """Start a query that upserts each site's latest credit, prediction and `days_left`."""
    table = forecast_table(spark, path)
    predicted_kwh = col("prediction")
    days_left = when(predicted_kwh > 0, col("energy_restante") / predicted_kwh)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        latest = get_latest_per_key(batch_df, table.key, table.precedence)
        table.upsert(model.score(latest, ENERGY).withColumn("days_left", days_left))

    readings = parse_valid_messages(
        subscription.messages(spark), ENERGY.features_and()
    ).select("lat", "lon", "msg_id", "sent_at", "energy_restante")
    return subscription.run(readings.writeStream.foreachBatch(upsert_batch))


def keep_daily_errors(
    spark: SparkSession, subscription: Subscription, model: TreeModel, table: str
) -> StreamingQuery:
    """Start a query that tracks daily error metrics on labelled messages; see `read_totals`."""
    readings = parse_valid_messages(
        subscription.messages(spark), ENERGY.features_and("Energy_consomme")
    )
    daily_errors = (
        model.score(readings, ENERGY)
        .withColumn("error", when(is_finite(LABEL), col("prediction") - col(LABEL)))
        .groupBy(utc_day(col("sent_at")).alias("sent_day"))
        .agg(
            count("*").alias("n_scored"),
            count("error").alias("n_labelled"),
            root_mean_square(col("error")).alias("rmse"),
            avg("error").alias("bias"),
        )
    )
    return upsert_aggregates(daily_errors, subscription, table, DAILY_ERRORS_KEY)


def _split_history(readings: DataFrame) -> DataFrame:
    return split_at_random(
        get_labelled_readings(readings),
        train_test_weights(TRAIN_FRACTION),
        SEED,
        row_key="row_id",
    )


def _fit(split_df: DataFrame, params: BoostingParams) -> TreeModel:
    return fit_boosted_trees(
        get_train_rows(split_df), ENERGY, LABEL, "energy_trees", params, SEED
    )


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)
