"""Plans for the energy meter CSV feed, historical table and topic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoreyard.jobs import energy as jobs
from scoreyard.jobs.scorers import build_topic_scorer
from scoreyard.layouts import ENERGY
from scoreyard.models import TreeModel
from scoreyard.models.store import load_model, save_model
from scoreyard.operators.binning import compute_quantile_bins
from scoreyard.operators.preparation import assemble_features, feature_columns
from scoreyard.plans.inputs import (
    parse_results,
    open_message_log,
    load_released_model,
    load_released_models,
    build_replay_subscription,
    replay_and_score,
)
from scoreyard.reports import regression
from scoreyard.sources.warehouse import load_feed, load_table, with_row_id
from scoreyard.storage.scratch import new_run_folder
from scoreyard.streaming.live_tables import read_totals

BACKFILL_DAYS = (date(2024, 7, 10), date(2024, 7, 19))

_RESULT_SCHEMA = (
    "Date string, Energy_restante double, prediction double, agent_timestamp string,"
    " location string"
)


def load_energy_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Load the meter feed into a typed table with the same schema as the historical readings."""
    lines = load_feed(spark, tables, "energy")
    return jobs.load_readings(lines, f"{new_run_folder(spark)}/readings")


def assemble_energy_features(spark: SparkSession, tables: str) -> DataFrame:
    """Assemble all columns except date and label into a feature vector (null for invalid rows)."""
    readings = _load_readings(spark, tables)
    feature_cols = feature_columns(readings.schema, excluded=["date_text", jobs.LABEL])
    return assemble_features(readings, feature_cols).select(
        "date_text", "features", jobs.LABEL
    )


def energy_feature_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the quantile bin boundaries used for each feature in tree training."""
    return compute_quantile_bins(
        _load_readings(spark, tables),
        ENERGY.feature_columns,
        jobs.TRAIN_PARAMS.max_bins,
    )


def train_energy_trees(spark: SparkSession, tables: str) -> DataFrame:
    """Train the tree model on the meter feed, save it and return predictions for valid records."""
    run_dir = new_run_folder(spark)
    scored_df = jobs.train_consumption_model(
        load_feed(spark, tables, "energy"), f"{run_dir}/model", run_dir
    )
    return scored_df.select("line_id", jobs.LABEL, "split", "prediction")


def continue_energy_boosting(spark: SparkSession, tables: str) -> DataFrame:
    """Add 20 trees to the released model, save both versions and return predictions from each."""
    store_dir = f"{new_run_folder(spark)}/models"
    model = _load_tree_model(spark, tables)
    save_model(spark, model, f"{store_dir}/released")
    readings = with_row_id(_load_readings(spark, tables), tables)
    scored_df = jobs.update_consumption_model(readings, model, f"{store_dir}/updated")
    return scored_df.drop("date_text", "row_id")


def challenge_energy_trees(spark: SparkSession, tables: str) -> DataFrame:
    """Train a challenger and promote it only if it beats the released model on holdout data."""
    model_path = f"{new_run_folder(spark)}/model"
    save_model(spark, _load_tree_model(spark, tables), model_path)
    return jobs.retrain_and_promote_if_better(
        with_row_id(_load_readings(spark, tables), tables), model_path
    )


def score_energy_trees(spark: SparkSession, tables: str) -> DataFrame:
    """Score valid readings with the released model and write the predictions."""
    output_path = f"{new_run_folder(spark)}/scores"
    return jobs.score_readings(
        _load_readings(spark, tables), _load_tree_model(spark, tables), output_path
    )


def serve_energy_trees(spark: SparkSession, tables: str) -> DataFrame:
    """Score the meter stream with the released model and return the published results."""
    return _serve_energy_messages(
        spark, tables, _load_tree_model(spark, tables), new_run_folder(spark)
    )


def retrain_and_serve_energy(spark: SparkSession, tables: str) -> DataFrame:
    """Retrain the tree model on historical readings, save it and score the meter stream with it."""
    run_dir = new_run_folder(spark)
    jobs.retrain_consumption_model(
        with_row_id(_load_readings(spark, tables)), f"{run_dir}/model"
    )
    results = _serve_energy_messages(
        spark, tables, load_model(spark, f"{run_dir}/model", TreeModel), run_dir
    )
    return results.select("msg_id", "energy_restante", "prediction")


def rescore_energy_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Score the meter topic with the previous model, then backfill ten days with the new one."""
    model_names = ["energy_trees_prior", "energy_trees"]
    previous_model, current_model = load_released_models(
        spark, tables, TreeModel, model_names
    )
    messages = open_message_log(tables).read(spark, ["energy"])
    output_path = f"{new_run_folder(spark)}/scores"
    jobs.score_days(messages, previous_model, output_path)
    jobs.score_days(messages, current_model, output_path, *BACKFILL_DAYS)
    scores = jobs.read_scored_days(spark, output_path)
    return scores.select("msg_id", "sent_day", "model_name", "prediction")


def stream_latest_site_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the meter topic into a table of each site's latest balance and forecast days left."""
    run_dir = new_run_folder(spark)
    subscription = build_replay_subscription(tables, ["energy"], run_dir)
    output_path = f"{run_dir}/forecasts"
    jobs.keep_site_forecasts(
        spark, subscription, _load_tree_model(spark, tables), output_path
    ).awaitTermination()
    return jobs.forecast_table(spark, output_path).read()


def stream_energy_error_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the meter topic into a live table of the released model's daily error metrics."""
    run_dir = new_run_folder(spark)
    subscription = build_replay_subscription(tables, ["energy"], run_dir)
    output_path = f"{run_dir}/errors"
    jobs.keep_daily_errors(
        spark, subscription, _load_tree_model(spark, tables), output_path
    ).awaitTermination()
    return read_totals(spark, output_path, jobs.DAILY_ERRORS_KEY)


def energy_monthly_actual_vs_predicted(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate actual and predicted consumption by site and month."""
    return jobs.aggregate_monthly_consumption(
        _load_readings(spark, tables), _load_tree_model(spark, tables)
    )


def evaluate_energy_trees(spark: SparkSession, tables: str) -> DataFrame:
    """Compute regression metrics for every released tree model on the labelled readings."""
    labelled_df = jobs.get_labelled_readings(_load_readings(spark, tables))
    models = load_released_models(spark, tables, TreeModel)
    return regression.evaluate_regressors(labelled_df, models, ENERGY, jobs.LABEL)


def energy_error_by_round(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the released model's error after each boosting round to help tune the tree count."""
    labelled_df = jobs.get_labelled_readings(_load_readings(spark, tables))
    model = _load_tree_model(spark, tables)
    return regression.compute_error_by_tree_count(
        labelled_df, model, ENERGY, jobs.LABEL
    )


def energy_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute permutation feature importance for the released model."""
    labelled_df = jobs.get_labelled_readings(_load_readings(spark, tables))
    model = _load_tree_model(spark, tables)
    return regression.compute_permutation_importance(
        labelled_df, model, ENERGY, jobs.LABEL
    )


def _load_readings(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "energy_readings")


def _load_tree_model(spark: SparkSession, tables: str) -> TreeModel:
    return load_released_model(spark, tables, TreeModel, "energy_trees")


def _serve_energy_messages(
    spark: SparkSession, tables: str, model: TreeModel, run: str
) -> DataFrame:
    results = replay_and_score(
        spark, tables, "energy", build_topic_scorer("energy"), model, run
    )
    return parse_results(results, _RESULT_SCHEMA).select(
        "msg_id",
        col("Date").alias("date_text"),
        col("Energy_restante").alias("energy_restante"),
        "prediction",
        "location",
        "agent_timestamp",
        "value",
    )
