"""Plans for the biopsy CSV feed and historical table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreyard.jobs import biopsies as jobs
from scoreyard.layouts import BIOPSY
from scoreyard.models import LinearModel, Model, NetworkModel
from scoreyard.operators.splitting import split_by_key, train_test_weights
from scoreyard.plans.inputs import load_released_model, load_released_models
from scoreyard.reports.classifiers import (
    compute_calibration,
    evaluate_classifiers,
    compute_roc_curve,
)
from scoreyard.reports.features import compute_feature_moments
from scoreyard.sources.csv_records import infer_column_types
from scoreyard.sources.warehouse import load_feed, load_table
from scoreyard.storage.scratch import new_run_folder
from scoreyard.storage.tables import write_table
from scoreyard.training.tuning import cross_validate, fit_regularisation_path

PATH_REG_PARAMS = (0.3, 0.1, 0.03, 0.01)
CV_REG_PARAMS = (0.3, 0.1, 0.01)
N_FOLDS = 3


def load_biopsy_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Load the biopsy feed as numeric columns, with nulls for placeholders and invalid values."""
    lines = load_feed(spark, tables, "biopsies")
    biopsies = jobs.load_biopsies(lines, f"{new_run_folder(spark)}/biopsies")
    return biopsies.select("line_id", *BIOPSY.columns.values())


def infer_biopsy_csv_types(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each biopsy file's schema to show where invalid values force a column to string."""
    return infer_column_types(load_feed(spark, tables, "biopsies"))


def load_biopsy_csv_by_header(spark: SparkSession, tables: str) -> DataFrame:
    """Load the biopsy feed using header names and inferred types, without losing any values."""
    lines = load_feed(spark, tables, "biopsies")
    biopsies = jobs.load_by_header(lines, f"{new_run_folder(spark)}/biopsies")
    return biopsies.drop("file_name", "line_no")


def prepare_biopsy_training_set(spark: SparkSession, tables: str) -> DataFrame:
    """Write the cleaned, labelled biopsy history as a training set for both classifiers."""
    biopsies = load_table(spark, tables, "biopsies")
    return jobs.prepare_training_set(biopsies, new_run_folder(spark)).drop("features")


def split_biopsies_by_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Write a 70/30 train/test split keyed on sample ID to prevent leakage between the sets."""
    biopsies = load_table(spark, tables, "biopsies")
    split_df = split_by_key(
        biopsies, "sample_id", train_test_weights(jobs.TRAIN_FRACTION)
    )
    written_df = write_table(split_df, f"{new_run_folder(spark)}/biopsies", ["split"])
    return written_df.select("sample_id", "class_code", "bucket", "split")


def biopsy_feature_moments(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each feature's mean, standard deviation, range and correlation with the label."""
    moments = compute_feature_moments(
        _load_diagnosed_biopsies(spark, tables), BIOPSY.feature_columns, "malignant"
    )
    return moments.withColumnRenamed("feature", "measure")


def train_biopsy_logistic(spark: SparkSession, tables: str) -> DataFrame:
    """Train the logistic model on the biopsy feed, save it and return the scored records."""
    return _train(spark, tables, "logistic")


def train_biopsy_network(spark: SparkSession, tables: str) -> DataFrame:
    """Train the neural network on the biopsy feed, save it and return scores for valid records."""
    return _train(spark, tables, "network")


def logistic_penalty_path(spark: SparkSession, tables: str) -> DataFrame:
    """Return converged coefficients at four regularisation strengths to show feature selection."""
    labelled_df = _load_diagnosed_biopsies(spark, tables)
    return fit_regularisation_path(
        labelled_df, BIOPSY, "malignant", PATH_REG_PARAMS, jobs.L1_RATIO
    )


def cross_validate_biopsy_logistic(spark: SparkSession, tables: str) -> DataFrame:
    """Compute log loss for three regularisation strengths using 3-fold CV grouped by sample ID."""
    labelled_df = _load_diagnosed_biopsies(spark, tables)
    return cross_validate(
        labelled_df,
        BIOPSY,
        "malignant",
        "sample_id",
        N_FOLDS,
        CV_REG_PARAMS,
        jobs.L1_RATIO,
    )


def score_biopsies_logistic(spark: SparkSession, tables: str) -> DataFrame:
    """Score valid biopsies with the released logistic model and write the results."""
    model = load_released_model(spark, tables, LinearModel, "biopsy_logistic")
    return _score(spark, tables, model).drop("raw_0", "raw_1")


def score_biopsies_network(spark: SparkSession, tables: str) -> DataFrame:
    """Score valid biopsies with the released neural network and write the results."""
    model = load_released_model(spark, tables, NetworkModel, "biopsy_network")
    return _score(spark, tables, model).drop("margin")


def evaluate_biopsy_models(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, log loss and AUC of each released diagnosis model."""
    labelled_df = _load_diagnosed_biopsies(spark, tables)
    models = _load_diagnosis_models(spark, tables)
    return evaluate_classifiers(labelled_df, models, BIOPSY, "malignant")


def biopsy_roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the ROC curve of the released logistic model."""
    model = load_released_model(spark, tables, LinearModel, "biopsy_logistic")
    return compute_roc_curve(
        model.score(_load_diagnosed_biopsies(spark, tables), BIOPSY), "malignant"
    )


def biopsy_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed malignancy rate per bin."""
    labelled_df = _load_diagnosed_biopsies(spark, tables)
    models = _load_diagnosis_models(spark, tables)
    calibration_df = compute_calibration(labelled_df, models, BIOPSY, "malignant")
    return calibration_df.withColumnRenamed("positive_share", "malignant_share")


def _load_diagnosed_biopsies(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.get_labelled_biopsies(load_table(spark, tables, "biopsies"))


def _load_diagnosis_models(spark: SparkSession, tables: str) -> list[Model]:
    logistic_names = ["biopsy_logistic", "biopsy_logistic_prior"]
    return [
        *load_released_models(spark, tables, LinearModel, logistic_names),
        load_released_model(spark, tables, NetworkModel, "biopsy_network"),
    ]


def _train(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    run_dir = new_run_folder(spark)
    lines = load_feed(spark, tables, "biopsies")
    return jobs.train_diagnosis_model(lines, f"{run_dir}/model", run_dir, kind)


def _score(spark: SparkSession, tables: str, model: Model) -> DataFrame:
    biopsies = load_table(spark, tables, "biopsies")
    return jobs.score_biopsies(biopsies, model, f"{new_run_folder(spark)}/scores")
