"""Jobs that clean biopsy data, and train and apply the two diagnosis models."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from scoreyard.jobs.records import store_and_split_records
from scoreyard.layouts import BIOPSY
from scoreyard.models import LinearModel, Model, NetworkModel
from scoreyard.models.base import with_binary_prediction
from scoreyard.models.store import save_model
from scoreyard.operators.indexing import get_majority_class
from scoreyard.operators.preparation import (
    cast_to_double,
    drop_missing,
    feature_vector,
    filter_finite_rows,
    recode_binary,
)
from scoreyard.operators.splitting import (
    split_at_random,
    train_test_weights,
    get_train_rows,
)
from scoreyard.session import run_concurrently
from scoreyard.sources.csv_records import parse_by_header, parse_csv
from scoreyard.storage.tables import write_table
from scoreyard.training.classifiers import fit_logistic, fit_network

# The laboratory's codes for a missing measurement and a benign diagnosis.
MISSING_MARKER = "?"
BENIGN_CODE = 2

# Train/test split settings and hyperparameters for the elastic-net and neural network models.
TRAIN_FRACTION = 0.7
SEED = 5043
REG_PARAM = 0.3
L1_RATIO = 0.8
LOGISTIC_ITERATIONS = 10
HIDDEN_LAYERS = (5, 12)
NETWORK_ITERATIONS = 100


def load_biopsies(lines: DataFrame, table: str) -> DataFrame:
    """Parse biopsy CSV lines with headers into numeric columns and write them to `table`."""
    return write_table(parse_csv(lines, BIOPSY, header=True).drop("line_text"), table)


def load_by_header(lines: DataFrame, table: str) -> DataFrame:
    """Load CSV lines into `table` using their header names, inferring each column's narrowest type.

    No values are lost, so this is useful for exploring files from a new laboratory.
    """
    return write_table(parse_by_header(lines).drop("line_text"), table)


def get_labelled_biopsies(biopsies: DataFrame) -> DataFrame:
    """Return biopsies with nine finite double features, labelled `malignant` unless coded benign."""
    if dict(biopsies.dtypes)["bnuc"] == "string":
        biopsies = drop_missing(biopsies, "bnuc", MISSING_MARKER)
    valid_rows = filter_finite_rows(
        cast_to_double(biopsies, BIOPSY.feature_columns), BIOPSY.feature_columns
    )
    return recode_binary(valid_rows, "class_code", BENIGN_CODE, "malignant")


def prepare_training_set(biopsies: DataFrame, output_dir: str) -> DataFrame:
    """Write the `training_set` (with a `features` vector) and `labels` tables under `output_dir`.

    `label` is `malignant` indexed by frequency, with 0.0 for the majority class.
    """
    rows = get_labelled_biopsies(biopsies).select(*BIOPSY.feature_columns, "malignant")
    label = _label_by_frequency(get_majority_class(rows, "malignant"))
    class_ids = biopsies.sparkSession.range(2, numPartitions=1)
    diagnoses = class_ids.select(col("id").cast("double").alias("malignant"))
    write_table(diagnoses.select("malignant", label), f"{output_dir}/labels")
    training_set = rows.select("*", label, feature_vector(BIOPSY.feature_columns))
    return write_table(training_set, f"{output_dir}/training_set")


def fit_logistic_model(rows: DataFrame) -> LinearModel:
    """Fit an elastic-net logistic regression model to predict `malignant`."""
    return fit_logistic(
        rows,
        BIOPSY,
        "malignant",
        "biopsy_logistic",
        REG_PARAM,
        L1_RATIO,
        LOGISTIC_ITERATIONS,
    )


def fit_network_model(rows: DataFrame) -> NetworkModel:
    """Fit a neural network to predict `malignant`."""
    return fit_network(
        rows,
        BIOPSY,
        "malignant",
        "biopsy_network",
        HIDDEN_LAYERS,
        SEED,
        NETWORK_ITERATIONS,
    )


TRAINERS: dict[str, Callable[[DataFrame], Model]] = {
    "logistic": fit_logistic_model,
    "network": fit_network_model,
}


def train_diagnosis_model(
    lines: DataFrame, model_path: str, output_dir: str, kind: str
) -> DataFrame:
    """Train the `logistic` or `network` model on biopsy CSV lines and save it to `model_path`.

    Writes the `records` table under `output_dir`. Returns every valid record with its `split`, its
    frequency-indexed `label`, and the `probability` and `prediction` for label 1.

    The saved model always predicts 1.0 for malignant. If it used the frequency-indexed label, served
    predictions would be inverted whenever malignant was the majority class in the training files.
    """
    records = parse_csv(lines, BIOPSY, header=True)
    rows = get_labelled_biopsies(
        store_and_split_records(records, BIOPSY, output_dir, TRAIN_FRACTION, SEED)
    )
    model = TRAINERS[kind](get_train_rows(rows))
    save_model(lines.sparkSession, model, model_path)
    majority_class = get_majority_class(rows, "malignant")
    label_margin = -col("margin") if majority_class else col("margin")
    return with_binary_prediction(model.score(rows, BIOPSY), label_margin).select(
        "line_id",
        _label_by_frequency(majority_class),
        "split",
        "probability",
        "prediction",
    )


def retrain_diagnosis_models(
    biopsies: DataFrame, model_paths: Mapping[str, str]
) -> None:
    """Retrain each model kind in `model_paths` on the same training split. Requires `row_id`."""
    spark = biopsies.sparkSession
    rows = split_at_random(
        get_labelled_biopsies(biopsies),
        train_test_weights(TRAIN_FRACTION),
        SEED,
        row_key="row_id",
    )
    models = run_concurrently(
        spark, [partial(TRAINERS[kind], get_train_rows(rows)) for kind in model_paths]
    )
    for model, model_path in zip(models, model_paths.values(), strict=True):
        save_model(spark, model, model_path)


def score_biopsies(biopsies: DataFrame, model: Model, table: str) -> DataFrame:
    """Score all valid biopsies with a logistic or neural network model and write to `table`."""
    scored = model.score(get_labelled_biopsies(biopsies), BIOPSY).select(
        "sample_id",
        "class_code",
        "raw_0",
        "raw_1",
        "margin",
        "probability",
        "prediction",
    )
    return write_table(scored, table)


def _label_by_frequency(majority_class: float) -> Column:
    return (col("malignant") != majority_class).cast("double").alias("label")
