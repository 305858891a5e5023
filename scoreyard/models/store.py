"""Model persistence: versioned slots written by jobs, and tables of released models.

A slot is a directory for one model, with a version subdirectory per save. A model table is a
Parquet table with one complete model per row.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, struct, to_json

from scoreyard.models import (
    ClusterModel,
    HashedWordModel,
    LinearModel,
    Model,
    ModelError,
    NetworkModel,
    TreeModel,
    WordModel,
)
from scoreyard.storage import files
from scoreyard.storage.versions import (
    list_non_version_names,
    get_latest_version,
    get_next_version,
)

_TYPES = (
    ClusterModel,
    LinearModel,
    NetworkModel,
    TreeModel,
    WordModel,
    HashedWordModel,
)
KINDS: dict[str, type[Model]] = {model_type.kind: model_type for model_type in _TYPES}
MAX_MODELS_PER_LOAD = 1000

_MODEL_FILE = "model.json"

M = TypeVar("M", bound=Model)

logger = logging.getLogger(__name__)


def save_model(
    spark: SparkSession, model: Model, path: str, notes: dict | None = None
) -> None:
    """Atomically save the model and its notes as the latest version under `path`.

    Earlier versions are retained for rollback. Raises `ModelError` if the directory contains
    anything but versions of this kind of model, for example if it is the model store's root.
    """
    if unexpected := list_non_version_names(spark, path):
        raise ModelError(f"{path} holds other models or files, such as {unexpected[0]}")
    current = _read_current_record(spark, path)
    if current is not None and current["kind"] != model.kind:
        raise ModelError(
            f"{path} holds a {current['kind']} model, not a {model.kind} model"
        )
    record = {"kind": model.kind, **model.to_record(), "notes": notes or {}}
    version_dir = get_next_version(spark, path)
    files.write_json(spark, f"{version_dir}/{_MODEL_FILE}", record)
    logger.info("saved model %s as %s", model.model_name, version_dir)


def load_model(spark: SparkSession, path: str, model_type: type[M] = Model) -> M:
    """Load a slot's latest model, or the one in a version directory, and validate its type."""
    record = _read_current_record(spark, path)
    if record is None:
        raise ModelError(f"no model has been saved to {path}")
    saved_type = KINDS.get(record.get("kind"))
    if saved_type is None or not issubclass(saved_type, model_type):
        raise ModelError(
            f"{path} holds a {record.get('kind')} model, not a {model_type.__name__}"
        )
    return saved_type.from_record(record)


def load_notes(spark: SparkSession, path: str) -> dict:
    """Load the notes saved with the latest model version, or an empty dict if there are none."""
    return (_read_current_record(spark, path) or {}).get("notes", {})


def read_model_table(
    spark: SparkSession,
    path: str,
    model_type: type[M],
    names: Sequence[str] | None = None,
) -> list[M]:
    """Load the named models from a model table in order, or by default all, sorted by name."""
    schema = f"model_name string, features array<string>, {model_type.parameter_schema}"
    models_df = spark.read.schema(schema).parquet(path)
    if names is not None:
        models_df = models_df.filter(col("model_name").isin(list(names)))
    rows = models_df.select(to_json(struct("*"))).take(MAX_MODELS_PER_LOAD + 1)
    if len(rows) > MAX_MODELS_PER_LOAD:
        raise ModelError(
            f"{path} holds over {MAX_MODELS_PER_LOAD} models; name the ones to load"
        )
    records = {
        record["model_name"]: record for record in (json.loads(row[0]) for row in rows)
    }
    if len(records) < len(rows):
        raise ModelError(f"{path} holds two models of the same name")
    if missing := [name for name in names or () if name not in records]:
        raise ModelError(f"{path} has no model {', '.join(missing)}")
    return [model_type.from_record(records[name]) for name in names or sorted(records)]


def _read_current_record(spark: SparkSession, path: str) -> dict | None:
    file_path = f"{get_latest_version(spark, path, _MODEL_FILE) or path}/{_MODEL_FILE}"
    return files.read_json(spark, file_path) if files.exists(spark, file_path) else None
