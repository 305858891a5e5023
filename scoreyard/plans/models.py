"""Plans for saving, loading and exporting models."""

from __future__ import annotations

from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from scoreyard.jobs.biopsies import get_labelled_biopsies
from scoreyard.layouts import BIOPSY, ENERGY, TOPIC_LAYOUTS, TRIP, Layout
from scoreyard.models import ClusterModel, LinearModel, NetworkModel, TreeModel
from scoreyard.models.export import export_model
from scoreyard.models.mllib import open_mllib_model
from scoreyard.models.store import load_model, save_model
from scoreyard.operators.preparation import feature_vector, filter_finite_rows
from scoreyard.operators.shaping import union_all
from scoreyard.plans.inputs import (
    open_message_log,
    load_released_model,
    load_released_models,
)
from scoreyard.session import run_concurrently
from scoreyard.sources.warehouse import load_table
from scoreyard.storage.scratch import new_run_folder
from scoreyard.streaming.serving import parse_valid_messages

EXPORTED_MODELS = {
    "trips": (ClusterModel, "trips_k20"),
    "energy": (TreeModel, "energy_trees"),
    "screenings": (LinearModel, "biopsy_logistic"),
    "consults": (NetworkModel, "biopsy_network"),
}


def model_store_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Save a model of each type, overwrite one, then reload each and compute its mean score."""
    store_dir = f"{new_run_folder(spark)}/store"
    previous_model, current_model = load_released_models(
        spark, tables, ClusterModel, ["trips_k20_prior", "trips_k20"]
    )
    models_to_save = [
        ("clusters", previous_model),
        (
            "logistic",
            load_released_model(spark, tables, LinearModel, "biopsy_logistic"),
        ),
        ("network", load_released_model(spark, tables, NetworkModel, "biopsy_network")),
        ("trees", load_released_model(spark, tables, TreeModel, "energy_trees")),
        ("clusters", current_model),
    ]
    for model_key, model in models_to_save:
        save_model(spark, model, f"{store_dir}/{model_key}")

    def compute_mean_score(
        model_key: str, df: DataFrame, layout: Layout, score_col: str
    ) -> DataFrame:
        model = load_model(spark, f"{store_dir}/{model_key}")
        return model.score(filter_finite_rows(df, layout.feature_columns), layout).agg(
            lit(model_key).alias("slot"),
            lit(model.model_name).alias("model_name"),
            count("*").alias("n_rows"),
            avg(score_col).alias("mean_score"),
        )

    biopsies = get_labelled_biopsies(load_table(spark, tables, "biopsies"))
    return union_all(
        [
            compute_mean_score(
                "clusters", load_table(spark, tables, "trips"), TRIP, "cluster_no"
            ),
            compute_mean_score("logistic", biopsies, BIOPSY, "probability"),
            compute_mean_score("network", biopsies, BIOPSY, "probability"),
            compute_mean_score(
                "trees",
                load_table(spark, tables, "energy_readings"),
                ENERGY,
                "prediction",
            ),
        ]
    )


def export_standard_models(spark: SparkSession, tables: str) -> DataFrame:
    """Export a model of each type in MLlib format, reload it with MLlib and score its topic."""
    run_dir = new_run_folder(spark)

    def export_and_score(topic: str) -> DataFrame:
        model = load_released_model(spark, tables, *EXPORTED_MODELS[topic])
        layout = TOPIC_LAYOUTS[topic]
        export_model(spark, model, f"{run_dir}/{model.model_name}")
        mllib_model = open_mllib_model(spark, f"{run_dir}/{model.model_name}")
        valid_df = parse_valid_messages(
            open_message_log(tables).read(spark, [topic]), layout.features_and()
        )
        scored_df = mllib_model.transform(
            valid_df.select("*", feature_vector(model.inputs(layout)))
        )
        is_classifier = "probability" in scored_df.columns
        probability = vector_to_array("probability")[1] if is_classifier else lit(None)
        return scored_df.select(
            "msg_id",
            "topic",
            lit(model.model_name).alias("model_name"),
            col("prediction").cast("double"),
            probability.cast("double").alias("probability"),
        )

    export_tasks = [partial(export_and_score, topic) for topic in EXPORTED_MODELS]
    return union_all(run_concurrently(spark, export_tasks))
