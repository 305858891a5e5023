"""Score a DataFrame with multiple models in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from scoreyard.functions.rows import item_at, explode_records
from scoreyard.layouts import Layout
from scoreyard.models.base import Model, ModelError


def score_models_wide(
    df: DataFrame, models: Sequence[Model], layout: Layout, outputs: Sequence[str]
) -> DataFrame:
    """Add the selected outputs of each model as `<output>_<model index>` columns."""
    if not models:
        raise ModelError("there are no models to compare")
    for model_no, model in enumerate(models):
        output_columns = [
            col(output).alias(f"{output}_{model_no}") for output in outputs
        ]
        df = model.score(df, layout).select(*df.columns, *output_columns)
    return df


def score_models_long(
    df: DataFrame, models: Sequence[Model], layout: Layout, outputs: Sequence[str]
) -> DataFrame:
    """Return one row per input row and model, with the index `model_no` and selected outputs."""
    scored = score_models_wide(df, models, layout, outputs)
    model_outputs = explode_records(
        {"model_no": lit(model_no)}
        | {output: col(f"{output}_{model_no}") for output in outputs}
        for model_no in range(len(models))
    )
    return scored.select(*df.columns, model_outputs)


def model_name_column(models: Sequence[Model]) -> Column:
    """Return a `model_name` column looked up from each row's `model_no`."""
    return item_at([model.model_name for model in models], "model_no").alias(
        "model_name"
    )
