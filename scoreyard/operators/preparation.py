"""Schema validation, cleaning and feature assembly for model training."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when
from pyspark.sql.types import StructType

from scoreyard.functions.formulas import quote_identifier
from scoreyard.functions.numbers import is_finite, to_number
from scoreyard.functions.rows import evaluate_once
from scoreyard.operators.quarantine import OnInvalid, handle_invalid


class SchemaMismatch(TypeError):
    """Raised when a DataFrame doesn't match the expected schema."""


def require_schema(df: DataFrame, schema: str) -> DataFrame:
    """Validate that column names, order and types match `schema` exactly, and return `df`."""
    expected = StructType.fromDDL(schema).simpleString()
    if (actual := df.schema.simpleString()) != expected:
        raise SchemaMismatch(f"expected {expected}, found {actual}")
    return df


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select columns by name, then reorder and cast them to match `schema`."""
    target_schema = StructType.fromDDL(schema)
    existing_cols = {name.lower() for name in df.columns}
    if missing := [
        name for name in target_schema.names if name.lower() not in existing_cols
    ]:
        raise SchemaMismatch(f"the columns {missing} are missing")
    return df.to(target_schema)


def drop_missing(df: DataFrame, column: str, sentinel: str) -> DataFrame:
    """Drop rows where the string column is null or equals the missing-value sentinel."""
    return df.filter(col(column) != sentinel)


def cast_to_double(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Cast the given columns (all by default) to double; non-numeric strings become null."""
    parse_exprs, double_exprs = {}, {}
    for name, spark_type in df.dtypes:
        if columns is not None and name not in columns:
            continue
        if spark_type == "string":
            alias = f"_number{len(parse_exprs)}"
            parse_exprs[alias], double_exprs[name] = to_number(
                col(quote_identifier(name))
            ), col(alias)
        elif spark_type != "double":
            double_exprs[name] = col(quote_identifier(name)).try_cast("double")
    if parse_exprs:
        df = df.select("*", evaluate_once(parse_exprs))
    return df.withColumns(double_exprs).drop(*parse_exprs)


def recode_binary(
    df: DataFrame, column: str, neg_label: float, output_col: str
) -> DataFrame:
    """Add `output_col`: 0.0 where the column equals `neg_label`, otherwise 1.0, even for nulls."""
    return df.withColumn(output_col, when(col(column) == neg_label, 0.0).otherwise(1.0))


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the columns is null, NaN or infinite."""
    return df.filter(is_finite(*columns))


def feature_columns(schema: StructType, excluded: Collection[str]) -> list[str]:
    """Return column names in schema order, omitting `excluded`; unknown exclusions are ignored."""
    return [name for name in schema.names if name not in excluded]


def assemble_features(
    df: DataFrame, columns: Sequence[str], on_invalid: OnInvalid = OnInvalid.KEEP
) -> DataFrame:
    """Assemble the columns into an `array<double>` column named `features`.

    Rows with a null or non-finite value follow `on_invalid`, and get null `features` if kept.
    """
    is_valid = is_finite(*columns)
    error_message = lit(f"a row has no finite value for one of {', '.join(columns)}")
    features = when(is_valid, array(*columns).cast("array<double>"))
    return handle_invalid(df, is_valid, on_invalid, error_message).withColumn(
        "features", features
    )


def feature_vector(columns: Sequence[Column | str]) -> Column:
    """Combine finite-valued columns into the dense `features` vector for MLlib estimators."""
    return array_to_vector(array(*columns).cast("array<double>")).alias("features")
