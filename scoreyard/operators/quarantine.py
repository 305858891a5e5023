"""Validate model input records and quarantine invalid ones without failing the job."""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from scoreyard.functions.numbers import is_finite
from scoreyard.layouts import Field, Layout
from scoreyard.storage.tables import write_table


class OnInvalid(StrEnum):
    """Policy for handling invalid rows."""

    KEEP = "keep"
    SKIP = "skip"
    ERROR = "error"


def handle_invalid(
    df: DataFrame, is_valid: Column, policy: OnInvalid, error_message: Column
) -> DataFrame:
    """Keep or drop rows where `is_valid` is false or null, or raise `error_message` on the first."""
    match OnInvalid(policy):
        case OnInvalid.KEEP:
            return df
        case OnInvalid.SKIP:
            return df.filter(is_valid)
        case OnInvalid.ERROR:
            return df.filter(when(is_valid, True).otherwise(raise_error(error_message)))


def flag_invalid_records(
    df: DataFrame, layout: Layout, required: Sequence[str] = ()
) -> DataFrame:
    """Add each parsed record's rejection `reason` and first `bad_field`; both are null if valid.

    The reason is `unreadable`, `bad_feature` if a feature isn't finite, or `missing_value` if one
    of the other `required` fields is null or a non-finite number.
    """
    is_readable = col("readable") if "readable" in df.columns else lit(True)
    fields = {field.name: field for field in layout.fields}
    names = [*layout.features, *required]
    reasons = [
        "bad_feature" if name in layout.features else "missing_value" for name in names
    ]
    checks = array(is_readable, *(_is_usable(fields[name]) for name in names))
    # `array_position` is 1-based and returns 0 if no check failed.
    first_failure = array_position(checks, False)
    return df.withColumns(
        {
            "reason": lit([None, "unreadable", *reasons])[first_failure],
            "bad_field": lit([None, None, *names]).cast("array<string>")[first_failure],
        }
    )


def is_accepted() -> Column:
    """Return a predicate for records that passed every check in `flag_invalid_records`."""
    return isnull("reason")


def with_outcome(flagged_df: DataFrame, raw_col: str) -> DataFrame:
    """Add `outcome` (`accepted` or `rejected`) and set `raw_col` to null for accepted records."""
    return flagged_df.withColumns(
        {
            raw_col: when(~is_accepted(), col(raw_col)),
            "outcome": when(is_accepted(), "accepted").otherwise("rejected"),
        }
    )


def quarantine_lines(flagged_df: DataFrame, path: str) -> DataFrame:
    """Write flagged records partitioned by `outcome` and return the accepted ones.

    Rejected records keep their raw text. Parsing runs only once; later passes read typed columns.
    """
    stored_df = write_table(with_outcome(flagged_df, "line_text"), path, ["outcome"])
    accepted_df = stored_df.filter(col("outcome") == "accepted")
    return accepted_df.drop("line_text", "reason", "bad_field", "outcome")


def _is_usable(field: Field) -> Column:
    if field.type == "double":
        return is_finite(field.column).eqNullSafe(True)
    return isnotnull(field.column)
