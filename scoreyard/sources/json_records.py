"""Parse JSON message payloads or file lines into typed records.

Input is readable if it starts with a complete JSON object. Keys are case-sensitive and unknown
keys are ignored. Missing or invalid fields become null without affecting the rest of the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    from_json,
    isnotnull,
    isnull,
    map_keys,
    to_json,
    when,
)

from scoreyard.functions.formulas import quote_identifier
from scoreyard.functions.rows import evaluate_once
from scoreyard.functions.times import to_instant
from scoreyard.layouts import Field, Layout

_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_flagged"}
# Matches the JSON text of a valid value for a numeric field.
_NUMBER_PATTERN = r'^(?:-?\d[\d.eE+-]*|"?(?:NaN|-?Infinity)"?)\z'


def parse_json(df: DataFrame, layout: Layout, column: str = "payload") -> DataFrame:
    """Parse a string or UTF-8 binary JSON column, adding `readable` and the layout's columns.

    Spark marks both type mismatches and malformed JSON as corrupt, and coerces strings such as
    "+INF" to numbers. Only these ambiguous records are reparsed, with numeric fields as variants to
    preserve the original types. Variants don't support duplicate keys, so records that are still
    corrupt are parsed with all fields as strings, and are unreadable only if that also fails.
    """
    text = col(column).cast("string")
    needs_reparse = (
        isnotnull("_record._flagged") | text.contains('INF"') | text.contains('"+Inf')
    )
    reparse_failed = isnotnull("_reread._flagged")
    columns = {"readable": isnotnull("_record")}
    columns |= {field.column: _parse_field(field) for field in layout.fields}
    return (
        df.withColumn("_record", _from_json(text, layout, numbers_as="double"))
        .withColumn(
            "_reread",
            _from_json(when(needs_reparse, text), layout, numbers_as="variant"),
        )
        .withColumn(
            "_as_text",
            _from_json(when(reparse_failed, text), layout, numbers_as="string"),
        )
        .withColumn("_record", when(isnull("_as_text._flagged"), col("_record")))
        .select("*", evaluate_once(columns))
        .drop("_record", "_reread", "_as_text")
    )


def json_keys(payload: Column) -> Column:
    """Return the payload's distinct top-level keys, or null if it is unreadable."""
    entries = from_json(payload.cast("string"), "map<string, string>", _OPTIONS)
    return array_distinct(map_keys(entries))


def _from_json(text: Column, layout: Layout, numbers_as: str) -> Column:
    fields = [
        f"{quote_identifier(field.name)} {numbers_as if field.type == 'double' else 'string'}"
        for field in layout.fields
    ]
    return from_json(text, ", ".join([*fields, "_flagged string"]), _OPTIONS)


def _parse_field(field: Field) -> Column:
    value = col(f"_record.{quote_identifier(field.name)}")
    if field.type == "string":
        return value
    if field.type == "timestamp":
        return to_instant(value)
    if field.type == "double":
        # Spark keeps the last valid value of a duplicate key, but the last occurrence must take
        # precedence even if it is invalid.
        name = quote_identifier(field.name)
        last_raw_value = coalesce(f"_as_text.{name}", to_json(f"_reread.{name}"))
        return when(isnull("_reread") | last_raw_value.rlike(_NUMBER_PATTERN), value)
    raise ValueError(f"JSON field {field.name} has the unsupported type {field.type}")
