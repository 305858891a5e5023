"""Text splitting and normalization, and JSON serialization for published messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    to_json,
    transform,
    trim,
    when,
)

from scoreyard.functions.rows import struct_of

# Timestamp format for published messages.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
}

_CSV_FIELD_PATTERN = '((?:"[^"]*+")*+[^,]*+),'
# Matches a field's enclosing quotes and escaped quote pairs, capturing the second of each pair.
_CSV_QUOTE_PATTERN = '^"|"("?)'

_NON_ASCII_WITH_ASCII_LOWERCASE = (
    "\N{KELVIN SIGN}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields and unquote them. Quoted fields may contain commas.

    Safe for arbitrary input. In contrast, `from_csv` fails the job on a line with over 20,480
    fields, and a U+FFFF in one line makes it misparse the next.
    """

    def unquote(field: Column) -> Column:
        return when(
            field.like('"%"'), regexp_replace(field, _CSV_QUOTE_PATTERN, "$1")
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    unquoted_fields = transform(raw_fields, unquote)
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def words(text: Column) -> Column:
    """Tokenize text into maximal runs of ASCII letters, converted to lowercase."""
    for letter in _NON_ASCII_WITH_ASCII_LOWERCASE:
        text = replace(text, lit(letter), lit(" "))
    return regexp_extract_all(lower(text), lit("[a-z]+"), 0)


def normalize_town(text: Column) -> Column:
    """Trim and lowercase a town name, converting null to an empty string."""
    return lower(trim(coalesce(text, lit(""))))


def format_location(lat: Column, lon: Column) -> Column:
    """Format coordinates as `lat,lon`, returning null if either is null."""
    return concat(lat.cast("string"), lit(","), lon.cast("string"))


def to_json_object(fields: Mapping[str, Column]) -> Column:
    """Serialize a mapping of keys to columns as a single-line JSON object.

    Null fields are omitted, and timestamps are written in UTC with millisecond precision.
    """
    return to_json(struct_of(fields), _JSON_TIMESTAMP_OPTIONS)


def json_vector(*values: Column) -> Column:
    """Build a struct that serializes like a dense MLlib vector.

    `to_json_object` writes it as `{"type":1,"values":[...]}`.
    """
    return struct_of({"type": lit(1), "values": array(*values)})
