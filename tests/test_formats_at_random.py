"""Fuzz the parsers against Python's and Spark's, using randomly corrupted synthetic records."""

from __future__ import annotations

import csv
import io
import json
import random

import pytest

from scoreyard.layouts import ENERGY, TRIP
from scoreyard.sources.csv_records import parse_by_header, parse_csv
from scoreyard.sources.json_records import parse_json
from scoreyard.sources.lines import read_lines
from tests.compare import assert_same_rows
from tests.samples import make_numbered_lines, collect_tuples

NUMBER_CELLS = ["1", " -2.50 ", "3e-2", "NaN", "-Infinity"]
JSON_KEYS = ["Date", "lat", "lon", "Energy_restante", "Energy_consomme", "LAT", "other"]
JSON_VALUES = [
    *("7", "-2.50", "NaN", "-Infinity", "null", "true", "[1, {}]", '{"lat": 3}'),
    *('"7"', '"NaN"', '"Infinity"', '"-INF"', '""', '"é\\n\\"}"'),
]


def assert_same_repr(
    actual: list[tuple], expected: list[tuple], lines: list[str]
) -> None:
    """Compare rows by `repr` so that NaN values compare equal."""
    for actual_row, expected_row, text in zip(actual, expected, lines, strict=True):
        assert repr(actual_row) == repr(expected_row), text


def random_cells(rng: random.Random) -> list[str]:
    def generate_cell() -> str:
        random_text = "".join(rng.choices(',"x \\é\t#', k=rng.randrange(4)))
        return rng.choice([random_text, rng.choice(NUMBER_CELLS)])

    return [generate_cell() for _ in range(rng.randint(2, 7))]


def to_csv_line(cells: list[str], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(cells)
    return buffer.getvalue()


def as_reading(cells: list[str]) -> tuple:
    text, *numbers = [*cells, "", "", ""][:5]
    malformed = len(cells) != 5 or any(
        cell and cell not in NUMBER_CELLS for cell in numbers
    )
    return (
        text or None,
        *(float(c) if c in NUMBER_CELLS else None for c in numbers),
        malformed,
    )


def random_json(rng: random.Random) -> str:
    keys = rng.choices(JSON_KEYS, k=rng.randrange(7))
    text = " {" + ", ".join(f'"{key}": {rng.choice(JSON_VALUES)}' for key in keys) + "}"
    return rng.choice(
        [text, text, text + text, f"[{text}]", text[: rng.randrange(len(text))]]
    )


def as_message(text: str) -> tuple:
    def parse_number(value: object) -> float | None:
        is_numeric = type(value) in (int, float) or value in (
            "NaN",
            "Infinity",
            "-Infinity",
        )
        return float(value) if is_numeric else None

    try:
        parsed = json.JSONDecoder().raw_decode(text.lstrip())[0]
    except ValueError:
        parsed = None
    fields = parsed if isinstance(parsed, dict) else {}
    return parsed is fields, *(parse_number(fields.get(key)) for key in ENERGY.features)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_parser_round_trips_python_csv_output(spark, quoting):
    rng = random.Random(1)
    records = [random_cells(rng) for _ in range(3000)]
    lines = [to_csv_line(cells, quoting) for cells in records]
    parsed_df = parse_csv(make_numbered_lines(spark, lines), ENERGY)
    assert_same_repr(
        collect_tuples(parsed_df, *ENERGY.columns.values(), "malformed"),
        [*map(as_reading, records)],
        lines,
    )


def test_json_number_parsing_matches_python(spark):
    rng = random.Random(1)
    lines = [random_json(rng) for _ in range(5000)]
    parsed_df = parse_json(make_numbered_lines(spark, lines), ENERGY, "line_text")
    assert_same_repr(
        collect_tuples(parsed_df, "readable", *ENERGY.feature_columns),
        [*map(as_message, lines)],
        lines,
    )


def test_csv_parsers_match_spark_reader_on_typical_files(spark, tmp_path):
    trips_csv = tmp_path / "trips.csv"
    samples_csv = tmp_path / "samples.csv"
    trips_csv.write_text(
        '2024-01-01T00:00:00Z,1.5,-2,B1\n\n,x,3,"B,2"\n2024-01-01T01:00:00+01:00,4\n'
    )
    samples_csv.write_text(f"id,size,weight,bnuc\n{2**40},1,1,1\n2,,2.5,?\n")

    typed_df = spark.read.csv(
        str(trips_csv), "dt timestamp, lat double, lon double, base string"
    )
    actual_df = parse_csv(read_lines(spark, str(trips_csv)), TRIP)
    assert_same_rows(actual_df.select(*typed_df.columns).toArrow(), typed_df.toArrow())

    inferred_df = spark.read.csv(str(samples_csv), header=True, inferSchema=True)
    actual_df = parse_by_header(read_lines(spark, str(samples_csv)))
    assert_same_rows(
        actual_df.select(*inferred_df.columns).toArrow(), inferred_df.toArrow()
    )
