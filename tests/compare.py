"""Helpers for comparing results against DuckDB queries over the same tables."""

from __future__ import annotations

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `tables_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point error."""
    assert _normalised_schema(actual) == _normalised_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _normalised_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, without details such as time zones or list item names."""
    return [
        (f.name, str(f.type).replace("[", "<").partition("<")[0]) for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=_sort_key)


def _sort_key(value: Any) -> tuple:
    if isinstance(value, list):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.9g}"))
    return (0, 0) if value is None else (2, value)


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
