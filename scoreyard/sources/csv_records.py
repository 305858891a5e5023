"""Parse CSV lines into typed records using a declared layout or each file's header.

Empty, missing or invalid cells become null without affecting the rest of the record. Extra cells
are ignored when a layout is declared. Blank lines are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    nullif,
    octet_length,
    posexplode,
    row_number,
    size,
    struct,
    to_json,
    transform,
    trim,
    when,
    zeroifnull,
)

from scoreyard.functions.formulas import quote_identifier
from scoreyard.functions.numbers import is_number, to_number, to_whole_number
from scoreyard.functions.rows import evaluate_once, item_at
from scoreyard.functions.text import split_csv_line
from scoreyard.functions.times import to_instant
from scoreyard.layouts import Field, Layout
from scoreyard.operators.joins import broadcast_if_small
from scoreyard.storage.scratch import checkpoint_rows

MAX_INFERRED_COLUMNS = 10_000

_CONVERTERS: dict[str, Callable[[Column], Column]] = {
    "string": lambda cell: when(cell != "", cell),
    "double": to_number,
    "bigint": to_whole_number,
    "int": lambda cell: to_whole_number(cell).try_cast("int"),
    "timestamp": to_instant,
}

# Ordered from narrowest to widest. A column gets the widest type required by any of its cells.
_INFERRED_TYPES = ("int", "bigint", "double", "string")
_INT, _BIGINT, _DOUBLE, _STRING = range(len(_INFERRED_TYPES))


def parse_csv(lines_df: DataFrame, layout: Layout, header: bool = False) -> DataFrame:
    """Parse CSV lines and add the layout's columns, matched by position.

    Also adds `malformed`, which flags lines with the wrong cell count or an invalid value.
    If `header` is true, the first line of each file is skipped.
    """
    records_df = _drop_blank_lines(lines_df)
    if header:
        records_df = records_df.filter(col("line_no") != 1)
    split_df = records_df.withColumn("_cells", split_csv_line(col("line_text")))
    cells = {
        field: get("_cells", position) for position, field in enumerate(layout.fields)
    }
    return _with_values(split_df, cells, size("_cells") != len(cells)).drop("_cells")


def parse_by_header(lines_df: DataFrame) -> DataFrame:
    """Add a column for each name in any file's header, inferring the narrowest compatible type.

    Each file is parsed against its own header. Extra cells, and all cells of headerless files, are
    kept in `surplus_cells`. Missing or conflicting names are suffixed with the column number. Also
    adds `malformed`, which flags lines whose cell count differs from the header's.
    """
    name_window = Window.partitionBy("file_name", "column_name").orderBy("column_no")
    column_key = struct(
        "column_name", row_number().over(name_window).alias("repeat_no")
    )
    headers_df = checkpoint_rows(
        _profile_columns_by_file(lines_df).withColumn("column", to_json(column_key))
    )
    fields = _build_header_fields(
        headers_df, taken=[*lines_df.columns, "surplus_cells", "malformed"]
    )

    position_map = map_from_entries(
        collect_list(struct("column", col("column_no") - 1))
    )
    file_positions_df = headers_df.groupBy("file_name").agg(
        count("*").cast("int").alias("_width"),
        transform(lit(list(fields)), lambda column: position_map[column]).alias(
            "_positions"
        ),
    )
    row_bytes = octet_length("file_name") + 4 * len(fields) + 64
    split_df = (
        _drop_blank_lines(lines_df)
        .filter(col("line_no") != 1)
        .join(broadcast_if_small(file_positions_df, row_bytes), "file_name", "left")
        .select(*lines_df.columns, "_width", "_positions")
        .withColumn("_cells", split_csv_line(col("line_text")))
    )
    width = zeroifnull("_width")
    n_cells = size("_cells")
    cells = {
        field: get("_cells", get("_positions", i))
        for i, field in enumerate(fields.values())
    }
    return (
        _with_values(split_df, cells, n_cells != width)
        .withColumn(
            "surplus_cells",
            when(n_cells > width, F.slice("_cells", width + 1, n_cells)),
        )
        .drop("_width", "_positions", "_cells")
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer each file's schema from its header and all of its cells.

    Returns one row per `file_name` and `column_no`, with `column_name`, `inferred_type` and
    `n_values` (the non-empty cell count). Headerless files produce no rows.
    """
    return (
        _profile_columns_by_file(lines_df)
        .fillna(_STRING, "type_no")
        .withColumn("inferred_type", item_at(_INFERRED_TYPES, "type_no"))
        .select("file_name", "column_no", "column_name", "inferred_type", "n_values")
    )


def _build_header_fields(
    headers_df: DataFrame, taken: Sequence[str]
) -> dict[str, Field]:
    """Map each header `column` to a uniquely named field, in order of first appearance."""
    columns = (
        headers_df.groupBy("column", "column_name")
        .agg(F.min(struct("file_name", "column_no")).alias("first"), F.max("type_no"))
        .orderBy("first")
        .take(MAX_INFERRED_COLUMNS + 1)
    )
    if not 0 < len(columns) <= MAX_INFERRED_COLUMNS:
        raise ValueError(
            f"the files need a header with 1 to {MAX_INFERRED_COLUMNS} cells"
        )
    used_names = {name.lower() for name in taken}
    fields = {}
    for column, name, first_seen, type_no in columns:
        while name is None or name.lower() in used_names:
            name = f"{name or 'column'}_{first_seen.column_no}"
        used_names.add(name.lower())
        fields[column] = Field(
            name, _INFERRED_TYPES[_STRING if type_no is None else type_no], name
        )
    return fields


def _with_values(
    df: DataFrame, cells: Mapping[Field, Column], count_mismatch: Column
) -> DataFrame:
    """Add a typed column for each field, plus the `malformed` flag."""
    values = {
        field.column: _CONVERTERS[field.type](cell) for field, cell in cells.items()
    }
    cast_failures = [
        (cell != "") & isnull(quote_identifier(field.column))
        for field, cell in cells.items()
    ]
    is_malformed = reduce(or_, cast_failures, count_mismatch).eqNullSafe(True)
    return df.select("*", evaluate_once(values)).withColumn("malformed", is_malformed)


def _drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(trim("line_text") != "")


def _profile_columns_by_file(lines_df: DataFrame) -> DataFrame:
    """Return `column_name`, `n_values` and `type_no` (null if no values) for each header cell."""
    lines_df = _drop_blank_lines(lines_df)
    is_header = col("line_no") == 1
    cell_type = (
        when(col("whole").between(-(2**31), 2**31 - 1), _INT)
        .when(isnotnull("whole"), _BIGINT)
        .when(is_number(col("cell")), _DOUBLE)
        .when(isnotnull("cell"), _STRING)
    )
    types_df = (
        _explode_cells(lines_df.filter(~is_header))
        .withColumn("whole", to_whole_number(col("cell")))
        .groupBy("file_name", "column_no")
        .agg(F.max(cell_type).alias("type_no"), count("cell").alias("n_values"))
    )
    names_df = _explode_cells(lines_df.filter(is_header)).withColumnRenamed(
        "cell", "column_name"
    )
    return names_df.join(types_df, ["file_name", "column_no"], "left").fillna(
        0, "n_values"
    )


def _explode_cells(lines_df: DataFrame) -> DataFrame:
    """Return one row per `cell` (null if empty), with its `file_name` and `column_no`."""
    return lines_df.select(
        "file_name", posexplode(split_csv_line(col("line_text")))
    ).select(
        "file_name",
        (col("pos") + 1).alias("column_no"),
        nullif("col", lit("")).alias("cell"),
    )
