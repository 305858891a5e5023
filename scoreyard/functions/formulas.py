"""Arithmetic expressions with model parameters inlined as literals.

A formula can have hundreds of terms. Building it as a SQL string takes one JVM call, whereas
`Column` operators would take several calls per term.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, split


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def constant_array(values: Iterable[float]) -> Column:
    """Build an `array<double>` of one or more numbers that Spark constant-folds into a literal."""
    values_csv = ",".join(repr(float(value)) for value in values)
    return split(lit(values_csv), ",").cast("array<double>")


def weighted_sum(
    columns: Sequence[str], weights: Sequence[float], bias: float
) -> Column:
    """Return `bias` plus the weighted sum of the columns, added from left to right."""
    terms = (
        f"{_double_literal(w)} * {quote_identifier(name)}"
        for name, w in zip(columns, weights, strict=True)
    )
    return expr(" + ".join([_double_literal(bias), *terms]))


def squared_distance(columns: Sequence[str], point: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from the columns to a fixed point."""
    pairs = zip(columns, point, strict=True)
    return expr(
        " + ".join(
            f"pow({quote_identifier(name)} - {_double_literal(coord)}, 2D)"
            for name, coord in pairs
        )
    )


def bucket_index(column: str, boundaries: Sequence[float]) -> Column:
    """Count the boundaries below the column value by binary search. They must be sorted ascending."""

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        condition = f"{quote_identifier(column)} <= {_double_literal(boundaries[mid])}"
        return f"if({condition}, {build_search_expr(low, mid)}, {build_search_expr(mid + 1, high)})"

    return expr(build_search_expr(0, len(boundaries)))


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
