"""Column expressions for building structs and exploding rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct


def struct_of(fields: Mapping[str, Column]) -> Column:
    """Build a struct from a mapping of field names to columns, preserving order."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per record of named columns."""
    return inline(array(*map(struct_of, records)))


def evaluate_once(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive columns in a generator so downstream filters don't re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    predicate, so filtering on nine parsed fields would parse nine more times. A generator blocks
    this predicate pushdown.
    """
    return explode_records([columns])


def unpivot_columns(columns: Sequence[str]) -> Column:
    """Unpivot to one row per column, containing its index (`feature_no`) and `value`."""
    return posexplode(array(*columns)).alias("feature_no", "value")


def item_at(items: Sequence[str | int], index_column: str) -> Column:
    """Look up an item by `index_column`. Grouping by index is cheaper than grouping by name."""
    return lit(list(items))[col(index_column)]
