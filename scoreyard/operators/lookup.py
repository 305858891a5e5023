"""Ad hoc lookups in a large table."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def filter_matching_rows(
    df: DataFrame, equal: Mapping[str, Any], like: Mapping[str, str]
) -> DataFrame:
    """Return the rows that match every value in `equal` and every SQL LIKE pattern in `like`."""
    for column, value in equal.items():
        df = df.filter(col(column) == value)
    for column, pattern in like.items():
        df = df.filter(col(column).like(pattern))
    return df


def limit_by_key(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the `limit` rows with the lowest unique `key`, unordered and without a full sort.

    The first scan reads only the key column to find the cutoff. Pushing that filter down lets
    Parquet skip nearly all data in the other columns, however long their strings are.
    """
    max_key = df.select(key).orderBy(key).limit(limit).agg(F.max(key)).first()[0]
    return df.filter(col(key) <= max_key)
