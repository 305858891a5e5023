"""Encode a column's values as indices in descending order of frequency.

MLlib's `StringIndexer` holds every distinct value in one process. Here the index is a table, so
the column's cardinality can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
)

from scoreyard.operators.ordering import with_running_totals

MAX_BROADCAST_BYTES = 32 << 20

# Per-entry overhead in a join's hash table, excluding the value itself.
_ENTRY_OVERHEAD_BYTES = 64


def build_frequency_index(df: DataFrame, column: str) -> DataFrame:
    """Index a column's distinct non-null values by descending frequency, breaking ties by value.

    Returns `value`, `n_rows`, `index` (from 0.0) and the cumulative index size `n_bytes_so_far`.
    """
    value_bytes = octet_length(col("value").cast("string")).cast("bigint")
    counts_df = (
        df.filter(isnotnull(column))
        .groupBy(col(column).alias("value"))
        .agg(count("*").alias("n_rows"))
        .withColumns(
            {
                "rarity": -col("n_rows"),
                "n_values": lit(1),
                "n_bytes": value_bytes + _ENTRY_OVERHEAD_BYTES,
            }
        )
    )
    ranked_df = with_running_totals(
        counts_df, [], ["rarity", "value"], ["n_values", "n_bytes"]
    )
    index = (col("n_values_so_far") - 1).cast("double")
    return ranked_df.select("value", "n_rows", index.alias("index"), "n_bytes_so_far")


def apply_index(
    df: DataFrame,
    column: str,
    index_df: DataFrame,
    output_col: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add each value's index as `output_col`; null and unseen values get null.

    `index_df` is a materialised result of `build_frequency_index`. The hottest keys are broadcast,
    up to `max_broadcast_bytes`. Only rows with long-tail keys are shuffled, and none of those keys
    is frequent enough to skew a task.
    """
    is_hot = col("n_bytes_so_far") <= max_broadcast_bytes
    cols = [col("value").alias(column), col("index").alias(output_col)]
    hot_df = index_df.filter(is_hot).select(*cols)
    tail_df = index_df.filter(~is_hot).select(*cols)
    indexed_df = df.join(broadcast(hot_df), column, "left")
    if not tail_df.isEmpty():
        is_resolved = isnotnull(output_col) | isnull(column)
        remaining_df = (
            indexed_df.filter(~is_resolved)
            .drop(output_col)
            .join(tail_df, column, "left")
        )
        indexed_df = indexed_df.filter(is_resolved).unionByName(remaining_df)
    return indexed_df.select(*df.columns, output_col)


def get_majority_class(df: DataFrame, column: str) -> float:
    """Return the majority class of a 0/1 column (the value indexed 0.0), or 0.0 on a tie."""
    n_positive, n_rows = df.agg(count_if(col(column) == 1), count("*")).first()
    return 1.0 if 2 * n_positive > n_rows else 0.0
