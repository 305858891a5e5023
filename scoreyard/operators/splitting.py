"""Single-pass train/test splitting without a sort or a shuffle.

Both strategies add a `split` column instead of returning one DataFrame per split, so no row can
be duplicated across splits or lost.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    lit,
    md5,
    rand,
    shiftrightunsigned,
    when,
    xxhash64,
)

N_BUCKETS = 10_000

_DOUBLE_BITS = 53


def train_test_weights(train_fraction: float) -> dict[str, float]:
    """Return the `train` and `test` split weights for the given training fraction."""
    return {"train": train_fraction, "test": 1 - train_fraction}


def get_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the `train` split."""
    return df.filter(col("split") == "train")


def get_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the `test` split."""
    return df.filter(col("split") == "test")


def split_at_random(
    df: DataFrame, weights: Mapping[str, float], seed: int, row_key: str | None = None
) -> DataFrame:
    """Assign each row a random `split` independently, with probability proportional to weight."""
    rand_df = df.withColumn("_draw", uniform_draw(seed, row_key))
    return rand_df.withColumn(
        "split", _assign_split("_draw", _cumulative_bounds(weights))
    ).drop("_draw")


def uniform_draw(seed: int, row_key: str | None = None) -> Column:
    """Return a uniform random value in [0, 1) for each row.

    Given a unique `row_key`, the value is a seeded hash of it and is independent of partitioning.
    Otherwise it depends on row order, which is deterministic after a file scan but not a shuffle.
    """
    if row_key is None:
        return rand(seed)
    key_hash = xxhash64(lit(seed).cast("bigint"), row_key)
    return shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / 2**_DOUBLE_BITS


def split_by_key(df: DataFrame, key: str, weights: Mapping[str, float]) -> DataFrame:
    """Add `bucket` and `split` based only on a hash of the key; both are null for a null key.

    The bucket is the first 32 bits of the MD5 of the key as a string, modulo `N_BUCKETS`, so any
    other engine can reproduce it.
    """
    hash_prefix = conv(md5(col(key).cast("string")).substr(1, 8), 16, 10).cast("bigint")
    bounds = {
        name: round(bound * N_BUCKETS)
        for name, bound in _cumulative_bounds(weights).items()
    }
    bucketed_df = df.withColumn("bucket", (hash_prefix % N_BUCKETS).cast("int"))
    return bucketed_df.withColumn("split", _assign_split("bucket", bounds))


def _cumulative_bounds(weights: Mapping[str, float]) -> dict[str, float]:
    bounds = list(accumulate(weights.values()))
    if not bounds or bounds[-1] <= 0 or min(weights.values()) < 0:
        raise ValueError(f"shares must not be negative, nor all zero: {dict(weights)}")
    return {
        name: bound / bounds[-1] for name, bound in zip(weights, bounds, strict=True)
    }


def _assign_split(column: str, bounds: Mapping[str, float]) -> Column:
    return coalesce(
        *(when(col(column) < bound, name) for name, bound in bounds.items())
    )
