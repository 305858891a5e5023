"""DataFrame utilities shared by the corpus operators, including text UDFs and skew-aware joins."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrow_udf,
    broadcast,
    call_function,
    ceil,
    col,
    desc,
    explode,
    get,
    lit,
    log2,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from scoreyard.llm.arrays import run_bounds
from scoreyard.storage.scratch import checkpoint_rows

T = TypeVar("T")
Fields = Mapping[str, np.ndarray | pa.Array | list]

MEGABYTE = 1 << 20

# Minimum row count of a hot key. Any key outside the top `_MAX_HOT_KEYS` has under 0.01% of rows.
_HOT_KEY_ROWS = 200
_MAX_HOT_KEYS = 10_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def slice_by_bytes(texts: pa.Array, n_bytes: int = MEGABYTE) -> Iterator[slice]:
    """Yield slices of about `n_bytes` to bound task memory, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = run_bounds((np.cumsum(sizes) - sizes) // n_bytes)
    yield from (slice(start, end) for start, end in pairwise(offsets.tolist()))
    # Workers are reused across tasks, and their memory pools would otherwise retain this memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_udf(
    setup_fn: Callable[[], Callable[[pa.Array], Fields]],
    schema: str,
    n_bytes: int = MEGABYTE,
) -> Callable[[str], Column]:
    """Build an Arrow UDF that takes a text column name and returns a struct column of `schema`.

    Each task calls `setup_fn` once, then applies the returned function to each slice of texts.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = setup_fn()
        for texts in batches:
            for row_slice in slice_by_bytes(texts, n_bytes):
                results = compute(texts[row_slice])
                columns = [
                    pa.array(results[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    return lambda col_name: process_batches(col(col_name).cast("string"))


def serialize(value: Any) -> bytes:
    """Serialize an object with cloudpickle and compress it with Zstandard."""
    buffer = io.BytesIO()
    with zstandard.ZstdCompressor().stream_writer(buffer, closefd=False) as stream:
        cloudpickle.dump(value, stream)
    return buffer.getvalue()


def deserialize(data: bytes) -> Any:
    """Load an object from bytes that this application produced with `serialize`."""
    return cloudpickle.load(zstandard.ZstdDecompressor().stream_reader(data))


def broadcast_object(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size and return a function that loads it within a task."""
    broadcast_var = spark.sparkContext.broadcast(serialize(value))
    return lambda: deserialize(broadcast_var.value)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct is wrapped in `explode` so that filter pushdown can't make Spark recompute it.
    """
    temp_name = _temp_column_name()
    return _flatten_struct(
        df.withColumn(temp_name, explode(array(struct_col))), temp_name
    )


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *result_cols: Column | str) -> DataFrame:
    """Unpack `row` and add `result_cols`, replacing existing columns with the same names."""
    temp_name = _temp_column_name()
    return _flatten_struct(
        df.select("row.*", struct(*result_cols).alias(temp_name)), temp_name
    )


def sum_column(df: DataFrame, column: Column | str) -> int:
    """Return the sum of an integer column, or 0 for an empty DataFrame."""
    return df.agg(F.sum(column)).first()[0] or 0


def estimate_partition_count(
    df: DataFrame, row_size: Column, partition_size: int
) -> int:
    """Return the partition count at which `row_size` sums to about `partition_size` in each."""
    return max(1, math.ceil(sum_column(df, row_size) / partition_size))


def compact_partitions(df: DataFrame) -> DataFrame:
    """Repartition a narrow DataFrame evenly and checkpoint it.

    Uses fewer partitions than a shuffle of full texts needs, but at least one per core. An
    iterative job would otherwise write a small file per shuffle partition in every iteration.
    """
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return checkpoint_rows(
        df.repartition(max(spark.sparkContext.defaultParallelism, n_partitions // 16))
    )


def look_up(df: DataFrame, lookup_df: DataFrame, key: str, uses: str) -> DataFrame:
    """Perform a skew-aware inner join with a lookup table that has one narrow row per key.

    `uses` names the lookup column that holds each key's match count. A bounded number of hot keys
    is broadcast, and only the remaining keys are shuffled. Both inputs are read twice, so they
    should be materialised or cheap to recompute.
    """
    ranked_keys = lookup_df.where(col(uses) >= _HOT_KEY_ROWS).orderBy(desc(uses), key)
    hot_keys = broadcast(ranked_keys.limit(_MAX_HOT_KEYS))
    return df.join(hot_keys, key).unionByName(
        df.join(hot_keys, key, "anti").join(lookup_df, key)
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    top_bit = ceil(log2(array_size(sorted_array) + 1)).cast("int")
    return aggregate(sequence(top_bit, lit(0), lit(-1)), lit(0), search_step)


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each query, not at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _temp_column_name() -> str:
    return f"result_{uuid.uuid4().hex}"


def _flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    field_names = df.schema[struct_name].dataType.names
    return df.drop(*field_names).select("*", f"{struct_name}.*").drop(struct_name)
