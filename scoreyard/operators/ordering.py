"""Order-dependent operators that never shuffle a whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, spark_partition_id, struct, zeroifnull

from scoreyard.storage.scratch import checkpoint_rows


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `order_by` values; nulls sort lowest.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    payload = struct(*(name for name in df.columns if name not in key))
    latest_df = df.groupBy(*key).agg(
        max_by(payload, struct(*order_by)).alias("_winner")
    )
    return latest_df.select(
        *(name if name in key else f"_winner.{name}" for name in df.columns)
    )


def get_top_n_per_group(
    df: DataFrame,
    group_by: str,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per group in the given order, with a 1-based rank in `rank_col`.

    Spark plans this as a window group limit: each task keeps `n` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add a running total `<col>_so_far` and an overall `<col>_total` for each of `sum_cols`.

    Both are computed per group; the `group_by` columns must not be null. The `order_by` columns
    sort ascending and must be unique within a group. Rows are split into range partitions of
    similar size that are summed independently, so the group-wide window processes only one
    subtotal per partition.
    """
    if not group_by:
        single_group_df = df.withColumn("_group", lit(0))
        return with_running_totals(
            single_group_df, ["_group"], order_by, sum_cols
        ).drop("_group")
    # Spark samples range boundaries randomly, so checkpoint to give both reads the same partitions.
    partitioned_df = checkpoint_rows(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    keys = [*group_by, "_range"]
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    subtotals_df = partitioned_df.groupBy(*keys).agg(
        *(F.sum(col).alias(col) for col in sum_cols)
    )
    offsets_df = subtotals_df.select(
        *keys,
        *(
            F.sum(col).over(preceding_window).alias(f"_{col}_before")
            for col in sum_cols
        ),
        *(F.sum(col).over(group_window).alias(f"{col}_total") for col in sum_cols),
    )
    running_totals = {
        f"{col}_so_far": zeroifnull(f"_{col}_before") + F.sum(col).over(local_window)
        for col in sum_cols
    }
    temp_cols = ["_range", *(f"_{col}_before" for col in sum_cols)]
    return (
        partitioned_df.join(offsets_df, keys)
        .withColumns(running_totals)
        .drop(*temp_cols)
    )
