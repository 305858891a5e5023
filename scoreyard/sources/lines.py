"""Read raw text files into a DataFrame of numbered lines, the input to all file-based jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    format_string,
    monotonically_increasing_id,
    raise_error,
    xxhash64,
)

from scoreyard.operators.ordering import with_running_totals
from scoreyard.storage.scratch import checkpoint_rows, materialize_parquet

# About 32 MB to broadcast at 32 bytes per split; covers 128 TB of text with 128 MB splits.
MAX_BROADCAST_SPLITS = 1_000_000


def read_lines(
    spark: SparkSession, path: str, max_broadcast_splits: int = MAX_BROADCAST_SPLITS
) -> DataFrame:
    """Read a file, folder or glob as `line_id`, `file_name`, `line_no` and `line_text`.

    `line_no` counts from 1 in each file, and `line_id` from 1 across all files in name order.

    Large files remain split across tasks. Input splits depend on the cluster size, so the files
    are scanned once and materialized in the checkpoint folder. Line counts from that copy determine
    each split's starting line number. The text is not shuffled unless there are too many splits to
    broadcast.
    """
    lines_df = materialize_parquet(
        spark.read.text(path).select(
            monotonically_increasing_id().alias("scan_no"),
            col("_metadata.file_path").alias("file_name"),
            xxhash64("_metadata.file_path").alias("file_hash"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
        )
    )
    offsets_df = checkpoint_rows(_compute_split_offsets(lines_df))
    if offsets_df.count() <= max_broadcast_splits:
        offsets_df = broadcast(offsets_df)
    missing_offset_error = raise_error(
        format_string("a split of %s has no numbering", "file_name")
    )
    line_id = col("scan_no") + coalesce("shift", missing_offset_error)
    return lines_df.join(offsets_df, ["file_hash", "split_start"], "left").select(
        line_id.alias("line_id"),
        "file_name",
        (line_id - col("before_file")).alias("line_no"),
        "line_text",
    )


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each split's `shift` from `scan_no` to `line_id` and the line count of prior files."""
    split_sizes_df = lines_df.groupBy("file_name", "file_hash", "split_start").agg(
        F.min("scan_no").alias("first_scan_no"), count("*").alias("n_lines")
    )
    lines_before_split = col("n_lines_so_far") - col("n_lines")
    return with_running_totals(
        split_sizes_df, [], ["file_name", "split_start"], ["n_lines"]
    ).select(
        "file_hash",
        "split_start",
        (lines_before_split + 1 - col("first_scan_no")).alias("shift"),
        F.min(lines_before_split)
        .over(Window.partitionBy("file_name"))
        .alias("before_file"),
    )
