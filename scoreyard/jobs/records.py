"""Shared data preparation for jobs that train from raw files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreyard.layouts import Layout
from scoreyard.operators.quarantine import flag_invalid_records, quarantine_lines
from scoreyard.operators.splitting import split_at_random, train_test_weights


def store_and_split_records(
    records: DataFrame,
    layout: Layout,
    output_path: str,
    train_fraction: float,
    seed: int,
    required_fields: Sequence[str] = (),
) -> DataFrame:
    """Write `<output_path>/records`, quarantining invalid rows; return the rest with a `split`."""
    valid_records = quarantine_lines(
        flag_invalid_records(records, layout, required_fields), f"{output_path}/records"
    )
    return split_at_random(
        valid_records, train_test_weights(train_fraction), seed, row_key="line_id"
    )
