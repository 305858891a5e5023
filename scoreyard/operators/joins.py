"""Broadcast join hints based on measured data size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, zeroifnull

BROADCAST_LIMIT_KEY = "scoreyard.maxBroadcastBytes"
_DEFAULT_LIMIT = 32 << 20


def fits_broadcast(df: DataFrame, row_bytes: Column | int) -> bool:
    """Check whether a materialised DataFrame fits the session's `scoreyard.maxBroadcastBytes`."""
    max_bytes = int(df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_LIMIT)))
    return df.agg(zeroifnull(F.sum(lit(row_bytes)))).first()[0] <= max_bytes


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if it fits; otherwise a join shuffles it."""
    return broadcast(df) if fits_broadcast(df, row_bytes) else df
