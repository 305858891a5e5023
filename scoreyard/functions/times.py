"""Date and timestamp functions. All results are in UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

_LOCAL_TIME_PATTERN = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_NAIVE_TIMESTAMP_PATTERN = _LOCAL_TIME_PATTERN + r"\z"
_ZONED_TIMESTAMP_PATTERN = _LOCAL_TIME_PATTERN + r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"
_DAY_MONTH_YEAR_PATTERN = r"^\d\d([-/])\d\d\1\d\d\z"

_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS


def to_instant(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as a timestamp, returning null if invalid.

    Also accepts a `T` separator, fractional seconds and a zone offset. The default zone is UTC.
    """
    utc_text = when(text.rlike(_NAIVE_TIMESTAMP_PATTERN), concat(text, lit("Z")))
    return utc_text.when(text.rlike(_ZONED_TIMESTAMP_PATTERN), text).try_cast(
        "timestamp"
    )


def to_meter_date(text: Column) -> Column:
    """Parse `dd-MM-yy` or `dd/MM/yy` as a date in 2000-2099, returning null if invalid."""
    day, month, year = (text.substr(position, 2) for position in (1, 4, 7))
    iso_date = concat(lit("20"), concat_ws("-", year, month, day))
    return when(text.rlike(_DAY_MONTH_YEAR_PATTERN), iso_date.try_cast("date"))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_units_since_epoch(timestamp, _DAY_SECONDS).cast("int"))


def utc_weekday(timestamp: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_day(timestamp)) + 1


def utc_hour(timestamp: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return pmod(_units_since_epoch(timestamp, _HOUR_SECONDS), 24).cast("int")


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_seconds(
        _units_since_epoch(timestamp, _HOUR_SECONDS) * _HOUR_SECONDS
    )


def _units_since_epoch(timestamp: Column, unit_seconds: int) -> Column:
    return floor(unix_seconds(timestamp) / unit_seconds)
