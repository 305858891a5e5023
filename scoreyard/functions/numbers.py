"""Numeric parsing, validation and math functions shared by the classifiers."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, greatest, lit, log1p, sqrt, when

# A plain cast also accepts "1d", "0x1p3" and "inf", and incurs an exception per malformed value.
_NUMBER_PATTERN = (
    r"^ *+(?:[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|Infinity)|NaN) *+\z"
)
_INTEGER_PATTERN = r"^[+-]?+\d++\z"


def is_number(text: Column) -> Column:
    """Check whether `text` is a decimal, `NaN` or `Infinity`, ignoring surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def to_number(text: Column) -> Column:
    """Parse `text` as a double, returning null if it isn't numeric."""
    return when(is_number(text), text.try_cast("double"))


def to_whole_number(text: Column) -> Column:
    """Parse optionally signed digits as a bigint, returning null on other input or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def is_finite(*columns: str) -> Column:
    """Return true if no column is null, NaN or infinite; otherwise false or null.

    Spark orders NaN above infinity, so one comparison per column is sufficient.
    """
    return reduce(
        and_, (F.abs(col(name).cast("double")) < math.inf for name in columns)
    )


def sigmoid(value: Column) -> Column:
    """Compute 1 / (1 + exp(-value))."""
    return 1 / (1 + exp(-value))


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) in a numerically stable form that avoids overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def root_mean_square(value: Column) -> Column:
    """Return an aggregate expression for the root mean square of the non-null values."""
    return sqrt(avg(value * value))
