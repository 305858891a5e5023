"""Registry of all plans, keyed by function name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from scoreyard.plans import biopsies, energy, models, patients, reviews, topics, trips

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in (trips, biopsies, patients, energy, reviews, topics, models)
    for name, plan in getmembers(module, isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
