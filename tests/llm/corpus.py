"""Small synthetic corpora and pure-Python reference implementations for testing text operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession

from scoreyard.operators.joins import BROADCAST_LIMIT_KEY
from scoreyard.operators.shaping import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ÉTÉ été Straße ΣΊΣΥΦΟΣ 字字 🙂\x00nul\x1cseparator\x85next",
    "x" * 70_000,
    "\n\n two  words \r\n",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters only, then split on ASCII whitespace."""
    return words_of((text or "").translate(_LOWER))


def word_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    """Return all n-grams of `n` consecutive words."""
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def random_words(seed: int, n_words: int, n_kinds: int = 5000) -> list[str]:
    """Generate reproducible random words from a vocabulary of size `n_kinds`."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(n_kinds)}" for _ in range(n_words)]


def replace_words(
    words: Sequence[str], positions: Iterable[int], prefix: str = "other"
) -> list[str]:
    """Return a copy of `words` with placeholder words at the given positions."""
    position_set = set(positions)
    return [
        f"{prefix}{i}" if i in position_set else word for i, word in enumerate(words)
    ]


def make_documents(
    spark: SparkSession, texts: Sequence[str | list[str] | None]
) -> DataFrame:
    """Create single-source English documents with IDs 0, 1, ... from strings or word lists."""
    joined_texts = [
        " ".join(text) if isinstance(text, list) else text for text in texts
    ]
    rows = [
        (doc_id, text, "en", "site", len(text or ""))
        for doc_id, text in enumerate(joined_texts)
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows sorted by `doc_id`, nulls first."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable size-based broadcast joins to exercise the large-input code path."""
    settings = {BROADCAST_LIMIT_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
