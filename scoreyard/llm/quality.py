"""Flag documents whose tokenisation metrics are outliers for their language or script."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    log2,
    percentile,
    rint,
    sqrt,
    try_divide,
    when,
)

from scoreyard.functions.rows import struct_of
from scoreyard.llm.fertility import METRICS_SCHEMA, FertilityCalculator
from scoreyard.llm.frames import MEGABYTE, text_udf
from scoreyard.llm.tokens import vocabulary_path
from scoreyard.operators.joins import broadcast_if_small
from scoreyard.storage.scratch import checkpoint_rows, materialize_parquet

Limit = Column | float | None

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# The entropy of prose grows with its length up to about this many tokens.
_ENTROPY_HORIZON = 128


@dataclass(frozen=True)
class ToleranceBand:
    """A metric's allowed range, at least `margin` (absolute or relative) around its group's median.

    `low` and `high` are fallback limits for documents whose group is too small to estimate a median.
    If either is None, the metric is unbounded on that side in every group.
    """

    measure: str
    margin: float
    low: float | None
    high: float | None


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Bands extend `deviations` robust standard deviations from group medians.

    Metrics have higher variance on short texts, so the bands widen below `steady_words` words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    deviations: float = 6.0
    min_group_size: int = 30
    steady_words: int = 150
    bands: tuple[ToleranceBand, ...] = (
        ToleranceBand("chars_per_token", margin=0.15, low=0.25, high=8.0),
        ToleranceBand("chars_per_multilingual_token", margin=0.15, low=0.25, high=8.0),
        ToleranceBand("byte_fallback_share", margin=0.1, low=None, high=0.9),
        ToleranceBand("token_evenness", margin=0.15, low=0.5, high=None),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), vocab_dir: str | None = None
) -> DataFrame:
    """Return `doc_id`, `lang`, the metrics, `base_failed`, `outside` and `kept` for each input row.

    A document fails the base rules if it is too short (including null or empty) or too repetitive.
    `outside` lists the metrics that fall outside their band; the limits are inclusive.
    Bands are looked up by language and script, falling back to script alone, then to fixed limits.
    They are fitted on all documents that pass the base rules, including duplicates. A null language
    has no bands of its own. Texts are never truncated, ids may be null, and empty input gives empty
    output. Other columns are dropped to avoid name collisions.
    """
    metrics = materialize_parquet(
        compute_text_metrics(docs, vocab_dir).withColumn(
            "base_failed", _fails_base_rules(rules)
        )
    )
    with_bands = metrics
    for name, group_cols in (
        ("by_language", ["lang", "script"]),
        ("by_script", ["script"]),
    ):
        bands = checkpoint_rows(
            fit_bands(metrics, group_cols, rules).withColumnRenamed("bands", name)
        )
        with_bands = with_bands.join(broadcast_if_small(bands, 512), group_cols, "left")
    default_limits = struct_of(
        {band.measure: _limits_struct(band.low, band.high) for band in rules.bands}
    )
    limits = coalesce("by_language", "by_script", default_limits)
    length_weight = sqrt(least(col("n_words") / rules.steady_words, lit(1.0)))

    def label_outlier(metric: str) -> Column:
        band = limits[metric]
        adjusted = band["median"] + (col(metric) - band["median"]) * length_weight
        value = coalesce(adjusted, col(metric))
        return when((value < band["low"]) | (value > band["high"]), metric)

    outliers = array_compact(
        array(*(label_outlier(band.measure) for band in rules.bands))
    )
    return with_bands.select(*metrics.columns, outliers.alias("outside")).withColumn(
        "kept", ~col("base_failed") & (array_size("outside") == 0)
    )


def compute_text_metrics(docs: DataFrame, vocab_dir: str | None = None) -> DataFrame:
    """Return `doc_id`, `lang` and the text metrics. `token_evenness` is length-normalised entropy."""
    files = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
    make_calculator = partial(
        FertilityCalculator, *(vocabulary_path(name, vocab_dir) for name in files)
    )
    metrics = inline(
        array(text_udf(make_calculator, METRICS_SCHEMA, 4 * MEGABYTE)("text"))
    )
    evenness = try_divide(
        "token_entropy", log2(least("n_tokens", lit(_ENTROPY_HORIZON)))
    )
    return docs.select("doc_id", col("lang").cast("string"), metrics).withColumn(
        "token_evenness", evenness
    )


def fit_bands(
    metrics: DataFrame, group_cols: list[str], rules: QualityRules
) -> DataFrame:
    """Fit `bands` (`low`, `high` and `median` per metric) for each sufficiently large group.

    Quartiles are exact on values rounded to two decimals, so the aggregation state per group is a
    small histogram regardless of group size.
    """

    def fit_band(band: ToleranceBand) -> Column:
        quartiles = percentile(rint(col(band.measure) * 100) / 100, [0.25, 0.5, 0.75])
        median = quartiles[1]
        robust_std = (quartiles[2] - quartiles[0]) / _NORMAL_IQR
        half_width = greatest(
            rules.deviations * robust_std, band.margin * median, lit(band.margin)
        )
        low = None if band.low is None else median - half_width
        return _limits_struct(
            low, None if band.high is None else median + half_width, median
        )

    bands = struct_of({band.measure: fit_band(band) for band in rules.bands})
    return (
        metrics.filter(~col("base_failed"))
        .groupBy(*group_cols)
        .agg(bands.alias("bands"), count("*").alias("n_docs"))
        .filter(col("n_docs") >= rules.min_group_size)
        .drop("n_docs")
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (n_words < rules.min_words) | is_repetitive


def _limits_struct(low: Limit, high: Limit, median: Limit = None) -> Column:
    values = {"low": low, "high": high, "median": median}
    return struct_of(
        {name: lit(value).cast("double") for name, value in values.items()}
    )
