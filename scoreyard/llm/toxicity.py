"""Score documents for toxicity and reject them using thresholds calibrated per language."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from scoreyard.llm.convolution import TextCnn
from scoreyard.llm.convolution_training import CnnConfig, fit_text_cnn
from scoreyard.llm.frames import (
    MEGABYTE,
    Fields,
    deserialize,
    broadcast_object,
    text_udf,
    serialize,
    with_struct_fields,
)
from scoreyard.operators.joins import broadcast_if_small
from scoreyard.operators.shaping import create_small_df, repartition_if_needed
from scoreyard.storage.scratch import checkpoint_rows, materialize_parquet

DEFAULT_THRESHOLD = 0.5
# Thresholds are chosen in steps of 1 / _STEPS.
_STEPS = 50
_MAX_LANGUAGES = 10_000
_EXAMPLES = pa.schema({"text": pa.string(), "toxic": pa.int64()})


@dataclass(frozen=True)
class ToxicityRecipe:
    """Configuration for training the network on a random sample of whole labelled documents.

    The sample is capped at `max_examples` documents and `max_example_bytes` of text, and at least
    `calibration_share` is held out. All labelled documents outside the sample are used to calibrate
    thresholds. A language needs `min_calibration` examples of each label to get its own threshold.
    """

    max_examples: int = 12_000
    max_example_bytes: int = 32 * MEGABYTE
    calibration_share: float = 0.15
    min_calibration: int = 10
    network: CnnConfig = CnnConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, per-language thresholds, and a fallback `threshold`."""

    network: TextCnn
    by_language: Mapping[str, float]
    threshold: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityRecipe = ToxicityRecipe()
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Other labels and null ids are ignored, and conflicting labels resolve to 1. With no labels,
    nothing is classified as toxic. The model is independent of row order and partitioning.
    """
    valid_labels = checkpoint_rows(
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select(
        "doc_id", col("text").cast("string"), col("lang").cast("string")
    )
    labelled = materialize_parquet(
        texts.join(broadcast_if_small(valid_labels, 24), "doc_id").withColumn(
            "draw", xxhash64("doc_id", "text")
        )
    )
    sample_keys = broadcast(_draw_sample(labelled, config))
    network = _fit_network(labelled.join(sample_keys, "draw"), config.network)

    holdout = _with_scores(
        repartition_if_needed(labelled).join(sample_keys, "draw", "anti"), network
    )
    thresholds = calibrate_thresholds(holdout, config.min_calibration)
    global_threshold = thresholds.pop(None, DEFAULT_THRESHOLD)
    return ToxicityModel(network, thresholds, global_threshold)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (based only on the full text), the language's `threshold`, and `rejected`.

    Scores at or above the threshold are rejected. Null and empty texts are scored too, and a null
    or unknown `lang` uses the global threshold. There is no text length limit, duplicate rows get
    the same score, and empty input yields empty output. Existing output columns are replaced; other
    columns pass through. No shuffle is needed.
    """
    pairs = [lit(item) for pair in model.by_language.items() for item in pair]
    threshold_map = create_map(*pairs).cast("map<string, double>")
    threshold = coalesce(try_element_at(threshold_map, "lang"), lit(model.threshold))
    return _with_scores(docs, model.network).withColumns(
        {"threshold": threshold, "rejected": col("score") >= threshold}
    )


def calibrate_thresholds(
    scored: DataFrame, min_examples: int
) -> dict[str | None, float]:
    """Return the threshold that maximises F1 per `lang`, with the global one keyed by None.

    Ties go to the threshold closest to the default. Scores are binned and counted first, which
    reduces the data to about a hundred rows per language.
    """
    binned = scored.select(
        explode(array_distinct(array("lang", lit(None)))).alias("lang"),
        floor(col("score") * _STEPS).alias("step"),
        (col("toxic") == 1).alias("is_toxic"),
    )
    counts = binned.groupBy("lang", "step", "is_toxic").count()

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_toxic = col("is_toxic")
    is_rejected = col("step") >= col("candidate")
    f1 = try_divide(
        2 * count_where(is_toxic & is_rejected),
        count_where(is_toxic) + count_where(is_rejected),
    )
    threshold = col("candidate") / _STEPS
    sort_key = struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), "candidate")
    best_thresholds = (
        counts.withColumn("candidate", explode(sequence(lit(1), lit(_STEPS - 1))))
        .groupBy("lang", "candidate")
        .agg(
            f1.alias("f1"),
            least(count_where(is_toxic), count_where(~is_toxic)).alias("n_examples"),
        )
        .filter(col("n_examples") >= min_examples)
        .groupBy("lang")
        .agg(max_by(threshold, sort_key))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(best_thresholds) > _MAX_LANGUAGES:
        raise ValueError(f"the labelled documents have over {_MAX_LANGUAGES} languages")
    return dict(best_thresholds)


def _draw_sample(labelled: DataFrame, config: ToxicityRecipe) -> DataFrame:
    """Select the lowest `draw` hashes outside the calibration holdout, up to the sample limits."""
    size = zeroifnull(octet_length("text"))
    in_train_split = (
        pmod(xxhash64("doc_id"), lit(1000)) >= 1000 * config.calibration_share
    )
    candidates = (
        labelled.filter(in_train_split & (size <= config.max_example_bytes))
        .select("draw", size.alias("size"))
        .distinct()
        .orderBy("draw")
        .take(config.max_examples)
    )
    totals = accumulate(row["size"] for row in candidates)
    sample_keys = [
        row[:1]
        for row, total in zip(candidates, totals)
        if total <= config.max_example_bytes
    ]
    return create_small_df(labelled.sparkSession, sample_keys, "draw long")


def _fit_network(sample: DataFrame, config: CnnConfig) -> TextCnn:
    """Train on the bounded sample in a single task, so no text is collected to the driver."""

    def fit(examples: pa.Table) -> TextCnn:
        return fit_text_cnn(examples["text"], examples["toxic"].to_numpy(), config)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = pa.Table.from_batches(
            (batch.cast(_EXAMPLES) for batch in batches), _EXAMPLES
        )
        yield pa.record_batch({"arrays": [serialize(vars(fit(examples)))]})

    deduplicated = sample.select("draw", *_EXAMPLES.names).distinct()
    randomised = deduplicated.repartition(1).sortWithinPartitions("draw").drop("draw")
    trained = randomised.mapInArrow(fit_partition, "arrays binary").collect()
    # Spark launches no task when it knows the sample is empty.
    return (
        TextCnn(**deserialize(trained[0].arrays))
        if trained
        else fit(_EXAMPLES.empty_table())
    )


def _with_scores(docs: DataFrame, network: TextCnn) -> DataFrame:
    """Broadcast the network and add `score`. Config fixes its size: 40 MB by default, mostly zeros."""
    load_network = broadcast_object(docs.sparkSession, network)

    def create_scorer() -> Callable[[pa.Array], Fields]:
        local_network = load_network()
        return lambda texts: {"score": local_network.probabilities(texts)}

    return with_struct_fields(docs, text_udf(create_scorer, "score double")("text"))
