"""Text scoring with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998)."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scoreyard.llm.arrays import hash_rows, concat_ranges, segment_sums
from scoreyard.llm.frames import MEGABYTE, Fields, text_udf, with_struct_fields
from scoreyard.llm.hash_tables import HashTable, MappedTable
from scoreyard.llm.words import Words
from scoreyard.storage import files

# Ids reserved for special tokens.
UNKNOWN, START, END = range(3)
N_RESERVED_IDS = 3

_SMOOTHING = 0.1
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A model trained on `n_texts` texts with `n_tokens` tokens of `n_types` types, including END.

    `vocabulary` maps each word to its id and count. `ngrams[n - 1]` maps each n-gram to its count:
    the raw count at the highest order, and the continuation count (distinct preceding words) at
    lower orders. Lower orders also store the n-gram's context statistics: the total count of its
    successors, and how many have a count of 1, 2, and 3 or more. `root` holds the same statistics
    for the empty context, and `discounts[n - 1]` holds the discounts for those three count classes.
    """

    vocabulary: HashTable
    ngrams: list[HashTable]
    root: list[int]
    discounts: list[list[float]]
    n_texts: int
    n_tokens: int
    n_types: int


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Write the model's metadata to the folder that already holds its tables."""
    files.write_json(spark, f"{folder}/model.json", asdict(model))


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a fitted model from a folder."""
    metadata = files.read_json(spark, f"{folder}/model.json")
    ngrams = [HashTable(**table) for table in metadata.pop("ngrams")]
    return LanguageModel(HashTable(**metadata.pop("vocabulary")), ngrams, **metadata)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`, without a shuffle.

    Tokens are the ASCII-lowercased words followed by END; a null or empty text has only END.
    `score` is the text's log10 probability, and `base_score` is the same under a smoothed unigram
    model. Out-of-vocabulary words map to one token, which has nonzero probability in every context.

    Texts are never truncated. Duplicate rows get the same score, ids are ignored, and empty input
    gives empty output. Other columns are preserved unless they share a name with an output column.
    """
    for table in (model.vocabulary, *model.ngrams):
        table.share_with_workers(docs.sparkSession)
    score_udf = text_udf(partial(Scorer, model), _SCORES_SCHEMA, 4 * MEGABYTE)
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return with_struct_fields(docs, score_udf("text")).withColumn(
        "perplexity", perplexity
    )


def build_token_stream(
    ids: np.ndarray, bounds: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with `order - 1` STARTs and one END; return the stream and non-START positions."""
    n_words = np.diff(bounds)
    offsets = bounds[:-1] + order * np.arange(len(n_words)) + order - 1
    stream = np.full(len(ids) + order * len(n_words), START, ids.dtype)
    stream[concat_ranges(offsets, n_words)] = ids
    stream[offsets + n_words] = END
    return stream, concat_ranges(offsets, n_words + 1)


class Scorer:
    """Scores batches of texts against a model's memory-mapped tables."""

    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._vocabulary = MappedTable(model.vocabulary)
        self._tables = [MappedTable(table) for table in model.ngrams]

    def __call__(self, texts: pa.Array) -> Fields:
        model, words = self._model, Words.lowered(texts)
        ids, counts = self._vocabulary.look_up(words.hashes())
        counts = np.insert(counts, words.bounds[1:], model.n_texts)
        bounds = words.bounds + np.arange(len(words.bounds))
        unigram_probs = (counts + _SMOOTHING) / (
            model.n_tokens + _SMOOTHING * (model.n_types + 1)
        )
        ngram_probs = self._probabilities(
            *build_token_stream(ids, words.bounds, len(model.ngrams))
        )
        return {
            "n_tokens": np.diff(bounds),
            "n_known": segment_sums(counts > 0, bounds),
            "base_score": segment_sums(np.log10(unigram_probs), bounds),
            "score": segment_sums(np.log10(ngram_probs), bounds),
        }

    def _probabilities(self, stream: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute token probabilities, interpolating each order in turn from a uniform base."""
        probs = np.full(len(positions), 1 / (max(self._model.n_types, 1) + 1))
        context_stats = np.array(self._model.root)[:, None]
        for n, table in enumerate(self._tables, start=1):
            discounts = np.array([0.0, *self._model.discounts[n - 1]])
            ngram_stats = table.look_up(
                hash_rows([np.roll(stream, k) for k in range(n)][::-1])
            )
            counts = ngram_stats[0, positions]
            totals = context_stats[0]
            backoff_mass = discounts[1:] @ context_stats[1:]
            mass = counts - discounts[np.minimum(counts, 3)] + backoff_mass * probs
            np.divide(mass, totals, out=probs, where=totals > 0)
            context_stats = ngram_stats[1:].take(positions - 1, axis=1)
        return probs
