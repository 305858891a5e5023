"""N-gram counting in Spark for an unpruned Kneser-Ney model.

Words are counted and assigned ids first. The highest-order n-grams are then pre-aggregated per
batch and partitioned by n-gram hash, so frequent words or contexts do not cause skew. Each task
writes its shard and emits partial counts for the next lower order, which are aggregated in turn.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, zeroifnull

from scoreyard.llm.arrays import narrowed
from scoreyard.llm.frames import MEGABYTE, dropping_shuffle_files, slice_by_bytes
from scoreyard.llm.hash_tables import HashTable, MappedTable
from scoreyard.llm.language_model import (
    N_RESERVED_IDS,
    LanguageModel,
    save_language_model,
    build_token_stream,
)
from scoreyard.llm.ngram_counts import BLOCKS_SCHEMA, NgramCounts
from scoreyard.llm.words import Words
from scoreyard.storage import files
from scoreyard.storage.scratch import new_run_folder, stored_for_now

# Discounts for counts of 1, 2, and 3 or more, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_BATCH_BYTES = 8 * MEGABYTE
_WORD_COUNTS_SCHEMA = pa.schema({"word": pa.int64(), "count": pa.int64()})

Batches = Iterator[pa.RecordBatch]


def fit_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_size: int = 2_000_000,
) -> LanguageModel:
    """Fit a model on all texts and save it to a new `folder` accessible to all executors.

    Without a folder, the model lasts for the lifetime of the application. Each task holds about
    `shard_size` n-grams. Rows are not deduplicated, and a null text counts as a single END token.
    With empty input, END and UNKNOWN each get a probability of 0.5.
    """
    spark = docs.sparkSession
    folder = files.qualified(spark, folder or new_run_folder(spark))
    if files.list_names(spark, folder):
        raise FileExistsError(folder)
    # Spark distributes folders to executors by basename, so it must be unique across models.
    prefix = f"{folder}/{uuid.uuid4().hex}"
    texts = docs.select(col("text").cast("string"))

    with dropping_shuffle_files(spark), stored_for_now(
        _count_words(texts)
    ) as word_counts:
        n_distinct, n_words = word_counts.agg(
            count("*"), zeroifnull(F.sum("count"))
        ).first()
        vocabulary = HashTable(f"{prefix}-words", n_distinct // shard_size + 1)
        _write_vocabulary(word_counts, vocabulary)

    n_texts = texts.count()
    n_shards = (n_words + n_texts) // shard_size + 1
    ngrams = [HashTable(f"{prefix}-{n + 1}-grams", n_shards) for n in range(order)]
    _write_ngrams(texts, vocabulary, ngrams)
    counts_of_counts = _compute_counts_of_counts(spark, ngrams)
    total, n1, n2, *n3_plus = counts_of_counts[0]
    model = LanguageModel(
        vocabulary,
        ngrams,
        root=[total, n1, n2, sum(n3_plus)],
        discounts=[
            estimate_discounts(*histogram[1:5]) for histogram in counts_of_counts
        ],
        n_texts=n_texts,
        n_tokens=n_words + n_texts,
        n_types=n_distinct + (n_texts > 0),
    )
    save_language_model(spark, model, folder)
    return model


def estimate_discounts(*n_with_count: int) -> list[float]:
    """Estimate the three discounts from the numbers of n-grams with counts 1, 2, 3 and 4."""
    if not all(n_with_count):
        return FALLBACK_DISCOUNTS
    base = n_with_count[0] / (n_with_count[0] + 2 * n_with_count[1])
    discounts = [
        k - (k + 1) * base * n_with_count[k] / n_with_count[k - 1] for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _count_words(texts: DataFrame) -> DataFrame:
    """Return one row per distinct word, with its hash as `word` and its `count`."""

    def count_partition(batches: Batches) -> Batches:
        for words in _iter_word_batches(batches):
            hashes, counts = np.unique(words.hashes(), return_counts=True)
            yield pa.record_batch(
                [hashes.view(np.int64), counts], schema=_WORD_COUNTS_SCHEMA
            )

    partial_counts = texts.mapInArrow(count_partition, "word long, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _write_vocabulary(word_counts: DataFrame, table: HashTable) -> None:
    """Write the vocabulary, assigning ids by rank per shard so frequent words get small ids."""

    def write_partition(batches: Batches) -> Batches:
        shard_id = TaskContext.get().partitionId()
        rows = pa.Table.from_batches(batches, _WORD_COUNTS_SCHEMA)
        hashes = rows["word"].to_numpy().view(np.uint64)
        hash_order = np.argsort(hashes)
        counts = rows["count"].to_numpy()[hash_order]
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        ids = N_RESERVED_IDS + ranks * table.n_shards + shard_id
        table.write_shard(shard_id, hashes[hash_order], [ids, counts], np.uint64)
        return iter(())

    shard_id = pmod("word", lit(table.n_shards)).cast("int")
    word_counts.repartitionById(table.n_shards, shard_id).mapInArrow(
        write_partition, "nothing int"
    ).count()
    table.share_with_workers(word_counts.sparkSession)


def _write_ngrams(
    texts: DataFrame, vocabulary: HashTable, tables: list[HashTable]
) -> None:
    order = len(tables)
    blocks = texts.mapInArrow(
        partial(_count_highest_order_ngrams, vocabulary, tables[-1], order),
        BLOCKS_SCHEMA,
    )
    for n, table in reversed(list(enumerate(tables, start=1))):
        shards = blocks.repartitionById(table.n_shards, "shard")
        blocks = shards.mapInArrow(
            partial(_aggregate_and_write_shard, table, n, n == order), BLOCKS_SCHEMA
        )
    with dropping_shuffle_files(texts.sparkSession):
        blocks.count()
    for table in tables:
        table.share_with_workers(texts.sparkSession)


def _count_highest_order_ngrams(
    vocabulary: HashTable, table: HashTable, order: int, batches: Batches
) -> Batches:
    mapped_vocabulary = MappedTable(vocabulary)
    for words in _iter_word_batches(batches):
        ids = narrowed(mapped_vocabulary.look_up(words.hashes())[0])
        stream, positions = build_token_stream(ids, words.bounds, order)
        ngrams = [stream[positions - lag] for lag in reversed(range(order))]
        yield NgramCounts(
            ngrams, [np.ones(len(positions), np.uint8)]
        ).merged().to_blocks(table.n_shards)


def _aggregate_and_write_shard(
    table: HashTable, n: int, is_longest: bool, batches: Batches
) -> Batches:
    """Write this task's shard, then emit suffix continuation counts and prefix context statistics."""
    blocks = [block for batch in batches for block in batch["columns"].to_pylist()]
    ngrams = NgramCounts.from_blocks(
        blocks, n, n_counts=1 if is_longest else 5
    ).merged()
    table.write_shard(TaskContext.get().partitionId(), ngrams.hashes(), ngrams.counts)
    if n == 1:
        return
    is_observed = ngrams.counts[0] > 0
    words = [column[is_observed] for column in ngrams.words]
    counts = ngrams.counts[0][is_observed]
    ones = np.ones(len(counts), np.uint8)
    zeros = np.zeros(len(counts), np.uint8)
    suffixes = NgramCounts(words[1:], [ones, zeros, zeros, zeros, zeros])
    prefixes = NgramCounts(
        words[:-1], [zeros, counts, counts == 1, counts == 2, counts >= 3]
    )
    for lower_order in (suffixes, prefixes):
        yield lower_order.merged().to_blocks(table.n_shards)


def _compute_counts_of_counts(
    spark: SparkSession, tables: list[HashTable]
) -> list[list[int]]:
    """Return each table's total count and its numbers of n-grams with counts 1, 2, 3, 4 and 5+."""

    def compute_histograms(batches: Batches) -> Batches:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for table_index, table in enumerate(tables):
                counts = table.mapped_shard(shard_id).column(0)
                histogram = np.bincount(
                    np.minimum(counts, 5).astype(np.uint8), minlength=6
                )
                histogram[0] = counts.sum()
                yield pa.record_batch(
                    {"table": [table_index] * 6, "place": range(6), "n": histogram}
                )

    histograms = spark.range(tables[0].n_shards).mapInArrow(
        compute_histograms, "table long, place long, n long"
    )
    sums = sorted(histograms.groupBy("table", "place").sum("n").collect())
    return np.reshape([row[2] for row in sums], (len(tables), 6)).tolist()


def _iter_word_batches(batches: Batches) -> Iterator[Words]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _BATCH_BYTES):
            yield Words.lowered(batch["text"][row_slice])
