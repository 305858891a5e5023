"""Remove duplicate passages from the corpus using one Aho-Corasick automaton per shard.

1. Generate candidates. A window's anchor (minimizer) is its n-gram with the lowest hash, so equal
   windows have equal anchors. Only runs of windows with duplicated anchors are candidates, which
   filters out most text.
2. Verify. Count the windows of the distinct candidates. Duplicated windows form passages, which are
   split into phrases of one window each.
3. Match. Each shard compiles the phrases from its own candidates into an automaton and scans its
   documents with it. A document is matched only against its own shard's phrases, so the work scales
   linearly with corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    crc32,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from scoreyard.llm.arrays import (
    to_list_array,
    counts_to_bounds,
    window_coverage_mask,
    mix64,
    concat_ranges,
    run_bounds,
    rolling_hashes,
    sliding_reduce,
    find_true_runs,
)
from scoreyard.llm.frames import (
    MEGABYTE,
    estimate_partition_count,
    unpack_row,
    slice_by_bytes,
    pack_row,
)
from scoreyard.llm.words import Words

_RESULTS_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, end long>>"
# An automaton uses about 60 times the memory of its phrases, so shards over this limit use several.
_AUTOMATON_BYTES = 2 * MEGABYTE
# Maximum shards listed per candidate row, so very common candidates are split across several rows.
_SHARDS_PER_ROW = 1024
_CANDIDATE_KEY = ["text_hash", "text_crc", "shard_range"]
_WINDOWS_SCHEMA = (
    "high long, low int, position long, text_hash long, text_crc long, shard_range long,"
    " copies long"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, shard_bytes: int = 2 * MEGABYTE
) -> DataFrame:
    """Remove every span of `window` consecutive words that occurs more than once in the corpus.

    Replaces `text` with the remaining words, joined by single spaces. Adds `n_words`, `n_removed`
    and `removed`, the half-open [`start`, `end`) spans of removed word indices.

    Words are compared exactly, ignoring the whitespace between them. All occurrences are removed,
    including the first and any that overlap within a text, so duplicate rows all lose their text.
    A text shorter than the window keeps its words, and null text becomes empty. Ids may be null, and
    empty input gives empty output. Other columns pass through unless they share a result column's
    name. A task holds one shard of about `shard_bytes` at a time, or a single longer text in full.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    n_shards = estimate_partition_count(
        docs, zeroifnull(octet_length("text")) + 64, shard_bytes
    )
    shard = pmod(xxhash64("doc_id", "text"), lit(n_shards)).alias("shard")
    sharded = docs.withColumn("text", col("text").cast("string")).select(
        shard, pack_row()
    )
    # Both passes over the shards are in one plan, so Spark shuffles the documents only once.
    shards = sharded.groupBy("shard")

    anchors = sharded.select("shard", "row.text").mapInArrow(
        partial(_count_anchors, window), "anchor long, shard long, copies long"
    )
    candidates = shards.cogroup(
        _filter_singletons(anchors, "anchor").groupBy("shard")
    ).applyInArrow(
        lambda rows, singletons: _generate_candidates(window, rows, singletons),
        "shard long, text string, copies long",
    )
    cleaned = shards.cogroup(
        _verify_candidates(candidates, window).groupBy("shard")
    ).applyInArrow(
        lambda rows, phrases: _remove_phrases(window, rows, phrases),
        StructType([sharded.schema["row"], *StructType.fromDDL(_RESULTS_SCHEMA)]),
    )
    return unpack_row(cleaned, *cleaned.columns[1:])


def locate_phrases(words: Words, phrases: pa.BinaryArray, width: int) -> np.ndarray:
    """Return a mask of the words at which a phrase starts. Phrases are `width` single-spaced words."""
    # Latin-1 decodes each byte to one character, so the automaton reports byte offsets.
    text_bytes = words.phrases(np.array([0]), len(words)).view(pa.binary())[0].as_py()
    padded_text = f" {text_bytes.decode('latin-1')} "
    word_starts = counts_to_bounds(words.ends - words.starts + 1)
    is_start = np.zeros(len(words), bool)
    for part in slice_by_bytes(phrases, _AUTOMATON_BYTES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in phrases[part].to_pylist():
            automaton.add_word(f" {phrase.decode('latin-1')} ")
        automaton.make_automaton()
        match_starts = (
            end_idx + 1 - length for end_idx, length in automaton.iter(padded_text)
        )
        is_start[np.searchsorted(word_starts, np.fromiter(match_starts, np.int64))] = (
            True
        )
    return is_start & words.starts_window(width)


def _filter_singletons(counts: DataFrame, *key: str) -> DataFrame:
    """Return the rows whose key occurs exactly once in total.

    A singleton key has only one row, so the aggregation can preserve its other columns. All other
    keys are duplicates by elimination, which avoids joining hot keys back to their occurrences.
    """
    passthrough = [
        F.min(name).alias(name) for name in counts.drop("copies", *key).columns
    ]
    totals = counts.groupBy(*key).agg(F.sum("copies").alias("copies"), *passthrough)
    return totals.filter(col("copies") == 1).drop("copies")


def _verify_candidates(shard_candidates: DataFrame, window: int) -> DataFrame:
    """For each `shard`, return lists of `phrases` covering the duplicated parts of its candidates."""
    candidates = shard_candidates.groupBy(
        xxhash64("text").alias("text_hash"),
        crc32("text").alias("text_crc"),
        floor(col("shard") / _SHARDS_PER_ROW).alias("shard_range"),
    ).agg(
        any_value("text").alias("text"),
        F.sum("copies").alias("copies"),
        collect_list("shard").alias("shards"),
    )
    windows = candidates.mapInArrow(partial(_count_windows, window), _WINDOWS_SCHEMA)
    positions = collect_list("position").alias("unique")
    unique_positions = (
        _filter_singletons(windows, "high", "low")
        .groupBy(*_CANDIDATE_KEY)
        .agg(positions)
    )
    return (
        candidates.join(unique_positions, _CANDIDATE_KEY, "left")
        .mapInArrow(
            partial(_split_into_phrases, window),
            "shards array<long>, phrases array<binary>",
        )
        .select(explode("shards").alias("shard"), "phrases")
    )


def _window_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of the window starting at each word, and the hashes of all n-grams."""
    ngram_size = -(-window // 3)
    ngram_hashes = mix64(rolling_hashes(words.hashes(), ngram_size)).view(np.int64)
    return (
        sliding_reduce(ngram_hashes, window - ngram_size + 1, np.minimum),
        ngram_hashes,
    )


def _count_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct anchors per batch slice, each with its count and one shard it occurs in."""
    for batch in batches:
        for part in slice_by_bytes(batch["text"]):
            words = Words.of(batch["text"][part])
            anchors, ngram_hashes = _window_anchors(words, window)
            starts = np.flatnonzero(words.starts_window(window))
            starts = starts[run_bounds(anchors[starts])[:-1]]
            distinct, first_idx = np.unique(anchors[starts], return_index=True)
            row_idx = np.searchsorted(words.bounds, starts[first_idx], "right") - 1
            sorted_hashes = np.sort(ngram_hashes)
            counts = sorted_hashes.searchsorted(
                distinct, "right"
            ) - sorted_hashes.searchsorted(distinct)
            shards = batch["shard"][part].take(row_idx)
            yield pa.record_batch(
                {"anchor": distinct, "shard": shards, "copies": counts}
            )


def _generate_candidates(
    window: int, rows: pa.Table, singleton_anchors: pa.Table
) -> pa.Table:
    """Return a shard's distinct runs of windows with duplicated anchors."""
    words = _tokenize_rows(rows)
    anchors, _ = _window_anchors(words, window)
    is_singleton = pc.is_in(anchors, singleton_anchors["anchor"]).to_numpy(
        zero_copy_only=False
    )
    starts, ends = find_true_runs(words.starts_window(window) & ~is_singleton)
    texts, counts = (
        words.phrases(starts, ends - starts + window - 1).value_counts().flatten()
    )
    shard = rows["shard"].take(np.zeros(len(texts), np.int64))
    return pa.table({"shard": shard, "text": texts, "copies": counts})


def _count_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row with a 96-bit fingerprint for each window of each candidate."""
    for batch in batches:
        for part in slice_by_bytes(batch["text"]):
            words = Words.of(batch["text"][part])
            hashes = words.hashes()
            starts = np.flatnonzero(words.starts_window(window))
            row_idx = np.searchsorted(words.bounds, starts, "right") - 1
            yield pa.record_batch(
                {
                    "high": rolling_hashes(hashes, window)[starts].view(np.int64),
                    "low": rolling_hashes(mix64(hashes), window)[starts].astype(
                        np.int32
                    ),
                    "position": starts - words.bounds[row_idx],
                    **{
                        name: batch[name][part].take(row_idx)
                        for name in (*_CANDIDATE_KEY, "copies")
                    },
                }
            )


def _split_into_phrases(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each duplicate passage into adjacent windows, aligning the last one with its end."""
    for batch in batches:
        for part in slice_by_bytes(batch["text"]):
            words = Words.of(batch["text"][part])
            unique_positions = batch["unique"][part]
            is_duplicate = words.starts_window(window)
            n_unique = unique_positions.value_lengths().fill_null(0).to_numpy()
            is_duplicate[
                np.repeat(words.bounds[:-1], n_unique)
                + unique_positions.flatten().to_numpy()
            ] = False
            starts, ends = find_true_runs(is_duplicate)
            counts = (ends - starts + window - 2) // window + 1
            strided_starts = np.repeat(starts, counts) + window * concat_ranges(
                0, counts
            )
            phrase_starts = np.minimum(strided_starts, np.repeat(ends - 1, counts))
            phrases = words.phrases(phrase_starts, window).view(pa.binary())
            by_candidate = to_list_array(
                phrases, np.searchsorted(phrase_starts, words.bounds)
            )
            yield pa.record_batch(
                {"shards": batch["shards"][part], "phrases": by_candidate}
            )


def _remove_phrases(window: int, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
    words = _tokenize_rows(rows)
    phrases = pc.list_flatten(duplicates["phrases"]).unique()
    is_removed = window_coverage_mask(locate_phrases(words, phrases, window), window)
    retained_idx = np.flatnonzero(~is_removed)
    retained_bounds = np.searchsorted(retained_idx, words.bounds)
    return pa.table(
        {
            "row": rows["row"],
            "text": words.joined(retained_idx, retained_bounds),
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(retained_bounds),
            "removed": _flags_to_spans(is_removed, words.bounds),
        }
    )


def _flags_to_spans(flags: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Return each text's spans of flagged words. A False sentinel stops spans from crossing texts."""
    starts, ends = find_true_runs(np.insert(flags, bounds[1:], False))
    text_starts = bounds + np.arange(len(bounds))
    span_bounds = np.searchsorted(starts, text_starts)
    offsets = np.repeat(text_starts[:-1], np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - offsets, ends - offsets], ["start", "end"]
    )
    return to_list_array(spans, span_bounds)


def _tokenize_rows(rows: pa.Table) -> Words:
    return Words.of(pc.struct_field(rows["row"], "text").combine_chunks())
