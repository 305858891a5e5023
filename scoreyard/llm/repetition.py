"""Vocabulary-free text statistics: word, symbol and repetition counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreyard.llm.arrays import (
    window_coverage_mask,
    mix64,
    owners,
    segment_sums,
    rolling_hashes,
)
from scoreyard.llm.words import WHITESPACE, Words, isin_bytes, to_utf8_buffer

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
BASE_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def compute_base_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the `BASE_COUNTS_SCHEMA` counts per text. Null and empty texts get all zeros."""
    data, offsets = to_utf8_buffer(texts)
    char_counts = pc.utf8_length(texts).fill_null(0).to_numpy()
    return {
        "n_words": words.counts,
        "word_chars": char_counts - segment_sums(isin_bytes(data, WHITESPACE), offsets),
        "n_symbols": segment_sums(isin_bytes(data, SYMBOLS), offsets),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(data[a:b]) for a, b in zip(offsets, offsets[1:])]
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    starts = np.flatnonzero(words.starts_window(REPEAT_WINDOW))
    text_indices = owners(words.bounds).view(np.uint64)
    ngram_hashes = (
        rolling_hashes(words.hashes(), REPEAT_WINDOW) + mix64(text_indices)
    )[starts]
    order = np.argsort(ngram_hashes)
    equals_next = np.diff(ngram_hashes[order]) == 0
    is_repeat_start = np.zeros(len(words), bool)
    is_repeat_start[starts[order[:-1][equals_next]]] = is_repeat_start[
        starts[order[1:][equals_next]]
    ] = True
    return segment_sums(
        window_coverage_mask(is_repeat_start, REPEAT_WINDOW), words.bounds
    )
