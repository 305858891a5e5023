"""Tokeniser fertility metrics, which measure how efficiently public vocabularies encode text."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import regex

from scoreyard.llm.arrays import owners, run_bounds, segment_sums
from scoreyard.llm.frames import Fields
from scoreyard.llm.repetition import BASE_COUNTS_SCHEMA, compute_base_counts
from scoreyard.llm.tokens import PieceVocabulary, RankVocabulary, TokenCache, Tokens
from scoreyard.llm.words import Words

METRICS_SCHEMA = (
    f"{BASE_COUNTS_SCHEMA}, script string, n_tokens long, chars_per_token double,"
    " chars_per_multilingual_token double, byte_fallback_share double, token_entropy double"
)
# The Unicode scripts that can be detected.
SCRIPTS = (
    "Latin Cyrillic Greek Armenian Georgian Hebrew Arabic Ethiopic Devanagari Bengali Tamil Telugu"
    " Thai Han Hiragana Katakana Hangul"
).split()
UNKNOWN_SCRIPT = "Other"


class FertilityCalculator:
    """Computes the `METRICS_SCHEMA` fields for batches of texts.

    Ratios are null for a text with no words. Only words are tokenised, so layout has no effect.
    """

    def __init__(self, piece_model: str, rank_file: str) -> None:
        pieces = PieceVocabulary(piece_model)
        ranks = RankVocabulary(rank_file)
        self._pieces_of = TokenCache(pieces.encode_words)
        self._is_byte = pieces.is_byte
        self._ranks_of = TokenCache(ranks.encode_words)
        self._script_of = _build_script_lookup()

    def __call__(self, texts: pa.Array) -> Fields:
        words = Words.of(texts)
        counts = compute_base_counts(texts, words)
        dict_encoded = words.phrases(np.arange(len(words)), 1).dictionary_encode()
        unique_words = dict_encoded.dictionary
        word_ids = dict_encoded.indices.to_numpy()

        tokens = self._pieces_of(unique_words).concatenated(word_ids, words.bounds)
        n_tokens = np.diff(tokens.bounds)
        n_byte_tokens = segment_sums(self._is_byte[tokens.ids], tokens.bounds)
        multilingual_tokens_per_word = np.diff(self._ranks_of(unique_words).bounds)
        n_multilingual = segment_sums(
            multilingual_tokens_per_word[word_ids], words.bounds
        )
        return {
            **counts,
            "script": [self._main_script(text or "") for text in texts.to_pylist()],
            "n_tokens": n_tokens,
            "chars_per_token": _safe_divide(counts["word_chars"], n_tokens),
            "chars_per_multilingual_token": _safe_divide(
                counts["word_chars"], n_multilingual
            ),
            "byte_fallback_share": _safe_divide(n_byte_tokens, n_tokens),
            "token_entropy": _safe_divide(_information_content(tokens), n_tokens),
        }

    def _main_script(self, text: str) -> str:
        """Return the script with the most characters, breaking ties by order in `SCRIPTS`."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        counts = np.bincount(self._script_of[code_points], minlength=2)[1:]
        return SCRIPTS[counts.argmax()] if counts.any() else UNKNOWN_SCRIPT


def _build_script_lookup() -> np.ndarray:
    """Map each code point to its script's 1-based index in `SCRIPTS`, or 0 if unlisted."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    script_ids = np.zeros(len(code_points), np.uint8)
    for script_id, script in enumerate(SCRIPTS, start=1):
        for match in regex.finditer(rf"\p{{Script={script}}}+", characters):
            script_ids[match.start() : match.end()] = script_id
    return script_ids


def _information_content(tokens: Tokens) -> np.ndarray:
    """Return each text's information content in bits under its own unigram token distribution."""
    keys = np.sort(owners(tokens.bounds) << 32 | tokens.ids)
    runs = run_bounds(keys)
    counts = np.diff(runs)
    text_ids = keys[runs[:-1]] >> 32
    totals = np.diff(tokens.bounds)
    return np.bincount(
        text_ids, counts * np.log2(totals[text_ids] / counts), len(totals)
    )


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> pa.Array:
    return pa.array(numerators / np.maximum(denominators, 1), mask=denominators == 0)
