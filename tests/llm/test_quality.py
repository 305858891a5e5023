"""Tests for quality metrics (against direct counts and tokenizer output) and tolerance bands."""

from __future__ import annotations

import math
import random
from collections import Counter
from contextlib import nullcontext

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import avg, col, lit, nullif

from scoreyard.llm.fertility import FertilityCalculator
from scoreyard.llm.quality import ToleranceBand, QualityRules, evaluate_quality
from scoreyard.llm.queries import document_quality, read_table
from scoreyard.llm.tokens import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_words,
    without_broadcasts,
    words_of,
)

ENGLISH_WORDS = (
    "the of and to in that was for with from river morning window garden letter small bright slowly"
    " walked found carried opened children village market bread winter summer stone bridge road old"
).split()
GREEK_WORDS = (
    "και το να της που με για από ποτάμι πρωί κήπος γράμμα μικρό αγορά ψωμί πέτρα δρόμος"
).split()


def random_sentence(words, seed):
    """Generate a synthetic sentence by randomly sampling from `words`."""
    return " ".join(random.Random(seed).choices(words, k=150))


def test_metrics_match_full_text_tokenization():
    model_path = vocabulary_path("piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = [
        random_sentence(ENGLISH_WORDS, 0),
        random_sentence(GREEK_WORDS, 0),
        "ᚠᚢᚦ 12",
        *EDGE_CASE_TEXTS[3:],
    ]
    metrics = FertilityCalculator(
        model_path, vocabulary_path("byte_bpe_multi_50k.tiktoken")
    )(pa.array(texts))
    rows = pa.table(metrics).to_pylist()
    for row, words in zip(rows, map(words_of, texts)):
        ids = tokenizer.encode(" ".join(words))
        token_probs = [count / len(ids) for count in Counter(ids).values()]
        assert row["chars_per_token"] == sum(map(len, words)) / len(ids)
        assert row["byte_fallback_share"] == sum(tokenizer.is_byte(ids)) / len(ids)
        assert row["token_entropy"] == pytest.approx(
            -sum(p * math.log2(p) for p in token_probs)
        )
    assert [row["script"] for row in rows[:3]] == ["Latin", "Greek", "Other"]
    assert rows[1]["chars_per_multilingual_token"] > 1.5 * rows[1]["chars_per_token"]


@pytest.mark.parametrize("joins", [nullcontext, without_broadcasts])
def test_tolerance_bands_are_computed_per_language_and_script(spark, joins):
    digit_text = " ".join(f"a{random.Random(n).getrandbits(60)}" for n in range(60))
    runic_text = random_sentence([*ENGLISH_WORDS, "ᚠᚢᚦᚨᚱᚲ", "ᚷᚹᚺᚾᛁᛃ"], 0)
    texts = [
        random_sentence(words, seed)
        for words in (ENGLISH_WORDS, GREEK_WORDS)
        for seed in range(40)
    ]
    texts += [
        random_sentence(GREEK_WORDS, 40),
        digit_text,
        digit_text,
        runic_text,
        random_sentence(ENGLISH_WORDS[10:14], 0),
    ]
    languages = lit([*["en"] * 40, *["el"] * 40, None, "en", "rare", "en", "en"])
    docs = make_documents(spark, texts).withColumn("lang", languages[col("doc_id")])
    with joins(spark):
        *clean_rows, language_outlier, script_outlier, byte_outlier, entropy_outlier = (
            collect_sorted_by_id(evaluate_quality(docs))
        )
    assert all(row.kept for row in clean_rows)
    assert clean_rows[0].chars_per_token > 4 * clean_rows[-1].chars_per_token
    assert (
        "chars_per_token" in language_outlier.outside
        and language_outlier.outside == script_outlier.outside
    )
    assert (
        "byte_fallback_share" in byte_outlier.outside
        and "token_evenness" in entropy_outlier.outside
    )
    assert not any(
        row.kept or row.base_failed
        for row in (language_outlier, byte_outlier, entropy_outlier)
    )


def test_thresholds_are_inclusive(spark):
    repeated_words = random_words(0, 15) * 2
    texts = [
        random_words(1, 19),
        random_words(1, 20),
        repeated_words + random_words(2, 70),
        repeated_words + random_words(2, 69),
    ]
    rules = QualityRules(bands=(ToleranceBand("byte_fallback_share", 0.0, 0.0, 0.0),))
    rows = collect_sorted_by_id(evaluate_quality(make_documents(spark, texts), rules))
    assert [row.kept for row in rows] == [False, True, True, False]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, ["again"] * 500_000])
    docs = docs.union(docs).withColumns(
        {"lang": lit(None), "kept": lit(1), "script": lit(1)}
    )
    rows = collect_sorted_by_id(
        evaluate_quality(docs.withColumn("doc_id", nullif("doc_id", lit(0))))
    )
    assert rows[::2] == rows[1::2] and all(
        row.base_failed and not row.kept for row in rows
    )
    assert (rows[0].n_words, rows[0].chars_per_token, rows[0].outside) == (0, None, [])
    assert rows[-1].n_repeat_words == 500_000
    assert evaluate_quality(make_documents(spark, [])).collect() == []


def test_retains_high_quality_documents_in_sample_corpus(spark, tables):
    evaluated_df = document_quality(spark, tables).join(
        read_table(spark, tables, "labels"), "doc_id"
    )
    retention_rate = avg(col("kept").cast("int"))
    retention_by_label = dict(
        evaluated_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(retention_rate)
        .collect()
    )
    assert retention_by_label[1] > 0.99 and retention_by_label[0] < 0.6
