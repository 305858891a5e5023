"""Tests for passage deduplication against brute-force n-gram counting."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, nullif

from scoreyard.llm.passages import locate_phrases, remove_repeated_passages
from scoreyard.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    get_physical_plan,
    random_words,
    word_ngrams,
    words_of,
)


def find_duplicate_positions(texts, width):
    ngrams_by_doc = [word_ngrams(words_of(text), width) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(width)
        }
        for ngrams in ngrams_by_doc
    ]


def assert_matches_reference(docs, width, shard_bytes):
    texts = [row.text for row in collect_sorted_by_id(docs)]
    rows = collect_sorted_by_id(remove_repeated_passages(docs, width, shard_bytes))
    for row, text, duplicate_positions in zip(
        rows, texts, find_duplicate_positions(texts, width), strict=True
    ):
        words = words_of(text)
        assert row.text == " ".join(
            word for n, word in enumerate(words) if n not in duplicate_positions
        )
        assert (row.n_words, row.n_removed) == (len(words), len(duplicate_positions))
        assert [n for span in row.removed for n in range(*span)] == sorted(
            duplicate_positions
        )
    return rows


@pytest.mark.parametrize("shard_bytes", [500, 1 << 20])
def test_removes_only_duplicate_passages_meeting_min_length(spark, shard_bytes):
    passage = random_words(0, 60)
    short_passage = random_words(1, 34)
    texts = [
        random_words(2, 20) + passage + random_words(3, 20),
        "\n\t".join(passage[:35]),
        passage[25:] + random_words(4, 5),
        [word.upper() for word in passage],
        short_passage + ["a"],
        short_passage + ["b"],
        random_words(5, 40) + ["between"] + random_words(5, 40),
        ["again"] * 35,
        ["anew"] * 36,
        ["tick", "tock"] * 3000,
        random_words(6, 60)[:30],
        random_words(6, 60)[30:],
        random_words(6, 60),
        random_words(7, 50_000) + passage[10:50],
        *EDGE_CASE_TEXTS,
    ]
    rows = assert_matches_reference(make_documents(spark, texts), 35, shard_bytes)
    n_removed = [row.n_removed for row in rows[:14]]
    assert n_removed == [60, 35, 35, 0, 0, 0, 80, 0, 36, 6000, 0, 0, 0, 40]


@pytest.mark.parametrize(("width", "n_kinds"), [(2, 90), (5, 6), (13, 2)])
def test_removes_frequent_random_duplicates(spark, width, n_kinds):
    texts = [
        random_words(seed, random.Random(seed).randrange(80), n_kinds)
        for seed in range(120)
    ]
    assert_matches_reference(make_documents(spark, texts), width, shard_bytes=2000)


def test_removes_passage_shared_by_one_third_of_documents(spark):
    passages = [random_words(n if n % 3 else 0, 40) for n in range(900)]
    texts = [
        random_words(n, 3, 4) + passage + random_words(900 + n, 3, 4)
        for n, passage in enumerate(passages)
    ]
    assert_matches_reference(make_documents(spark, texts), 35, shard_bytes=100)


@pytest.mark.parametrize("automaton_bytes", [1, 1000])
def test_phrase_matching_respects_word_and_document_boundaries(
    monkeypatch, automaton_bytes
):
    monkeypatch.setattr("scoreyard.llm.passages._AUTOMATON_BYTES", automaton_bytes)
    words = Words.of(pa.array(["xa b", "a\nb a", "b a bc", "é b"]))
    match_mask = locate_phrases(words, pa.array(["a b", "é b"], pa.binary()), 2)
    assert match_mask.nonzero()[0].tolist() == [2, 8]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = make_documents(
        spark, [random_words(0, 40), random_words(1, 40), random_words(2, 40)]
    )
    docs = docs.union(docs.filter("doc_id = 0")).withColumn(
        "doc_id", nullif("doc_id", lit(2))
    )
    extra_columns = {"shard": lit("mine"), "row": lit(1.5), "n_words": lit("old")}
    rows = collect_sorted_by_id(
        remove_repeated_passages(docs.withColumns(extra_columns))
    )
    assert [(row.doc_id, row.n_removed) for row in rows] == [
        (None, 0),
        (0, 40),
        (0, 40),
        (1, 0),
    ]
    assert {(row.shard, row.row, row.n_words) for row in rows} == {("mine", 1.5, 40)}
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_documents_are_shuffled_once(spark, tables):
    result = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    result.collect()
    assert get_physical_plan(result).count("FileScan") == 2
