"""Tests for benchmark contamination, checked against a brute-force sliding-window search."""

from __future__ import annotations

from contextlib import nullcontext
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, nullif

from scoreyard.llm.contamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    flag_contaminated,
)
from scoreyard.llm.queries import benchmark_contamination, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_words,
    replace_words,
    word_ngrams,
    without_broadcasts,
    words_of,
)


def make_benchmark(spark, items):
    return make_documents(spark, items).select(col("doc_id").alias("item_id"), "text")


def brute_force_overlaps(docs, items, window_size=14, min_matches=11):
    overlaps = set()
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            for start in range(-len(item), len(doc)):
                matches = [
                    0 <= i < len(doc) and doc[i] == word
                    for i, word in enumerate(item, start)
                ]
                max_matches = max(
                    sum(matches[i : i + window_size]) for i in range(len(matches))
                )
                if max_matches >= min(min_matches, len(item)):
                    overlaps.add((doc_id, item_id, start, max_matches))
    return overlaps


@pytest.mark.parametrize("joins", [nullcontext, without_broadcasts])
def test_overlaps_match_brute_force_on_small_vocabulary(spark, joins):
    docs = [random_words(seed, 5 + seed, n_kinds=2) for seed in range(60)]
    items = [
        random_words(100 + n_words, n_words, n_kinds=2)
        for n_words in (7, 10, 11, 14, 30)
    ]
    with joins(spark):
        overlaps_df = find_benchmark_overlaps(
            make_documents(spark, docs), make_benchmark(spark, items)
        )
        actual = set(map(tuple, overlaps_df.drop("text_key").collect()))
    assert len(actual) > 100 and actual == brute_force_overlaps(docs, items)


def test_tolerates_three_substitutions_but_not_four(spark):
    item = random_words(0, 14)
    three_edits, four_edits = (list(combinations(range(14), n)) for n in (3, 4))
    docs = [
        random_words(1, 9) + replace_words(item, positions) + random_words(2, 9)
        for positions in three_edits + four_edits
    ]
    rows = collect_sorted_by_id(
        flag_contaminated(make_documents(spark, docs), make_benchmark(spark, [item]))
    )
    assert [row.contaminated for row in rows] == [True] * len(three_edits) + [
        False
    ] * len(four_edits)


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="no mask fits"):
        SpacedSeeds(masks=("########",))


@pytest.mark.parametrize("joins", [nullcontext, without_broadcasts])
def test_handles_edge_case_rows_and_column_name_collisions(spark, joins):
    item = ["été", *random_words(0, 10)]
    texts = [
        ",\n".join(item).upper(),
        random_words(1, 200_000) + item,
        item,
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents(spark, texts).withColumn("doc_id", nullif("doc_id", lit(2)))
    docs = docs.union(docs.filter("doc_id = 0"))
    docs = docs.withColumns({"contaminated": lit("old"), "text_key": lit("mine")})
    benchmark = make_benchmark(spark, [None, "one", item, item])
    with joins(spark):
        rows = collect_sorted_by_id(flag_contaminated(docs, benchmark.union(benchmark)))
    assert [row.doc_id for row in rows if row.contaminated] == [None, 0, 0, 1]
    assert [row[-2:] for row in rows] == [(2, 2)] * 4 + [(0, None)] * len(
        EDGE_CASE_TEXTS
    )
    assert {row.text_key for row in rows} == {"mine"}


def test_handles_empty_tables(spark):
    texts = [random_words(0, 20)]
    assert (
        flag_contaminated(
            make_documents(spark, []), make_benchmark(spark, texts)
        ).collect()
        == []
    )
    assert (
        flag_contaminated(make_documents(spark, texts), make_benchmark(spark, []))
        .first()
        .n_items
        == 0
    )


def test_flags_sample_documents_that_quote_benchmark_items(spark, tables):
    def find_overlapping_doc_ids(n):
        items = read_table(spark, tables, "benchmark").collect()
        benchmark_ngrams = {
            ngram for row in items for ngram in word_ngrams(words_of(row.text), n)
        }
        docs = read_table(spark, tables, "documents").collect()
        return {
            row.doc_id
            for row in docs
            if benchmark_ngrams & {*word_ngrams(words_of(row.text), n)}
        }

    flagged = benchmark_contamination(spark, tables).filter("contaminated").collect()
    assert (
        set()
        < find_overlapping_doc_ids(11)
        <= {row.doc_id for row in flagged}
        <= find_overlapping_doc_ids(4)
    )
