"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
from contextlib import nullcontext
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, nullif

from scoreyard.llm.components import connected_components
from scoreyard.llm.minhash import ShingleSets, SimilarityConfig
from scoreyard.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)
from scoreyard.llm.queries import near_duplicate_groups, read_table
from scoreyard.operators.shaping import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    split_lowercase_words,
    random_words,
    replace_words,
    word_ngrams,
    without_broadcasts,
)


def reference_connected_components(node_ids, edges):
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(docs, shingle_size):
    words_by_id = {
        row.doc_id: split_lowercase_words(row.text)
        for row in collect_sorted_by_id(docs)
    }
    shingles = {
        n: set(word_ngrams(words, min(shingle_size, len(words)) or 1))
        for n, words in words_by_id.items()
    }

    def meets_jaccard_threshold(left, right):
        n_shared = len(left & right)
        return n_shared and 100 * n_shared >= 80 * (len(left) + len(right) - n_shared)

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    ]
    component_ids = reference_connected_components(shingles, edges)
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n in shingles
    ]


def test_handles_duplicates_transitive_matches_and_threshold_boundary(spark):
    base = random_words(0, 104)
    chain_words = random_words(1, 900)
    long_text = random_words(2, 60_000)
    chain = [chain_words[start : start + 200] for start in range(0, 700, 20)]
    random.Random(0).shuffle(chain)
    texts = [
        base,
        base[:84],
        base[21:],
        "\n".join(base).upper(),
        long_text,
        replace_words(long_text, range(0, 60_000, 100)),
        long_text[:3000] + random_words(3, 3000),
        *("Two words", "two\twords", "words two", "É", "é"),
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents(spark, texts)
    rows = collect_sorted_by_id(near_duplicate_components(docs))
    assert rows == brute_force_near_duplicates(docs, 5)
    assert [row.component_id for row in rows[:14]] == [
        0,
        0,
        2,
        0,
        4,
        4,
        6,
        7,
        7,
        9,
        10,
        11,
        12,
        12,
    ]


@pytest.mark.parametrize("joins", [nullcontext, without_broadcasts])
def test_group_exceeding_block_size_loses_no_edges(spark, joins):
    rng, base = random.Random(0), random_words(0, 150)
    variants = [
        replace_words(base, rng.sample(range(150), n % 9), f"e{n}-") for n in range(300)
    ]
    near_duplicates = [
        replace_words(text, [rng.randrange(150)], "twin") for text in variants[::2]
    ]
    docs = make_documents(spark, variants + near_duplicates + [base] * 250)
    with joins(spark):
        rows = collect_sorted_by_id(
            near_duplicate_components(docs, block_weight=25_000)
        )
    assert rows == brute_force_near_duplicates(docs, 5)
    assert 50 < sum(row.kept for row in rows) < 250


def test_min_matches_bounds_false_negative_rate():
    config = SimilarityConfig(shingle_words=1, miss_probability=0.01)
    pairs = [
        [f"{n}-{k}" for k in range(n_words)]
        for n in range(3000)
        for n_words in (40, 50)
    ]
    signatures = ShingleSets.of(pa.array(map(" ".join, pairs)), 1).signatures(64)
    matches = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(0.8 * 64, abs=0.2)
    assert matches.std() == pytest.approx(np.sqrt(64 * 0.8 * 0.2), abs=0.15)
    assert (matches < config.min_matches).mean() <= 0.01
    binomial_pmf = [
        math.comb(64, k) * 4**k / 5**64
        for k in range(SimilarityConfig().min_matches + 1)
    ]
    assert sum(binomial_pmf[:-1]) <= 1e-6 < sum(binomial_pmf)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = make_documents(
        spark,
        [
            random_words(0, 30),
            random_words(0, 30),
            random_words(0, 30),
            random_words(1, 30),
            None,
        ],
    )
    docs = docs.union(docs.filter("doc_id < 2")).withColumn(
        "doc_id", nullif("doc_id", lit(2))
    )
    docs = docs.withColumns({name: lit("mine") for name in ("kept", "digest", "row")})
    rows = collect_sorted_by_id(near_duplicate_components(docs))
    assert [row.component_id for row in rows] == [None, 0, 0, 0, 0, 3, 4]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        (row.doc_id, row.kept) for row in collect_sorted_by_id(deduplicated_df)
    ] == [(n, "mine") for n in (None, 0, 3, 4)]
    assert near_duplicate_components(make_documents(spark, [])).collect() == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path_nodes = rng.sample(range(500), 500)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, n) for n in range(600, 999)),
        (7, 7),
    ]
    edges += [
        (rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(300)
    ]
    components_df = connected_components(
        create_small_df(spark, [*edges, (1, None)], "a long, b long")
    )
    expected = reference_connected_components(range(1600), edges)
    assert sorted(components_df.collect()) == [
        (n, root) for n, root in expected.items() if n != root
    ]


def test_sample_corpus_groups_match_brute_force(spark, tables):
    expected = brute_force_near_duplicates(read_table(spark, tables, "documents"), 4)
    assert collect_sorted_by_id(near_duplicate_groups(spark, tables)) == expected
