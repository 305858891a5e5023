"""Tests for the Kneser-Ney language model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit, nullif

from scoreyard.llm.arrays import mix64
from scoreyard.llm.hash_tables import HashTable, MappedTable, get_shard_ids
from scoreyard.llm.language_model import load_language_model, score_texts
from scoreyard.llm.language_model_training import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    fit_language_model,
)
from scoreyard.llm.ngram_counts import NgramCounts
from scoreyard.llm.queries import document_likelihood, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    split_lowercase_words,
    get_physical_plan,
    word_ngrams,
)

START, END = " start", " end"


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for n in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = [
                0,
                *estimate_discounts(*(counts_of_counts[k] for k in (1, 2, 3, 4))),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.vocabulary = {*self.followers[()], END, " unknown"}
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(self.discount(context, c) for c in word_counts.values()),
            )
            for context, word_counts in self.followers.items()
            if word_counts
        }

    def ngrams(self, text):
        return word_ngrams(
            [*[START] * (self.order - 1), *split_lowercase_words(text), END], self.order
        )

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word) if context else 1 / len(self.vocabulary)
        )
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context].get(word, 0),
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def score(self, text):
        return sum(
            math.log10(self.probability(g[:-1], g[-1])) for g in self.ngrams(text)
        )


def chain_text(seed):
    """Generate text from a second-order Markov chain."""
    rng, states = random.Random(seed), [0, 0]
    for _ in range(rng.randrange(120)):
        states.append(
            (3 * states[-1] + states[-2] % 3 + int(rng.paretovariate(1.1))) % 400
        )
    return " ".join(f"W{state}" for state in states[2:])


@pytest.mark.parametrize(
    ("order", "shard_size"), [(1, 10**6), (2, 5000), (3, 300), (5, 4000)]
)
def test_scores_match_reference_model(spark, order, shard_size):
    train_texts = [*map(chain_text, range(150)), *EDGE_CASE_TEXTS[:5]]
    texts = [
        *train_texts[:10],
        *map(chain_text, range(200, 220)),
        "w1 unseen W2",
        *EDGE_CASE_TEXTS,
    ]
    model = fit_language_model(
        make_documents(spark, train_texts), order, shard_size=shard_size
    )
    rows = collect_sorted_by_id(score_texts(make_documents(spark, texts), model))
    reference = ReferenceNgramModel(train_texts, order)
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-12
    )
    for ngram in reference.ngrams(texts[10])[:9]:
        probabilities = [
            reference.probability(ngram[:-1], word) for word in reference.vocabulary
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_unseen_text_has_lower_perplexity_than_reversed_text(spark):
    model = fit_language_model(
        make_documents(spark, list(map(chain_text, range(1500))))
    )
    text = " ".join(map(chain_text, range(2000, 2020)))
    original_row, reversed_row = collect_sorted_by_id(
        score_texts(make_documents(spark, [text, text.split()[::-1]]), model)
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < original_row.base_score < original_row.score
    assert 10 * original_row.perplexity < reversed_row.perplexity


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 30, 15) == pytest.approx([0.5, 1.1, 2.0])
    assert (
        estimate_discounts(9, 0, 0, 0)
        == estimate_discounts(9, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


def test_saved_model_scores_edge_case_rows_without_shuffle(spark, tmp_path):
    docs = make_documents(spark, ["a b " * 100_000, None])
    docs = docs.withColumn("doc_id", nullif("doc_id", lit(1)))
    docs = docs.union(docs).withColumns({"score": lit("old"), "word": lit("mine")})
    model_dir = str(tmp_path / "a model")
    model = fit_language_model(docs, folder=model_dir)
    assert load_language_model(spark, model_dir) == model
    assert (model.n_texts, model.n_tokens, model.n_types) == (4, 400_004, 3)
    with pytest.raises(FileExistsError):
        fit_language_model(docs, folder=model_dir)
    scored_df = score_texts(docs, model)
    rows = collect_sorted_by_id(scored_df)
    assert [(row.n_tokens, row.n_known) for row in rows[::2]] == [
        (1, 1),
        (200_001, 200_001),
    ]
    assert rows[::2] == rows[1::2] and all(
        row.score < 0 and row.word == "mine" for row in rows
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_handles_empty_tables(spark):
    model = fit_language_model(make_documents(spark, []))
    row = score_texts(make_documents(spark, ["two words"]), model).first()
    assert (row.n_tokens, row.n_known, row.perplexity) == (3, 0, pytest.approx(2))
    assert score_texts(make_documents(spark, []), model).collect() == []


def test_hash_table_lookup_matches_only_stored_hashes(tmp_path):
    table = HashTable(tmp_path.as_uri(), 3)
    hashes = mix64(np.arange(1, 200_001, dtype=np.uint64))
    stored_hashes = np.sort(hashes[:100_000])
    for shard in range(3):
        shard_hashes = stored_hashes[get_shard_ids(stored_hashes, 3) == shard]
        for _ in range(2):
            table.write_shard(
                shard, shard_hashes, [shard_hashes % 7 + 1, shard_hashes >> 20]
            )
    small_values, large_values = MappedTable(table).look_up(hashes)
    assert (
        small_values[:100_000] == hashes[:100_000] % 7 + 1
    ).all() and not small_values[100_000:].any()
    assert (large_values[:100_000] == hashes[:100_000] >> 20).all()
    assert len(list(tmp_path.iterdir())) == 3


def test_remote_hash_table_is_memory_mapped_from_local_spark_copy(spark, tmp_path):
    docs = make_documents(spark, list(map(chain_text, range(5))))
    model = fit_language_model(docs, order=1, folder=f"{tmp_path}/model")
    mount = ("fs.viewfs.mounttable.remote.link./models", (tmp_path / "model").as_uri())
    spark._jsc.hadoopConfiguration().set(*mount)
    remote_table = HashTable(
        f"viewfs://remote/models/{Path(model.ngrams[0].folder).name}", 1
    )
    scored_df = score_texts(docs, replace(model, ngrams=[remote_table]))
    assert collect_sorted_by_id(scored_df) == collect_sorted_by_id(
        score_texts(docs, model)
    )


def test_block_round_trip_preserves_large_ids_and_counts():
    rng = np.random.default_rng(0)
    columns = [rng.integers(0, 1 << bits, 5000, np.uint64) for bits in (39, 3, 50, 1)]
    counts = NgramCounts(columns[:2], columns[2:]).merged()
    restored = NgramCounts.from_blocks(
        counts.to_blocks(7)["columns"].to_pylist(), 2, 2
    ).merged()
    assert np.array_equal(
        [*restored.words, *restored.counts], [*counts.words, *counts.counts]
    )


def test_sample_corpus_scores_match_reference_model(spark, tables):
    texts = [
        row.text for row in collect_sorted_by_id(read_table(spark, tables, "documents"))
    ]
    rows = collect_sorted_by_id(document_likelihood(spark, tables))
    reference = ReferenceNgramModel(
        [text for text, row in zip(texts, rows) if not row.held_out], 3
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-12
    )
