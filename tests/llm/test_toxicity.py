"""Tests for the toxicity classifier, using synthetic texts with harmless placeholder insults."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from scoreyard.llm.convolution import TextCnn, extract_word_features
from scoreyard.llm.convolution_training import (
    CnnConfig,
    fit_text_cnn,
    compute_gradients,
)
from scoreyard.llm.queries import document_toxicity, read_table
from scoreyard.llm.toxicity import (
    ToxicityRecipe,
    calibrate_thresholds,
    fit_toxicity,
    score_toxicity,
)
from scoreyard.operators.shaping import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    get_physical_plan,
    random_words,
    without_broadcasts,
)

SMALL_RECIPE = ToxicityRecipe(network=CnnConfig(bucket_bits=14))


def with_cue(seed, cue):
    words = random_words(seed, 40, n_kinds=300)
    words.insert(random.Random(seed).randrange(41), cue)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    docs = make_documents(
        spark, [with_cue(n, "plain" if n % 4 else "grumble") for n in range(400)]
    )
    return docs, docs.select(
        "doc_id", (col("doc_id") % 4 == 0).cast("int").alias("toxic")
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled, SMALL_RECIPE)


def test_gradients_match_finite_differences():
    texts = pa.array(["a b c d e", "", "b a", "f"])
    labels = np.array([1, 0, 0, 1])
    randn = np.random.default_rng(0).standard_normal
    filters = tuple(randn((width, 3, 2)) / 3 for width in (1, 3))
    biases = (randn(2), randn(2))
    bucket_hashes = np.zeros(256, np.uint64)
    network = TextCnn(
        bucket_hashes, randn((256, 3)), filters, biases, randn(4), randn(1)
    )
    features, offsets = extract_word_features(texts)
    network.owners[network.buckets(features)] = features

    dense_grads, row_indices, row_grads = compute_gradients(
        network, network.encode(features, offsets), labels
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)
    parameters = [
        *filters,
        *network.biases,
        network.weights,
        network.intercept,
        network.embeddings,
    ]
    for param, grad in zip(parameters, [*dense_grads, embedding_grads], strict=True):
        direction, losses = 1e-6 * randn(param.shape), []
        for step in (1, -2, 1):
            param += step * direction
            losses.append(
                -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (grad * direction).sum(), rel=1e-4
        )


def test_wide_filters_learn_word_order():
    labels = np.arange(2400) % 3 == 0
    texts = pa.array(
        map(with_cue, range(2400), np.where(labels, "sour grapes", "grapes sour"))
    )
    network = fit_text_cnn(
        texts[:2000], labels[:2000].astype(int), SMALL_RECIPE.network
    )
    assert ((network.probabilities(texts[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_detects_cue_at_any_position_without_leaking_across_texts(model):
    filler = " ".join(random_words(0, 300_000, n_kinds=300))
    texts = pa.array([f"{filler} GRUMBLE!", filler, "grumble", "", None])
    batch_probs = model.network.probabilities(texts)
    assert (batch_probs > 0.5).tolist() == [True, False, True, False, False]
    individual_probs = [
        model.network.probabilities(texts[n : n + 1])[0] for n in range(len(texts))
    ]
    assert batch_probs == pytest.approx(individual_probs, rel=1e-5)


def test_calibrates_thresholds_per_language(spark):
    cases = [
        ("de", 0.05, 0),
        ("de", 0.2, 1),
        ("fr", 0.7, 0),
        ("fr", 0.95, 1),
        (None, 0.0, 0),
    ]
    rows = [*cases * 3, ("rare", 0.99, 1), ("rare", 0.01, 0)]
    scored_df = create_small_df(spark, rows, "lang string, score double, toxic int")
    assert calibrate_thresholds(scored_df, min_examples=3) == {
        "de": 0.2,
        "fr": 0.72,
        None: 0.2,
    }


def test_training_is_invariant_to_partitioning_duplicates_and_invalid_labels(
    spark, labelled, model
):
    docs, labels = labelled
    invalid_labels = create_small_df(
        spark, [(1, None), (2, 7), (None, 1), (4, 0)], "doc_id long, toxic int"
    )
    with without_broadcasts(spark):
        retrained = fit_toxicity(
            docs.union(docs).repartition(5), labels.union(invalid_labels), SMALL_RECIPE
        )
    assert np.array_equal(retrained.network.embeddings, model.network.embeddings)


@pytest.mark.parametrize("bound", [{"max_examples": 1}, {"max_example_bytes": 300}])
def test_training_sample_respects_size_limits(labelled, bound):
    assert not fit_toxicity(
        *labelled, replace(SMALL_RECIPE, **bound)
    ).network.embeddings.any()


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    docs = make_documents(spark, ["grumble", *EDGE_CASE_TEXTS]).withColumn(
        "score", lit("old")
    )
    docs = docs.union(docs.withColumns({"lang": lit(None), "doc_id": lit(None)}))
    toxic_score = score_toxicity(docs, model).first().score
    boundary_model = replace(model, by_language={"en": 1.1}, threshold=toxic_score)
    scored_df = score_toxicity(docs, boundary_model)
    rows = collect_sorted_by_id(scored_df)
    assert [(row.lang, row.text) for row in rows if row.rejected] == [(None, "grumble")]
    assert len(rows) == 16 and all(0 <= row.score <= 1 for row in rows)
    assert "Exchange" not in get_physical_plan(scored_df)


def test_handles_empty_tables(spark, labelled):
    docs, labels = labelled
    for inputs in [(docs, labels.limit(0)), (docs.limit(0), labels)]:
        model = fit_toxicity(*inputs, SMALL_RECIPE)
        assert score_toxicity(docs, model).filter("rejected").isEmpty()
        assert score_toxicity(docs.limit(0), model).collect() == []


def test_f1_score_on_sample_corpus_holdout(spark, tables):
    held_out_df = document_toxicity(spark, tables).filter("held_out")
    rows = held_out_df.join(read_table(spark, tables, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert 2 * true_positives / sum(row.predicted + row.toxic for row in rows) > 0.8
