"""Tests for corpus queries against DuckDB SQL, and for the pipeline with injected test cases."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, nullif

import corpus_pipeline
from scoreyard.llm import queries, queries_sql
from scoreyard.storage.scratch import materialize_parquet
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    replace_words,
    words_of,
)

SQL_COLUMNS = {
    queries.documents_without_repeats: queries_sql.PASSAGE_DEDUP_SQL,
    queries.document_quality: queries_sql.BASE_QUALITY_COUNTS,
    queries.documents_without_boilerplate: queries_sql.TEXTS_WITHOUT_BOILERPLATE,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.document_likelihood: queries_sql.UNIGRAM_SCORES,
}
FIRST_ADDED_DOC_ID = 1_000_000


def write_corpus(output_dir, tables, texts, keep_documents=True):
    """Write the sample corpus with `texts` appended as documents with null language and source."""
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(f"{tables}/{name}.parquet")
        if name == "documents":
            new_rows = [
                {"doc_id": FIRST_ADDED_DOC_ID + n, "text": text}
                for n, text in enumerate(texts)
            ]
            base_table = table if keep_documents else table[:0]
            table = pa.concat_tables(
                [base_table, pa.Table.from_pylist(new_rows, table.schema)]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("query", SQL_COLUMNS)
def test_query_columns_match_reference_sql(spark, tables, tmp_path, query):
    corpus_dir = write_corpus(tmp_path, tables, EDGE_CASE_TEXTS * 2)
    expected = run_sql(corpus_dir, SQL_COLUMNS[query])
    assert_same_rows(
        query(spark, corpus_dir).select(*expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize(
    "query",
    [
        *SQL_COLUMNS,
        queries.benchmark_contamination,
        queries.document_toxicity,
        queries.packed_documents,
        queries.document_shards,
    ],
)
@pytest.mark.parametrize("texts", [[], [None]], ids=["no rows", "one null text"])
def test_query_handles_empty_corpus_and_null_text(
    spark, tables, tmp_path, query, texts
):
    corpus_dir = write_corpus(tmp_path, tables, texts, keep_documents=False)
    assert len(query(spark, corpus_dir).collect()) == len(texts)


def test_each_stage_removes_only_targeted_cases(spark, tables, tmp_path):
    benchmark_words = words_of(
        pq.read_table(f"{tables}/benchmark.parquet")["text"][0].as_py()
    )
    # Synthetic cases: toxic text, near-duplicates, an edited benchmark item and pages sharing a menu.
    cases = [
        random_words(0, 80) + "you stupid idiot".split(),
        random_words(1, 200),
        replace_words(random_words(1, 200), [100]),
        random_words(2, 50)
        + replace_words(benchmark_words, range(0, len(benchmark_words), 7)),
    ]
    pages = [f"Home\n{' '.join(random_words(seed, 30))}" for seed in range(3, 9)]
    corpus_dir = write_corpus(
        tmp_path, tables, [*map(" ".join, cases), *pages, *EDGE_CASE_TEXTS]
    )
    docs = queries.read_table(spark, corpus_dir, "documents")
    expected_dtypes = docs.dtypes
    removed_after_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_parquet(stage(spark, docs, corpus_dir))
        assert docs.dtypes == expected_dtypes
        remaining = {row.doc_id - FIRST_ADDED_DOC_ID: row for row in docs.collect()}
        removed_after_stage.append(
            [n for n in range(10 + len(EDGE_CASE_TEXTS)) if n not in remaining]
        )
    assert removed_after_stage == [[0], [0], [0, 2], [0, 2, 3]]
    assert (remaining[4].text, remaining[4].n_chars) == (
        pages[0][5:],
        len(pages[0]) - 5,
    )
    chunks = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {chunk.doc_id - FIRST_ADDED_DOC_ID for chunk in chunks} == set(remaining)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tables, name, stage
):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, random_words(0, 100_000)])
    extra_columns = (
        "row",
        "score",
        "rejected",
        "n_lines",
        "kept",
        "contaminated",
        "length",
    )
    docs = docs.union(docs).withColumns(
        {
            "doc_id": nullif("doc_id", lit(0)) + FIRST_ADDED_DOC_ID,
            **{column: lit(None).cast("string") for column in ("lang", "source")},
            **{column: lit("mine") for column in extra_columns},
        }
    )
    result = stage(spark, docs, tables)
    if name == "packing":
        assert result.filter("start = 0").count() == 16
    else:
        assert result.columns == docs.columns
        expected_count = 9 if name == "near_dedup" else 16
        assert (
            result.select(*extra_columns).collect()
            == [("mine",) * len(extra_columns)] * expected_count
        )


def test_pipeline_handles_empty_corpus(spark, tables, tmp_path):
    corpus_dir = write_corpus(tmp_path, tables, [], keep_documents=False)
    corpus_pipeline.main([corpus_dir, f"{corpus_dir}/sequences"])
    assert spark.read.parquet(f"{corpus_dir}/sequences").collect() == []
