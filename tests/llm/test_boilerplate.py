"""Tests for removing boilerplate lines repeated across a site's pages."""

from __future__ import annotations

from contextlib import nullcontext

import pytest
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    nullif,
    spark_partition_id,
    try_parse_url,
)

from scoreyard.llm.boilerplate import remove_boilerplate_lines
from scoreyard.operators.shaping import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    get_physical_plan,
    without_broadcasts,
)


def make_site_documents(spark, pages):
    rows = [(doc_id, host, text) for doc_id, (host, text) in enumerate(pages)]
    return create_small_df(spark, rows, "doc_id long, source string, text string")


@pytest.mark.parametrize("joins", [nullcontext, without_broadcasts])
def test_detects_boilerplate_per_site(spark, joins):
    cases = [
        ("a", "menu\nfirst\n\n menu\r", "first\n"),
        ("a", "menu\nhalf\n\nsecond", "half\n\nsecond"),
        ("a", "half\n\nmenu", "half\n"),
        ("a", "Menu\nonce\nonce\nonce", "Menu\nonce\nonce\nonce"),
        ("b", "menu\nalone", "menu\nalone"),
        (None, "note", ""),
        (None, "note\nthird", "third"),
        (None, None, None),
    ]
    with joins(spark):
        docs = make_site_documents(spark, [case[:2] for case in cases])
        rows = collect_sorted_by_id(
            remove_boilerplate_lines(docs, max_ratio=0.5, min_pages=2)
        )
    assert [row.text for row in rows] == [case[2] for case in cases]
    assert [row.n_lines for row in rows] == [4, 4, 3, 4, 2, 1, 2, 0]
    assert [row.n_removed_lines for row in rows] == [2, 1, 1, 0, 0, 1, 1, 0]


def test_large_site_spans_partitions_without_python_udfs(spark):
    docs = spark.range(90_000).select(
        col("id").alias("doc_id"),
        format_string("https://big.example/%d", "id").alias("url"),
        format_string("menu\npage %d", "id").alias("text"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with without_broadcasts(spark):
            cleaned_df = remove_boilerplate_lines(
                docs, try_parse_url("url", lit("HOST"))
            )
            partition_totals = (
                cleaned_df.groupBy(spark_partition_id())
                .sum("n_removed_lines")
                .collect()
            )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        len(partition_totals) > 2 and sum(row[1] for row in partition_totals) == 90_000
    )
    assert "Python" not in get_physical_plan(
        cleaned_df
    ) and "Arrow" not in get_physical_plan(cleaned_df)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "\n".join(map(str, range(50_000)))
    docs = make_documents(spark, [long_text, *EDGE_CASE_TEXTS])
    docs = docs.union(docs.filter("doc_id = 0")).withColumn(
        "doc_id", nullif("doc_id", lit(0))
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("site", "kept", "row", "n_lines")}
    )
    rows = collect_sorted_by_id(remove_boilerplate_lines(docs, min_pages=2))
    assert [row.text for row in rows] == ["", "", *EDGE_CASE_TEXTS]
    assert rows[0].n_lines == rows[0].n_removed_lines == 50_000
    assert {(row.site, row.kept, row.row) for row in rows} == {("mine",) * 3}
    assert remove_boilerplate_lines(make_documents(spark, [])).collect() == []
