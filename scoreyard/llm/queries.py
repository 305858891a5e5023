"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    md5,
    octet_length,
    sha2,
    unhex,
)

from scoreyard.llm.boilerplate import remove_boilerplate_lines
from scoreyard.llm.contamination import flag_contaminated
from scoreyard.llm.language_model import score_texts
from scoreyard.llm.language_model_training import fit_language_model
from scoreyard.llm.main_text import extract_main_text
from scoreyard.llm.minhash import SimilarityConfig
from scoreyard.llm.near_duplicates import near_duplicate_components
from scoreyard.llm.packing import (
    count_groups,
    chunk_documents,
    assign_chunks_to_sequences,
)
from scoreyard.llm.passages import remove_repeated_passages
from scoreyard.llm.quality import evaluate_quality
from scoreyard.llm.sharding import assign_shards, build_group_edges
from scoreyard.llm.tokens import vocabulary_path
from scoreyard.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from scoreyard.operators.shaping import repartition_if_needed
from scoreyard.sources.warehouse import table_path
from scoreyard.storage.scratch import materialize_parquet

TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(tables, name))


def extract_page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = repartition_if_needed(read_table(spark, tables, "pages"))
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Remove duplicate 35-word passages and return a digest of each document's remaining text."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents that overlap the benchmark and count the items that each one matches."""
    flagged = flag_contaminated(
        _read_documents(spark, tables), read_table(spark, tables, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_items", "first_item_id")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's repetition counts, tokeniser fertility and quality filter result."""
    evaluated = evaluate_quality(_read_documents(spark, tables))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    leading_cols = ("doc_id", *count_cols, "base_failed", "kept")
    return evaluated.select(*leading_cols, *evaluated.drop(*leading_cols).columns)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity score, predicted class at 0.3 and per-language reject flag."""
    docs = _read_documents(spark, tables)
    return score_toxicity(docs, train_toxicity_model(docs, tables)).select(
        "doc_id",
        _has_held_out_label().alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def train_toxicity_model(docs: DataFrame, tables: str) -> ToxicityModel:
    """Train a toxicity model on 75% of the labels, holding out the rest for testing."""
    labels = read_table(docs.sparkSession, tables, "labels")
    return fit_toxicity(docs, labels.filter(~_has_held_out_label()))


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Remove lines that appear in more than 1% of the documents from the same source."""
    cleaned = remove_boilerplate_lines(
        read_table(spark, tables, "documents"), host="source"
    )
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_removed_lines")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    docs = _read_documents(spark, tables)
    chunks = chunk_documents(docs, vocabulary_path(TOKENIZER)).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_chunks_to_sequences(chunks, count_groups(docs))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of their 4-word shingles."""
    return near_duplicate_components(
        _read_documents(spark, tables), SimilarityConfig(shingle_words=4)
    )


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 90% of the documents."""
    docs = _read_documents(spark, tables)
    held_out = _fold_index(10) == 0
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    text = coalesce(col("text").cast("string"), lit(""))
    doc_sizes = materialize_parquet(
        read_table(spark, tables, "documents").select(
            "doc_id",
            (octet_length(text).cast("long") + 16).alias("size"),
            crc32(text).alias("text_crc32"),
            lit("bytes").alias("law"),
            unhex(md5(text)).alias("digest"),
        )
    )
    assignments = assign_shards(
        doc_sizes.drop("digest"), build_group_edges(doc_sizes, "digest"), n_shards=40
    )
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def _has_held_out_label() -> Column:
    return _fold_index(4) == 2


def _fold_index(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, tables, "documents"))
