"""Convert raw documents into packed training sequences in five stages.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. All stages but the last preserve the input columns, including extra
columns of any name. All columns are nullable, text is never truncated, and empty input produces
empty output. Duplicate rows are retained until the near-deduplication stage. See each operator for
its tie-breaking rules.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from scoreyard.llm.boilerplate import remove_boilerplate_lines
from scoreyard.llm.contamination import flag_contaminated
from scoreyard.llm.frames import pack_row
from scoreyard.llm.memory import limit_native_memory
from scoreyard.llm.near_duplicates import drop_near_duplicates
from scoreyard.llm.packing import assemble_sequences, pack_documents
from scoreyard.llm.queries import TOKENIZER, read_table, train_toxicity_model
from scoreyard.llm.tokens import vocabulary_path
from scoreyard.llm.toxicity import score_toxicity
from scoreyard.operators.shaping import repartition_if_needed
from scoreyard.session import build_session
from scoreyard.storage.scratch import materialize_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. No-op without labels."""
    limit_native_memory(spark)
    model = train_toxicity_model(docs, sf_dir)
    scored = score_toxicity(docs.select(pack_row(), "text", "lang"), model)
    return scored.filter(~col("rejected")).select("row.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and update `n_chars`, keeping documents left empty."""
    cleaned = remove_boilerplate_lines(
        docs.select(pack_row(), "doc_id", "text", "source")
    )
    n_chars = length("text").cast("long")
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return cleaned.select(updated_row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping one lowest-ID row per group and all documents without words."""
    limit_native_memory(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark. Documents without words are always kept."""
    limit_native_memory(spark)
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged = flag_contaminated(docs.select(pack_row(), "doc_id", "text"), benchmark)
    return flagged.filter(~col("contaminated")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return segments of 2048-token sequences. A document without text yields one EOS token."""
    limit_native_memory(spark)
    segments = pack_documents(docs, vocabulary_path(TOKENIZER))
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, repartition_if_needed(docs), sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    segments = run(build_session("corpus pipeline"), args.tables)
    assemble_sequences(segments).write.parquet(args.output)


if __name__ == "__main__":
    main()
