"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes the Spark session, the previous stage's output and the raw table directory. Every
stage except the last returns the ``documents`` schema with ``n_chars`` recomputed; extra input
columns are dropped. Null ids, null texts and duplicate rows follow the conventions in
:mod:`martwright.llm`, and an empty input produces an empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import bpe, quality_rules
from martwright.llm.corpus import WORD_PATTERN, with_temp_column
from martwright.llm.decontamination import find_leaks
from martwright.llm.line_dedup import remove_repeated_lines
from martwright.llm.near_duplicates import with_classes
from martwright.llm.tables import read_table, load_word_vocabulary
from martwright.scratch import IntermediateTables
from martwright.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest."""
    valid_df = quality_rules.judge(docs).filter("kept")
    return _to_documents(valid_df.withColumn("text", F.col("clean_text")))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left without words."""
    deduped_df, has_words = with_temp_column(
        remove_repeated_lines(docs), F.col("text").rlike(WORD_PATTERN)
    )
    return _to_documents(deduped_df.filter(has_words))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document of each class of near duplicates."""
    return _to_documents(with_classes(docs).filter("is_first"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with an item from the ``benchmark`` table."""
    flagged_df = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return _to_documents(flagged_df.filter("NOT contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add BPE token ids, the token count and a SHA-256 hash of the decoded text."""
    vocabulary = load_word_vocabulary()
    encoded_df = bpe.decode(bpe.encode(_to_documents(docs), vocabulary), vocabulary)
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_cols).drop("decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    intermediates = IntermediateTables(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = intermediates.finish(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded documents"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


def _to_documents(docs: DataFrame) -> DataFrame:
    n_chars = F.length("text").cast("long").alias("n_chars")
    return docs.select("doc_id", "text", "lang", "source", n_chars)


if __name__ == "__main__":
    main()
