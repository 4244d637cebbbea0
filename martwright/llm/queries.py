"""Queries that run each text operator on its full input table, hashing long outputs."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import bpe, chat, quality_classifier, quality_rules
from martwright.llm.corpus import split_words, text_or_empty, with_temp_column
from martwright.llm.decontamination import find_leaks
from martwright.llm.language_model import score_texts
from martwright.llm.line_dedup import remove_repeated_lines
from martwright.llm.near_duplicates import with_classes
from martwright.llm.personal_data import LEARNED_KIND, SEED_REGEXES, find_personal_data
from martwright.llm.substring_dedup import remove_repeats
from martwright.llm.tables import read_table, load_word_vocabulary
from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a quality classifier trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored_df = quality_classifier.fit(docs, train_labels).score(docs)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans: addresses, card and phone numbers, and similar IDs."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    seed_spans = F.filter("spans", lambda span: span["kind"] != LEARNED_KIND)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in SEED_REGEXES),
        F.sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates, and how many documents are similar to it."""
    clustered_df = with_classes(read_table(spark, data_dir, "documents"))
    return clustered_df.select("doc_id", "class_id", "n_links")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    deduped_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.selectExpr(
        "doc_id", "bigint(size(removed_lines)) AS n_removed", "text"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, line removal statistics and quality flags."""
    return quality_rules.judge(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "lost_share",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    is_held_out = _in_fold(2, of=7)
    return score_texts(
        read_table(spark, data_dir, "documents"), training=~is_held_out
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""

    @F.arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        id_arrays = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
        return pa.array([sha256(ids).hexdigest() for ids in id_arrays], pa.string())

    vocabulary = load_word_vocabulary()
    encoded_df = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts from substring deduplication and a digest of the remaining words."""
    deduped_df = remove_repeats(read_table(spark, data_dir, "documents"), window=35)
    deduped_df, remaining_words = with_temp_column(
        deduped_df, split_words(text_or_empty())
    )
    return deduped_df.select(
        "doc_id",
        (F.size(remaining_words) + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join(remaining_words, " "), 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and its closest matching benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "get(leaks, 0).item_id AS item_id",
        "coalesce(get(leaks, 0).similarity, 0) AS similarity",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Return digests of each conversation's turns and of the text included in the training loss.

    Both are parsed back from the formatted training examples. ``formatted_chars`` is the total
    length of the conversation's examples.
    """
    examples_df = chat.expand_replies(turns, keep_unanswered=True).select(
        "conv_id",
        F.when(F.col("is_whole"), chat.parse_turns("text")).alias("turns"),
        F.struct("n_turns", chat.extract_trained_text().alias("text")).alias("reply"),
        F.length("text").alias("n_chars"),
    )
    conversations_df = examples_df.groupBy("conv_id").agg(
        F.first("turns", ignorenulls=True).alias("turns"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
            "trained"
        ),
        F.sum("n_chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return conversations_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
