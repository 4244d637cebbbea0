"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "\n\n",
    "one",
    "one",
    "  Ünïcödé\u00a0wörds ΟΔΟΣ İ 😀 e\u0301\u2003x\x00y \x1c\x85 漢字。\r\n",
    "x" * 5_000,
    "again " * 200,
]


def documents(spark: SparkSession, texts: Iterable[str | None], ids=None) -> DataFrame:
    """Create a multi-partition documents DataFrame, numbered from 0 unless ids are given."""
    texts = pa.array(texts, pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )


def collect_sorted_by_id(docs: DataFrame) -> list[Row]:
    """Collect a small DataFrame and sort its rows by doc_id, which is assumed to be unique."""
    return sorted(docs.collect(), key=lambda row: row.doc_id)


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5_000
) -> list[str]:
    """Generate random alphabetic words with a long-tailed frequency distribution."""
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return [
        str(int(vocab_size ** rng.random())).translate(digits_to_letters)
        for _ in range(n_words)
    ]


def generate_sentence(rng: random.Random, n_words: int) -> str:
    """Generate a random sentence with the given number of words."""
    return " ".join(generate_words(rng, n_words, 1_000_000)) + "."


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of the words with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + n_deleted] = generate_words(rng, n_inserted)
    return words


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def runs(words: list[str], length: int) -> list[tuple[str, ...]]:
    """Return all word n-grams of the given length."""
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
