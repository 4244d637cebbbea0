"""Compare substring deduplication with brute-force n-gram counts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from martwright.llm import substring_dedup
from martwright.llm.parcels import unpack
from martwright.llm.substring_dedup import add_longest_repeat_length, remove_repeats
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted_by_id,
    generate_words,
    runs,
    split,
)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    passage = generate_words(rng, 120)
    corpus = [apply_random_edits(rng, passage, n_edits) for n_edits in range(8)]
    for length in (34, 35, 36, 70):
        shared = generate_words(rng, length)
        corpus += [
            [*generate_words(rng, 20), f"<{i}", *shared, f"{i}>"] for i in range(2)
        ]
    corpus.append([*(repeated := generate_words(rng, 40)), "between", *repeated])
    corpus.append([*generate_words(rng, 30_000), *passage[:50]])
    return [*map(" ".join, corpus), "\t\n ".join(passage[60:100]), *EDGE_CASE_TEXTS]


@pytest.mark.parametrize("window", [1, 13, 35, 400])
def test_removed_words_match_brute_force(spark, texts, window):
    ngram_counts = Counter(
        ngram for text in texts for ngram in runs(split(text), window)
    )
    for text, row in zip(
        texts, collect_sorted_by_id(remove_repeats(documents(spark, texts), window))
    ):
        words = split(text)
        starts = [
            pos
            for pos, ngram in enumerate(runs(words, window))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {pos + offset for pos in starts for offset in range(window)}
        assert {
            pos for span in row.removed_spans for pos in range(*span)
        } == removed_positions
        assert row.n_removed == len(removed_positions)
        assert split(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert removed_positions or row.text == text


def test_preserves_whitespace_outside_removed_spans(spark):
    docs = documents(spark, ["a\n\nb x y z c\td", "x y z"], ids=[-(2**63), 2**63 - 1])
    assert [row.text for row in collect_sorted_by_id(remove_repeats(docs, 3))] == [
        "a\n\nb c\td",
        "",
    ]


def test_window_length_doubles_until_no_ngram_repeats(spark, texts):
    expected = [0] * len(texts)
    for length in (16, 32, 64, 128, 256):
        ngram_counts = Counter(
            ngram for text in texts for ngram in runs(split(text), length)
        )
        for index, text in enumerate(texts):
            if any(ngram_counts[ngram] > 1 for ngram in runs(split(text), length)):
                expected[index] = length
    actual = collect_sorted_by_id(
        add_longest_repeat_length(documents(spark, texts), shortest=16)
    )
    assert [row.repeat_words for row in actual] == expected


def test_skewed_fingerprint_is_spread_across_buckets():
    bucket_sizes = Counter()
    for doc_id in range(64):
        fingerprints = np.full(1_000, 7, np.uint64)
        packed_batch = substring_dedup._partition_by_fingerprint(
            np.full(1_000, doc_id), np.arange(1_000), fingerprints, 32
        )
        for row in packed_batch.to_pylist():
            bucket_sizes[row["bucket"]] += len(unpack(row["names"]))
    assert bucket_sizes.total() == 64_000 and max(bucket_sizes.values()) < 10_000
