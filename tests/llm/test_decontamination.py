"""Test leak detection against brute-force alignment of every document with every benchmark item."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    find_alignment_end,
    find_alignment_start,
)
from martwright.llm.decontamination import LeakDetectionConfig, find_leaks
from martwright.llm.tables import TEXT_TABLES
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted_by_id,
    generate_words,
)


def reference_alignment_score(item, passage) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal_score = scores[i][j] + (
                MATCH if item_word == passage_word else -MISMATCH
            )
            scores[i + 1][j + 1] = max(
                0, diagonal_score, scores[i][j + 1] - GAP, scores[i + 1][j] - GAP
            )
    return max(map(max, scores))


def benchmark(spark, rows):
    return spark.createDataFrame(rows, TEXT_TABLES["benchmark"])


def verify_and_count_leaks(spark, docs, items) -> list[int]:
    """Assert that detected leaks match brute-force alignment and return the count per document."""
    benchmark_df = benchmark(spark, list(enumerate(map(" ".join, items))))
    actual = collect_sorted_by_id(
        find_leaks(documents(spark, map(" ".join, docs)), benchmark_df)
    )
    for words, row in zip(map(np.array, docs), actual, strict=True):
        expected = []
        for item_id, item in enumerate(map(np.array, items)):
            score, item_end, end = find_alignment_end(item, words)
            if score >= LeakDetectionConfig().needed_score(len(item)):
                start = find_alignment_start(item, words, item_end, end)
                expected.append((item_id, score / (MATCH * len(item)), start, end))
        assert list(map(tuple, row.leaks)) == sorted(
            expected, key=lambda leak: -leak[1]
        )
        assert row.contaminated == bool(expected)
    return [len(row.leaks) for row in actual]


@given(*[st.lists(st.integers(0, 3), max_size=15).map(np.array)] * 2)
def test_alignment_score_matches_reference(item, passage):
    score, item_end, end = find_alignment_end(item, passage)
    start = find_alignment_start(item, passage, item_end, end)
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_seeded_search_matches_brute_force_alignment(spark):
    rng = random.Random(11)
    items = [generate_words(rng, length, 10**6) for length in (15, 20, 40, 60, 200)]
    docs = [generate_words(rng, 300, 10**6) for _ in range(40)]
    for item in items * 3:
        for edit_rate in (0, 0.1, 0.2, 0.3, 0.9):
            edited_item = apply_random_edits(rng, item, int(edit_rate * len(item)))
            docs.append(
                [*generate_words(rng, 40), *edited_item, *generate_words(rng, 40)]
            )
    docs += [items[4][70:130], items[3][:12]]
    docs.append([*generate_words(rng, 50_000), *items[0], *items[2]])

    benchmark_df = benchmark(spark, list(enumerate(map(" ".join, items))))
    actual = collect_sorted_by_id(
        find_leaks(documents(spark, map(" ".join, docs)), benchmark_df)
    )
    for words, row in zip(docs, actual, strict=True):
        expected = {}
        for item_id, item in enumerate(items):
            score, *_ = find_alignment_end(np.array(item), np.array(words))
            if score >= LeakDetectionConfig().needed_score(len(item)):
                expected[item_id] = score / (MATCH * len(item))
        assert {leak.item_id: leak.similarity for leak in row.leaks} == expected
        assert row.contaminated == bool(expected)
    assert sum(row.contaminated for row in actual) > 55


@pytest.mark.parametrize("n_items", [17, 150])
def test_detects_passage_shared_by_many_items(spark, n_items):
    rng = random.Random(12)
    passage = generate_words(rng, 50, 10**6)
    items = [[*passage, *generate_words(rng, 8, 10**6)] for _ in range(n_items)]
    variants = [
        passage,
        apply_random_edits(rng, passage, 10),
        passage[20:33],
        items[3],
        passage[:6],
        [],
    ]
    docs = [
        [*generate_words(rng, 40), *variant, *generate_words(rng, 40)]
        for variant in variants
    ]
    assert verify_and_count_leaks(spark, docs, items) == [n_items] * 4 + [0, 0]


def test_reports_leak_for_each_id_of_duplicate_item(spark):
    item = generate_words(random.Random(13), 60, 10**6)
    docs = [item[start : start + 13] for start in range(48)]
    assert verify_and_count_leaks(spark, docs, [item] * 20) == [20] * 48


def test_detects_shared_passage_of_common_words(spark):
    rng = random.Random(14)
    passage = generate_words(rng, 50, 20)
    items = [[*passage, *generate_words(rng, 8, 10**6)] for _ in range(17)]
    docs = [passage[start : start + 13] for start in range(38)] + [passage * 200]
    assert verify_and_count_leaks(spark, docs, items) == [17] * 39


def test_detects_run_of_repeated_common_word(spark):
    rng = random.Random(15)
    item = [*generate_words(rng, 10, 10**6), *["again"] * 40]
    docs = [[*generate_words(rng, 200), *["again"] * count] for count in (5, 13, 2_000)]
    assert verify_and_count_leaks(spark, docs, [item]) == [0, 1, 1]


def test_detects_frequent_item_ignoring_case_and_punctuation(spark):
    # The quiz questions are synthetic.
    question = "Which river runs through the old town of Éze"
    rows = [
        (1, question),
        (1, question),
        (None, "Name three moons"),
        (2, None),
        (3, "one"),
    ]
    variants = [
        f"Quiz {n}: WHICH river—runs “through” the old\ntown, of éze?!"
        for n in range(300)
    ]
    texts = [*variants, "So name three moons", *EDGE_CASE_TEXTS]
    actual = collect_sorted_by_id(
        find_leaks(documents(spark, texts), benchmark(spark, rows))
    )
    expected = (
        [[(1, 1.0, 2, 11)]] * 300 + [[(None, 1.0, 1, 4)]] + [[]] * len(EDGE_CASE_TEXTS)
    )
    assert [list(map(tuple, row.leaks)) for row in actual] == expected


def test_empty_benchmark_yields_no_leaks(spark):
    (row,) = find_leaks(documents(spark, ["a b c d"]), benchmark(spark, [])).collect()
    assert not row.contaminated and row.leaks == []
