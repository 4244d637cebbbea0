"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random

import pytest

from martwright.llm.line_dedup import remove_repeated_lines
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted_by_id,
    generate_words,
    split,
)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    lines = [generate_words(rng, rng.randrange(9), 12) for _ in range(300)]
    for length, cluster_size, edit_limit in [
        (5, 10, 2),
        (10, 20, 3),
        (40, 300, 9),
        (3_000, 4, 900),
    ]:
        original = generate_words(rng, length)
        lines += [
            apply_random_edits(rng, original, rng.randrange(edit_limit))
            for _ in range(cluster_size)
        ]
    rng.shuffle(lines)
    rendered_lines = [
        rng.choice([" ", "  ", "\t", " \v\f\r"]).join(line) for line in lines
    ]
    return [
        "\n".join(rendered_lines[start : start + 7])
        for start in range(0, len(rendered_lines), 7)
    ] + EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    ("threshold", "counter_bits"), [(0.8, 20), (0.8, 2), (0.5, 10), (1, 10)]
)
def test_removed_lines_match_brute_force(spark, texts, threshold, counter_bits):
    actual = collect_sorted_by_id(
        remove_repeated_lines(documents(spark, texts), threshold, counter_bits)
    )
    seen_word_sets: list[set[str]] = []
    for text, row in zip(texts, actual, strict=True):
        lines, expected_removed = (text or "").split("\n"), []
        for line_number, line in enumerate(lines):
            if words := set(split(line)):
                if any(
                    len(words & other) / len(words | other) >= threshold
                    for other in seen_word_sets
                ):
                    expected_removed.append(line_number)
                seen_word_sets.append(words)
        assert row.removed_lines == expected_removed
        expected_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in expected_removed
        )
        assert row.text == (text and expected_text)


def test_removes_later_near_duplicates_of_removed_lines(spark):
    docs_df = documents(
        spark, ["a b c d e f\nx", "a b c d", "\ne d c b a\n"], ids=[30, -10, 20]
    )
    actual = collect_sorted_by_id(remove_repeated_lines(docs_df, counter_bits=8))
    assert [row.text for row in actual] == ["a b c d", "\n", "x"]
