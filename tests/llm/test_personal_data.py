"""Test PII detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

from martwright.llm.personal_data import (
    LEARNED_KIND,
    BootstrapConfig,
    find_personal_data,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_sorted_by_id


def find_reference_seeds(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(digit) for digit in re.sub("[^0-9]", "", value)]

    def is_luhn_valid(value):
        weighted = (
            digit * (1 + pos % 2)
            for pos, digit in enumerate(extract_digits(value)[::-1])
        )
        return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 8 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_learned_spans(spark, texts, **options) -> dict[str, str]:
    rows = find_personal_data(
        documents(spark, texts), BootstrapConfig(**options)
    ).collect()
    return {
        row.text[span.start : span.end]: span.resembles
        for row in rows
        for span in row.spans
        if span.kind == LEARNED_KIND
    }


def test_seeds_match_reference_regexes(spark):
    fragments = [
        "a@b.example",
        "10.0.255.7",
        "256.1.1.1",
        "0001.2.3.04",
        "4111 1111-1111 1111",
    ]
    fragments += ["+1 (555) 010-0199", "+12", "😀", "é", "x", "7", *"@._%+-  \n"]
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(fragments, k=12)) for _ in range(1_500)
    ] + EDGE_CASE_TEXTS
    for text, row in zip(
        texts, collect_sorted_by_id(find_personal_data(documents(spark, texts)))
    ):
        seeds = [tuple(span)[:3] for span in row.spans if span.kind != LEARNED_KIND]
        assert seeds == find_reference_seeds(text or ""), text


def test_handles_long_repetitive_input_and_many_matches(spark):
    texts = ["7" * 300_000, "1 " * 100_000, "a" * 300_000 + " @", "a@" + "b." * 100_000]
    texts += ["+1" + "-" * 300_000, "at 10.0.0.1, " * 20_000]
    actual = collect_sorted_by_id(find_personal_data(documents(spark, texts)))
    assert [len(row.spans) for row in actual] == [0, 0, 0, 1, 0, 20_000]


def test_bootstrapping_learns_new_patterns_from_learned_values(spark):
    texts = [f"Please ring +1 555 010 {1000 + n} soon." for n in range(30)]
    texts += [f"Or ring 555-01{n}0. My pager: 555-01{n}0." for n in range(8)]
    texts += ["His pager: PG-77Q1!", "PG-77Q1 again", "Order 555-9999 shipped in 2024."]
    expected_first_pass = {f"555-01{n}0": "phone" for n in range(8)}
    assert find_learned_spans(spark, texts, passes=1) == expected_first_pass
    assert find_learned_spans(spark, texts) == expected_first_pass | {
        "PG-77Q1": "phone"
    }


def test_ignores_ambiguous_contexts_and_duplicate_evidence(spark):
    texts = [f"see 10.0.0.{n}, see u{n}@mail.example" for n in range(20)]
    texts += ["ring +1 555 010 1000"] * 50 + ["see AB-12345", "ring CD-12345"]
    assert find_learned_spans(spark, texts) == {}
