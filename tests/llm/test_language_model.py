"""Test the automaton's scores against a dictionary-based implementation of the smoothing formula."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martwright.llm.language_model import score_texts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_words,
)


class ReferenceModel:
    """Reference n-gram model with recursive Witten-Bell interpolation."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for offset in range(order):
                    self.after[history[offset:]][token] += 1
        self.totals = Counter(
            {history: counts.total() for history, counts in self.after.items()}
        )

    def steps(self, text):
        tokens = (
            ["start"] * (self.order - 1)
            + (text or "").encode().lower().split()
            + ["end"]
        )
        for i in range(self.order - 1, len(tokens)):
            yield tuple(tokens[i - self.order + 1 : i]), tokens[i]

    def probability(self, history, token):
        counts = self.after[history]
        total = self.totals[history]
        if not history:
            return (counts[token] + 1) / (total + len(counts) + 1)
        lower_order_prob = self.probability(history[1:], token)
        return (
            (counts[token] + len(counts) * lower_order_prob) / (total + len(counts))
            if counts
            else lower_order_prob
        )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    lengths = [*range(30), 127, 128, 129, 5_000, 20_000]
    texts = [" ".join(generate_words(rng, length, 60)) for length in lengths]
    texts += [*EDGE_CASE_TEXTS, "ONE B c", *EDGE_CASE_TEXTS]
    model = ReferenceModel(
        [text for index, text in enumerate(texts) if index % 3], order
    )

    scored_df = score_texts(documents(spark, texts), F.col("doc_id") % 3 > 0, order)
    for text, row in zip(texts, collect_sorted_by_id(scored_df), strict=True):
        ngrams = list(model.steps(text))
        assert row.n_tokens == len(ngrams)
        assert row.n_known == sum(token in model.after[()] for _, token in ngrams)
        assert row.train_tokens == model.totals[()]
        unigram_score = sum(
            math.log10(model.probability((), token)) for _, token in ngrams
        )
        assert row.base_score == pytest.approx(unigram_score)
        assert row.score == pytest.approx(
            sum(math.log10(model.probability(*ngram)) for ngram in ngrams)
        )


def test_fluent_held_out_text_scores_higher_than_shuffled_text(spark):
    texts = ["the cat sat on the mat", "mat the on sat cat the"]
    texts += ["the cat sat down", "a dog sat on the mat", "on the mat the cat slept"]
    fluent, shuffled, *_ = collect_sorted_by_id(
        score_texts(documents(spark, texts), F.col("doc_id") > 1)
    )
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert fluent.score > fluent.base_score > shuffled.score


def test_scores_are_zero_without_training_rows(spark):
    scored_df = score_texts(
        documents(spark, ["a b", None]), F.lit(None).cast("boolean")
    )
    actual = collect_sorted_by_id(scored_df.drop("text"))
    assert [tuple(row) for row in actual] == [
        (0, 3, 0, 0.0, 0.0, 0),
        (1, 1, 0, 0.0, 0.0, 0),
    ]
