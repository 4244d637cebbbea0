"""Test the quality rules on hand-computed cases and the classifier on held-out documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from martwright.llm import quality_classifier, queries
from martwright.llm.quality_rules import QualityRules, judge, add_text_metrics
from martwright.llm.tables import read_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_sentence,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_reports_first_violated_rule_per_line(spark):
    # The boilerplate and spam lines are synthetic.
    expected = {
        "A plain sentence.": None,
        'She asked, "Why?"': None,
        "It ended. Then came a stray word": None,
        "これは文です。": None,
        " \r": None,
        "We read the privacy policy" + " very" * 40 + " slowly.": None,
        "Home | About | Contact": "navigation",
        "Start > Books > Maps.": "navigation",
        "All Rights Reserved.": "boilerplate",
        "buy### now$$$ cheap***.": "symbols",
        "a heading with 3.5 words": "punctuation",
        "WOW!! SO!! GOOD!!": "punctuation",
    }
    lines = documents(spark, list(expected))
    violations = lines.select("text", QualityRules().broken_by(F.col("text")))
    assert dict(violations.collect()) == expected


def test_computes_text_metrics(spark):
    texts = ["a b c x a b c", "a a a a", "a a a", "é$ #\n \n \né$ #\né$ #\r", None, ""]
    actual = collect_sorted_by_id(add_text_metrics(documents(spark, texts)))
    assert [tuple(row)[2:] for row in actual] == [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (3, 3, 0, 0, 0),
        (6, 9, 6, 1, 6),
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]


def test_rejects_documents_on_metrics_or_excessive_removed_text(spark):
    rng = random.Random(6)
    body = generate_sentence(rng, 50)
    menu = "Home | About | Contact\n"
    repeated_sentence = generate_sentence(rng, 10) + " "
    cases = {
        body: (False, True),
        generate_sentence(rng, 49): (True, False),
        menu + body: (False, True),
        " | ".join(generate_sentence(rng, 60).split()) + "\n" + body: (False, False),
        repeated_sentence * 3 + generate_sentence(rng, 30): (False, True),
        repeated_sentence * 3 + generate_sentence(rng, 29): (True, False),
        "\n".join(generate_sentence(rng, 20) for _ in range(5_000)): (False, True),
        None: (True, False),
    }
    actual = collect_sorted_by_id(judge(documents(spark, list(cases))))
    assert [(row.base_failed, row.kept) for row in actual] == list(cases.values())
    assert actual[2].clean_text == body
    assert list(map(tuple, actual[2].removed_lines)) == [
        (0, menu.strip(), "navigation")
    ]


def test_rules_keep_good_samples_and_reject_bad_samples(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    results = queries.quality_verdicts(spark, sample_dir).where("n_words >= 50")
    assert results.join(labels, "doc_id").where("int(kept) != quality").collect() == []


def test_classifier_is_accurate_and_calibrated_on_held_out_rows(
    spark, large_sample_dir
):
    labels = read_table(spark, large_sample_dir, "labels")
    scored = queries.quality_scores(spark, large_sample_dir).where("held_out")
    pdf = scored.join(labels, "doc_id").toPandas()
    assert (pdf.predicted == pdf.quality).groupby(pdf.quality).mean().min() > 0.93
    assert pdf.score.mean() == pytest.approx(pdf.quality.mean(), abs=0.02)
    assert ((pdf.score - pdf.quality) ** 2).mean() < 0.03


def test_classifier_ignores_invalid_labels_duplicates_and_partitioning(spark):
    rng = random.Random(7)
    prose_words = (
        "river valley harvest morning library because through several quietly".split()
    )
    spam_words = "WINNER!! CHEAP!! CLICK!! BONUS!! LIMITED!! OFFER!! JACKPOT!!".split()
    texts = [
        " ".join(rng.choices(words, k=80)) for words in [prose_words, spam_words] * 20
    ]
    docs = documents(
        spark, [*texts, *EDGE_CASE_TEXTS, " ".join(rng.choices(prose_words, k=100_000))]
    )
    labels = [(index, 1 - index % 2) for index in range(36)]
    noisy_labels = [*labels, (None, 1), (36, None), (37, 2), (40, 1), (41, 0), (999, 0)]
    model = quality_classifier.fit(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    noisy_labels_df = spark.createDataFrame(labels + noisy_labels, LABEL_SCHEMA)
    assert (
        quality_classifier.fit(docs.union(docs).repartition(5), noisy_labels_df)
        == model
    )

    actual = collect_sorted_by_id(model.score(docs))
    assert [row.predicted for row in actual[36:40] + actual[-1:]] == [1, 0, 1, 0, 1]
    assert (
        all(0 <= row.score <= 1 for row in actual)
        and actual[40].score == actual[41].score
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, ["a", "b", None])
    model = quality_classifier.fit(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [score] * 3
    )
