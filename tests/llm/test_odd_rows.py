"""Test the contract shared by all document operators, and queries on edge-case and empty tables."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial

import duckdb
import pytest
from pyspark.sql import functions as F

from martwright.llm import bpe, expected_sql, quality_classifier, quality_rules, queries
from martwright.llm.decontamination import find_leaks
from martwright.llm.language_model import score_texts
from martwright.llm.line_dedup import remove_repeated_lines
from martwright.llm.near_duplicates import with_classes
from martwright.llm.personal_data import find_personal_data
from martwright.llm.substring_dedup import remove_repeats
from martwright.llm.tables import read_table, load_word_vocabulary
from martwright.session import run_concurrently
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_sentence

# The email address is synthetic.
DUPLICATE_TEXT = generate_sentence(random.Random(12), 60) + " Write to a@b.example."
OTHER_TEXT = generate_sentence(random.Random(13), 60)
EDGE_CASE_ROWS = [
    (5, DUPLICATE_TEXT),
    (5, DUPLICATE_TEXT),
    (None, DUPLICATE_TEXT),
    (5, OTHER_TEXT),
    (None, None),
    (-1, ""),
]
# Names that collide with the operators' temporary columns.
EXTRA_COLUMNS = [
    "id",
    "_key",
    "_value",
    "__VALUE",
    "_slice",
    "_kept_lines",
    "doc",
    "line",
    "n",
    "a.b",
]


def _classify(docs):
    labels = docs.selectExpr("doc_id", "int(length(text) % 2) AS quality")
    return quality_classifier.fit(docs, labels).score(docs)


def _encode(docs):
    return bpe.encode(docs, load_word_vocabulary())


def _score(docs):
    return score_texts(docs, training=F.lit(True))


def _find_leaks(docs):
    return find_leaks(
        docs, documents(docs.sparkSession, [OTHER_TEXT]).toDF("item_id", "text")
    )


# Each entry is (operator, output column, predicate on that column, expected matching rows).
OPERATORS = {
    "classifier": (_classify, "score", "score BETWEEN 0 AND 1", EDGE_CASE_ROWS),
    "personal data": (
        find_personal_data,
        "spans",
        "size(spans) = 1",
        EDGE_CASE_ROWS[:3],
    ),
    "near duplicates": (
        with_classes,
        "is_first",
        "is_first",
        [EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[3], EDGE_CASE_ROWS[5]],
    ),
    "lines": (
        remove_repeated_lines,
        "removed_lines",
        "size(removed_lines) = 1",
        EDGE_CASE_ROWS[1:3],
    ),
    "rules": (quality_rules.judge, "kept", "kept", EDGE_CASE_ROWS[:4]),
    "model": (_score, "n_known", "n_known = 64", EDGE_CASE_ROWS[:3]),
    "tokens": (_encode, "token_ids", "size(token_ids) = 0", EDGE_CASE_ROWS[4:]),
    "passages": (remove_repeats, "n_removed", "n_removed = 63", EDGE_CASE_ROWS[:3]),
    "leaks": (_find_leaks, "contaminated", "contaminated", [EDGE_CASE_ROWS[3]]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_ids_duplicates_column_collisions_and_empty_input(
    spark, name
):
    operator, result_column, condition, expected_matches = OPERATORS[name]
    docs = documents(
        spark,
        [text for _, text in EDGE_CASE_ROWS],
        [doc_id for doc_id, _ in EDGE_CASE_ROWS],
    )
    docs = docs.select(
        "*",
        *(F.col("text").alias(column) for column in [*EXTRA_COLUMNS, result_column]),
    )

    def run_operator(df):
        result = operator(df)
        return result.dtypes, result.withColumn("passes", F.expr(condition)).collect()

    (dtypes, actual), empty_result = run_concurrently(
        spark, partial(run_operator, docs), partial(run_operator, docs.limit(0))
    )
    assert empty_result == (dtypes, [])
    assert len({name.lower() for name, _ in dtypes}) == len(dtypes)
    assert {name for name, _ in dtypes if name.startswith("_")} <= set(EXTRA_COLUMNS)
    for column in EXTRA_COLUMNS:
        assert Counter((row.doc_id, row[column]) for row in actual) == Counter(
            EDGE_CASE_ROWS
        )
    assert Counter((row.doc_id, row.doc) for row in actual if row.passes) == Counter(
        expected_matches
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.deduplicated_passages, expected_sql.DEDUPLICATED_PASSAGES),
        (queries.quality_verdicts, expected_sql.TEXT_MEASURES),
    ],
    ids=["passages", "measures"],
)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, query, sql):
    edge_case_docs = documents(spark, EDGE_CASE_TEXTS, range(-len(EDGE_CASE_TEXTS), 0))
    docs = read_table(spark, sample_dir, "documents").unionByName(
        edge_case_docs, allowMissingColumns=True
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        actual = query(spark, str(tmp_path)).select(*expected.columns).collect()
        assert sorted(map(tuple, actual)) == sorted(expected.fetchall())
