"""Test the corpus pipeline on synthetic documents that exercise every filtering stage."""

from __future__ import annotations

import random

import corpus_pipeline
from martwright.llm.tables import TEXT_TABLES
from tests.llm.texts import generate_sentence


def write_tables(spark, data_dir, **tables) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, TEXT_TABLES[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    rng = random.Random(14)
    first, second, third, fourth, benchmark_text, footer = (
        generate_sentence(rng, 120) for _ in range(6)
    )
    halves = generate_sentence(rng, 100), generate_sentence(rng, 100)
    texts = {
        1: f"{first}\n{footer}",
        2: f"Home | About | Contact\n{second}\nSo {footer}",
        3: "Too short.",
        4: " ".join(halves),
        5: "\n".join(halves),
        6: f"{third} {benchmark_text}",
        7: None,
        None: fourth,
    }
    rows = [(doc_id, text, None, "web", None) for doc_id, text in texts.items()]
    data_dir = write_tables(
        spark, tmp_path, documents=rows + rows[:1], benchmark=[(0, benchmark_text)]
    )

    actual = corpus_pipeline.run(spark, data_dir).orderBy("doc_id").collect()
    expected = [(None, fourth), (1, texts[1]), (2, second), (4, texts[4])]
    assert [(row.doc_id, row.text) for row in actual] == expected
    assert all(row.n_chars == len(row.text) and row.source == "web" for row in actual)
    assert all(row.n_tokens == len(row.token_ids) > 100 for row in actual)


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents=[], benchmark=[])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
