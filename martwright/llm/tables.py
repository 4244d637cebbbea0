"""Schemas and loaders for the raw text tables and the tokenizer vocabulary."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martwright.llm.bpe import Vocabulary
from martwright.session import apply_default_settings

TEXT_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return (
        apply_default_settings(spark)
        .read.schema(TEXT_TABLES[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercase BPE vocabulary with end-of-word markers.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
