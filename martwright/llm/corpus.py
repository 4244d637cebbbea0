"""Assign unique keys to documents and join results back while preserving their other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.evaluation import eval_once
from martwright.llm.prefilter import might_contain
from martwright.operators.ordering import with_global_row_number
from martwright.session import apply_default_settings

# In Java regexes, whitespace is the space and the five control characters from tab to carriage return.
WORD_PATTERN = r"\S+"


class Corpus:
    """Documents with a unique join key, used to attach per-document results after a shuffle.

    The key is ``doc_id`` if that column is unique and non-null. Otherwise it is the global row
    number ordered by ``doc_id``, nulls last, with ties broken by a hash of the text.
    """

    def __init__(self, docs: DataFrame):
        self.spark = apply_default_settings(docs.sparkSession)
        self.size, n_distinct_ids = docs.agg(
            F.count("*"), F.count_distinct("doc_id")
        ).first()
        self._key = unique_column_name(docs, "key")
        if self.size == n_distinct_ids:
            self._docs = docs.withColumn(self._key, F.col("doc_id").cast("long"))
        else:
            nested = docs.select(
                F.struct("*").alias("doc"),
                F.monotonically_increasing_id().alias("arrival"),
            )
            sort_keys = [
                F.asc_nulls_last("doc.doc_id"),
                F.xxhash64("doc.text"),
                "arrival",
            ]
            numbered = with_global_row_number(nested, sort_keys, "position")
            self._docs = numbered.select("doc.*", F.col("position").alias(self._key))

    def texts(self, *extra_cols: Column) -> DataFrame:
        """Select the key as ``id``, a non-null ``text``, and any extra columns."""
        return self._docs.select(
            F.col(self._key).alias("id"), text_or_empty().alias("text"), *extra_cols
        )

    def with_texts(self, df: DataFrame) -> DataFrame:
        """Join ``text`` onto a materialized DataFrame that references documents by ``id``."""
        return df.join(self.texts().filter(might_contain(df, "id")), "id")

    def n_bytes(self) -> int:
        """Return the total size of all texts in UTF-8 bytes."""
        return self._docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def with_findings(self, results: DataFrame) -> DataFrame:
        """Left-join ``results``, which must have at most one row per ``id``, onto the documents."""
        keyed_results = results.withColumnRenamed("id", self._key)
        docs = self._docs.drop(*results.drop("id").columns)
        return docs.join(keyed_results, self._key, "left").drop(self._key)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into whitespace-delimited words, without normalizing them."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_temp_column(df: DataFrame, expr: Column) -> tuple[DataFrame, Column]:
    """Evaluate an expensive expression once per row. Return the DataFrame and the column to drop."""
    name = unique_column_name(df, "value")
    return df.select("*", eval_once(expr).alias(name)), F.col(name)
