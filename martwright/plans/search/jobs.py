"""Jobs that build and search the article index."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.text import has_words, preview
from martwright.operators.frames import single_row_df, ensure_parallelism
from martwright.operators.similarity import exact_top_k
from martwright.plans.search import articles, cell_index
from martwright.plans.search.encoders import Encoder, word_encoder, word_weights
from martwright.plans.search.index import VectorIndex
from martwright.reporting import log, log_summary
from martwright.scratch import cached
from martwright.sinks.csv_files import export_csv, read_csv
from martwright.sinks.warehouse import Warehouse
from martwright.sources.schemas import RAW_TABLES

TEXT_INDEX = "article_texts"
WORD_WEIGHTS_TABLE = "models.word_weights"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an article CSV export with a header row and log its line count.

    Types are inferred, except for the columns that the index relies on: titles such as ``007``
    must remain strings even if every value looks numeric.
    """
    log.info("Article export: %d lines", spark.read.text(path).count())
    declared_fields = {
        name: RAW_TABLES["articles"][name]
        for name in ("record_id", "title", "subtitle")
    }
    inferred_schema = read_csv(spark, path).schema
    return read_csv(
        spark,
        path,
        StructType([declared_fields.get(f.name, f) for f in inferred_schema]),
    )


def export_prepared(warehouse: Warehouse, raw_articles: DataFrame) -> DataFrame:
    """Publish the prepared records as CSV files in the warehouse, and read them back."""
    records = articles.prepare_records(raw_articles)
    path = warehouse.table("exports.prepared_articles").replace_files(
        partial(export_csv, records)
    )
    log.info("Prepared articles: %s", path)
    return read_csv(warehouse.spark, path, records.schema)


def build_index(
    warehouse: Warehouse, export_path: str, encoder: Encoder | None = None
) -> VectorIndex:
    """Rebuild the index from CSV files with title and subtitle: prepare, reset, encode, upsert.

    If no encoder is given, IDF weights are fitted on the texts and stored for later searches.
    """
    records = ensure_parallelism(
        export_prepared(warehouse, read_export(warehouse.spark, export_path))
    )
    text = F.col("metadata.title")
    encoder = encoder or train_word_encoder(
        warehouse, records.select(text.alias("text"))
    )
    index = VectorIndex(warehouse, TEXT_INDEX).create(reset=True)
    with cached(encoder(records, "record_id", text)) as encoded:
        return index.upsert(encoded)


def search_index(
    index: VectorIndex, text: str, encoder: Encoder, k: int = 5
) -> DataFrame:
    """Return the top ``k`` indexed records for a text query, breaking ties by lowest numeric id."""
    entries = index.read().selectExpr(
        "bigint(id) AS id", "vector", "metadata.title AS text"
    )
    query = single_row_df(
        index.spark, F.lit(0).alias("query_id"), F.lit(text).alias("query_text")
    )
    hits = search_texts(entries, query, encoder, k)
    return hits.selectExpr("rank", "string(id) AS id", "score", "preview")


def search_texts(
    entries: DataFrame, queries: DataFrame, encoder: Encoder, k: int = 5
) -> DataFrame:
    """Return the top ``k`` entries for each ``query_text`` that contains at least one word.

    ``entries`` needs ``id``, ``vector`` and ``text`` columns; ``text`` is used for the preview.
    ``encoder`` must be the one that produced the entry vectors.
    """
    valid_queries = queries.filter(has_words("query_text"))
    query_vectors = encoder(valid_queries, "query_id", F.col("query_text"))
    hits = exact_top_k(
        entries.select("id", "vector", preview("text").alias("preview")),
        query_vectors,
        k,
    )
    return hits.select("query_id", "rank", "id", "score", "preview")


def train_word_encoder(warehouse: Warehouse, texts: DataFrame) -> Encoder:
    """Fit IDF weights on the ``text`` column, publish them and return an encoder that uses them."""
    return word_encoder(warehouse.publish(WORD_WEIGHTS_TABLE, word_weights(texts)))


def run_approximate_search(
    warehouse: Warehouse, queries: DataFrame, k: int = 5
) -> DataFrame:
    """Search the stored cell index, publish the hits and log their recall against exact search."""
    index = cell_index.load(warehouse)
    hits = warehouse.publish("search.saved_query_hits", index.search(queries, k))
    exact_hits = exact_top_k(index.entries.select("id", "vector"), queries, k)
    thresholds = exact_hits.groupBy("query_id").agg(F.min("score").alias("floor"))
    recall = hits.join(thresholds, "query_id").selectExpr(
        "avg(int(score >= floor)) AS recall"
    )
    log_summary("approximate search", recall)
    return hits
