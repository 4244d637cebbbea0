"""Search jobs, each run against a directory of raw tables in a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import preview, words
from martwright.operators.frames import ensure_parallelism
from martwright.operators.similarity import exact_top_k
from martwright.plans.search import articles, cell_index, jobs
from martwright.plans.search.encoders import hashed_encoder, word_encoder
from martwright.plans.search.index import VectorIndex
from martwright.plans.search.sentence_model import MODEL_CONFIG_KEY, sentence_encoder
from martwright.scratch import materialize, create_scratch_dir
from martwright.sinks.csv_files import export_csv
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import read_source

SAMPLE_QUESTION = "what is ethics in AI"
HITS = 5
UPSERT_BATCHES = 3


def prepare_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's sequential id and search text after a CSV round trip."""
    records = jobs.export_prepared(
        Warehouse.temporary(spark), _read_articles(spark, data_dir)
    )
    text = F.col("metadata.title")
    return records.select(
        "record_id", "id", text.alias("text"), preview(text).alias("preview")
    )


def article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index id assigned to each exported row."""
    return articles.prepare_records(_read_articles(spark, data_dir)).drop("metadata")


def article_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search result preview for each exported row."""
    return _read_article_texts(spark, data_dir).select(
        "record_id", preview("text").alias("preview")
    )


def article_search_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index from a CSV export of the articles and run the sample query against it."""
    export_path = f"{create_scratch_dir(spark, 'export')}/articles"
    export_csv(_read_articles(spark, data_dir).drop("embedding"), export_path)
    warehouse = Warehouse.temporary(spark)
    index = jobs.build_index(warehouse, export_path)
    encoder = word_encoder(warehouse.read(jobs.WORD_WEIGHTS_TABLE))
    hits = jobs.search_index(index, SAMPLE_QUESTION, encoder, HITS)
    return hits.withColumn("indexed", F.lit(index.read().count()).cast("bigint"))


def article_csv_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index from CSV files with only titles and subtitles, assigning ids in file order."""
    export_path = f"{create_scratch_dir(spark, 'export')}/articles"
    export_csv(
        _read_articles(spark, data_dir)
        .orderBy("record_id")
        .select("title", "subtitle"),
        export_path,
    )
    index = jobs.build_index(Warehouse.temporary(spark), export_path)
    return index.read().selectExpr("id", "metadata.title AS text", "vector")


def embed_text_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each article with signed feature hashing and include its word count."""
    return ensure_parallelism(_read_article_texts(spark, data_dir)).select(
        "record_id",
        F.size(words("text")).cast("bigint").alias("n_words"),
        hashed_encoder(F.col("text")).alias("vector"),
    )


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each article with unweighted random indexing."""
    return word_encoder()(
        ensure_parallelism(_read_article_texts(spark, data_dir)),
        "record_id",
        F.col("text"),
    ).drop("text")


def embed_text_pretrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode articles in batches with a sentence model, which must be set in the Spark config."""
    if not (model_dir := spark.conf.get(MODEL_CONFIG_KEY, None)):
        raise RuntimeError(
            f"Set {MODEL_CONFIG_KEY} to the folder of a pretrained sentence model"
        )
    encoder = sentence_encoder(model_dir)
    return encoder(
        ensure_parallelism(_read_article_texts(spark, data_dir)),
        "record_id",
        F.col("text"),
    ).drop("text")


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five articles per saved text query, using IDF weights fitted on the articles."""
    latest = articles.get_latest_articles(_read_articles(spark, data_dir))
    texts = latest.select(
        F.col("article_id").alias("id"), articles.search_text().alias("text")
    )
    texts = ensure_parallelism(materialize(texts))
    encoder = jobs.train_word_encoder(Warehouse.temporary(spark), texts)
    entries = encoder(texts, "id", F.col("text"))
    hits = jobs.search_texts(
        entries, read_source(spark, data_dir, "search_queries"), encoder, HITS
    )
    return hits.withColumnRenamed("id", "article_id")


def vector_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the precomputed embeddings in batches ordered by ``record_id`` and return the index."""
    records = articles.to_index_records(_read_articles(spark, data_dir))
    index = VectorIndex(Warehouse.temporary(spark)).create(reset=True)
    min_id, max_id = (
        records.agg(F.min("record_id"), F.max("record_id")).fillna(0).first()
    )
    batch_size = (max_id - min_id) // UPSERT_BATCHES + 1
    for start in range(min_id, max_id + 1, batch_size):
        index.upsert(
            records.filter(
                F.col("record_id").between(start, min(start + batch_size - 1, max_id))
            )
        )
    return index.read().select("id", "record_id", "vector", "metadata.title")


def rebuilt_index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids after a populated index is reset and rebuilt from each article's latest record.

    Unlike an upsert, a rebuild drops articles whose latest vector is malformed.
    """
    raw_articles = _read_articles(spark, data_dir)
    index = VectorIndex(Warehouse.temporary(spark)).create()
    index.upsert(articles.to_index_records(raw_articles))
    index.create(reset=True).upsert(
        articles.to_index_records(articles.get_latest_articles(raw_articles))
    )
    return index.read().select("id", "record_id")


def vector_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top five articles for each saved query vector."""
    hits = exact_top_k(
        _read_article_embeddings(spark, data_dir),
        _read_query_embeddings(spark, data_dir),
        HITS,
    )
    return hits.selectExpr("query_id", "rank", "id AS article_id", "score", "title")


def vector_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article to one of at most 64 cells, with its squared distance to the centroid."""
    index = cell_index.build_topic_clusters(
        Warehouse.temporary(spark), _read_article_embeddings(spark, data_dir)
    )
    return index.entries.selectExpr("id AS article_id", "int(cell) AS cell", "distance")


def vector_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top five articles for each saved query vector, using the IVF index."""
    warehouse = Warehouse.temporary(spark)
    cell_index.build(warehouse, _read_article_embeddings(spark, data_dir))
    hits = jobs.run_approximate_search(
        warehouse, _read_query_embeddings(spark, data_dir), HITS
    )
    return hits.selectExpr("query_id", "rank", "id AS article_id", "score")


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five approximate nearest neighbours of each article, excluding itself."""
    index = cell_index.build(
        Warehouse.temporary(spark), _read_article_embeddings(spark, data_dir)
    )
    return index.neighbours(HITS).selectExpr(
        "query_id AS article_id", "rank", "id AS related_id", "score"
    )


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "articles")


def _read_article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_articles(spark, data_dir).select(
        "record_id", articles.search_text().alias("text")
    )


def _read_article_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles.get_article_embeddings(_read_articles(spark, data_dir))


def _read_query_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles.get_query_embeddings(read_source(spark, data_dir, "search_queries"))
