"""Transformations from articles to search records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import percent_decode
from martwright.functions.vectors import vector_validation_error
from martwright.operators.ordering import top_n_per_key, with_global_row_number
from martwright.scratch import materialize


def search_text(missing: str = "") -> Column:
    """Concatenate the title and subtitle with a space, replacing nulls with ``missing``."""
    title, subtitle = (
        F.coalesce(col_name, F.lit(missing)) for col_name in ("title", "subtitle")
    )
    return F.concat(title, F.lit(" "), subtitle)


def metadata(missing: str = "") -> Column:
    """Build the index metadata struct, which stores the search text as ``title``."""
    return F.struct(search_text(missing).alias("title")).alias("metadata")


def prepare_records(articles: DataFrame, missing: str = "") -> DataFrame:
    """Return each row's metadata and a zero-based sequential ``id``, assigned by ``record_id``.

    Rows read directly from CSV may have no ``record_id`` column. They are then numbered by file
    name and order within the file, and the row number is also used as ``record_id``.
    """
    if "record_id" in articles.columns:
        records = articles.select("record_id", metadata(missing))
        numbered = with_global_row_number(records, ["record_id"], "id")
    else:
        sort_key = F.struct(
            percent_decode(F.input_file_name()), F.monotonically_increasing_id()
        )
        records = materialize(
            articles.select(sort_key.alias("place"), metadata(missing))
        )
        numbered = with_global_row_number(records, ["place"], "id").withColumn(
            "record_id", F.col("id")
        )
    return numbered.selectExpr("record_id", "string(id) AS id", "metadata")


def to_index_records(articles: DataFrame) -> DataFrame:
    """Convert each row to an index record, using its exported embedding as the vector."""
    return articles.select(
        F.expr("string(article_id) AS id"),
        "record_id",
        F.expr("embedding AS vector"),
        metadata(),
    )


def get_latest_articles(articles: DataFrame) -> DataFrame:
    """Return the latest exported record for each article."""
    return top_n_per_key(articles, ["article_id"], [F.desc("record_id")])


def get_article_embeddings(articles: DataFrame) -> DataFrame:
    """Return each article's latest valid embedding as ``id``, ``vector`` and ``title``."""
    latest = get_latest_articles(
        articles.filter(vector_validation_error("embedding").isNull())
    )
    return latest.select(
        F.expr("article_id AS id"),
        F.expr("embedding AS vector"),
        search_text().alias("title"),
    )


def get_query_embeddings(saved_queries: DataFrame) -> DataFrame:
    """Return ``query_id`` and ``vector`` for the saved queries with a valid embedding."""
    valid = saved_queries.filter(vector_validation_error("embedding").isNull())
    return valid.selectExpr("query_id", "embedding AS vector")
