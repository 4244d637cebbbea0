"""Incrementally update saved search results from a stream of articles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.operators.merge import key_list
from martwright.operators.similarity import range_search
from martwright.plans.search import articles
from martwright.plans.search.index import VectorIndex
from martwright.scratch import cached
from martwright.session import run_concurrently
from martwright.sinks.loads import replace_by_key
from martwright.sinks.warehouse import Warehouse
from martwright.streaming.runner import process_available

_MATCH_SCHEMA = "query_id bigint, article_id bigint, record_id bigint, score double"


def match_articles(
    warehouse: Warehouse, exports: DataFrame, saved: DataFrame, floor: float = 0.75
) -> DataFrame:
    """Upsert incoming articles into the index and update the matches of every saved query.

    Only vectors that the index accepts from a batch are scored. The results replace all matches
    for those articles, removing any that now score below the similarity threshold ``floor``.
    """
    index = VectorIndex(warehouse).create()
    queries_df = articles.get_query_embeddings(saved)
    table = warehouse.table("search.matches").create(
        _MATCH_SCHEMA, warehouse.by_id("article_id")
    )

    def refresh_matches(records_df: DataFrame) -> None:
        accepted_df = (
            index.accepted(records_df)
            .drop("metadata")
            .selectExpr("*", "bigint(id) AS article_id")
        )
        with cached(accepted_df):
            matches_df = range_search(accepted_df, queries_df, floor).drop("id")
            replace_by_key(
                table, matches_df, ["article_id"], key_list(accepted_df, ["article_id"])
            )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        records_df = articles.to_index_records(batch_df)
        run_concurrently(
            warehouse.spark,
            lambda: refresh_matches(records_df),
            lambda: index.upsert(records_df),
        )

    process_available(warehouse, "article_matches", exports, process_batch)
    return table.read()
