"""Entry points for scheduled jobs that run against a persistent warehouse.

``data`` is the raw table directory, ``landing`` is the landing directory for CSV feeds, and
``inbox`` is the streaming source directory, with one subdirectory of incoming Parquet files per
raw table.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from martwright.catalog import QUERIES
from martwright.folder import Folder
from martwright.plans.audit import jobs as audits
from martwright.plans.churn import jobs as churn
from martwright.plans.churn.staging import Staged
from martwright.plans.forecast import jobs as forecasts
from martwright.plans.market import jobs as market
from martwright.plans.market.bars import current_bars, read_bars, strip_symbol_quotes
from martwright.plans.search import articles, cell_index
from martwright.plans.search import jobs as searching
from martwright.plans.search.encoders import word_encoder
from martwright.plans.search.index import VectorIndex
from martwright.plans.search.sentence_model import sentence_encoder
from martwright.plans.sessions import jobs as sessions
from martwright.plans.sessions.models import read_sessions, session_summary
from martwright.sinks.audits import audit_and_publish
from martwright.sinks.database import Database
from martwright.sinks.warehouse import Warehouse, register_temp_view
from martwright.sources.schemas import FEEDS, RAW_TABLES
from martwright.sources.tables import filter_loaded_between, read_source
from martwright.streaming import churn as churn_streams
from martwright.streaming import feeds as feed_streams
from martwright.streaming import market as market_streams
from martwright.streaming import search as search_streams
from martwright.streaming import sessions as session_streams
from martwright.streaming.runner import read_inbox_stream


def load_quotes(warehouse: Warehouse, data: str, keep: int = 90) -> None:
    """Overwrite the rows for each symbol in the quote payloads with its latest bars."""
    market.load_recent_quotes(
        warehouse, read_source(warehouse.spark, data, "quote_payloads"), keep
    )


def refresh_quotes(warehouse: Warehouse, data: str) -> None:
    """Rebuild the daily price table from the latest quote payloads."""
    market.refresh_quotes(
        warehouse, read_source(warehouse.spark, data, "quote_payloads")
    )


def load_prices(
    warehouse: Warehouse, data: str, symbols: list[str], as_of: date, days: int = 180
) -> None:
    """Reload the trailing window of bars for the given symbols."""
    raw_prices_df = read_source(warehouse.spark, data, "stock_price")
    market.load_prices(warehouse, raw_prices_df, symbols, as_of, days)


def export_prices(
    warehouse: Warehouse,
    data: str,
    as_of: date,
    symbols: list[str] | None = None,
    days: int = 90,
) -> None:
    """Overwrite the stock_input table in the database configured by environment variables."""
    raw_prices_df = read_source(warehouse.spark, data, "stock_price")
    market.export_stock_input(
        Database.from_environment(), raw_prices_df, as_of, symbols, days
    )


def build_indicators(warehouse: Warehouse, data: str) -> None:
    """Publish and test the indicator tables."""
    market.build_indicators(warehouse, read_bars(warehouse.spark, data))


def snapshot_indicators(
    warehouse: Warehouse, data: str, run_on: date, days: int = 90
) -> None:
    """Snapshot the rolling indicators into their history table."""
    raw_prices_df = read_source(warehouse.spark, data, "stock_price")
    market.snapshot_indicators(warehouse, raw_prices_df, run_on, days)


def update_averages(warehouse: Warehouse, data: str, since: date | None = None) -> None:
    """Update the moving averages from prices loaded since a date, or run a full refresh."""
    if since is None:
        market.build_moving_averages(warehouse, read_bars(warehouse.spark, data))
    else:
        raw_prices_df = read_source(warehouse.spark, data, "stock_price")
        market.restate_moving_averages(warehouse, raw_prices_df, since)


def build_forecast(
    warehouse: Warehouse,
    data: str,
    periods: int = 7,
    level: float = 0.95,
    symbols: list[str] | None = None,
) -> None:
    """Train and evaluate the forecast model, and publish the timeline for given or all symbols."""
    bars_df = current_bars(
        strip_symbol_quotes(read_source(warehouse.spark, data, "stock_price"))
    )
    forecasts.build_market_forecast(warehouse, bars_df, periods, level, symbols)


def forecast_watchlist(
    warehouse: Warehouse, data: str, symbols: list[str], as_of: date
) -> None:
    """Reload trailing bars for the given symbols, forecast them and publish their timeline."""
    raw_prices_df = read_source(warehouse.spark, data, "stock_price")
    forecasts.forecast_watchlist(warehouse, raw_prices_df, symbols, as_of)


def predict_prices(warehouse: Warehouse, periods: int = 7, level: float = 0.95) -> None:
    """Overwrite the forecast table using the saved model, without retraining."""
    forecasts.predict(warehouse, periods, level)


def build_analytics(warehouse: Warehouse, data: str) -> None:
    """Publish and test the analytics table, using previously published forecasts."""
    market.build_analytics(warehouse, read_bars(warehouse.spark, data))


def train_returns(warehouse: Warehouse, data: str, before: date) -> None:
    """Train and save the daily returns model, pooled across all symbols."""
    forecasts.train_pooled(warehouse, read_bars(warehouse.spark, data), before)


def predict_returns(warehouse: Warehouse, data: str, since: date) -> None:
    """Publish daily return predictions from the saved model."""
    forecasts.predict_pooled(warehouse, read_bars(warehouse.spark, data), since)


def load_sessions(warehouse: Warehouse, landing: str) -> None:
    """Append new session files, skipping any file that contains an invalid record."""
    feed_streams.load_session_files(warehouse, landing)


def build_sessions(
    warehouse: Warehouse, data: str | None = None, audited: bool = False
) -> None:
    """Publish the session summary from raw tables if given, otherwise from ingested session files.

    With --audited, the summary is published only if it contains no duplicate sessions.
    """
    if data is None:
        source_dfs = [
            warehouse.read(f"raw.{feed}") for feed in feed_streams.SESSION_FEEDS
        ]
    else:
        source_dfs = read_sessions(warehouse.spark, data)
    if audited:
        sessions.publish_summary(
            warehouse, session_summary(*source_dfs, require_ts=False)
        )
    else:
        sessions.build_summary(warehouse, *source_dfs)


def snapshot_sessions(warehouse: Warehouse, data: str, run_at: datetime) -> None:
    """Snapshot the current state of each session into the history table."""
    sessions.snapshot_summary(warehouse, *read_sessions(warehouse.spark, data), run_at)


def load_churn(warehouse: Warehouse, landing: str) -> None:
    """Reload the raw insurance tables from CSV files, then build and test the marts."""
    churn.build_from_files(warehouse, landing)


def build_churn(warehouse: Warehouse, data: str, full_refresh: bool = False) -> None:
    """Build and test the insurance marts. The fact table is append-only unless fully refreshed."""
    staging = Staged.from_folder(warehouse.spark, data)
    if full_refresh:
        churn.rebuild_fact(warehouse, staging)
    churn.build_marts(warehouse, staging)


def merge_terminations(
    warehouse: Warehouse,
    data: str,
    since: date | None = None,
    before: date | None = None,
) -> None:
    """Merge terminations loaded in a date range into the fact table that handles late arrivals."""
    staging = Staged.from_folder(warehouse.spark, data)
    terminations_df = filter_loaded_between(staging.raw("termination"), since, before)
    churn.merge_late_arrivals(warehouse, staging, terminations_df)


def train_churn(warehouse: Warehouse, data: str) -> None:
    """Train and save the churn propensity model."""
    extract_df = read_source(warehouse.spark, data, "autoinsurance_churn_staging")
    churn.train_propensity_model(warehouse, extract_df)


def score_churn(warehouse: Warehouse, data: str) -> None:
    """Publish each customer's churn probability using the saved model."""
    extract_df = read_source(warehouse.spark, data, "autoinsurance_churn_staging")
    churn.score_propensity(warehouse, extract_df)


def build_search(warehouse: Warehouse, export: str, model: str | None = None) -> None:
    """Rebuild the article index from CSV files, optionally using a sentence embedding model.

    The title and subtitle columns are required. If record_id is missing, rows are numbered
    sequentially.
    """
    searching.build_index(warehouse, export, sentence_encoder(model) if model else None)


def search(
    warehouse: Warehouse, text: str, hits: int = 5, model: str | None = None
) -> None:
    """Show the top articles for a query. The model must match the one used to build the index."""
    index = VectorIndex(warehouse, searching.TEXT_INDEX)
    if model:
        encoder = sentence_encoder(model)
    else:
        encoder = word_encoder(warehouse.read(searching.WORD_WEIGHTS_TABLE))
    searching.search_index(index, text, encoder, hits).orderBy("rank").show(hits, False)


def relate_articles(warehouse: Warehouse, data: str, hits: int = 5) -> None:
    """Rebuild the approximate nearest neighbour (ANN) index and publish related articles."""
    embeddings_df = articles.get_article_embeddings(
        read_source(warehouse.spark, data, "articles")
    )
    related_df = cell_index.build(warehouse, embeddings_df).neighbours(hits)
    warehouse.publish("search.related_articles", related_df)


def answer_saved_searches(warehouse: Warehouse, data: str, hits: int = 5) -> None:
    """Publish the approximate top-k articles for each saved query using the stored ANN index."""
    queries_df = articles.get_query_embeddings(
        read_source(warehouse.spark, data, "search_queries")
    )
    searching.run_approximate_search(warehouse, queries_df, hits)


def audit_sources(warehouse: Warehouse, data: str) -> None:
    """Record duplicate keys, accepted-value violations and failed price tests in the raw tables."""
    read_raw = partial(read_source, warehouse.spark, data)
    audits.audit_repeated_keys(warehouse, read_raw)
    audits.audit_values(warehouse, read_raw)
    market.check_deliveries(warehouse, read_raw("stock_price"))


def catalog_sources(
    warehouse: Warehouse, data: str, tables: list[str] | None = None
) -> None:
    """Profile the raw tables and publish each column's type, counts and value range."""
    read_raw = partial(read_source, warehouse.spark, data)
    audits.publish_catalog(warehouse, read_raw, tables or audits.CATALOG_TABLES)


def stream_feed(
    warehouse: Warehouse, landing: str, feed: str, files_per_batch: int | None = None
) -> None:
    """Append valid records from a feed's new CSV files and quarantine invalid ones."""
    if feed not in FEEDS:
        raise SystemExit(
            f"There is no feed named {feed}; choose from {', '.join(FEEDS)}"
        )
    feed_streams.load_records(warehouse, landing, feed, files_per_batch)


def stream_quotes(
    warehouse: Warehouse, inbox: str, files_per_batch: int | None = None
) -> None:
    """Ingest new quote payloads into the price history."""
    payloads_df = read_inbox_stream(
        warehouse.spark, inbox, "quote_payloads", files_per_batch
    )
    market_streams.ingest_quotes(warehouse, payloads_df)


def stream_prices(
    warehouse: Warehouse, inbox: str, files_per_batch: int | None = None
) -> None:
    """Upsert new price records into the current bars and update the latest indicators."""
    raw_prices_df = read_inbox_stream(
        warehouse.spark, inbox, "stock_price", files_per_batch
    )
    market_streams.upsert_bars(warehouse, raw_prices_df)
    market_streams.track_indicators(warehouse, raw_prices_df)


def stream_sessions(
    warehouse: Warehouse, inbox: str, files_per_batch: int | None = None
) -> None:
    """Incrementally update the deduplicated summary, hourly counts and timestamp history."""
    channels_df = read_inbox_stream(
        warehouse.spark, inbox, "user_session_channel", files_per_batch
    )
    timestamps_df = read_inbox_stream(
        warehouse.spark, inbox, "session_timestamp", files_per_batch
    )
    session_streams.join_sessions(warehouse, channels_df, timestamps_df)
    session_streams.count_hourly(warehouse, timestamps_df)
    session_streams.keep_history(warehouse, timestamps_df)


def stream_churn(
    warehouse: Warehouse, inbox: str, data: str, files_per_batch: int | None = None
) -> None:
    """Incrementally update the churn counts from new terminations."""
    terminations_df = read_inbox_stream(
        warehouse.spark, inbox, "termination_staging", files_per_batch
    )
    churn_streams.count_churn(
        warehouse, terminations_df, Staged.from_folder(warehouse.spark, data)
    )


def stream_articles(
    warehouse: Warehouse, inbox: str, data: str, files_per_batch: int | None = None
) -> None:
    """Index new articles and update the saved search matches."""
    articles_df = read_inbox_stream(warehouse.spark, inbox, "articles", files_per_batch)
    saved_queries_df = read_source(warehouse.spark, data, "search_queries")
    search_streams.match_articles(warehouse, articles_df, saved_queries_df)


def publish_query(warehouse: Warehouse, name: str, data: str) -> None:
    """Run a query from list-queries and publish its result as reports.<name>."""
    if name not in QUERIES:
        raise SystemExit(f"There is no query named {name}; see list-queries")
    warehouse.publish(f"reports.{name}", QUERIES[name](warehouse.spark, data)).show()


def sql(
    warehouse: Warehouse,
    select: str,
    data: str | None = None,
    publish_as: str | None = None,
    primary_key: str | None = None,
) -> None:
    """Run a SELECT and show the result, or publish it if the duplicate checks pass.

    Warehouse tables are registered as temp views named schema_table; raw tables keep their names.
    """
    spark = warehouse.spark
    for name in warehouse.table_names():
        register_temp_view(name.replace(".", "_"), warehouse.read(name))
    for name in RAW_TABLES:
        if data and Folder(spark, data).count(f"{name}.parquet"):
            register_temp_view(name, read_source(spark, data, name))
    if publish_as:
        audit_and_publish(warehouse.table(publish_as), spark.sql(select), primary_key)
    else:
        spark.sql(select).show(truncate=False)


def compact(warehouse: Warehouse, table: str) -> None:
    """Rewrite a table to compact the small files left by frequent appends."""
    target_table = warehouse.table(table)
    target_table.overwrite(target_table.read())


def list_unused(warehouse: Warehouse) -> None:
    """Print directories no longer referenced by any table, for cleanup by a retention policy."""
    for name in warehouse.table_names():
        for folder in warehouse.table(name).unused_folders():
            print(folder)
