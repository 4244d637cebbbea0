"""Streaming jobs, each backfilled from a directory of raw tables into a temporary warehouse."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.folder import Folder
from martwright.plans.churn.staging import Staged
from martwright.session import run_concurrently
from martwright.sinks.warehouse import Warehouse
from martwright.sources.landing import get_feed_dir, write_landing_files
from martwright.sources.tables import read_source
from martwright.streaming import churn, feeds, market, search, sessions
from martwright.streaming.runner import REPLAY_BATCHES, replay


def stream_csv_load_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw session timestamps exactly once from files read over several micro-batches."""
    feed = "session_timestamp"
    landing_dir = write_landing_files(read_source(spark, data_dir, "csv_lines"), [feed])
    files_per_batch = math.ceil(
        Folder(spark, get_feed_dir(landing_dir, feed)).count("*") / REPLAY_BATCHES
    )
    return feeds.load_records(
        Warehouse.temporary(spark), landing_dir, feed, files_per_batch=files_per_batch
    )


def stream_quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price history from quote payloads, keeping the latest per symbol and date."""
    payloads = replay(spark, data_dir, "quote_payloads")
    return market.ingest_quotes(Warehouse.temporary(spark), payloads)


def stream_bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current bars from the delivery stream."""
    return market.upsert_bars(
        Warehouse.temporary(spark), replay(spark, data_dir, "stock_price")
    )


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's latest moving averages, trend and RSI from the delivery stream."""
    deliveries = replay(spark, data_dir, "stock_price")
    return market.track_indicators(Warehouse.temporary(spark), deliveries)


def stream_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the channel and timestamp streams into a deduplicated session summary."""
    channels, times = run_concurrently(
        spark,
        partial(replay, spark, data_dir, "user_session_channel"),
        partial(replay, spark, data_dir, "session_timestamp"),
    )
    return sessions.join_sessions(Warehouse.temporary(spark), channels, times)


def stream_hourly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late session events per hour of event time."""
    times = replay(spark, data_dir, "session_timestamp")
    return sessions.count_hourly(Warehouse.temporary(spark), times)


def stream_session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history of session timestamps, including late-arriving changes."""
    times = replay(spark, data_dir, "session_timestamp")
    return sessions.keep_history(Warehouse.temporary(spark), times)


def stream_churn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churn by month and state from the termination stream."""
    terminations = replay(spark, data_dir, "termination_staging")
    staging_models = Staged.from_folder(spark, data_dir)
    return churn.count_churn(Warehouse.temporary(spark), terminations, staging_models)


def stream_standing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the similarity matches of every saved query from the article stream."""
    exports = replay(spark, data_dir, "articles")
    saved_queries = read_source(spark, data_dir, "search_queries")
    return search.match_articles(Warehouse.temporary(spark), exports, saved_queries)
