"""Streaming price tables. The highest version is kept, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.frames import union_by_name
from martwright.operators.merge import has_non_null_key, key_list
from martwright.operators.ordering import get_latest_records, top_n_per_key
from martwright.plans.market import indicators
from martwright.plans.market.bars import BAR_KEY, BAR_SCHEMA, clean_deliveries
from martwright.scratch import cached
from martwright.session import run_concurrently
from martwright.sinks.loads import (
    replace_by_key,
    read_matching_partitions,
    upsert_newest,
)
from martwright.sinks.table import partition_by_month, partition_by_quarter
from martwright.sinks.warehouse import Warehouse
from martwright.sources.quotes import parse_payloads, explode_bars
from martwright.streaming.runner import append_batch, process_available

# Longest lookback window of any indicator; older bars need not be retained.
_LOOKBACK_BARS = max(indicators.SLOW_MA_PERIOD, indicators.RSI_PERIOD + 1)
_LATEST_INDICATORS_SCHEMA = """
    symbol string, date date, close double, ma_5 double, ma_20 double, trend string, rsi double,
    recent array<struct<date: date, close: double, bar_id: bigint>>"""


def ingest_quotes(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Upsert streamed quote payloads into price history, keeping the latest per symbol and date."""
    table = warehouse.table("raw.quote_history")
    table.create(f"{BAR_SCHEMA}, payload_id bigint", partition_by_quarter("date"))

    def ingest_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(parse_payloads(batch_df)) as parsed_df:
            malformed_df = batch_df.join(
                parsed_df.filter("status = 'broken'"), "payload_id", "left_semi"
            )
            run_concurrently(
                warehouse.spark,
                lambda: upsert_newest(
                    table, explode_bars(parsed_df), BAR_KEY, "payload_id"
                ),
                lambda: append_batch(
                    warehouse, "quarantine.quote_payloads", malformed_df, batch_id
                ),
            )

    process_available(warehouse, "quote_history", payloads, ingest_batch)
    return table.read()


def upsert_bars(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Upsert the current bars from a stream with duplicate, late and restated deliveries."""
    table = warehouse.table("raw.current_bars")
    table.create(f"{BAR_SCHEMA}, bar_id bigint", partition_by_month("date"))

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        null_key_df = batch_df.filter(~has_non_null_key(BAR_KEY))
        run_concurrently(
            warehouse.spark,
            lambda: upsert_newest(table, clean_deliveries(batch_df), BAR_KEY, "bar_id"),
            lambda: append_batch(
                warehouse, "quarantine.stock_price", null_key_df, batch_id
            ),
        )

    process_available(warehouse, "current_bars", deliveries, upsert_batch)
    return table.read()


def track_indicators(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Incrementally update each symbol's latest moving averages, trend and RSI.

    Each symbol's row also stores its recent bars. This is the only state needed, even for late and
    restated bars, and it is updated in the same write as the indicators.
    """
    table = warehouse.table("analytics.latest_indicators")
    table.create(_LATEST_INDICATORS_SCHEMA, warehouse.by_key("symbol"))

    def update_indicators(batch_df: DataFrame, _: str) -> None:
        incoming_df = clean_deliveries(batch_df).select(*BAR_KEY, "close", "bar_id")
        symbols_df = key_list(incoming_df, ["symbol"])
        existing_df = read_matching_partitions(table, symbols_df).join(
            symbols_df, "symbol", "left_semi"
        )
        combined_df = union_by_name(
            [existing_df.select("symbol", F.inline("recent")), incoming_df]
        )
        replace_by_key(
            table,
            _compute_latest_indicators(
                get_latest_records(combined_df, BAR_KEY, "bar_id")
            ),
            ["symbol"],
            symbols_df,
        )

    process_available(warehouse, "latest_indicators", deliveries, update_indicators)
    return table.read().drop("recent")


def _compute_latest_indicators(bars_df: DataFrame) -> DataFrame:
    recent_df = top_n_per_key(bars_df, ["symbol"], [F.desc("date")], _LOOKBACK_BARS)
    indicators_df = indicators.with_trend(indicators.with_rsi(recent_df))
    output_columns = ("date", "close", "ma_5", "ma_20", "trend", "rsi")
    return indicators_df.groupBy("symbol").agg(
        *(F.max_by(name, "date").alias(name) for name in output_columns),
        F.collect_list(F.struct("date", "close", "bar_id")).alias("recent"),
    )
