"""Market jobs and analyses, each run against a directory of raw tables in a temporary warehouse."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.frames import union_with_label
from martwright.operators.keys import compare_key_counts
from martwright.operators.merge import key_list
from martwright.plans.forecast import jobs as forecast_jobs
from martwright.plans.market import analysis, bars, indicators, jobs
from martwright.plans.market.bars import read_bars, read_quotes
from martwright.scratch import cached
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import read_source

# Dates of the monthly runs that these queries replay.
FEBRUARY_RUN = date(2025, 2, 1)
MARCH_RUN = date(2025, 3, 1)
APRIL_RUN = date(2025, 4, 1)
FIRST_LOAD = date(2025, 1, 1)
FORECAST_MADE_ON = date(2025, 3, 24)


def quotes_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode quote responses into one row per bar, keeping one row for a response without bars."""
    parsed = read_quotes(spark, data_dir)
    return parsed.select("payload_id", "symbol", "status", F.inline_outer("bars"))


def quote_recent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest 90 quoted bars per symbol twice, verifying that row counts do not change."""
    payloads = read_source(spark, data_dir, "quote_payloads")
    load = partial(jobs.load_recent_quotes, Warehouse.temporary(spark), payloads)
    return jobs.verify_idempotent_load(load(), load)


def quote_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild daily prices from each symbol's latest response, filling missing values with zero."""
    payloads = read_source(spark, data_dir, "quote_payloads")
    return jobs.refresh_quotes(Warehouse.temporary(spark), payloads)


def stock_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 180 days for all symbols as of January, then reload the quoted symbols as of April."""
    warehouse = Warehouse.temporary(spark)
    raw_prices = read_source(spark, data_dir, "stock_price")
    jobs.load_prices(
        warehouse, raw_prices, key_list(raw_prices, ["symbol"]), as_of=FIRST_LOAD
    )
    quoted_symbols = key_list(
        read_source(spark, data_dir, "quote_payloads"), ["symbol"]
    )
    return jobs.load_prices(warehouse, raw_prices, quoted_symbols, as_of=APRIL_RUN)


def stock_indicators_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and validate the table of moving averages, trend, RSI and daily return."""
    published = jobs.build_indicators(
        Warehouse.temporary(spark), read_bars(spark, data_dir)
    )
    return published.drop("date")


def stock_indicators_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indicators for the bars that have a trend, numbered by date and symbol."""
    return jobs.build_dated_indicators(
        Warehouse.temporary(spark), read_bars(spark, data_dir)
    )


def stock_analytics_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analytics table with the previous week's forecasts and the actual closes."""
    warehouse = Warehouse.temporary(spark)
    with cached(
        read_bars(spark, data_dir).select("symbol", "date", "close")
    ) as current_bars:
        training_bars = current_bars.filter(F.col("date") <= FORECAST_MADE_ON)
        forecast_jobs.train(warehouse, training_bars)
        forecast_jobs.predict(warehouse, after=F.lit(FORECAST_MADE_ON))
        forecast_jobs.publish_timeline(warehouse, training_bars)
        return jobs.build_analytics(warehouse, current_bars)


def stock_indicators_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot history of the rolling 90-day indicators after three monthly runs."""
    warehouse = Warehouse.temporary(spark)
    raw_prices = read_source(spark, data_dir, "stock_price")
    for run_date in (FEBRUARY_RUN, MARCH_RUN, APRIL_RUN):
        history = jobs.snapshot_indicators(warehouse, raw_prices, run_date)
    return history.select("symbol", "date", "close", "ma_5", "valid_from", "valid_to")


def stock_indicators_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build moving averages as of March, then restate them and report each row's change type."""
    warehouse = Warehouse.temporary(spark)
    raw_prices = read_source(spark, data_dir, "stock_price")
    old_bars = bars.current_bars(bars.filter_fetched_before(raw_prices, MARCH_RUN))
    jobs.build_moving_averages(warehouse, old_bars)
    return jobs.restate_moving_averages(warehouse, raw_prices, since=MARCH_RUN)


def stock_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report not-null and unique-key check failures in the raw price data."""
    raw_prices = read_source(spark, data_dir, "stock_price")
    return jobs.check_deliveries(Warehouse.temporary(spark), raw_prices)


def check_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts per symbol before and after a price table refresh and its rerun."""
    table = Warehouse.temporary(spark).table("raw.stock_price").create(bars.BAR_SCHEMA)
    raw_prices = read_source(spark, data_dir, "stock_price")
    initial, refreshed, rerun = (
        table.overwrite(bars.get_trailing_bars(raw_prices, as_of, days=180)).read()
        for as_of in (MARCH_RUN, APRIL_RUN, APRIL_RUN)
    )
    comparisons = {
        "refresh": compare_key_counts(initial, refreshed, "symbol"),
        "rerun": compare_key_counts(refreshed, rerun, "symbol"),
    }
    return union_with_label("reload", comparisons)


def quote_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile closing prices between the two price sources for each symbol."""
    quoted_bars = bars.quoted_days(read_quotes(spark, data_dir))
    return analysis.reconcile_sources(quoted_bars, read_bars(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each price series, which silently widen moving average and forecast windows."""
    return analysis.missing_trading_days(read_source(spark, data_dir, "stock_price"))


def trend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each price series into runs of consecutive bars with the same trend."""
    return analysis.trend_runs(read_bars(spark, data_dir))


def rsi_signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize five-bar forward returns by month for oversold, neutral and overbought RSI."""
    return analysis.rsi_signal_returns(read_bars(spark, data_dir))


def rsi_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursively smoothed 14-day RSI used by charting tools."""
    return indicators.with_smoothed_rsi(bars.closes(read_bars(spark, data_dir)))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advancers, decliners, median return and top performer for each trading day."""
    return analysis.market_breadth(read_bars(spark, data_dir))


def symbol_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, beta and maximum drawdown for each symbol."""
    return analysis.symbol_risk(read_bars(spark, data_dir))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust closes for announced stock splits, which would otherwise look like price crashes."""
    split_notices = read_source(spark, data_dir, "split_notices")
    return analysis.adjust_for_splits(read_bars(spark, data_dir), split_notices)
