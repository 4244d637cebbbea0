"""Standalone market models, small loads and lookups that run on a directory of raw tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import finite_or_null
from martwright.operators.frames import union_with_label
from martwright.operators.merge import key_list
from martwright.operators.ordering import (
    get_latest_records,
    top_n_per_key,
    with_global_row_number,
)
from martwright.plans.forecast import drift, series
from martwright.plans.market import analysis, bars, indicators, jobs
from martwright.plans.market.bars import (
    BAR_KEY,
    BAR_SCHEMA,
    PRICE_COLUMNS,
    read_bars,
    read_quotes,
)
from martwright.plans.market.queries import (
    APRIL_RUN,
    FEBRUARY_RUN,
    FORECAST_MADE_ON,
    MARCH_RUN,
)
from martwright.scratch import materialize
from martwright.sinks.database import Database
from martwright.sinks.loads import replace_by_key, take_snapshot
from martwright.sinks.warehouse import Warehouse
from martwright.sources.quotes import explode_bars
from martwright.sources.tables import read_source


def price_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw price deliveries from ``stock_price`` using its declared schema."""
    return read_source(spark, data_dir, "stock_price")


def keyed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all price deliveries with a composite symbol-date key."""
    return jobs.stock_table(price_deliveries(spark, data_dir))


def delivered_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest bar dates across all deliveries."""
    deliveries = price_deliveries(spark, data_dir)
    return deliveries.agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 180 days of bars for the symbols requested from the quote service."""
    quoted_symbols = key_list(
        read_source(spark, data_dir, "quote_payloads"), ["symbol"]
    )
    return bars.get_trailing_bars(
        price_deliveries(spark, data_dir), APRIL_RUN, 180, quoted_symbols
    )


def stock_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars with the symbol-date key as the first column."""
    return bars.with_symbol_date_key(read_bars(spark, data_dir))


def numbered_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars with a global row number ordered by symbol and date."""
    return with_global_row_number(
        read_bars(spark, data_dir), BAR_KEY, "position", start=1
    )


def newest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 90 bars for each symbol."""
    return top_n_per_key(read_bars(spark, data_dir), ["symbol"], [F.desc("date")], 90)


def complete_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars whose four OHLC prices are all non-null."""
    return read_bars(spark, data_dir).dropna(subset=PRICE_COLUMNS)


def implausible_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars for vendor review: high below low, negative volume or a non-positive close."""
    return read_bars(spark, data_dir).filter("high < low OR volume < 0 OR close <= 0")


def zero_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars with numeric nulls set to zero, for consumers that cannot handle nulls."""
    return bars.fill_nulls_with_zero(read_bars(spark, data_dir))


def warmed_up_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars dated at least two weeks after the table's earliest date."""
    bars_df = read_bars(spark, data_dir)
    return bars_df.filter(indicators.is_past_warmup(bars_df))


def intraday_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's absolute open-to-close change, high-low range and midpoint."""
    return read_bars(spark, data_dir).selectExpr(
        *BAR_KEY,
        "abs(close - open) AS move",
        "high - low AS spread",
        "(high + low) / 2 AS midpoint",
    )


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each close and the previous close."""
    return indicators.with_price_change(_read_closes(spark, data_dir)).drop(
        "daily_price_return"
    )


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price change as a fraction of the previous close."""
    return indicators.with_price_change(_read_closes(spark, data_dir)).drop(
        "price_diff"
    )


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-, 7-, 14- and 20-bar moving averages of the close."""
    averages = {
        f"ma_{period}": indicators.moving_average(period) for period in (5, 7, 14, 20)
    }
    return _read_closes(spark, data_dir).withColumns(averages)


def avg_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average gain and average loss over the last 14 bars."""
    return indicators.with_rsi(_read_closes(spark, data_dir)).select(
        *BAR_KEY, "avg_gain", "avg_loss"
    )


def stock_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI from simple moving averages; it is 100 when the average loss is zero."""
    rsi_df = indicators.with_rsi(stock_input(spark, data_dir))
    return rsi_df.select(
        "symbol_date_key", "symbol", "close", "avg_gain", "avg_loss", "rsi"
    )


def stock_rsi_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the analytics table's RSI variant, which is null during the warm-up period."""
    return indicators.with_rsi_after_warmup(_read_closes(spark, data_dir))


def stock_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars with a non-null trend, including their fast and slow moving averages."""
    trend_df = indicators.with_trend(stock_input(spark, data_dir)).filter(
        "trend IS NOT NULL"
    )
    return trend_df.select(
        "symbol_date_key", "symbol", "close", "ma_5", "ma_20", "trend"
    )


def stock_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all indicators for every bar in one lazy query, without persisting anything."""
    return indicators.compute_indicators(read_bars(spark, data_dir))


def stock_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytics table from one price scan, computing last week's forecasts inline."""
    closes_df = materialize(_read_closes(spark, data_dir))
    training_df = closes_df.filter(F.col("date") <= FORECAST_MADE_ON)
    forecasts = drift.predict(
        drift.fit(series.to_observations(training_df)), after=F.lit(FORECAST_MADE_ON)
    )
    return indicators.analytics(
        closes_df, series.build_timeline(training_df, forecasts)
    )


def bars_of_both_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the quoted and delivered bars, labeling each row with its source."""
    quoted_bars = explode_bars(read_quotes(spark, data_dir))
    return union_with_label(
        "source", {"quoted": quoted_bars, "delivered": read_bars(spark, data_dir)}
    )


def quoted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the quoted closes to the delivered closes on symbol and date."""
    quoted_bars = bars.quoted_days(read_quotes(spark, data_dir))
    return analysis.join_source_closes(
        quoted_bars, bars.closes(read_bars(spark, data_dir))
    ).drop("delivered")


def shared_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the quoted and delivered closes on symbol and date."""
    quoted_bars = bars.quoted_days(read_quotes(spark, data_dir))
    return analysis.join_source_closes(
        quoted_bars, read_bars(spark, data_dir), "inner"
    ).drop("delivered")


def quote_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all quoted bars to the archive table, creating it with an explicit schema if needed."""
    table = Warehouse.temporary(spark).table("raw.quote_archive")
    table.create(f"{BAR_SCHEMA}, payload_id bigint not null")
    return table.append(explode_bars(read_quotes(spark, data_dir))).read()


def preferred_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered bars, then replace all rows of each quoted symbol with its quoted bars."""
    warehouse = Warehouse.temporary(spark)
    table = warehouse.table("raw.preferred_prices").create(
        BAR_SCHEMA, warehouse.by_key("symbol")
    )
    table.overwrite(read_bars(spark, data_dir))
    return replace_by_key(
        table, bars.quoted_days(read_quotes(spark, data_dir)), ["symbol"]
    ).read()


def close_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of every close over three monthly runs.

    A later delivery for the same symbol and date creates a new version, even if the close is
    unchanged. Non-finite closes become null.
    """
    table = Warehouse.temporary(spark).table("snapshot.closes")
    deliveries = price_deliveries(spark, data_dir).dropna(subset=BAR_KEY)
    for run_date in (FEBRUARY_RUN, MARCH_RUN, APRIL_RUN):
        latest_df = get_latest_records(
            bars.filter_fetched_before(deliveries, run_date), BAR_KEY, "bar_id"
        )
        source_df = latest_df.select(
            *BAR_KEY, finite_or_null("close").alias("close"), "fetched_at"
        )
        take_snapshot(table, source_df, BAR_KEY, "fetched_at")
    return table.read().drop("fetched_at", "is_deleted")


def last_bars_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a database table with each symbol's latest bar, for downstream applications."""
    database = Database.for_trial(spark)
    latest_bars = get_latest_records(read_bars(spark, data_dir), ["symbol"], "date")
    database.replace_table("last_bars", latest_bars)
    return database.read_table(
        spark, "last_bars", "date", APRIL_RUN - timedelta(30), APRIL_RUN
    )


def _read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bars(spark, data_dir).select(*BAR_KEY, "close")
