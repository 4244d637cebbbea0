"""Convert price deliveries and quote responses into bars: one row per symbol and date.

All per-symbol sorts and collects start from these deduplicated bars. A symbol has about 250 bars
a year regardless of how often it is delivered, so no symbol becomes a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_ntz_lit
from martwright.functions.numbers import finite_or_null
from martwright.functions.text import strip_quotes
from martwright.operators.merge import key_list
from martwright.operators.ordering import get_latest_records
from martwright.sources.quotes import parse_payloads, explode_bars
from martwright.sources.tables import read_source

BAR_KEY = ["symbol", "date"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_SCHEMA = (
    "symbol string not null, date date not null, "
    "open double, high double, low double, close double, volume bigint"
)

# A short sequence of symbol names, or a DataFrame of symbol keys of any size.
Symbols = DataFrame | Sequence[str]


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw price deliveries in ``data_dir`` and deduplicate them into current bars."""
    return current_bars(read_source(spark, data_dir, "stock_price"))


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the raw quote responses in ``data_dir``."""
    return parse_payloads(read_source(spark, data_dir, "quote_payloads"))


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop deliveries with a null symbol or date, and replace non-finite prices with null."""
    valid_deliveries = deliveries.filter("symbol IS NOT NULL AND date IS NOT NULL")
    return valid_deliveries.select(
        *BAR_KEY,
        *(finite_or_null(c).alias(c) for c in PRICE_COLUMNS),
        "volume",
        "bar_id",
    )


def current_bars(deliveries: DataFrame) -> DataFrame:
    """Clean and deduplicate deliveries, keeping the latest record per symbol and date."""
    return get_latest_records(clean_deliveries(deliveries), BAR_KEY, "bar_id").drop(
        "bar_id"
    )


def closes(bars: DataFrame) -> DataFrame:
    """Select symbol, date and close from the bars with a non-null close."""
    return bars.select(*BAR_KEY, "close").filter("close IS NOT NULL")


def filter_fetched_before(df: DataFrame, cutoff_date: date) -> DataFrame:
    """Filter to deliveries or payloads fetched before the start of ``cutoff_date``."""
    return df.filter(F.col("fetched_at") < timestamp_ntz_lit(cutoff_date))


def filter_trailing_days(df: DataFrame, as_of: date, days: int) -> DataFrame:
    """Filter to rows dated in the ``days`` calendar days before ``as_of`` (exclusive)."""
    return df.filter(
        F.col("date").between(as_of - timedelta(days), as_of - timedelta(1))
    )


def get_trailing_bars(
    deliveries: DataFrame, as_of: date, days: int, symbols: Symbols | None = None
) -> DataFrame:
    """Return the bars in a lookback window as known on ``as_of``, optionally filtered by symbol."""
    trailing_deliveries = filter_trailing_days(
        filter_fetched_before(deliveries, as_of + timedelta(1)), as_of, days
    )
    return current_bars(filter_symbols(trailing_deliveries, symbols))


def filter_symbols(df: DataFrame, symbols: Symbols | None) -> DataFrame:
    """Filter to the given symbols, or return all rows if ``symbols`` is None."""
    if isinstance(symbols, DataFrame):
        return df.join(symbols, "symbol", "left_semi")
    return df if symbols is None else df.filter(F.col("symbol").isin(list(symbols)))


def symbols_to_df(spark: SparkSession, symbols: Symbols) -> DataFrame:
    """Return ``symbols`` as a DataFrame of symbol keys."""
    if isinstance(symbols, DataFrame):
        return symbols
    return key_list(spark.createDataFrame(zip(symbols), "symbol string"), ["symbol"])


def strip_symbol_quotes(df: DataFrame) -> DataFrame:
    """Strip double quotes from ``symbol`` so that quoted and unquoted variants form one series."""
    return df.withColumn("symbol", strip_quotes("symbol"))


def symbol_date_key() -> Column:
    """Build a composite key string such as ``ACME_2025-01-31``; null if symbol or date is null."""
    return F.expr("concat(symbol, '_', string(date))")


def with_symbol_date_key(bars: DataFrame) -> DataFrame:
    """Prepend ``symbol_date_key`` and select the columns of the ``stock_input`` schema."""
    key = symbol_date_key().alias("symbol_date_key")
    return bars.select(key, "date", "symbol", *PRICE_COLUMNS, "volume")


def fill_nulls_with_zero(bars: DataFrame) -> DataFrame:
    """Replace null prices and volumes with zero."""
    return bars.fillna(0, [*PRICE_COLUMNS, "volume"])


def get_latest_response_bars(
    parsed_payloads: DataFrame, max_bars: int | None = None
) -> DataFrame:
    """Return the bars from each symbol's latest payload, optionally only the newest ``max_bars``."""
    bars = F.col("bars") if max_bars is None else F.slice("bars", 1, max_bars)
    responses = parsed_payloads.select("symbol", "payload_id", bars.alias("bars"))
    return explode_bars(get_latest_records(responses, ["symbol"], "payload_id")).drop(
        "payload_id"
    )


def quoted_days(parsed_payloads: DataFrame) -> DataFrame:
    """Explode all payloads into bars and deduplicate by symbol and date, keeping the latest."""
    return get_latest_records(
        explode_bars(parsed_payloads), BAR_KEY, "payload_id"
    ).drop("payload_id")
