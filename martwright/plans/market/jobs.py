"""Jobs that load prices and publish indicators. Each returns the rows of the table it wrote."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_ntz_lit
from martwright.operators.checks import NotNull, Unique, within_range
from martwright.operators.keys import compare_key_counts
from martwright.operators.merge import key_list
from martwright.operators.ordering import with_global_row_number
from martwright.plans.market import bars as price_bars
from martwright.plans.market import indicators
from martwright.plans.market.bars import BAR_KEY, BAR_SCHEMA, Symbols
from martwright.reporting import log
from martwright.scratch import cached
from martwright.session import run_concurrently
from martwright.sinks.audits import CheckError, run_checks
from martwright.sinks.database import Database
from martwright.sinks.loads import replace_by_key, take_snapshot
from martwright.sinks.table import partition_by_month
from martwright.sinks.warehouse import Warehouse, register_temp_view
from martwright.sources.quotes import parse_payloads

RECENT_QUOTES_TABLE = "raw.stock_data"
MOVING_AVERAGES_TABLE = "analytics.stock_moving_averages"

INDICATOR_CHECKS = [
    Unique("stock_indicators", "symbol_date_key"),
    NotNull("stock_indicators", "symbol_date_key"),
]
ANALYTICS_CHECKS = [
    *(NotNull("stock_analytics", column) for column in ("symbol", "date", "close")),
    within_range("stock_analytics", "rsi_14d", 0, 100),
]
DELIVERY_CHECKS = [
    *(NotNull("stock_table", column) for column in ("symbol", "date", "close", "key")),
    Unique("stock_table", "key"),
]


def load_recent_quotes(
    warehouse: Warehouse, payloads: DataFrame, keep: int = 90
) -> DataFrame:
    """Replace each symbol's rows with the ``keep`` most recent bars of its latest ``ok`` response.

    Symbols with no valid, non-empty response are unchanged. Malformed responses are recorded in an
    audit table.
    """
    table = warehouse.table(RECENT_QUOTES_TABLE).create(
        BAR_SCHEMA, warehouse.by_key("symbol")
    )
    with cached(parse_payloads(payloads)) as parsed_df:
        malformed_df = parsed_df.filter("status = 'broken'").select(
            "payload_id", "symbol"
        )
        log.info(
            "Broken payloads: %d",
            warehouse.publish("audit.broken_payloads", malformed_df).count(),
        )
        bars = price_bars.get_latest_response_bars(
            parsed_df.filter("status = 'ok'"), keep
        )
        return replace_by_key(table, bars, ["symbol"]).read()


def verify_idempotent_load(
    before_df: DataFrame, load_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Rerun a load and raise ``CheckError`` if any symbol's row count differs from ``before_df``."""
    after_df = load_fn()
    mismatches = (
        compare_key_counts(before_df, after_df, "symbol").filter("NOT same").take(10)
    )
    if mismatches:
        raise CheckError(
            "Running the load again changed row counts, such as", mismatches
        )
    return after_df


def refresh_quotes(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Rebuild the daily price table from each symbol's latest well-formed response.

    Numeric nulls are filled with zero. Symbols whose latest such response is empty are dropped.
    """
    valid_df = parse_payloads(payloads).filter("status <> 'broken'")
    bars = price_bars.fill_nulls_with_zero(
        price_bars.get_latest_response_bars(valid_df)
    )
    return warehouse.table("raw.daily_prices").create(BAR_SCHEMA).overwrite(bars).read()


def load_prices(
    warehouse: Warehouse,
    deliveries: DataFrame,
    symbols: Symbols,
    as_of: date,
    days: int = 180,
) -> DataFrame:
    """Replace the rows of the given symbols with their trailing bars, leaving others unchanged.

    If a requested symbol has no new bars, its existing rows are deleted.
    """
    table = warehouse.table("raw.stock_price").create(
        BAR_SCHEMA, warehouse.by_key("symbol")
    )
    symbols_df = price_bars.symbols_to_df(warehouse.spark, symbols)
    bars = price_bars.get_trailing_bars(deliveries, as_of, days, symbols)
    return replace_by_key(table, bars, ["symbol"], symbols_df).read()


def export_stock_input(
    database: Database,
    deliveries: DataFrame,
    as_of: date,
    symbols: Symbols | None = None,
    days: int = 90,
) -> DataFrame:
    """Drop and recreate the ``stock_input`` database table with the trailing bars and their keys."""
    bars = price_bars.with_symbol_date_key(
        price_bars.get_trailing_bars(deliveries, as_of, days, symbols)
    )
    database.replace_table("stock_input", bars)
    return database.read_table(
        deliveries.sparkSession, "stock_input", "date", as_of - timedelta(days), as_of
    )


def publish_indicators(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Replace ``stock_indicators``, and fail if its key is ever null or repeated."""
    published_df = warehouse.publish(
        "analytics.stock_indicators", indicators.compute_indicators(bars)
    )
    models = {"stock_indicators": published_df}
    run_checks(warehouse, "stock_indicators", models, INDICATOR_CHECKS, must_pass=True)
    return published_df


def build_indicators(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Publish and validate the indicators, then derive ``stock_trend`` and ``stock_rsi``."""
    indicators_df = publish_indicators(warehouse, bars)
    base_columns = ["symbol_date_key", "symbol", "close"]
    trend_df = indicators_df.filter("trend IS NOT NULL").select(
        *base_columns, "ma_5", "ma_20", "trend"
    )
    rsi_df = indicators_df.select(*base_columns, "avg_gain", "avg_loss", "rsi")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish("analytics.stock_trend", trend_df),
        lambda: warehouse.publish("analytics.stock_rsi", rsi_df),
    )
    return indicators_df


def build_dated_indicators(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Publish indicators for bars with a non-null trend, sorted and numbered by date and symbol."""
    columns = [
        "date",
        "symbol",
        "close",
        "daily_price_return",
        "ma_5",
        "ma_20",
        "trend",
    ]
    trend_df = indicators.compute_indicators(bars).filter("trend IS NOT NULL")
    indicators_df = trend_df.select(*columns, "avg_gain", "avg_loss", "rsi")
    numbered_df = with_global_row_number(
        indicators_df, ["date", "symbol"], "position", start=1
    )
    sorted_df = numbered_df.select("position", *indicators_df.columns).orderBy(
        "position"
    )
    return warehouse.publish("analytics.stock_indicators_dated", sorted_df)


def build_analytics(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Publish and validate the analytics table, using forecasts from the ``market_data`` table."""
    analytics_df = indicators.analytics(bars, warehouse.read("analytics.market_data"))
    published_df = warehouse.publish(
        "analytics.stock_analytics", analytics_df.orderBy(*BAR_KEY)
    )
    run_checks(
        warehouse,
        "stock_analytics",
        {"stock_analytics": published_df},
        ANALYTICS_CHECKS,
    )
    return published_df


def snapshot_indicators(
    warehouse: Warehouse, deliveries: DataFrame, run_date: date, days: int = 90
) -> DataFrame:
    """Rebuild the rolling indicator table as of the start of ``run_date`` and snapshot it.

    Each snapshot row keeps its initial values and is expired by the first run that excludes its bar.
    """
    recent_deliveries = price_bars.filter_trailing_days(
        price_bars.filter_fetched_before(deliveries, run_date), run_date, days
    )
    source_df = publish_indicators(
        warehouse, price_bars.current_bars(recent_deliveries)
    )
    snapshot_table = warehouse.table("snapshot.stock_indicators")
    return take_snapshot(
        snapshot_table, source_df, BAR_KEY, "date", deleted_at=run_date
    ).read()


def build_moving_averages(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Run a full refresh of the moving-average table."""
    averages_df = indicators.with_moving_averages(bars.select(*BAR_KEY, "close"))
    table = warehouse.table(MOVING_AVERAGES_TABLE).create(
        averages_df.schema, partition_by_month("date")
    )
    return table.overwrite(averages_df).read()


def restate_moving_averages(
    warehouse: Warehouse, deliveries: DataFrame, since: date
) -> DataFrame:
    """Incrementally update the moving-average table from deliveries fetched on or after ``since``.

    Only affected rows are upserted, and only their monthly partitions are rewritten. Returns the
    full table with an ``action`` column of ``inserted``, ``refreshed`` or ``kept``.
    """
    table = warehouse.table(MOVING_AVERAGES_TABLE)
    revised_keys = key_list(
        deliveries.filter(F.col("fetched_at") >= timestamp_ntz_lit(since)), BAR_KEY
    )
    revised_bars = price_bars.current_bars(
        deliveries.join(revised_keys, BAR_KEY, "left_semi")
    )
    changes = warehouse.publish(
        "audit.restated_averages",
        indicators.restated_averages(table.read(), revised_bars),
    )
    merged_df = replace_by_key(
        table, changes.drop("action"), BAR_KEY, listed=changes
    ).read()
    actions = changes.select(*BAR_KEY, "action")
    return merged_df.join(actions, BAR_KEY, "left").fillna({"action": "kept"})


def stock_table(deliveries: DataFrame) -> DataFrame:
    """Register the raw deliveries as a temp view with a composite symbol-date ``key`` column."""
    return register_temp_view(
        "stock_table", deliveries.withColumn("key", price_bars.symbol_date_key())
    )


def check_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Run data quality checks on raw deliveries, store the failures and return one row per check."""
    models = {"stock_table": stock_table(deliveries)}
    check_results = run_checks(warehouse, "stock_table", models, DELIVERY_CHECKS)
    rows_checked = F.lit(deliveries.count()).cast("bigint").alias("rows_checked")
    return check_results.select(
        "check_name", rows_checked, "failures", "should_warn", "should_error"
    )
