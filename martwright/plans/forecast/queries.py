"""Forecast queries over the price deliveries in a directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.text import strip_quotes
from martwright.operators.ordering import get_latest_records
from martwright.plans.forecast import drift, jobs, series, smoothing, trend
from martwright.plans.market.bars import (
    BAR_KEY,
    current_bars,
    read_bars,
    strip_symbol_quotes,
)
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import read_source

HELD_OUT_FROM = date(2025, 3, 1)
WATCHLIST_RUN = date(2025, 3, 25)


def closing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing prices in the observation schema used by the forecast models."""
    return series.to_observations(read_bars(spark, data_dir))


def training_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the training view and return its contents."""
    return jobs.create_training_view(read_bars(spark, data_dir))


def series_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each series to the unquoted symbol used for its forecasts in the timeline."""
    labels = closing_series(spark, data_dir).select("series").distinct()
    return labels.withColumn("symbol", strip_quotes("series"))


def actuals_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline of actual closes only, with null forecast columns."""
    return series.select_actuals(read_bars(spark, data_dir)).drop("series")


def market_forecast_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the timeline of closes and seven-day forecasts with 95% intervals."""
    bars = current_bars(
        strip_symbol_quotes(read_source(spark, data_dir, "stock_price"))
    )
    return jobs.build_market_forecast(Warehouse.temporary(spark), bars).drop("series")


def watchlist_load_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the last 180 days for symbols in ``quote_payloads`` and return their forecast timeline."""
    watchlist = read_source(spark, data_dir, "quote_payloads").select("symbol")
    deliveries = read_source(spark, data_dir, "stock_price")
    warehouse = Warehouse.temporary(spark)
    return jobs.forecast_watchlist(
        warehouse, deliveries, watchlist, WATCHLIST_RUN
    ).drop("series")


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closes and drift forecasts for the next seven weekdays as a single lazy query."""
    bars = read_bars(spark, data_dir)
    forecasts = drift.predict(drift.fit(series.to_observations(bars)), weekdays=True)
    return series.build_timeline(bars, forecasts).drop("series")


def forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and return the saved drift model for all symbols, including those with no dated bars."""
    latest_deliveries = get_latest_records(
        read_source(spark, data_dir, "stock_price"), BAR_KEY, "bar_id"
    )
    model = jobs.train(Warehouse.temporary(spark), latest_deliveries).drop("last_seen")
    return model.withColumnsRenamed({"series": "symbol", "last_value": "last_close"})


def training_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' training status, skipping untrainable series instead of failing."""
    return drift.fit(closing_series(spark, data_dir), on_error="skip").select(
        "series", "status"
    )


def forecast_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days from the saved drift model, with 95% prediction intervals."""
    warehouse = Warehouse.temporary(spark)
    jobs.train(warehouse, read_bars(spark, data_dir))
    return jobs.predict(warehouse)


def forecast_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the drift model on a holdout of each symbol's last seven closes."""
    return drift.evaluate(closing_series(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the drift model over the full history against a naive last-close baseline."""
    return drift.backtest(closing_series(spark, data_dir)).withColumnRenamed(
        "series", "symbol"
    )


def forecast_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven weekdays from each symbol's linear trend, with 95% prediction intervals."""
    return trend.predict(trend.fit(closing_series(spark, data_dir)))


def forecast_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's best smoothing constant and its one-step-ahead forecast."""
    return smoothing.tune_alpha(closing_series(spark, data_dir)).withColumnRenamed(
        "series", "symbol"
    )


def forecast_auto_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven trading days, selecting trend, seasonality and intervals per symbol."""
    return jobs.build_automatic_forecast(
        Warehouse.temporary(spark), read_bars(spark, data_dir)
    )


def forecast_pooled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the pooled model on returns before ``HELD_OUT_FROM`` and score the holdout period."""
    warehouse = Warehouse.temporary(spark)
    bars = read_bars(spark, data_dir)
    jobs.train_pooled(warehouse, bars, before=HELD_OUT_FROM)
    return jobs.predict_pooled(warehouse, bars, since=HELD_OUT_FROM)
