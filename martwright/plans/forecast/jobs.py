"""Jobs that train, save and apply forecast models. Prediction needs only the saved model."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.merge import key_list
from martwright.plans.forecast import automatic, drift, pooled, series
from martwright.plans.forecast.series import DEFAULT_CONFIDENCE_LEVEL, DEFAULT_HORIZON
from martwright.plans.market.bars import (
    Symbols,
    filter_symbols,
    symbols_to_df,
    strip_symbol_quotes,
)
from martwright.plans.market.jobs import load_prices
from martwright.reporting import log_summary
from martwright.scratch import cached
from martwright.session import run_concurrently
from martwright.sinks.warehouse import Warehouse, register_temp_view

DRIFT_MODEL = "models.price_drift"
POOLED_MODEL = "models.pooled_returns"
FORECAST_TABLE = "adhoc.market_data_forecast"


def create_training_view(bars: DataFrame) -> DataFrame:
    """Register the training data as the temp view ``market_data_view``."""
    return register_temp_view(
        "market_data_view", bars.select("date", "close", "symbol")
    )


def train(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Fit the drift model to every symbol, skipping untrainable ones, and overwrite the saved model."""
    return warehouse.publish(
        DRIFT_MODEL, drift.fit(series.to_observations(create_training_view(bars)))
    )


def predict(
    warehouse: Warehouse,
    periods: int = DEFAULT_HORIZON,
    confidence_level: float = DEFAULT_CONFIDENCE_LEVEL,
    after: Column | None = None,
) -> DataFrame:
    """Overwrite the forecast table with predictions from the saved drift model."""
    forecasts = drift.predict(
        warehouse.read(DRIFT_MODEL), periods, confidence_level, after
    )
    return warehouse.publish(FORECAST_TABLE, forecasts)


def evaluate(
    warehouse: Warehouse,
    bars: DataFrame,
    holdout: int = DEFAULT_HORIZON,
    confidence_level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Publish holdout accuracy metrics per symbol and log the mean of each metric."""
    metrics = drift.evaluate(series.to_observations(bars), holdout, confidence_level)
    published_metrics = warehouse.publish("audit.forecast_metrics", metrics)
    log_summary(
        "forecast accuracy",
        published_metrics.groupBy("metric").agg(F.avg("value").alias("mean")),
    )
    return published_metrics


def publish_timeline(
    warehouse: Warehouse, bars: DataFrame, symbols: Symbols | None = None
) -> DataFrame:
    """Overwrite ``market_data`` with actual closes and saved forecasts, sorted by symbol and date."""
    timeline = filter_symbols(
        series.build_timeline(bars, warehouse.read(FORECAST_TABLE)), symbols
    )
    return warehouse.publish(
        "analytics.market_data", timeline.orderBy("symbol", "date")
    )


def build_market_forecast(
    warehouse: Warehouse,
    bars: DataFrame,
    periods: int = DEFAULT_HORIZON,
    confidence_level: float = DEFAULT_CONFIDENCE_LEVEL,
    symbols: Symbols | None = None,
) -> DataFrame:
    """Train, evaluate, forecast the days after each symbol's last bar, and publish the timeline.

    If ``symbols`` is given, the timeline is filtered to those symbols.
    """
    warehouse.create_schemas("adhoc", "analytics")
    with cached(bars.select("symbol", "date", "close")) as closes:

        def train_and_publish() -> DataFrame:
            train(warehouse, closes)
            predict(warehouse, periods, confidence_level, after=F.col("last_seen"))
            return publish_timeline(warehouse, closes, symbols)

        timeline, _ = run_concurrently(
            warehouse.spark,
            train_and_publish,
            lambda: evaluate(warehouse, closes, periods, confidence_level),
        )
    return timeline


def forecast_watchlist(
    warehouse: Warehouse, deliveries: DataFrame, symbols: Symbols, as_of: date
) -> DataFrame:
    """Run the daily pipeline: reload prices for ``symbols``, then forecast from the loaded table.

    Double quotes are stripped from symbols. Training runs only if the load succeeds, and the job
    is idempotent.
    """
    watchlist = key_list(
        strip_symbol_quotes(symbols_to_df(warehouse.spark, symbols)), ["symbol"]
    )
    loaded_prices = load_prices(
        warehouse, strip_symbol_quotes(deliveries), watchlist, as_of
    )
    return build_market_forecast(warehouse, filter_symbols(loaded_prices, watchlist))


def build_automatic_forecast(
    warehouse: Warehouse,
    bars: DataFrame,
    periods: int = DEFAULT_HORIZON,
    confidence_level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Save an automatically selected model per symbol and publish its forecasts."""
    fitted_model = automatic.fit(
        series.to_observations(bars), periods, confidence_level
    )
    saved_model = warehouse.publish("models.price_automatic", fitted_model)
    return warehouse.publish(
        "adhoc.automatic_forecast", automatic.predict(saved_model, periods)
    )


def train_pooled(warehouse: Warehouse, bars: DataFrame, before: date) -> None:
    """Fit the pooled model on returns dated earlier than ``before`` and save it."""
    with cached(
        pooled.build_examples(bars.filter(F.col("date") < before))
    ) as training_examples:
        warehouse.table(POOLED_MODEL).replace_files(
            pooled.train(training_examples).save
        )


def predict_pooled(warehouse: Warehouse, bars: DataFrame, since: date) -> DataFrame:
    """Publish the saved pooled model's predictions from ``since`` onward and log their accuracy."""
    model = LinearRegressionModel.load(warehouse.table(POOLED_MODEL).files())
    scoring_examples = pooled.build_examples(bars).filter(F.col("date") >= since)
    predictions = warehouse.publish(
        "analytics.return_predictions", pooled.predict(model, scoring_examples)
    )
    log_summary("pooled model accuracy", pooled.accuracy(predictions))
    return predictions
