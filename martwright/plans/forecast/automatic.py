"""Forecasting with automatic selection of trend, weekly seasonality and interval width per series.

The first differences of a series are modelled with up to two components: a constant drift and a
day-of-week effect. Components are selected by the Bayesian information criterion (BIC).
Prediction intervals use empirical quantiles of the selected model's in-sample errors at each
horizon, so they widen for heavy tails and momentum without any distributional assumption.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.numbers import z_score_for_confidence
from martwright.plans.forecast.series import (
    DEFAULT_CONFIDENCE_LEVEL,
    MIN_POINTS,
    DEFAULT_HORIZON,
    ordered_series_window,
    points,
    steps,
    full_series_window,
    forecast_with_bounds,
)

# Minimum differences per weekday to fit seasonality, and minimum errors to estimate a quantile.
# With fewer errors, the bounds fall back to those of a Gaussian random walk.
MIN_CYCLES = 3
MIN_ERRORS = 30


def fit(
    observations: DataFrame,
    periods: int = DEFAULT_HORIZON,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Select and fit a model for each series with at least three points.

    ``changes`` holds the expected change per weekday, starting on Monday. ``margins`` holds the
    half-width of the prediction interval at each step up to ``periods``.
    """
    fitted = _with_best_model(_with_components(observations)).withColumns(
        {
            "base": F.expr("if(choice.has_trend, drift, 0)"),
            "seasonal": F.expr("if(choice.has_season, effect, 0)"),
        }
    )
    residual = F.expr("change - base - seasonal")
    cumulative_residuals = fitted.withColumn(
        "walk", F.zeroifnull(F.sum(residual).over(ordered_series_window()))
    )
    horizons = range(1, periods + 1)
    errors = cumulative_residuals.withColumns(
        {
            f"error_{h}": F.abs(
                F.col("walk") - F.lag("walk", h).over(ordered_series_window())
            )
            for h in horizons
        }
    )
    changes = [
        F.expr(f"max(base) + coalesce(max(seasonal) FILTER (WHERE weekday = {day}), 0)")
        for day in range(7)
    ]
    margins = [
        F.expr(f"""
            if(count(error_{h}) >= {MIN_ERRORS},
               percentile(error_{h}, {level}),
               {z_score_for_confidence(level)} * sqrt({h} * avg(error_1 * error_1)))""")
        for h in horizons
    ]
    return errors.groupBy("series", "choice.has_trend", "choice.has_season").agg(
        F.max("ts").alias("last_date"),
        F.max_by("value", "ts").alias("last_value"),
        F.expr("max(weekday) > 4 AS has_weekends"),
        F.array(*changes).alias("changes"),
        F.array(*margins).alias("margins"),
    )


def predict(model: DataFrame, periods: int = DEFAULT_HORIZON) -> DataFrame:
    """Forecast the next ``periods`` days, skipping weekends for series with no weekend data."""
    future_dates = (
        model.withColumn("ahead", steps(2 * periods + 2))
        .withColumn("ts", F.date_add("last_date", "ahead"))
        .filter("has_weekends OR weekday(ts) < 5")
    )
    forecast_steps = future_dates.select(
        "*",
        F.row_number().over(ordered_series_window()).alias("step"),
        F.sum(F.expr("changes[weekday(ts)]"))
        .over(ordered_series_window())
        .alias("change"),
    ).filter(F.col("step") <= periods)
    forecast_cols = forecast_with_bounds(
        F.expr("last_value + change"), F.expr("element_at(margins, step)")
    )
    return forecast_steps.select(
        "series", "ts", *forecast_cols, "has_trend", "has_season"
    )


def _with_components(observations: DataFrame) -> DataFrame:
    """Add the first difference (``change``), the series ``drift`` and the weekday ``effect``."""
    differenced = points(observations).select(
        "*",
        (F.col("value") - F.lag("value").over(ordered_series_window())).alias("change"),
        F.weekday("ts").alias("weekday"),
    )
    drift = F.avg("change").over(full_series_window())
    weekday_mean = F.avg("change").over(Window.partitionBy("series", "weekday"))
    weekday_bitmask = F.bit_or(F.expr("shiftleft(1, weekday)")).over(
        full_series_window()
    )
    return differenced.select(
        "*",
        F.count("change").over(full_series_window()).alias("n_changes"),
        F.bit_count(weekday_bitmask).alias("n_weekdays"),
        drift.alias("drift"),
        (weekday_mean - drift).alias("effect"),
    ).filter(F.col("n_changes") >= MIN_POINTS - 1)


def _with_best_model(components: DataFrame) -> DataFrame:
    candidates = [
        _build_candidate_model(*flags) for flags in product((False, True), repeat=2)
    ]
    return components.withColumn("choice", F.least(*candidates))


def _build_candidate_model(has_trend: bool, has_season: bool) -> Column:
    """Return a candidate model as a struct that sorts by BIC, or null if the series is too short."""
    residual = F.expr(f"change - {int(has_trend)} * drift - {int(has_season)} * effect")
    n_params = F.expr(f"{int(has_trend)} + {int(has_season)} * (n_weekdays - 1)")
    # Floor the variance so that fits exact up to rounding error tie and the simplest is selected.
    variance_floor = (
        1e-24 * F.avg(F.expr("value * value")).over(full_series_window()) + 1e-300
    )
    variance = F.greatest(
        F.avg(residual * residual).over(full_series_window()), variance_floor
    )
    bic = F.col("n_changes") * F.log(variance) + n_params * F.log("n_changes")
    has_enough_history = F.expr(
        f"NOT {has_season} OR n_changes >= {MIN_CYCLES} * n_weekdays"
    )
    return F.when(
        has_enough_history,
        F.struct(
            bic.alias("criterion"),
            F.lit(has_trend).alias("has_trend"),
            F.lit(has_season).alias("has_season"),
        ),
    )
