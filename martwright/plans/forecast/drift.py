"""Random walk with drift, fitted to all series at once.

Forecasts extrapolate each series' mean historical change. See Hyndman and Athanasopoulos,
*Forecasting: Principles and Practice*, 3rd edition, chapter 5. Gaps between dates are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import add_weekdays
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

# Each metric is the mean of its expression over the evaluated steps, ignoring nulls.
METRIC_TERMS = {
    "mae": "abs(actual - forecast)",
    "mse": "power(actual - forecast, 2)",
    "mape": "try_divide(abs(actual - forecast), abs(actual))",
    "smape": "try_divide(2 * abs(actual - forecast), abs(actual) + abs(forecast))",
    "coverage": "int(actual BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9)",
}


def fit(observations: DataFrame, on_error: str = "skip") -> DataFrame:
    """Return one row of parameters per series, with a ``status`` of ``fitted`` or ``skipped``.

    A series with fewer than three points or with duplicate timestamps cannot be fitted. It gets
    null parameters, or fails the query if ``on_error`` is ``"abort"``. ``last_seen`` is the
    date of the last observation, even if its value is null.
    """
    if on_error not in ("skip", "abort"):
        raise ValueError(f"on_error must be 'skip' or 'abort', got {on_error!r}")
    preceding_window = ordered_series_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    differenced = observations.select(
        "*",
        F.expr("if(value IS NULL, NULL, ts) AS point_ts"),
        (
            F.col("value") - F.last("value", ignorenulls=True).over(preceding_window)
        ).alias("change"),
        (F.col("ts") == F.lag("ts").over(ordered_series_window())).alias("repeated"),
    )
    series_stats = differenced.groupBy("series").agg(
        F.count("value").alias("n_points"),
        F.expr(f"count(value) >= {MIN_POINTS} AND count_if(repeated) = 0 AS trainable"),
        F.min_by("value", "point_ts").alias("first_value"),
        F.max_by("value", "point_ts").alias("last_value"),
        F.max("point_ts").alias("last_date"),
        F.stddev_samp("change").alias("sigma"),
        F.max("ts").alias("last_seen"),
    )
    on_error_expr = (
        "'skipped'" if on_error == "skip" else "raise_error('Cannot train ' || series)"
    )
    return series_stats.selectExpr(
        "series",
        f"if(trainable, 'fitted', {on_error_expr}) AS status",
        "n_points",
        "if(trainable, last_date, NULL) AS last_date",
        "if(trainable, last_value, NULL) AS last_value",
        "if(trainable, (last_value - first_value) / (n_points - 1), NULL) AS drift",
        "if(trainable, sigma, NULL) AS sigma",
        "last_seen",
    )


def predict(
    model: DataFrame,
    periods: int = DEFAULT_HORIZON,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
    after: Column | None = None,
    weekdays: bool = False,
) -> DataFrame:
    """Forecast the next calendar days, or weekdays, of every fitted series.

    Forecasts start after each series' last point, or after the later date ``after``, which may
    reference model columns. Calendar days up to that date then count as elapsed steps.
    """
    origin = F.col("last_date") if after is None else after
    forecast_steps = model.filter("status = 'fitted'").withColumn(
        "ahead", steps(periods)
    )
    future_dates = forecast_steps.withColumns(
        {
            "ts": (add_weekdays if weekdays else F.date_add)(origin, F.col("ahead")),
            "step": F.datediff(origin, "last_date") + F.col("ahead"),
        }
    )
    return future_dates.select("series", "ts", *_forecast_columns(level))


def evaluate(
    observations: DataFrame,
    holdout: int = DEFAULT_HORIZON,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Evaluate each series on a holdout of its last points, returning one row per metric."""
    origins = _build_rolling_origins(observations, holdout).filter(
        f"n_points = length - {holdout} AND n_points >= {MIN_POINTS}"
    )
    metric_exprs = [
        F.expr(f"avg({term}) AS {metric}") for metric, term in METRIC_TERMS.items()
    ]
    scores = _compare_with_actuals(origins, level).groupBy("series").agg(*metric_exprs)
    return scores.unpivot("series", list(METRIC_TERMS), "metric", "value")


def backtest(
    observations: DataFrame,
    periods: int = DEFAULT_HORIZON,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
    min_points: int = 20,
) -> DataFrame:
    """Compute rolling-origin accuracy per series and step, with a naive forecast as baseline."""
    origins = _build_rolling_origins(observations, periods).filter(
        F.col("n_points") >= max(min_points, MIN_POINTS)
    )
    return (
        _compare_with_actuals(origins, level)
        .groupBy("series", "step")
        .agg(
            F.count("*").alias("n_origins"),
            F.expr(f"avg({METRIC_TERMS['mae']}) AS mae"),
            F.expr("avg(abs(actual - last_value)) AS naive_mae"),
            F.expr(f"avg({METRIC_TERMS['coverage']}) AS coverage"),
        )
    )


def _build_rolling_origins(observations: DataFrame, periods: int) -> DataFrame:
    """Fit the model at every point over an expanding window and attach the subsequent actuals."""
    expanding_window = ordered_series_window().rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("value") - F.lag("value").over(ordered_series_window())
    future_values = [
        F.lead("value", step).over(ordered_series_window())
        for step in range(1, periods + 1)
    ]
    return (
        points(observations)
        .select(
            "series",
            F.col("value").alias("last_value"),
            F.first("value").over(expanding_window).alias("first_value"),
            F.row_number().over(ordered_series_window()).alias("n_points"),
            F.count("*").over(full_series_window()).alias("length"),
            F.stddev_samp(change).over(expanding_window).alias("sigma"),
            F.array(*future_values).alias("following"),
        )
        .withColumn(
            "drift", F.expr("try_divide(last_value - first_value, n_points - 1)")
        )
    )


def _compare_with_actuals(origins: DataFrame, level: float) -> DataFrame:
    return (
        origins.select("*", F.posexplode("following").alias("offset", "actual"))
        .filter("actual IS NOT NULL")
        .withColumn("step", F.col("offset") + 1)
        .select("series", "step", "actual", "last_value", *_forecast_columns(level))
    )


def _forecast_columns(level: float) -> list[Column]:
    standard_error = F.expr("sigma * sqrt(step * (1 + step / (n_points - 1)))")
    return forecast_with_bounds(
        F.expr("last_value + step * drift"),
        z_score_for_confidence(level) * standard_error,
    )
