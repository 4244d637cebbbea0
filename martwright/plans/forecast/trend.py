"""Linear trend forecasts from a least-squares fit to each series."""

from __future__ import annotations

from pyspark.sql import DataFrame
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


def fit(observations: DataFrame) -> DataFrame:
    """Regress value on row number for each series with at least three non-null values.

    Squared residuals are summed directly: deriving them from sums of squares loses all precision
    when the fit is nearly perfect.
    """
    indexed_points = points(observations).withColumn(
        "number", F.row_number().over(ordered_series_window())
    )
    points_with_stats = indexed_points.select(
        "*",
        F.count("*").over(full_series_window()).cast("double").alias("n"),
        F.avg("value").over(full_series_window()).alias("mean"),
        F.regr_slope("value", "number").over(full_series_window()).alias("slope"),
    )
    residual_expr = "value - mean - slope * (number - (n + 1) / 2)"
    return (
        points_with_stats.filter(F.col("n") >= MIN_POINTS)
        .groupBy("series", "n", "mean", "slope")
        .agg(
            F.max("ts").alias("last_date"),
            F.expr(f"sqrt(sum(power({residual_expr}, 2)) / (n - 2)) AS sigma"),
        )
    )


def predict(
    model: DataFrame,
    periods: int = DEFAULT_HORIZON,
    confidence_level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Extrapolate each trend over the next ``periods`` weekdays, with prediction intervals."""
    forecast_steps = model.withColumn("step", steps(periods)).withColumn(
        "from_middle", F.expr("(n - 1) / 2 + step")
    )
    standard_error = F.expr(
        "sigma * sqrt(1 + 1 / n + power(from_middle, 2) / (n * (n * n - 1) / 12))"
    )
    return forecast_steps.select(
        "series",
        add_weekdays(F.col("last_date"), F.col("step")).alias("ts"),
        *forecast_with_bounds(
            F.expr("mean + slope * from_middle"),
            z_score_for_confidence(confidence_level) * standard_error,
        ),
    )
