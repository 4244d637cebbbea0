"""Schemas and helpers shared by all forecast models.

Models read observations (``series``, ``ts``, ``value``) and return forecasts (``series``,
``ts``, ``forecast``, ``lower_bound``, ``upper_bound``). ``ts`` is a date and a series has one
observation per date, so each series is small enough to sort in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.functions.numbers import is_finite
from martwright.functions.text import strip_quotes
from martwright.operators.frames import union_by_name

DEFAULT_HORIZON = 7
DEFAULT_CONFIDENCE_LEVEL = 0.95
MIN_POINTS = 3


def to_observations(
    df: DataFrame,
    series_col: str = "symbol",
    time_col: str = "date",
    target_col: str = "close",
) -> DataFrame:
    """Map columns to the observation schema. Undated and non-finite values become null."""
    value = F.when(
        is_finite(target_col) & F.isnotnull(time_col), F.col(target_col).cast("double")
    )
    return df.filter(F.isnotnull(series_col)).select(
        F.col(series_col).alias("series"),
        F.col(time_col).alias("ts"),
        value.alias("value"),
    )


def points(observations: DataFrame) -> DataFrame:
    """Return the observations with a non-null value."""
    return observations.filter("value IS NOT NULL")


def ordered_series_window() -> WindowSpec:
    """Return a window partitioned by ``series`` and ordered by ``ts``."""
    return Window.partitionBy("series").orderBy("ts")


def full_series_window() -> WindowSpec:
    """Return an unbounded window that reuses the sort of :func:`ordered_series_window`."""
    return ordered_series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def steps(periods: int) -> Column:
    """Explode into one row per forecast step, from 1 to ``periods``."""
    if periods < 1:
        raise ValueError(f"periods must be positive, got {periods}")
    return F.explode(F.sequence(F.lit(1), F.lit(periods)))


def forecast_with_bounds(forecast: Column, margin: Column) -> list[Column]:
    """Return the ``forecast``, ``lower_bound`` and ``upper_bound`` columns."""
    return [
        forecast.alias("forecast"),
        (forecast - margin).alias("lower_bound"),
        (forecast + margin).alias("upper_bound"),
    ]


def select_actuals(bars: DataFrame) -> DataFrame:
    """Return closes in the timeline schema, with null forecast columns."""
    null_double = F.lit(None).cast("double")
    return bars.select(
        "symbol",
        "date",
        F.col("close").alias("actual"),
        *forecast_with_bounds(null_double, null_double),
    ).withColumn("series", F.col("symbol"))


def build_timeline(bars: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union actual closes and forecasts into one table.

    Double quotes are stripped from ``symbol`` in forecast rows. ``series`` keeps the original
    value as a join key back to the bars.
    """
    renamed_forecasts = forecasts.withColumnRenamed("ts", "date")
    return union_by_name(
        [
            select_actuals(bars),
            renamed_forecasts.withColumn("symbol", strip_quotes("series")),
        ]
    )
