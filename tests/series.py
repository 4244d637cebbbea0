"""Helper for building test price series from explicit closing prices."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession


def create_daily_bars(
    spark: SparkSession,
    start: date = date(2025, 1, 1),
    **closes: Iterable[float | None],
) -> DataFrame:
    """Create a DataFrame of bars on consecutive days from each symbol's closing prices."""
    rows = [
        (symbol, start + timedelta(days), None if close is None else float(close))
        for symbol, values in closes.items()
        for days, close in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "symbol string, date date, close double"
    ).coalesce(2)
