"""Read raw tables by name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.session import apply_default_settings
from martwright.sources.schemas import RAW_TABLES


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return (
        apply_default_settings(spark)
        .read.schema(RAW_TABLES[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def filter_loaded_between(
    df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter to rows with ``start <= loaded_on < end``. None leaves that side unbounded."""
    if start is not None:
        df = df.filter(F.col("loaded_on") >= start)
    return df if end is None else df.filter(F.col("loaded_on") < end)


def filter_loaded_before(df: DataFrame, run_date: date | None) -> DataFrame:
    """Filter to rows loaded before ``run_date``, or return all rows if it is None."""
    return filter_loaded_between(df, None, run_date)
