"""Helpers for creating, combining and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Build a single-row DataFrame of literals without starting a Python worker."""
    return spark.range(0, 1, numPartitions=1).select(*columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_breakdowns(
    df: DataFrame, breakdowns: Mapping[str, Column], label_col: str, value_col: str
) -> DataFrame:
    """Repeat each row once per breakdown so that a single aggregation computes them all.

    The downstream partial aggregation combines the extra rows before they reach the shuffle.
    """
    stack_args = [
        arg for name, column in breakdowns.items() for arg in (F.lit(name), column)
    ]
    return df.select(
        "*", F.stack(F.lit(len(breakdowns)), *stack_args).alias(label_col, value_col)
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan to at least one partition per core before expensive per-row work.

    A scan that already has enough partitions, as any large one does, is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
