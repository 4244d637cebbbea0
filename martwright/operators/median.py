"""Exact median for groups too large to sort in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.scratch import materialize


def exact_median(
    df: DataFrame, key: str, value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact ``median`` of finite, non-null values per non-null key, in two scans.

    A quantile sketch first finds lower and upper bounds on each group's median. Only the count of
    values outside the bounds matters, so they are clamped to the bounds and aggregated before the
    shuffle. About ``6 / accuracy`` of each group remains to be sorted.
    """
    margin = 3 / accuracy
    bounds = F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    bounds_df = df.groupBy(key).agg(
        bounds.alias("_bracket"), F.count("*").alias("_size")
    )
    clamped_value = F.expr(f"least(greatest(`{value_col}`, _bracket[0]), _bracket[1])")
    counts_df = (
        df.join(materialize(bounds_df), key)
        .groupBy(key, "_size", clamped_value.alias("_value"))
        .count()
    )
    ranked_df = counts_df.withColumn(
        "_rank", F.sum("count").over(Window.partitionBy(key).orderBy("_value"))
    )
    lower_median = F.expr("min(_value) FILTER (WHERE 2 * _rank >= _size)")
    upper_median = F.expr("min(_value) FILTER (WHERE 2 * _rank > _size)")
    return ranked_df.groupBy(key).agg(
        ((lower_median + upper_median) / 2).alias("median")
    )
