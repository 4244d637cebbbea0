"""Helpers for merging source rows into a target table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.scratch import materialize


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def key_list(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the distinct keys of ``df`` for a semi or anti join against a large table.

    Spark applies skew join handling only if neither side is an aggregate on the join key.
    Materializing also gives it the size up front, so a small key set can be broadcast to avoid
    shuffling the large table.
    """
    return materialize(df.select(*keys).distinct())


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pass rows through, failing the query that reads them if a key is null or repeated.

    The check rides on the shuffle that the following join needs anyway.
    """
    value_aggs = [F.first(name).alias(name) for name in df.columns if name not in keys]
    counted_df = df.groupBy(*keys).agg(F.count("*").alias("_copies"), *value_aggs)
    message = F.concat(
        F.lit("Source key is null or repeated: "), F.struct(*keys).cast("string")
    )
    assertion = F.assert_true(has_non_null_key(keys) & (F.col("_copies") == 1), message)
    return counted_df.filter(assertion.isNull()).select(*df.columns)


def update_matched_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace matched target rows with their source row, keeping unmatched target rows as is.

    The source must have at most one row per key.
    """
    updates_df = source_df.select(*keys, F.struct(*target_df.columns).alias("_new"))
    merged_row = F.coalesce("_new", F.struct(*target_df.columns)).alias("_row")
    return (
        target_df.join(updates_df, list(keys), "left")
        .select(merged_row)
        .select("_row.*")
    )


def drop_stale_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Drop source rows whose key already has a newer version in the target."""
    target_versions_df = target_df.select(*keys, F.col(version_col).alias("_stored"))
    joined_df = source_df.join(target_versions_df, list(keys), "left")
    return joined_df.filter(f"_stored IS NULL OR _stored <= `{version_col}`").select(
        *source_df.columns
    )
