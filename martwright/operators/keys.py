"""Key profiling: duplicate keys, duplicate rows, heavy hitters and join coverage.

Rows are counted per key before any other processing, so partial aggregation reduces a hot key to
one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.frames import union_by_name


def repeated_keys(df: DataFrame, key: str, ignore: Sequence[str] = ()) -> DataFrame:
    """Return duplicate non-null keys with their total and distinct row counts.

    Columns in ``ignore`` are excluded when comparing rows.
    """
    non_null_df = df.filter(F.isnotnull(key)).drop(*ignore)
    variants_df = non_null_df.groupBy(*non_null_df.columns).agg(
        F.count("*").alias("_copies")
    )
    return (
        variants_df.groupBy(key)
        .agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants"))
        .filter("n_rows > 1")
        .select(F.col(key).cast("string").alias("key_value"), "n_rows", "n_variants")
    )


def profile_duplicates(df: DataFrame, key: str | None = None) -> DataFrame:
    """Return a single-row summary of a table's row and key uniqueness.

    Nulls compare equal, so two null keys fail the key check. ``top_key`` is the most frequent
    non-null key as a string, with ties broken by the smallest key. If ``key`` is omitted, only
    whole rows are compared.
    """
    variants_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    key_counts_df = variants_df.groupBy(
        (F.col(key) if key else F.lit(None).cast("string")).alias("key")
    ).agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants"))
    totals_df = key_counts_df.selectExpr(
        "coalesce(sum(n_rows), 0) AS total_rows",
        "coalesce(sum(n_variants), 0) AS distinct_rows",
        "min(struct(-n_rows AS rarity, key)) FILTER (WHERE key IS NOT NULL) AS top",
        f"coalesce(sum(n_rows) FILTER (WHERE key IS NULL AND {key is not None}), 0) AS null_keys",
    )
    return totals_df.selectExpr(
        "total_rows",
        "distinct_rows",
        "string(top.key) AS top_key",
        "coalesce(-top.rarity, 0) AS top_count",
        "null_keys",
        "greatest(-top.rarity, null_keys) <= 1 AS key_passed",
        "total_rows = distinct_rows AS rows_passed",
    )


def count_keys_by_side(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Count rows per key on each side, as ``n_left`` and ``n_right``, in a single shuffle."""
    combined_df = union_by_name(
        df.select(key, F.lit(is_left).alias("_left"))
        for df, is_left in ((left_df, True), (right_df, False))
    )
    return combined_df.groupBy(key).agg(
        F.expr("count_if(_left) AS n_left"), F.expr("count_if(NOT _left) AS n_right")
    )


def compare_key_counts(
    before_df: DataFrame, after_df: DataFrame, key: str
) -> DataFrame:
    """Return each key's row count before and after a load, and whether the counts match."""
    return count_keys_by_side(before_df, after_df, key).selectExpr(
        f"`{key}`",
        "n_left AS n_before",
        "n_right AS n_after",
        "n_left = n_right AS same",
    )


def profile_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Summarize in one row how a join on ``key`` would drop or fan out left rows, without joining."""
    has_key = f"`{key}` IS NOT NULL"
    metrics = {
        "left_rows": "n_left",
        "null_keys": f"if({has_key}, 0, n_left)",
        "unmatched": f"if({has_key} AND n_right = 0, n_left, 0)",
        "matched_once": f"if({has_key} AND n_right = 1, n_left, 0)",
        "matched_many": f"if({has_key} AND n_right > 1, n_left, 0)",
        "joined_rows": f"if({has_key}, n_left * n_right, 0)",
    }
    return count_keys_by_side(left_df, right_df, key).selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items())
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Find keys that account for at least ``min_share`` of the non-null-key rows, in one scan.

    A fixed-size frequent-items sketch avoids shuffling every key. Its error is less than a quarter
    of ``min_share``, so every key above ``min_share`` is returned and none below half of it is.
    """
    max_items = int(2 / min_share)
    top_k_df = df.filter(F.isnotnull(key)).selectExpr(
        f"approx_top_k(`{key}`, {max_items}, {20 * max_items}) AS top",
        "count(*) AS total_rows",
    )
    return (
        top_k_df.select(F.inline("top"), "total_rows")
        .filter(F.col("count") >= 0.75 * min_share * F.col("total_rows"))
        .selectExpr(
            "string(item) AS key_value", "count AS estimated_rows", "total_rows"
        )
    )
