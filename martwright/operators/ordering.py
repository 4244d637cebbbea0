"""Order-dependent operators that avoid sorting a whole table or a hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.scratch import materialize

Order = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in column ``rank`` if given.

    For ``n`` up to 1,000, Spark applies the per-key limit in each map task before the shuffle, so
    hot keys do not cause skew.
    """
    rank_col = rank or "_rank"
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n).drop("_rank")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the latest record per key. Rows with the same key and version must be identical.

    Each column is aggregated separately, so duplicates are combined before the shuffle and unused
    columns can still be pruned from the scan.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        *(F.max_by(name, version_col).alias(name) for name in value_cols)
    )
    return latest_df.select(*df.columns)


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers across the whole DataFrame. ``order_by`` must have no ties.

    Each range partition is numbered locally, then offset by the row count of earlier partitions.
    """
    partitioned_df = _range_partition(df, order_by)
    sizes_df = partitioned_df.groupBy("_slice").agg(
        F.min("_ordinal").alias("first"), F.count("*").alias("size")
    )
    # The global window is safe: it sees one row per shuffle partition, regardless of data size.
    preceding_count = F.sum("size").over(Window.orderBy("_slice")) - F.col("size")
    offsets_df = sizes_df.select(
        "_slice", (start + preceding_count - F.col("first")).alias("_shift")
    )
    joined_df = partitioned_df.join(F.broadcast(offsets_df), "_slice")
    return joined_df.select(*df.columns, F.expr("_ordinal + _shift").alias(output_col))


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_col: Column | str,
    output_col: str,
) -> DataFrame:
    """Add ``value_col`` from the key's previous row: a ``lag`` for keys too large for one task.

    A hot key spans multiple range partitions. The lag is computed within each partition, and its
    first row uses the previous partition's last row. ``order_by`` must have no ties within a key.
    """
    partitioned_df = _range_partition(df, [*keys, *order_by])
    key = F.struct(*keys)
    last_rows_df = partitioned_df.groupBy("_slice").agg(
        F.max_by(key, "_ordinal").alias("key"),
        F.max_by(value_col, "_ordinal").alias("value"),
    )
    # The global window is safe: it sees one row per shuffle partition, regardless of data size.
    boundary_df = last_rows_df.select(
        "_slice",
        F.lag(F.struct("key", "value")).over(Window.orderBy("_slice")).alias("_handed"),
    )
    window = Window.partitionBy("_slice", *keys).orderBy("_ordinal")
    previous_value = F.when(
        F.row_number().over(window) > 1, F.lag(value_col).over(window)
    ).when(F.col("_handed.key") == key, F.col("_handed.value"))
    return partitioned_df.join(F.broadcast(boundary_df), "_slice").select(
        *df.columns, previous_value.alias(output_col)
    )


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort into balanced range partitions (``_slice``), each with consecutive ``_ordinal`` values.

    Range boundaries are sampled and vary between evaluations, so the result is materialized.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_ordinal": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols))
