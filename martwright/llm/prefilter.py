"""Bloom filter for pruning rows before the shuffle of a join in which few rows match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.scratch import materialize

_MAX_CELLS = 1 << 20


def might_contain(df: DataFrame, key: str) -> Column:
    """Return a predicate testing whether ``key`` may occur in the materialized table ``df``.

    False positives are possible, but false negatives are not. Each lookup checks one bit of a
    broadcast Bloom filter of at most 8 MB. Beyond roughly ten million keys the filter saturates,
    leaving all the filtering to the subsequent join.
    """
    n_cells = min(df.count() // 2 + 1, _MAX_CELLS)
    cell_index = F.pmod(F.xxhash64(key), F.lit(n_cells)).cast("int")
    bit_mask = F.expr(f"shiftleft(1L, hash(`{key}`))")
    empty_cells = df.sparkSession.range(n_cells).selectExpr("id AS cell", "0L AS bit")
    cells = (
        empty_cells.union(df.select(cell_index, bit_mask))
        .groupBy("cell")
        .agg(F.bit_or("bit").alias("bits"))
    )
    bitset = F.sort_array(F.collect_list(F.struct("cell", "bits")))["bits"]
    return (
        materialize(cells.agg(bitset.alias("bits")))
        .scalar()[cell_index]
        .bitwiseAND(bit_mask)
        != 0
    )
