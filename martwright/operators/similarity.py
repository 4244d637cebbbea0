"""Dot-product similarity search. Spark co-locates blocks of vectors and NumPy multiplies them.

Entries have a unique ``id`` and a valid ``vector``; any other columns are passed through to the
hits. Queries have a unique ``query_id`` and a valid ``vector``. Each task emits only the hits for
its block, never the full cross product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from martwright.functions.vectors import to_matrix
from martwright.operators.keys import count_keys_by_side
from martwright.operators.ordering import top_n_per_key
from martwright.scratch import materialize
from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Broadcast up to this many queries (12 MB at 384 dimensions). Larger query sets are shuffled.
MAX_BROADCAST_QUERIES = 8192
BLOCK_ROWS = 8192

_QUERY_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 512
_BLOCK_KEY = ["cell", "_entry_block", "_query_block"]

# Maps a query-by-entry score matrix, with entries sorted by id, to a mask of the scores to keep.
Selector = Callable[[np.ndarray], np.ndarray]


def exact_top_k(
    entries_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    broadcast_limit: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Return the top ``k`` entries per query with ``rank`` and ``score``; ties go to the lowest id."""
    return rank_hits(
        _score_all(entries_df, queries_df, partial(_top_k_mask, k=k), broadcast_limit),
        k,
    )


def range_search(
    entries_df: DataFrame,
    queries_df: DataFrame,
    min_score: float,
    broadcast_limit: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Return all query-entry pairs whose ``score`` is at least ``min_score``."""
    candidates_df = _score_all(
        entries_df,
        queries_df,
        lambda scores: scores >= min_score - 1e-9,
        broadcast_limit,
    )
    return candidates_df.filter(F.col("score") >= min_score)


def top_k_in_cells(
    entries_df: DataFrame, probes_df: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Like :func:`exact_top_k`, but score each query only against entries in the same ``cell``.

    ``probes_df`` has one row per query and probed cell.
    """
    return rank_hits(
        _score_in_cells(entries_df, probes_df, partial(_top_k_mask, k=k), block_rows), k
    )


def rank_hits(hits_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query, with their ``rank``."""
    return top_n_per_key(hits_df, ["query_id"], [F.desc("score"), "id"], k, rank="rank")


def _score_all(
    entries_df: DataFrame,
    queries_df: DataFrame,
    selector: Selector,
    broadcast_limit: int,
) -> DataFrame:
    query_table = (
        queries_df.select("query_id", "vector").limit(broadcast_limit + 1).toArrow()
    )
    if query_table.num_rows > broadcast_limit:
        single_cell = {"cell": F.lit(0)}
        return _score_in_cells(
            entries_df.withColumns(single_cell),
            queries_df.withColumns(single_cell),
            selector,
            BLOCK_ROWS,
        )
    broadcast_queries = entries_df.sparkSession.sparkContext.broadcast(query_table)
    schema = _hit_schema(entries_df, queries_df)
    output_cols = schema.names

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_block(
                broadcast_queries.value, pa.table(batch), selector, output_cols
            ).to_batches()

    return entries_df.mapInArrow(score_batches, schema)


def _score_in_cells(
    entries_df: DataFrame, probes_df: DataFrame, selector: Selector, block_rows: int
) -> DataFrame:
    """Score each cell's entries and probes in hashed blocks to spread a hot cell across tasks."""
    block_counts_df = materialize(
        count_keys_by_side(entries_df, probes_df, "cell")
        .filter("n_left > 0 AND n_right > 0")
        .selectExpr(
            "cell",
            f"ceil(n_left / {block_rows}) AS _entry_blocks",
            f"ceil(n_right / {block_rows}) AS _query_blocks",
        )
    )
    entry_blocks_df = entries_df.join(block_counts_df, "cell").selectExpr(
        *entries_df.columns,
        "pmod(xxhash64(id), _entry_blocks) AS _entry_block",
        "explode(sequence(0L, _query_blocks - 1)) AS _query_block",
    )
    query_blocks_df = probes_df.join(block_counts_df, "cell").selectExpr(
        "query_id",
        "vector",
        "cell",
        "pmod(xxhash64(query_id), _query_blocks) AS _query_block",
        "explode(sequence(0L, _entry_blocks - 1)) AS _entry_block",
    )
    # Both sides may derive from the same table; re-alias the columns to avoid ambiguous references.
    query_blocks_df = query_blocks_df.toDF(*query_blocks_df.columns)
    schema = _hit_schema(entries_df.drop("cell"), probes_df)
    output_cols = schema.names

    def score_block_pair(query_block: pa.Table, entry_block: pa.Table) -> pa.Table:
        return _score_block(query_block, entry_block, selector, output_cols)

    cogrouped = query_blocks_df.groupBy(*_BLOCK_KEY).cogroup(
        entry_blocks_df.groupBy(*_BLOCK_KEY)
    )
    return cogrouped.applyInArrow(score_block_pair, schema)


def _hit_schema(entries_df: DataFrame, queries_df: DataFrame) -> StructType:
    passthrough_fields = [
        field for field in entries_df.schema if field.name != "vector"
    ]
    fields = [
        queries_df.schema["query_id"],
        StructField("score", DoubleType()),
        *passthrough_fields,
    ]
    return StructType(fields).toNullable()


def _score_block(
    queries: pa.Table, entries: pa.Table, selector: Selector, output_cols: list[str]
) -> pa.Table:
    query_idx = entry_idx = np.empty(0, dtype=np.int64)
    scores = np.empty(0)
    if queries.num_rows and entries.num_rows:
        entries = entries.sort_by("id")
        query_idx, entry_idx, scores = _select_pairs(
            to_matrix(queries["vector"]), to_matrix(entries["vector"]), selector
        )
    passthrough_arrays = [entries[name].take(entry_idx) for name in output_cols[2:]]
    return pa.table(
        [queries["query_id"].take(query_idx), scores, *passthrough_arrays],
        names=output_cols,
    )


def _select_pairs(
    queries: np.ndarray, entries: np.ndarray, selector: Selector
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the selected query and entry indices, with their double-precision dot products.

    Matrix multiplication may round identical vectors differently depending on their position.
    Entries are therefore deduplicated before multiplying, and the returned scores are recomputed
    with a fixed summation order, so ties are preserved regardless of partitioning.
    """
    entry_bytes = np.ascontiguousarray(entries).view(f"V{entries[0].nbytes}").ravel()
    _, unique_idx, inverse_idx = np.unique(
        entry_bytes, return_index=True, return_inverse=True
    )
    unique_entries = entries[unique_idx].astype(np.float64)
    queries = queries.astype(np.float64)

    flat_indices = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        dot_products = (
            queries[start : start + _QUERY_BATCH_SIZE] @ unique_entries.T
        ).take(inverse_idx, axis=1)
        flat_indices.append(
            np.flatnonzero(selector(dot_products)) + start * len(entries)
        )
    query_idx, entry_idx = np.divmod(np.concatenate(flat_indices), len(entries))

    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        scores[batch] = (
            queries[query_idx[batch]] * unique_entries[inverse_idx[entry_idx[batch]]]
        ).sum(axis=1)
    return query_idx, entry_idx, scores


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores per row, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    mask = scores >= kth_score
    excess_ties = mask.sum(axis=1) - k
    for row in np.flatnonzero(excess_ties):
        tied_idx = np.flatnonzero(scores[row] == kth_score[row])
        mask[row, tied_idx[-excess_ties[row] :]] = False
    return mask
