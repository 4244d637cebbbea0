"""k-means clustering within each ``group``, for rows with a unique ``id`` and a valid ``vector``.

Every iteration scans all rows, and centroids are stored in a table with one row per group, so
splitting groups hierarchically scales to any number of clusters. MLlib fits one group at a time
and its initialization depends on partitioning. This module fits all groups at once, and its
clusters do not depend on the file layout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.vectors import from_matrix, mean_vector, to_matrix
from martwright.operators.ordering import top_n_per_key
from martwright.scratch import IntermediateTables
from martwright.session import register_pickle_by_value, temporary_settings

register_pickle_by_value(__name__)

# Maximum number of clusters per group in one split, which bounds memory use per task.
FAN_OUT = 64

_FINE_CELLS_PER_PART = 8
_BLOCK_ROWS = 2048
# A block is a single 3 MB row at 384 dimensions. By default Parquet writes at least 100 rows per
# page and decodes 4,096 at once, so a task would hold all of its vectors in memory.
_WRITE_BLOCKS_SINGLY = {"parquet.page.size.row.check.min": "1"}
_READ_BLOCKS_SINGLY = {"spark.sql.parquet.columnarReaderBatchSize": "1"}
# Broadcast the centroids for up to this many groups: at most 0.8 MB per group at 384 dimensions.
_BROADCAST_GROUPS = FAN_OUT
_SUMS = "group long, part int, size long, moved long, centre array<float>, mean array<double>"


def split_groups(
    entries: DataFrame, part_size: int, restless_share: float = 0.015
) -> DataFrame:
    """Cluster each group, adding a zero-based ``part`` and the squared ``distance`` to its mean.

    A group gets one cluster per ``part_size`` entries, up to :data:`FAN_OUT`. Centroids are
    initialized by building many fine-grained clusters and merging them. Lloyd's algorithm then runs
    until the fraction of all entries that would change cluster is at most ``restless_share``.
    """
    spark = entries.sparkSession
    intermediates = IntermediateTables(spark)
    group_params = entries.groupBy("group").agg(
        F.least(F.ceil(F.count("*") / part_size), F.lit(FAN_OUT)).alias("n_parts"),
        F.ceil(F.count("*") / _BLOCK_ROWS).alias("n_blocks"),
    )
    group_params = intermediates.write(group_params)
    should_broadcast = group_params.count() <= _BROADCAST_GROUPS

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if should_broadcast else df

    entries_with_params = entries.join(maybe_broadcast(group_params), "group")
    grouped_by_block = entries_with_params.groupBy(
        "group", F.pmod(F.xxhash64("id"), "n_blocks")
    )
    block_rows = grouped_by_block.agg(
        F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("rows")
    )
    with temporary_settings(spark, _WRITE_BLOCKS_SINGLY):
        blocks = intermediates.write(
            block_rows.selectExpr("group", "rows.id AS ids", "rows.vector AS vectors")
        )

    seed_ids = intermediates.write(_sample_seed_ids(entries_with_params))
    fine_centroids = intermediates.write(
        _init_fine_centroids(entries, maybe_broadcast(seed_ids))
    )
    with temporary_settings(spark, _READ_BLOCKS_SINGLY):
        initial_centroids = intermediates.write(
            _merged(
                _run_lloyd_iteration(blocks, maybe_broadcast(fine_centroids)).join(
                    group_params, "group"
                )
            )
        )
        state = intermediates.write(
            _run_lloyd_iteration(blocks, maybe_broadcast(initial_centroids))
        )
        while True:
            next_state = intermediates.write(
                _run_lloyd_iteration(blocks, maybe_broadcast(state))
            )
            n_reassigned, n_total = (
                next_state.agg(F.sum("moved"), F.sum("total")).fillna(0).first()
            )
            if n_reassigned <= restless_share * n_total:
                return intermediates.finish(
                    _assign_clusters(blocks, maybe_broadcast(state))
                )
            intermediates.discard(state)
            state = next_state


def _sample_seed_ids(entries_with_params: DataFrame) -> DataFrame:
    """Sample one seed entry per fine-grained cluster by hash, returning ``group`` and ``id``.

    A single task ranks each group's candidates from all tasks, so vectors are excluded from the
    shuffle.
    """
    max_seeds = FAN_OUT * _FINE_CELLS_PER_PART
    candidates = entries_with_params.select("group", "id", "n_parts")
    sampled = top_n_per_key(
        candidates, ["group"], [F.xxhash64("id", "group"), "id"], max_seeds, rank="rank"
    )
    sampled = sampled.filter(F.col("rank") <= F.col("n_parts") * _FINE_CELLS_PER_PART)
    return sampled.select("group", "id")


def _init_fine_centroids(entries: DataFrame, seed_ids: DataFrame) -> DataFrame:
    """Collect the seed entries' vectors as the initial ``means`` of the fine-grained clusters."""
    join_condition = [
        entries[key].eqNullSafe(seed_ids[key]) for key in seed_ids.columns
    ]
    seed_entries = entries.join(seed_ids, join_condition, "left_semi")
    centroids = seed_entries.groupBy("group").agg(
        F.sort_array(F.collect_set("vector")).alias("means")
    )
    return centroids.withColumn("centres", F.slice("means", 1, 1))


def _run_lloyd_iteration(blocks: DataFrame, state: DataFrame) -> DataFrame:
    """Assign entries to the nearest of their group's ``means``, then recompute sizes and means.

    The input ``means`` become the output ``centres``, and empty clusters are dropped. ``moved``
    counts the entries whose assignment differs from that under the previous ``centres``.
    """

    def compute_partial_stats(block: dict[str, pa.Scalar]) -> pa.RecordBatch:
        vectors = _to_float64_matrix(block["vectors"])
        centres = _to_float64_matrix(block["means"])
        assignments = _nearest_centroid(vectors, centres)
        is_reassigned = assignments != _nearest_centroid(
            vectors, _to_float64_matrix(block["centres"])
        )
        cluster_ids, sizes = np.unique(assignments, return_counts=True)
        membership = cluster_ids[:, None] == assignments
        return pa.record_batch(
            {
                "group": pa.repeat(block["group"], len(cluster_ids)),
                "part": cluster_ids,
                "size": sizes,
                "moved": (membership & is_reassigned).sum(axis=1),
                "centre": from_matrix(centres[cluster_ids].astype(np.float32)),
                "mean": from_matrix(membership @ vectors / sizes[:, None]),
            }
        )

    cluster_stats = (
        _per_block(blocks, state, compute_partial_stats, _SUMS)
        .groupBy("group", "part")
        .agg(
            F.sum("size").alias("n"),
            F.sum("moved").alias("moved"),
            F.first("centre").alias("centre"),
            mean_vector("mean", weight="size").alias("mean"),
        )
    )
    sorted_clusters = F.sort_array(
        F.collect_list(F.struct("part", "n", "centre", "mean"))
    )
    return cluster_stats.groupBy("group").agg(
        sorted_clusters["centre"].alias("centres"),
        sorted_clusters["mean"].alias("means"),
        sorted_clusters["n"].alias("sizes"),
        F.sum("moved").alias("moved"),
        F.sum("n").alias("total"),
    )


def _merged(fine_clusters: DataFrame) -> DataFrame:
    """Merge each group's fine-grained clusters into ``n_parts`` clusters using Ward linkage."""

    @F.arrow_udf("array<array<double>>")
    def merge(means: pa.Array, sizes: pa.Array, n_parts: pa.Array) -> pa.Array:
        groups = zip(
            map(_to_float64_matrix, means), sizes.to_pylist(), n_parts.to_pylist()
        )
        return pa.array([_merge_clusters_ward(*group).tolist() for group in groups])

    merged_means = merge("means", "sizes", "n_parts").alias("means")
    return fine_clusters.select(
        "group", merged_means, F.slice("centres", 1, 1).alias("centres")
    )


def _merge_clusters_ward(
    means: np.ndarray, sizes: list[int], n_clusters: int
) -> np.ndarray:
    weights = np.array(sizes, float)
    sq_norms = np.square(means).sum(axis=1)
    costs = (sq_norms[:, None] + sq_norms - 2 * means @ means.T) / np.add.outer(
        *[1 / weights] * 2
    )
    np.fill_diagonal(costs, np.inf)
    is_active = np.ones(len(means), bool)
    for _ in range(len(means) - n_clusters):
        pair = target, source = list(np.unravel_index(costs.argmin(), costs.shape))
        means[target] = np.average(means[pair], axis=0, weights=weights[pair])
        weights[target], is_active[source] = weights[pair].sum(), False
        new_costs = np.square(means - means[target]).sum(axis=1) / (
            1 / weights + 1 / weights[target]
        )
        costs[target] = costs[:, target] = np.where(is_active, new_costs, np.inf)
        costs[source] = costs[:, source] = costs[target, target] = np.inf
    return means[is_active]


def _assign_clusters(blocks: DataFrame, state: DataFrame) -> DataFrame:
    def assign_block(block: dict[str, pa.Scalar]) -> pa.RecordBatch:
        vectors = _to_float64_matrix(block["vectors"])
        assignments = _nearest_centroid(vectors, _to_float64_matrix(block["centres"]))
        return pa.record_batch(
            {
                "id": block["ids"].values,
                "vector": block["vectors"].values,
                "group": pa.repeat(block["group"], len(assignments)),
                "part": assignments,
                "distance": np.square(
                    vectors - _to_float64_matrix(block["means"])[assignments]
                ).sum(axis=1),
            }
        )

    schema = "id long, vector array<float>, group long, part int, distance double"
    return _per_block(blocks, state, assign_block, schema)


def _per_block(
    blocks: DataFrame,
    state: DataFrame,
    work: Callable[[dict[str, pa.Scalar]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Join each block of entries with its group's state and apply ``work`` to the result.

    A shuffle join sends all of a group's blocks to one task, so ``state`` must be broadcast when
    there are few groups. With many groups it must be a materialized table, which lets Spark split
    skewed groups.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield work(dict(zip(batch.column_names, row)))

    return blocks.join(state.select("group", "centres", "means"), "group").mapInArrow(
        process_partition, schema
    )


def _to_float64_matrix(vectors: pa.ListScalar) -> np.ndarray:
    return to_matrix(vectors.values).astype(np.float64)


def _nearest_centroid(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector.

    Centroids are rounded to float32 to mask differences caused by floating-point summation order.
    """
    centres = centres.astype(np.float32).astype(np.float64)
    distance_scores = np.square(centres).sum(axis=1) / 2 - vectors @ centres.T
    return distance_scores.argmin(axis=1).astype(np.int32)
