"""Approximate nearest neighbour search that clusters entries into cells and probes a subset.

This is an inverted file (IVF) index (Jégou, Douze and Schmid, 2011) with about sqrt(n) / 2 cells
for n entries. Each query first probes the cells with the highest-scoring centroids. The k-th hit
sets a score threshold, and a second pass probes every other cell that could exceed it. A query
far from every cluster therefore probes many cells, which preserves recall.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.vectors import mean_vector
from martwright.operators import similarity
from martwright.operators.clustering import FAN_OUT, split_groups
from martwright.operators.ordering import top_n_per_key
from martwright.scratch import materialize
from martwright.session import run_concurrently
from martwright.sinks.warehouse import Warehouse

INDEX_NAME = "search.cells"

# Schemas of the datasets that make up an index and are published together.
_PART_SCHEMAS = {
    "entries": "id bigint, vector array<float>, cell bigint, distance double",
    "centres": "cell bigint, vector array<double>, radius double",
}
_INITIAL_PROBES = 2
# Maximum number of cells in the pushed-down IN filter, which lets Parquet statistics skip the rest.
_MAX_LISTED_CELLS = 1000


class CellIndex:
    """A stored IVF index. ``entries`` has each vector's cell and squared distance to its centroid."""

    def __init__(self, spark: SparkSession, path: str):
        self.entries, self.centres = (
            spark.read.schema(schema).parquet(f"{path}/{part}")
            for part, schema in _PART_SCHEMAS.items()
        )

    def search(self, queries: DataFrame, k: int = 5, reach: float = 0.5) -> DataFrame:
        """Return the approximate top ``k`` entries for each query, ranked by their exact scores.

        An entry's score exceeds its centroid's by at most the query norm times the cell radius,
        and this bound is loose in high dimensions. ``reach`` scales that margin when pruning
        cells; at 1 the scores match exact search.
        """
        return self._search(
            self.entries.drop("distance"), materialize(queries), k, reach
        )

    def neighbours(self, k: int = 5, reach: float = 0.25) -> DataFrame:
        """Return the approximate top ``k`` neighbours of each entry (``query_id``), excluding itself.

        Duplicate vectors share one query, and only the first ``k + 1`` duplicates are candidates,
        which avoids an all-pairs comparison within large groups of duplicates.
        """
        fingerprint = F.expr(
            "concat(hex(xxhash64(vector)), ':', hex(xxhash64(0, vector)))"
        )
        entries = self.entries.drop("distance").withColumn("fingerprint", fingerprint)
        candidates = materialize(
            top_n_per_key(entries, ["fingerprint"], ["id"], k + 1, rank="copy")
        )
        queries = candidates.filter("copy = 1").selectExpr(
            "fingerprint AS query_id", "vector"
        )
        hits = self._search(
            candidates.select("id", "vector", "cell"), queries, k + 1, reach
        )
        vector_hits = materialize(
            hits.selectExpr("query_id AS fingerprint", "id", "score")
        )
        entry_hits = entries.selectExpr("id AS query_id", "fingerprint").join(
            vector_hits, "fingerprint"
        )
        return similarity.rank_hits(
            entry_hits.filter("id <> query_id").drop("fingerprint"), k
        )

    def _search(
        self, entries: DataFrame, queries: DataFrame, k: int, reach: float
    ) -> DataFrame:
        def probe_cells(query_cells: DataFrame) -> DataFrame:
            probes = query_cells.selectExpr("query_id", "id AS cell").join(
                queries, "query_id"
            )
            cells = [
                cell
                for (cell,) in query_cells.select("id")
                .distinct()
                .take(_MAX_LISTED_CELLS + 1)
            ]
            cell_filter = (
                F.col("cell").isin(cells)
                if len(cells) <= _MAX_LISTED_CELLS
                else F.lit(True)
            )
            return similarity.top_k_in_cells(entries.filter(cell_filter), probes, k)

        centroids = self.centres.selectExpr("cell AS id", "vector")
        initial_cells = materialize(
            similarity.exact_top_k(centroids, queries, _INITIAL_PROBES)
        )
        initial_hits = materialize(probe_cells(initial_cells))

        # Append two dimensions so the dot product gives a cell's score bound minus the threshold.
        thresholds = initial_hits.filter(F.col("rank") == k).select("query_id", "score")
        scaled_norm = f"{reach} * sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
        augmented_queries = queries.join(thresholds, "query_id", "left").selectExpr(
            "query_id",
            f"concat(vector, array({scaled_norm}, nvl(-score, 1e300))) AS vector",
        )
        augmented_centroids = self.centres.selectExpr(
            "cell AS id", "concat(vector, array(radius, 1)) AS vector"
        )
        candidate_cells = similarity.range_search(
            augmented_centroids, augmented_queries, 0.0
        ).filter("score > 0")
        remaining_cells = materialize(
            candidate_cells.join(initial_cells, ["query_id", "id"], "left_anti")
        )
        return similarity.rank_hits(
            initial_hits.unionByName(probe_cells(remaining_cells)).drop("rank"), k
        )


def load(warehouse: Warehouse) -> CellIndex:
    """Load the most recently built index from the warehouse."""
    return CellIndex(warehouse.spark, warehouse.table(INDEX_NAME).files())


def build(
    warehouse: Warehouse, entries: DataFrame, cell_size: int | None = None
) -> CellIndex:
    """Rebuild the index by hierarchically clustering entries into cells of about ``cell_size``."""
    assignments = _assign_root_cell(entries)
    num_entries = max(assignments.count(), 1)
    cell_size = cell_size or math.ceil(2 * math.sqrt(num_entries))
    for _ in range(max(math.ceil(math.log(num_entries / cell_size, FAN_OUT)), 1)):
        assignments = _split_cells(assignments, cell_size)
    return _publish(warehouse, INDEX_NAME, assignments)


def build_topic_clusters(warehouse: Warehouse, entries: DataFrame) -> CellIndex:
    """Publish entries and centroids for a single-level clustering into at most 64 topics."""
    return _publish(
        warehouse,
        "search.subject_cells",
        _split_cells(_assign_root_cell(entries), cell_size=1),
    )


def _assign_root_cell(entries: DataFrame) -> DataFrame:
    return materialize(entries.selectExpr("bigint(id) AS id", "vector", "0L AS cell"))


def _split_cells(assignments: DataFrame, cell_size: int) -> DataFrame:
    subclusters = split_groups(
        assignments.selectExpr("id", "vector", "cell AS group"), cell_size
    )
    return subclusters.selectExpr(
        "id", "vector", f"group * {FAN_OUT} + part AS cell", "distance"
    )


def _publish(warehouse: Warehouse, name: str, assignments: DataFrame) -> CellIndex:
    radius = F.sqrt(F.max("distance")).alias("radius")
    parts = {
        "entries": assignments.hint("rebalance", "cell").sortWithinPartitions("cell"),
        "centres": assignments.groupBy("cell").agg(
            mean_vector("vector").alias("vector"), radius
        ),
    }

    def write_parts(path: str) -> None:
        writes = (
            partial(df.write.parquet, f"{path}/{part}") for part, df in parts.items()
        )
        run_concurrently(warehouse.spark, *writes)

    return CellIndex(warehouse.spark, warehouse.table(name).replace_files(write_parts))
