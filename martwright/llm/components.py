"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.scratch import IntermediateTables


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` to its component's minimum id, given edges from ``id`` to a smaller ``root``.

    In each iteration, a node keeps the edge to its minimum neighbour and relinks its other
    neighbours to that one. Every edge is then redirected to its target's minimum neighbour (pointer
    jumping). This halves path lengths, so the iteration count is logarithmic in the component size.
    The minimum id of each component has no output row.
    """
    intermediates = IntermediateTables(edges.sparkSession)
    edges = intermediates.write(
        edges.filter("root < id").select("id", "root").distinct()
    )
    while True:
        min_neighbours = intermediates.write(
            edges.groupBy("id").agg(F.min("root").alias("least"))
        )
        relinked = edges.join(min_neighbours, "id").selectExpr(
            "if(root = least, id, root) AS id",
            "least AS root",
            "root != least AS moved",
        )
        next_hops = min_neighbours.selectExpr("id AS root", "least AS onward")
        compressed = relinked.join(next_hops, "root", "left").selectExpr(
            "id",
            "coalesce(onward, root) AS root",
            "moved OR onward IS NOT NULL AS moved",
        )
        new_edges = intermediates.write(
            compressed.groupBy("id", "root").agg(F.max("moved").alias("moved"))
        )
        intermediates.discard(edges, min_neighbours)
        if new_edges.filter("moved").isEmpty():
            return new_edges.drop("moved")
        edges = new_edges
