"""Connected-component labelling of grid cells using hierarchical tiles.

Each task labels the cells of one small tile. Regions that do not touch the tile boundary are final.
For the rest, only boundary cells and totals move on to the next pass, which uses larger tiles. Task
input is bounded by the tile geometry, and the number of passes is independent of region diameter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.frames import union_by_name
from martwright.scratch import materialize
from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

_TILE_GROWTH_FACTOR = 16

# Each cell is encoded as a row-major id, y * _ROW_STRIDE + x, which preserves (y, x) sort order.
_ROW_STRIDE = 2**32
_FORWARD_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def find_connected_regions(
    cells_df: DataFrame, extent: int, tile: int = 256
) -> DataFrame:
    """Return one row per connected region of cells that share a side or corner (8-connectivity).

    ``cells_df`` has one row per occupied ``cell_y`` and ``cell_x``, both within ``extent`` of zero.
    Each region is identified by its smallest cell, and all other columns are summed over its cells.
    """
    sum_cols = [name for name in cells_df.columns if name not in ("cell_y", "cell_x")]
    pending_df = cells_df.selectExpr(
        f"bigint(cell_y) + {extent} AS y", f"bigint(cell_x) + {extent} AS x", *sum_cols
    ).selectExpr("*", f"y * {_ROW_STRIDE} + x AS region", "true AS may_grow")

    completed_dfs = []
    while tile <= 2 * extent:
        merged_df = materialize(_merge_regions_by_tile(pending_df, tile, sum_cols))
        completed_dfs.append(merged_df.where("NOT may_grow"))
        pending_df = merged_df.where("may_grow")
        tile *= _TILE_GROWTH_FACTOR
    regions_df = union_by_name(
        [*completed_dfs, _merge_regions_by_tile(pending_df, tile, sum_cols)]
    )
    return regions_df.where(f"region = y * {_ROW_STRIDE} + x").selectExpr(
        f"int(y - {extent}) AS cell_y", f"int(x - {extent}) AS cell_x", *sum_cols
    )


def _merge_regions_by_tile(
    cells_df: DataFrame, tile: int, sum_cols: list[str]
) -> DataFrame:
    def merge_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        return _merge_tile_regions(pdf, tile, sum_cols)

    cells_by_tile = cells_df.groupBy(F.expr(f"y DIV {tile}"), F.expr(f"x DIV {tile}"))
    return cells_by_tile.applyInPandas(merge_tile, cells_df.schema)


def _merge_tile_regions(
    pdf: pd.DataFrame, tile: int, sum_cols: list[str]
) -> pd.DataFrame:
    """Merge a tile's regions, keeping tile-boundary cells and each region's root cell.

    The root is the region's smallest cell and stores its totals.
    """
    pdf = pdf.sort_values(["y", "x"], ignore_index=True)
    cell_ids = (pdf["y"] * _ROW_STRIDE + pdf["x"]).to_numpy()
    candidate_ids = np.concatenate(
        [pdf["region"], *(cell_ids + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS)]
    )
    positions = np.minimum(np.searchsorted(cell_ids, candidate_ids), len(cell_ids) - 1)
    edge_indices = np.flatnonzero(cell_ids[positions] == candidate_ids)
    roots = _find_component_roots(
        len(cell_ids), edge_indices % len(cell_ids), positions[edge_indices]
    )

    is_root = roots == np.arange(len(cell_ids))
    on_boundary = (pdf[["y", "x"]] % tile).isin([0, tile - 1]).any(axis=1)
    pdf[sum_cols] = pdf[sum_cols].groupby(roots).transform("sum").mul(is_root, axis=0)
    pdf["region"] = cell_ids[roots]
    pdf["may_grow"] = on_boundary.groupby(roots).transform("any")
    return pdf[is_root | on_boundary]


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given ``src``-``dst`` edges."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        edge_roots = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, edge_roots[1], edge_roots[0])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
