"""Geospatial aggregations of churned customers' locations for map visualizations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.geo import is_valid_coordinate
from martwright.operators.merge import key_list
from martwright.operators.nearest import find_nearest_site
from martwright.operators.regions import find_connected_regions
from martwright.plans.churn.staging import Staged


def get_churn_points(staged: Staged) -> DataFrame:
    """Return the distinct valid coordinates of each customer with a termination."""
    churned_ids = key_list(staged.terminations, ["individual_id"])
    locations = staged.addresses.filter(is_valid_coordinate("lat", "lon")).select(
        "address_id", "lat", "lon"
    )
    return (
        staged.customers.join(churned_ids, "individual_id", "left_semi")
        .join(locations.distinct(), "address_id")
        .select("individual_id", "lat", "lon")
        .distinct()
    )


def aggregate_to_grid(
    points: DataFrame, zoom_levels: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Compute the point count and centroid per grid cell at each zoom level (cells per degree)."""
    points_by_zoom = points.withColumn(
        "cells_per_degree", F.explode(F.lit(list(zoom_levels)))
    )
    return points_by_zoom.groupBy(
        "cells_per_degree", *_grid_cell_columns(F.col("cells_per_degree"))
    ).agg(
        F.count("*").alias("n_points"),
        F.avg("lat").alias("lat"),
        F.avg("lon").alias("lon"),
    )


def find_hotspots(points: DataFrame, cells_per_degree: int = 128) -> DataFrame:
    """Return the size and centroid of each connected component of non-empty grid cells."""
    cells = points.groupBy(*_grid_cell_columns(F.lit(cells_per_degree))).agg(
        F.expr("1L AS n_cells"),
        F.count("*").alias("n_points"),
        F.sum("lat").alias("lat"),
        F.sum("lon").alias("lon"),
    )
    regions = find_connected_regions(cells, extent=180 * cells_per_degree)
    return regions.withColumns(
        {name: F.expr(f"{name} / n_points") for name in ("lat", "lon")}
    )


def find_nearest_intersections(
    points: DataFrame, turning_movements: DataFrame, radius_m: float = 2000
) -> DataFrame:
    """Match each point to the nearest traffic-count intersection within ``radius_m``, if any."""
    sites = turning_movements.selectExpr(
        "intid AS site_id", "tm_lat AS lat", "tm_lon AS lon"
    )
    valid_sites = sites.filter("site_id IS NOT NULL").filter(
        is_valid_coordinate("lat", "lon")
    )
    return find_nearest_site(points, valid_sites, radius_m).withColumnRenamed(
        "site_id", "intid"
    )


def _grid_cell_columns(cells_per_degree: Column) -> list[Column]:
    return [
        F.floor(F.col(coord_col) * cells_per_degree).cast("int").alias(cell_col)
        for coord_col, cell_col in (("lat", "cell_y"), ("lon", "cell_x"))
    ]
