"""Exact nearest-neighbour search within a radius, without joining every nearby point and site.

Space is partitioned into a hierarchical grid of cubes, subdivided until no cube holds too many
sites. Each point starts with the top-level cubes that overlap its search radius. At each level,
cubes that cannot contain anything closer than the best site sampled are pruned, so a point is
compared with only a few sites even in dense areas.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.geo import haversine_distance_m, to_cartesian
from martwright.operators.frames import union_by_name
from martwright.scratch import materialize

_AXES = ("x", "y", "z")
_SPLIT_FACTOR = 4
_MAX_DEPTH = 12
_TOLERANCE_M = 1e-3


def find_nearest_site(
    points_df: DataFrame, sites_df: DataFrame, radius_m: float, sites_per_cube: int = 64
) -> DataFrame:
    """Add each point's nearest ``site_id`` and ``distance_m``, or nulls if no site is in range.

    Points must be distinct, and both inputs must have valid ``lat`` and ``lon``. Ties are broken
    by the smallest site id.
    """
    cube_size = 2.0 * radius_m
    points_df = materialize(points_df)
    sites_by_location = sites_df.groupBy(
        F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon")
    )
    sites_df = materialize(
        sites_by_location.agg(F.min("site_id").alias("site_id")).withColumns(
            to_cartesian("site_lat", "site_lon")
        )
    )
    depth = _choose_depth(sites_df, cube_size, sites_per_cube)

    candidates_df = _explode_overlapping_cubes(
        points_df.withColumns(to_cartesian("lat", "lon")), cube_size, radius_m
    )
    for level in range(1, depth + 1):
        cubes_df = _summarize_occupied_cubes(sites_df, cube_size, level)
        candidates_df = _refine_candidates(
            candidates_df, cubes_df, points_df.columns, radius_m
        )

    indexed_sites_df = sites_df.select(
        "site_id", "site_lat", "site_lon", _cube_index(cube_size, depth).alias("cube")
    )
    distance = haversine_distance_m("lat", "lon", "site_lat", "site_lon").alias(
        "distance_m"
    )
    matches_df = (
        candidates_df.join(indexed_sites_df, "cube")
        .select(*points_df.columns, F.struct(distance, "site_id").alias("match"))
        .filter(F.col("match.distance_m") <= radius_m)
    )
    nearest_df = (
        union_by_name([points_df, matches_df])
        .groupBy(*points_df.columns)
        .agg(F.min("match").alias("match"))
    )
    return nearest_df.select(*points_df.columns, "match.site_id", "match.distance_m")


def _cube_index(cube_size: float, level: int) -> Column:
    """Return the index of the cube that contains a position at ``level``.

    Cube size shrinks by a power of two per level, so cubes nest without rounding errors.
    """
    indexes = ", ".join(
        f"floor({axis} / {cube_size / _SPLIT_FACTOR**level}D) AS {axis}"
        for axis in _AXES
    )
    return F.expr(f"struct({indexes})")


def _choose_depth(sites_df: DataFrame, cube_size: float, sites_per_cube: int) -> int:
    """Return the first level at which no cube holds more than ``sites_per_cube`` sites."""
    cubes = F.posexplode(
        F.array(*(_cube_index(cube_size, level) for level in range(_MAX_DEPTH)))
    )
    counts_df = (
        sites_df.select(cubes.alias("level", "cube")).groupBy("level", "cube").count()
    )
    max_overfull_level = (
        counts_df.filter(F.col("count") > sites_per_cube).agg(F.max("level")).first()[0]
    )
    return 0 if max_overfull_level is None else max_overfull_level + 1


def _explode_overlapping_cubes(
    points_df: DataFrame, cube_size: float, radius_m: float
) -> DataFrame:
    """Emit one row per point and top-level cube within its radius (two cubes along each axis)."""
    exploded_df = points_df
    for axis in _AXES:
        bounds = (
            F.floor((F.col(axis) + offset) / cube_size)
            for offset in (-radius_m, radius_m)
        )
        exploded_df = exploded_df.withColumn(
            f"cube_{axis}", F.explode(F.sequence(*bounds))
        )
    cube = F.struct(*(F.col(f"cube_{axis}").alias(axis) for axis in _AXES))
    return exploded_df.select(*points_df.columns, cube.alias("cube"))


def _summarize_occupied_cubes(
    sites_df: DataFrame, cube_size: float, level: int
) -> DataFrame:
    """Return the sites' bounding box and a sample site for each non-empty ``child`` of a ``cube``."""
    cube = _cube_index(cube_size, level - 1).alias("cube")
    child = _cube_index(cube_size, level).alias("child")
    return sites_df.groupBy(cube, child).agg(
        F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        F.min(F.struct(*_AXES)).alias("sample"),
    )


def _refine_candidates(
    candidates_df: DataFrame,
    cubes_df: DataFrame,
    point_cols: list[str],
    radius_m: float,
) -> DataFrame:
    """Replace each candidate cube with the child cubes that may contain the nearest site."""
    box_distance = _euclidean_norm(
        f"greatest(low.{axis} - {axis}, {axis} - high.{axis}, 0)" for axis in _AXES
    )
    sample_distance = _euclidean_norm(f"sample.{axis} - {axis}" for axis in _AXES)
    return (
        candidates_df.join(cubes_df, "cube")
        .select(
            *point_cols,
            *_AXES,
            "child",
            box_distance.alias("at_least"),
            sample_distance.alias("seen"),
        )
        .filter(F.col("at_least") <= radius_m + _TOLERANCE_M)
        .withColumn("at_most", F.min("seen").over(Window.partitionBy(*point_cols)))
        .filter(F.col("at_least") <= F.col("at_most") + _TOLERANCE_M)
        .select(*point_cols, *_AXES, F.col("child").alias("cube"))
    )


def _euclidean_norm(components: Iterable[str]) -> Column:
    return F.sqrt(
        F.expr(" + ".join(f"power({component}, 2)" for component in components))
    )
