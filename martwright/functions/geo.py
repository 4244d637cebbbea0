"""Geospatial expressions for coordinates in degrees, assuming a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def is_valid_coordinate(lat: str, lon: str) -> Column:
    """Check that coordinates are in range and not (0, 0), the sentinel for failed geocoding."""
    return F.expr(
        f"abs({lat}) <= 90 AND abs({lon}) <= 180 AND NOT ({lat} = 0 AND {lon} = 0)"
    )


def haversine_distance_m(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return the haversine distance in metres, which is numerically stable for nearby points."""
    haversine = f"""
        power(sin(radians({other_lat} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat}))
          * power(sin(radians({other_lon} - {lon}) / 2), 2)"""
    return F.expr(f"{2 * EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1)))")


def to_cartesian(lat: str, lon: str) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres.

    These have no discontinuities at the poles or the antimeridian.
    """
    return {
        "x": F.expr(f"{EARTH_RADIUS_M} * cos(radians({lat})) * cos(radians({lon}))"),
        "y": F.expr(f"{EARTH_RADIUS_M} * cos(radians({lat})) * sin(radians({lon}))"),
        "z": F.expr(f"{EARTH_RADIUS_M} * sin(radians({lat}))"),
    }
