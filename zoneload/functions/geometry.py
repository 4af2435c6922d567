"""Spherical geometry, planar geometry and Web Mercator projection helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    coalesce,
    cos,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sin,
    sqrt,
    tan,
    try_divide,
    when,
)

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are in range. Returns null if one is null and the other is in range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = (
        F.pow(sin(radians(lon2 - lon1) / 2), 2)
        * cos(radians(lat1))
        * cos(radians(lat2))
    )
    return arc_km(sqrt(lat_term + lon_term) * (2 * EARTH_RADIUS_KM))


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` coordinates in km.

    Euclidean distances between these points have the same ordering as great-circle distances, and a grid
    over them needs no special handling for the poles or the antimeridian.
    """
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * cos(lon_rad),
        "y": xy_radius * sin(lon_rad),
        "z": sin(lat_rad) * EARTH_RADIUS_KM,
    }


def chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(surface_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def arc_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    sine = chord / (2 * EARTH_RADIUS_KM)
    return asin(when(sine > 1, 1.0).otherwise(sine)) * (2 * EARTH_RADIUS_KM)


def segment_distance(
    x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column
) -> Column:
    """Compute the shortest planar distance from a point to a line segment, which may have zero length."""
    dx, dy = x2 - x1, y2 - y1
    projection = coalesce(
        try_divide((x - x1) * dx + (y - y1) * dy, dx * dx + dy * dy), lit(0.0)
    )
    projection = greatest(lit(0.0), least(lit(1.0), projection))
    return hypot(x - x1 - projection * dx, y - y1 - projection * dy)


def mercator_x(longitude: Column) -> Column:
    """Return the Web Mercator x coordinate as a fraction of the world width, increasing eastward."""
    return (longitude + 180) / 360


def mercator_y(latitude: Column) -> Column:
    """Return the Web Mercator y coordinate as a fraction of the world height, increasing southward."""
    return (1 - asinh(tan(radians(latitude))) / math.pi) / 2
