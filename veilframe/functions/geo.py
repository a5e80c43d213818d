"""Geospatial helpers for coordinates and distances."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, cos, lit, radians, sin

EARTH_RADIUS_KM = 6371.0

# Column names for the components of a position's unit vector.
AXES = ("x", "y", "z")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are in range, bounds inclusive. False for null and NaN."""
    return coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), lit(False)
    )


def to_unit_vector(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert coordinates to a unit vector, avoiding special cases at the poles and antimeridian."""
    lat = radians(latitude)
    lon = radians(longitude)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to the equivalent chord length on the unit sphere."""
    return 2 * math.sin(distance_km / (2 * EARTH_RADIUS_KM))


def squared_distance(left: list[Column], right: list[Column] | list[float]) -> Column:
    """Return the squared Euclidean distance between two 3D vectors."""
    dx, dy, dz = (a - b for a, b in zip(left, right))
    return dx * dx + dy * dy + dz * dz
