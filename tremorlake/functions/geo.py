"""Geospatial column expressions for a spherical Earth.

Distances are compared as chord lengths between unit vectors. This evaluates trigonometric functions
once per event instead of once per pair, and needs no special cases for the poles or antimeridian.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
GRID_CELL = ("cell_lat", "cell_lon")


def has_position() -> Column:
    """Check that latitude and longitude are both non-null and in range."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def grid_cell(cells_per_degree: int = 1) -> list[Column]:
    """Return the ``cell_lat`` and ``cell_lon`` grid indices, rounding toward negative infinity."""
    return [
        floor(col(coordinate) * cells_per_degree).cast("int").alias(name)
        for name, coordinate in zip(GRID_CELL, ("latitude", "longitude"))
    ]


def unit_vector() -> dict[str, Column]:
    """Convert latitude and longitude to ``x``, ``y`` and ``z`` on the unit sphere."""
    latitude = radians("latitude")
    # Normalize 180 to -180: they are the same meridian and must produce identical vectors.
    longitude = radians(
        when(col("longitude") == 180, -180.0).otherwise(col("longitude"))
    )
    return {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }


def squared_length(dx: Column, dy: Column, dz: Column) -> Column:
    """Return the squared length of a vector."""
    return dx * dx + dy * dy + dz * dz


def squared_chord(left: str, right: str) -> Column:
    """Return the squared chord length between unit vectors, given their join aliases or struct names."""
    return squared_length(
        *[col(f"{left}.{axis}") - col(f"{right}.{axis}") for axis in AXES]
    )


def km_to_squared_chord(distance_km: Column | float) -> Column:
    """Convert a great-circle distance in km to a squared chord length on the unit sphere."""
    chord = 2 * sin(lit(distance_km) / (2 * EARTH_RADIUS_KM))
    return chord * chord


def great_circle_km(chord_squared: Column) -> Column:
    """Convert a squared chord length on the unit sphere to a great-circle distance in km."""
    return 2 * EARTH_RADIUS_KM * asin(least(sqrt(chord_squared) / 2, lit(1.0)))
