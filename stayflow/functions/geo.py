"""Geospatial expressions using 3D Cartesian points to avoid pole and antimeridian edge cases."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    conv,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), the sentinel for an unknown location."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def point(latitude: Column, longitude: Column) -> Column:
    """Convert coordinates to a struct of Earth-centred ``x``, ``y`` and ``z`` in metres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return struct(
        *(
            (u * EARTH_RADIUS_M).alias(axis)
            for u, axis in zip(unit_vector, AXES, strict=True)
        )
    )


def length(*components: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(sum(component**2 for component in components))


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points, in metres."""
    return length(*(a[axis] - b[axis] for axis in AXES))


def chord_to_arc(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, in metres."""
    diameter = 2 * EARTH_RADIUS_M
    return asin(least(chord_m / diameter, lit(1.0))) * diameter


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to a chord length, in metres."""
    diameter = 2 * EARTH_RADIUS_M
    return diameter * math.sin(arc_m / diameter)


def z_order(latitude: Column, longitude: Column) -> Column:
    """Return a Z-order (Morton) key for spatial locality, at a resolution of a few centimetres."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing the binary digits as base 4 interleaves the bits with zeros.
        return conv(F.bin(floor(degrees / 360 * (2**30 - 1))), 4, 10).cast("bigint")

    return spread_bits(latitude + 90) * 2 + spread_bits(longitude + 180)
