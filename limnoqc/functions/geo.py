"""Station coordinates, derived from the degrees, minutes and seconds in the locations table."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0


def _decimal_degrees(prefix: str) -> Column:
    return (
        F.col(f"{prefix}_deg")
        + F.col(f"{prefix}_min") / 60
        + F.col(f"{prefix}_sec") / 3600
    )


def latitude() -> Column:
    """Return the latitude in decimal degrees north."""
    return _decimal_degrees("lat")


def longitude() -> Column:
    """Return the longitude in decimal degrees east. The source table stores west as positive."""
    return -_decimal_degrees("long")


def to_cartesian(lat: Column, lon: Column) -> list[Column]:
    """Convert to x, y and z columns in metres, avoiding edge cases at the poles and date line."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [
        (EARTH_RADIUS_METRES * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS_METRES * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_METRES * F.sin(lat)).alias("z"),
    ]


def chord_length(arc_metres: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, in metres."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))
