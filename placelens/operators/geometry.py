"""Positions on the globe: checks, great-circle distance and cubes that bring near points together.

Points are placed on a sphere in space, in metres. A straight line through the sphere is
never longer than the way along it, so points within ``d`` metres of each other lie in the
same cube of side ``d`` or in one next to it, also at the poles and across longitude 180.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placelens.functions.columns import located

EARTH_RADIUS = 6_371_000.0


def on_map(lat: str = "latitude", lng: str = "longitude") -> Column:
    """Both coordinates present and in range."""
    return located(lat, lng) & F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180)


def real_position(lat: str = "latitude", lng: str = "longitude") -> Column:
    """Not exactly 0, 0, which stands for an unknown position."""
    return (F.col(lat) != 0) | (F.col(lng) != 0)


def distance(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Great-circle distance in metres (haversine)."""
    a, b = F.radians(lat1), F.radians(lat2)
    half_lat, half_lng = F.sin((b - a) / 2), F.sin((F.radians(lng2) - F.radians(lng1)) / 2)
    h = half_lat * half_lat + F.cos(a) * F.cos(b) * half_lng * half_lng
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def space_axes(lat: str = "latitude", lng: str = "longitude") -> dict[str, Column]:
    """The point's three coordinates in space: sx, sy and sz, in metres."""
    up, around = F.radians(lat), F.radians(lng)
    return {
        "sx": EARTH_RADIUS * F.cos(up) * F.cos(around),
        "sy": EARTH_RADIUS * F.cos(up) * F.sin(around),
        "sz": EARTH_RADIUS * F.sin(up),
    }


def cube(side: Column | float, prefix: str = "s") -> Column:
    """The cube of the given side that holds the point."""
    return F.struct(*[F.floor(F.col(f"{prefix}{axis}") / side).cast("long").alias(axis) for axis in "xyz"])
