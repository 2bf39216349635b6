"""Geometry functions for points and shapes stored as nested columns.

A point is ``struct<x, y>``, longitude first. A shape is an array of polygons; a polygon is an array of
closed rings, the exterior ring first and then its holes; a ring is an array of points.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions import ColumnOrName, as_column

SHAPE_TYPE = "array<array<array<struct<x:double,y:double>>>>"

# The mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0088


def point(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    return F.named_struct(F.lit("x"), lon, F.lit("y"), lat)


def great_circle_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the haversine distance in km between two lon/lat structs, or null if either is null."""
    (lon1, lat1), (lon2, lat2) = (
        [F.radians(as_column(pt)[axis]) for axis in ("lon", "lat")]
        for pt in (start, end)
    )
    haversine = (
        F.sin((lat2 - lat1) / 2) ** 2
        + F.cos(lat1) * F.cos(lat2) * F.sin((lon2 - lon1) / 2) ** 2
    )
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )


def map_vertices(shape: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to every vertex, preserving the polygon and ring structure."""
    return F.transform(
        shape,
        lambda polygon: F.transform(polygon, lambda ring: F.transform(ring, func)),
    )


def vertices(shape: ColumnOrName) -> Column:
    """Flatten a shape into an array of vertices, including the closing vertex of each ring."""
    return F.flatten(F.flatten(shape))


def signed_ring_area(ring: ColumnOrName) -> Column:
    """Return the signed planar area of a closed ring, positive for anticlockwise winding."""
    ring = as_column(ring)

    def add_trapezoid(acc: Column, index: Column) -> Column:
        a, b = ring[index - 1], ring[index]
        return acc + (a["x"] + b["x"] - 2 * ring[0]["x"]) * (b["y"] - a["y"])

    return (
        F.aggregate(F.sequence(F.lit(1), F.size(ring) - 1), F.lit(0.0), add_trapezoid)
        / 2
    )


def shape_area(shape: ColumnOrName) -> Column:
    """Return the total planar area of all polygons, excluding holes, regardless of winding order."""

    def compute_ring_area(ring: Column, index: Column) -> Column:
        return F.abs(signed_ring_area(ring)) * F.when(index == 0, 1).otherwise(-1)

    ring_areas = F.flatten(
        F.transform(shape, lambda polygon: F.transform(polygon, compute_ring_area))
    )
    return F.aggregate(ring_areas, F.lit(0.0), lambda acc, area: acc + area)
