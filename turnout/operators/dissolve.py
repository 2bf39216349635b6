"""Dissolve shapes whose shared boundaries have identical vertices."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.geometry import SHAPE_TYPE
from turnout.operators.shapes import explode_edges

Vertex = tuple[float, float]
Ring = list[Vertex]

_ARROW_SHAPE = pa.list_(
    pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
)


def dissolve(shapes: DataFrame, key: str) -> DataFrame:
    """Return the area, perimeter and geometry of the union of each key's shapes.

    Interior edges have a shape on both sides and cancel out during aggregation. Only the remaining boundary
    edges of each output row are collected in a single task and assembled into rings.
    """

    @F.arrow_udf(SHAPE_TYPE)
    def polygonize(boundaries: pa.Array) -> pa.Array:
        return pa.array(
            [_polygons(edges) for edges in boundaries.to_pylist()], _ARROW_SHAPE
        )

    return (
        explode_edges(shapes, [key])
        .groupBy(key, "x0", "y0", "x1", "y1")
        .agg(F.sum("side").alias("side"))
        .filter("side != 0")
        .groupBy(key)
        .agg(
            F.expr("sum(side * (x0 + x1) * (y1 - y0)) / 2 AS area"),
            F.expr("sum(hypot(x1 - x0, y1 - y0)) AS perimeter"),
            F.expr(
                "sort_array(collect_list(IF(side > 0, array(x0, y0, x1, y1), array(x1, y1, x0, y0)))) AS edges"
            ),
        )
        .select(key, "area", "perimeter", polygonize("edges").alias("geometry"))
    )


def _polygons(edges: list[list[float]]) -> list[list[Ring]]:
    """Build polygons from edges with the interior on their left. Assign each hole to its smallest enclosing shell."""
    rings = sorted(_trace_rings(edges), key=_signed_area)
    polygons = [[ring] for ring in rings if _signed_area(ring) > 0]
    for hole in (ring for ring in rings if _signed_area(ring) < 0):
        x, y = np.mean(hole[:2], axis=0)
        next(
            polygon for polygon in polygons if _contains_point(polygon[0], x, y)
        ).append(hole)
    return polygons[::-1]


def _trace_rings(edges: list[list[float]]) -> Iterator[Ring]:
    """Traverse the edges, taking the leftmost turn where boundaries touch, and yield each ring as it closes."""
    successors = defaultdict(list)
    for x0, y0, x1, y1 in edges:
        successors[x0, y0].append((x1, y1))
    visited = set()
    for x0, y0, x1, y1 in edges:
        previous, current = (x0, y0), (x1, y1)
        # Use a dict as a stack with O(1) membership checks.
        path = {previous: None}
        while (previous, current) not in visited:
            visited.add((previous, current))
            if current in path:
                ring = [current]
                while current in path:
                    ring.append(path.popitem()[0])
                yield ring[::-1]
            path[current] = None
            previous, current = current, _leftmost_turn(
                previous, current, successors[current]
            )


def _leftmost_turn(
    previous: Vertex, current: Vertex, successors: list[Vertex]
) -> Vertex:
    dx = current[0] - previous[0]
    dy = current[1] - previous[1]

    def turn_angle(target: Vertex) -> float:
        ex = target[0] - current[0]
        ey = target[1] - current[1]
        return math.atan2(dx * ey - dy * ex, dx * ex + dy * ey)

    return max(successors, key=turn_angle)


def _signed_area(ring: Ring) -> float:
    """Return the ring's signed area: positive for a shell, negative for a hole."""
    x, y = (np.array(ring) - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _contains_point(ring: Ring, x: float, y: float) -> bool:
    """Test whether the ring contains the point by casting a ray eastwards (even-odd rule)."""
    xs, ys = (np.array(ring) - (x, y)).T
    straddles = (ys[:-1] > 0) != (ys[1:] > 0)
    is_east = (xs[:-1] * ys[1:] > xs[1:] * ys[:-1]) == (ys[1:] > ys[:-1])
    return bool(np.count_nonzero(straddles & is_east) % 2)
