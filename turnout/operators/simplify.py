"""Topology-preserving shape simplification.

Each vertex is retained or dropped for all shapes that use it, so shared boundaries stay aligned:

1. Junction vertices, where boundaries meet, are always retained.
2. The chains between junctions are simplified per ring with the Douglas-Peucker algorithm.
3. A chain is restored if the area between it and its simplified segment covers any other vertex. This
   prevents rings from crossing and keeps holes and islands on the correct side of every boundary.
"""

from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.shapes import explode_edges, explode_rings
from turnout.operators.spatial import (
    distinct_places,
    explode_covering_shapes,
    with_covering_shapes,
)
from turnout.workspace import get_default_parallelism, materialize

_ARROW_POINTS = pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()}))


def simplify_shapes(
    shapes: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Return the keys and geometry of each shape, simplified to within ``tolerance``."""
    ring_keys = [*keys, "polygon_no", "ring_no"]
    vertices = (
        explode_rings(shapes, keys)
        .selectExpr(
            *ring_keys, "posexplode(slice(ring, 1, size(ring) - 1)) AS (place, vertex)"
        )
        .select(*ring_keys, "place", "vertex.*")
    )

    def build_rings_with_anchors(anchors: DataFrame) -> DataFrame:
        """Return each ring's ordered ``vertices``, with the indices of the anchor vertices in ``stops``."""
        return (
            vertices.join(
                anchors.withColumn("is_stop", F.lit(True)), ["x", "y"], "left"
            )
            .repartition(get_default_parallelism(shapes), *keys)
            .groupBy(*ring_keys)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(place, struct(x, y) AS vertex))).vertex AS vertices"
                ),
                F.expr("sort_array(collect_list(IF(is_stop, place, NULL))) AS stops"),
            )
        )

    @F.arrow_udf("array<struct<x:double,y:double>>")
    def simplify_rings(rings: pa.Array, anchor_indices: pa.Array) -> pa.Array:
        simplified = [
            _simplify_ring(*ring, tolerance)
            for ring in zip(rings.to_pylist(), anchor_indices.to_pylist())
        ]
        return pa.array(simplified, _ARROW_POINTS)

    retained = materialize(
        build_rings_with_anchors(_find_junctions(shapes))
        .select(F.inline(simplify_rings("vertices", "stops")))
        .distinct()
    )
    restored = _vertices_of_unsafe_shortcuts(
        build_rings_with_anchors(retained), vertices.select("x", "y")
    )
    return (
        build_rings_with_anchors(retained.union(restored).distinct())
        .withColumn(
            "ring",
            F.expr("transform(array_append(stops, stops[0]), stop -> vertices[stop])"),
        )
        .groupBy(*keys, "polygon_no")
        .agg(F.expr("sort_array(collect_list(struct(ring_no, ring))).ring AS polygon"))
        .groupBy(*keys)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(polygon_no, polygon))).polygon AS geometry"
            )
        )
    )


def _find_junctions(shapes: DataFrame) -> DataFrame:
    """Return the vertices shared by more than two distinct edges."""
    edges = explode_edges(shapes, []).select("x0", "y0", "x1", "y1").distinct()
    endpoints = edges.selectExpr("stack(2, x0, y0, x1, y1) AS (x, y)")
    return endpoints.groupBy("x", "y").count().filter("count > 2").select("x", "y")


def _vertices_of_unsafe_shortcuts(
    rings: DataFrame, all_vertices: DataFrame
) -> DataFrame:
    """Return the vertices of chains whose sliver (the area between chain and chord) covers any other vertex."""
    end_index = "coalesce(get(stops, i + 1), stops[0] + size(vertices))"
    chains = f"transform(stops, (start, i) -> slice(vertices || vertices, start + 1, {end_index} - start + 1))"
    slivers = materialize(
        rings.selectExpr(f"explode({chains}) AS stretch")
        .filter("size(stretch) > 2")
        .selectExpr("least(stretch, reverse(stretch)) AS stretch")
        .distinct()
        .withColumn("sliver", F.monotonically_increasing_id())
    )
    sliver_shapes = slivers.selectExpr(
        "sliver", "array(array(array_append(stretch, stretch[0]))) AS geometry"
    )
    points = distinct_places(all_vertices.toDF("lon", "lat"))
    covered_counts = (
        explode_covering_shapes(with_covering_shapes(points, sliver_shapes, ["sliver"]))
        .groupBy("sliver")
        .count()
    )
    return (
        slivers.join(covered_counts, "sliver")
        .filter("count > size(array_distinct(stretch))")
        .selectExpr("inline(stretch)")
    )


def _simplify_ring(
    vertices: list[dict], anchor_indices: list[int], tolerance: float
) -> list[tuple[float, float]]:
    """Return the vertices that Douglas-Peucker retains for one ring, including all anchors and at least three."""
    ring = [(vertex["x"], vertex["y"]) for vertex in vertices]
    anchor_indices = anchor_indices or [ring.index(min(ring))]
    doubled = ring + ring

    def find_farthest(*split_indices: int) -> list[tuple]:
        """Find the vertex farthest from the chord of each span between indices. Ties are broken by coordinates."""
        return [
            max(
                (
                    _distance_to_segment(doubled[i], doubled[a], doubled[b]),
                    doubled[i],
                    (a, i, b),
                )
                for i in range(a + 1, b)
            )
            for a, b in pairwise(split_indices)
            if b - a > 1
        ]

    retained = {ring[i] for i in anchor_indices}
    candidates = sorted(find_farthest(*anchor_indices, anchor_indices[0] + len(ring)))
    while candidates and (candidates[-1][0] > tolerance or len(retained) < 3):
        _, vertex, split_indices = candidates.pop()
        retained.add(vertex)
        candidates = sorted(candidates + find_farthest(*split_indices))
    return list(retained)


def _distance_to_segment(
    vertex: tuple[float, float], *endpoints: tuple[float, float]
) -> float:
    """Return the vertex-to-segment distance. Endpoints are sorted so adjacent rings get bit-identical results."""
    point, a, b = (complex(*pair) for pair in (vertex, *sorted(endpoints)))
    fraction = min(1.0, max(0.0, ((point - a) / (b - a)).real)) if a != b else 0.0
    return abs(point - a - fraction * (b - a))
