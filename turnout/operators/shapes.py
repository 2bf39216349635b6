"""Decompose shapes into ring and edge tables so that spatial operations can run as joins and aggregations."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.geometry import signed_ring_area
from turnout.functions.projection import WGS84, transform_shape
from turnout.workspace import get_default_parallelism


class Grid(NamedTuple):
    """A spatial grid whose cells, sized in degrees, serve as equi-join keys.

    A row of cells is a *band*. Spatial predicates scan a polygon's edges in one band, so detailed shapes need
    a small cell height. Wider cells reduce how often those edges are replicated.
    """

    width: float = 1.0
    height: float = 0.125

    def column(self, x: str) -> str:
        return f"floor({x} / {self.width}D)"

    def band(self, y: str) -> str:
        return f"floor({y} / {self.height}D)"


def reproject_to_wgs84(shapes: DataFrame, epsg: int) -> DataFrame:
    """Reproject shapes to WGS 84, as spatial joins require. Raises ``ValueError`` for an unsupported CRS."""
    return shapes.withColumn("geometry", transform_shape("geometry", epsg, WGS84))


def explode_rings(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per ring, with polygon_no, ring_no (0 is the exterior ring) and ring."""
    polygons = shapes.selectExpr(*keys, "posexplode(geometry) AS (polygon_no, polygon)")
    return polygons.selectExpr(
        *keys, "polygon_no", "posexplode(polygon) AS (ring_no, ring)"
    )


def explode_edges(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per edge, with polygon_no, lower endpoint (x0, y0), upper endpoint (x1, y1) and side.

    ``side`` is 1 if the polygon lies to the left of the edge directed from lower to upper endpoint, else -1.
    Adjacent shapes get identical coordinates for a shared edge, so rounding cannot create a gap between them.
    """
    orientation = F.signum(signed_ring_area("ring")) * F.expr("IF(ring_no = 0, 1, -1)")
    vertex_pairs = "inline(arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))) AS (a, b)"
    return (
        explode_rings(shapes, keys)
        .withColumn("turn", orientation)
        .selectExpr(*keys, "polygon_no", "turn", vertex_pairs)
        .filter("a.x != b.x OR a.y != b.y")
        .withColumn("rises", F.expr("a.y < b.y OR (a.y = b.y AND a.x < b.x)"))
        .selectExpr(
            *keys,
            "polygon_no",
            "IF(rises, a.x, b.x) AS x0",
            "IF(rises, a.y, b.y) AS y0",
            "IF(rises, b.x, a.x) AS x1",
            "IF(rises, b.y, a.y) AS y1",
            "IF(rises, turn, -turn) AS side",
        )
    )


def polygon_cells(
    shapes: DataFrame, keys: Sequence[str], grid: Grid, with_sides: bool = False
) -> DataFrame:
    """Return one row per polygon and grid cell (band, col) that it may intersect.

    Each row holds the polygon's ``edges`` in that band and their extent from ``west`` to ``east``.
    """
    edge = F.struct("x0", "y0", "x1", "y1", *(["side"] if with_sides else []))
    return (
        explode_edges(shapes, keys)
        .withColumn(
            "band", F.expr(f"explode(sequence({grid.band('y0')}, {grid.band('y1')}))")
        )
        .repartition(get_default_parallelism(shapes), "band")
        .groupBy("band", *keys, "polygon_no")
        .agg(
            F.expr("min(least(x0, x1)) AS west"),
            F.expr("max(greatest(x0, x1)) AS east"),
            F.collect_list(edge).alias("edges"),
        )
        .withColumn(
            "col",
            F.expr(f"explode(sequence({grid.column('west')}, {grid.column('east')}))"),
        )
    )
