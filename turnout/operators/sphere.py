"""Spherical point-in-polygon joins, where each edge is the shorter great-circle arc between its endpoints.

A ring may cross the antimeridian or encircle a pole, in which case it contains the nearer pole. Rings may have
either orientation. As in the planar join, candidates come from an equi-join on grid cells. A polygon's cells wrap
around in longitude and cover each arc's full latitude range, which may extend beyond its endpoints.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.joins import join_lookup
from turnout.operators.shapes import Grid
from turnout.workspace import materialize, spread

# The covering predicate scans a polygon's edges in one grid column, so the columns are narrow.
GLOBE_GRID = Grid(width=0.125, height=1.0)

# Tolerance in radians (about 1/15 of a micrometre) within which a point is considered to lie on an arc.
_ON_ARC = 1e-14

# Longitude is undefined at the poles, so each gets its own cell in a sentinel grid column.
_POLES = {"north": 1, "south": -1}
_POLE_COLUMN = 2**62

# Ray casting along the meridian from (px, py, pz) to the north pole. Each edge runs eastwards from w to e, and its
# normal n points north. Bit 0 of the state is set if the point is inside, and bit 1 if it lies on an edge.
_COVERS = f"""
    aggregate(polygon.edges, int(polygon.holds_north), (state, e) -> CASE
        WHEN IF(e.west <= e.east, _lon < e.west OR _lon > e.east, _lon < e.west AND _lon > e.east) THEN state
        WHEN abs(e.nx * _px + e.ny * _py + e.nz * _pz) <= {_ON_ARC}
            AND (_px - e.wx) * (_px - e.ex) + (_py - e.wy) * (_py - e.ey) + (_pz - e.wz) * (_pz - e.ez) <= 0
            THEN state | 2
        WHEN _lon != e.east AND e.nx * _px + e.ny * _py + e.nz * _pz < 0 THEN state ^ 1
        ELSE state
    END) > 0
"""


def with_covering_shapes_on_globe(
    points: DataFrame, shapes: DataFrame, keys: Sequence[str], grid: Grid = GLOBE_GRID
) -> DataFrame:
    """Add ``covering`` like ``with_covering_shapes``, but on the sphere. Includes boundaries and excludes holes."""
    polygon = F.struct(F.struct(*keys).alias("key"), "holds_north", "edges")
    index = (
        _spherical_polygon_cells(shapes, keys, grid)
        .groupBy("band", "col")
        .agg(F.collect_list(polygon))
    )
    cell_exprs = [
        f"{grid.band('lat')} AS _band",
        f"IF(abs(lat) = 90, {_POLE_COLUMN}, {grid.column('_lon')}) AS _col",
    ]
    wrapped = points.selectExpr("*", f"{_wrap_longitude('lon')} AS _lon")
    point_cells = wrapped.selectExpr(
        "*", *cell_exprs, *_unit_vector("_p", "_lon", "lat")
    )
    candidates = join_lookup(
        point_cells,
        materialize(index.toDF("_band", "_col", "_polygons")),
        ["_band", "_col"],
    )
    covering = f"coalesce(array_distinct(filter(_polygons, polygon -> {_COVERS}).key), array()) AS covering"
    return candidates.selectExpr(*points.columns, covering)


def _wrap_longitude(lon: str) -> str:
    """Build the SQL to wrap a longitude into [-180, 180). Values already in range keep their full precision."""
    return f"IF({lon} >= -180 AND {lon} < 180, {lon}, pmod({lon} + 180, 360) - 180)"


def _unit_vector(prefix: str, lon: str, lat: str) -> list[str]:
    return [
        f"cos(radians({lat})) * cos(radians({lon})) AS {prefix}x",
        f"cos(radians({lat})) * sin(radians({lon})) AS {prefix}y",
        f"sin(radians({lat})) AS {prefix}z",
    ]


def _explode_arcs(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per edge, directed west to east, with flags for whether its polygon contains each pole."""
    delta_lon = _wrap_longitude("(ring[k].x - ring[k - 1].x)")
    enclosed_pole = f"""aggregate(
        sequence(1, size(ring) - 1),
        struct(0D AS turn, 0D AS lift),
        (sum, k) -> struct(sum.turn + {delta_lon} AS turn, sum.lift + {delta_lon} * (ring[k].y + ring[k - 1].y) AS lift),
        sum -> IF(abs(sum.turn) < 180, 0, IF(sum.turn * sum.lift >= 0, 1, -1)))"""
    pole_flags = [
        f"size(filter(poles, one -> one = {sign})) % 2 = 1 AS holds_{name}"
        for name, sign in _POLES.items()
    ]
    vertex_pairs = "inline(arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))) AS (a, b)"
    polygon_cols = [*keys, "polygon_no", "holds_north", "holds_south"]
    # Subtract the endpoints before taking the cross product to keep the normal accurate for short edges.
    normal = [
        f"w{j} * (e{k} - w{k}) - w{k} * (e{j} - w{j}) AS n{i}"
        for i, j, k in ("xyz", "yzx", "zxy")
    ]
    return (
        spread(shapes)
        .selectExpr(*keys, "posexplode(geometry) AS (polygon_no, polygon)")
        .selectExpr("*", f"transform(polygon, ring -> {enclosed_pole}) AS poles")
        .selectExpr("*", *pole_flags)
        .selectExpr(*polygon_cols, "explode(polygon) AS ring")
        .selectExpr(*polygon_cols, vertex_pairs)
        .selectExpr(
            *polygon_cols,
            f"inline(array(IF({_wrap_longitude('(b.x - a.x)')} >= 0, (a, b), (b AS a, a AS b))))",
        )
        .selectExpr(
            "*",
            f"{_wrap_longitude('a.x')} AS west",
            f"{_wrap_longitude('b.x')} AS east",
        )
        .selectExpr(
            "*", *_unit_vector("w", "west", "a.y"), *_unit_vector("e", "east", "b.y")
        )
        .selectExpr("*", *normal)
        .withColumns(
            {
                f"n{axis}": F.expr(f"try_divide(n{axis}, hypot(hypot(nx, ny), nz))")
                for axis in "xyz"
            }
        )
    )


def _spherical_polygon_cells(
    shapes: DataFrame, keys: Sequence[str], grid: Grid
) -> DataFrame:
    """Return one row per polygon and cell (band, col) that it may intersect, with its ``edges`` in that grid column."""
    first = grid.column("west")
    last = grid.column("east")
    wrapped_range = f"array_union(sequence({first}, {grid.column('180')}), sequence({grid.column('-180')}, {last}))"
    # An arc that starts heading north and ends heading south passes through its great circle's maximum latitude.
    apex_lat = "degrees(atan2(hypot(nx, ny), abs(nz)))"
    start_slope = "nx * wy - ny * wx"
    end_slope = "nx * ey - ny * ex"
    north = f"IF(holds_north, 90, IF({start_slope} > 0 AND {end_slope} < 0, {apex_lat}, greatest(a.y, b.y)))"
    south = f"IF(holds_south, -90, IF({start_slope} < 0 AND {end_slope} > 0, -{apex_lat}, least(a.y, b.y)))"
    edge = F.struct(
        "west", "east", *[f"{vector}{axis}" for vector in "wen" for axis in "xyz"]
    )
    grid_columns = (
        _explode_arcs(shapes, keys)
        .selectExpr(
            "*",
            f"explode(IF(west <= east, sequence({first}, {last}), {wrapped_range})) AS col",
        )
        .groupBy(*keys, "polygon_no", "holds_north", "col")
        .agg(
            F.expr(f"min({south}) AS south"),
            F.expr(f"max({north}) AS north"),
            F.collect_list(edge).alias("edges"),
        )
    )
    bands = f"explode(sequence({grid.band('(south - 1e-9)')}, {grid.band('(north + 1e-9)')})) AS band"
    poles = grid_columns.selectExpr(
        *keys, "explode(filter(array(south, north), lat -> abs(lat) = 90)) AS lat"
    ).distinct()
    pole_cell_exprs = [
        f"{grid.band('lat')} AS band",
        f"{_POLE_COLUMN} AS col",
        "true AS holds_north",
        "array() AS edges",
    ]
    return grid_columns.selectExpr(*keys, bands, "col", "holds_north", "edges").union(
        poles.selectExpr(*keys, *pole_cell_exprs)
    )
