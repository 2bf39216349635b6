"""Spatial joins: point-in-polygon, nearest shape, polygon intersection and radius search.

Each is an equi-join on grid cells followed by an exact predicate, so cell size affects only performance.
Shapes are treated as planar in longitude and latitude.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.geometry import EARTH_RADIUS_KM
from turnout.operators.joins import join_lookup
from turnout.operators.shapes import Grid, explode_edges, polygon_cells
from turnout.operators.skew import shuffle_partitions
from turnout.workspace import get_default_parallelism, materialize

# Ray casting eastwards from (lon, lat). Bit 0 of the state is the crossing parity, and bit 1 is set if the
# point lies on an edge. The cross product is only needed for points within an edge's bounding box.
_COVERS = """
    lon BETWEEN polygon.west AND polygon.east AND aggregate(polygon.edges, 0, (state, e) -> CASE
        WHEN lat < e.y0 OR lat > e.y1 OR (lon > e.x0 AND lon > e.x1) THEN state
        WHEN (lon < e.x0 AND lon < e.x1) OR (e.x1 - e.x0) * (lat - e.y0) > (e.y1 - e.y0) * (lon - e.x0)
            THEN IF(lat < e.y1, state ^ 1, state)
        WHEN (e.x1 - e.x0) * (lat - e.y0) = (e.y1 - e.y0) * (lon - e.x0) THEN state | 2
        ELSE state
    END) > 0
"""

# Tolerance, in degrees, within which two distances are considered equal.
DISTANCE_TIE = 1e-9


def distinct_places(points: DataFrame) -> DataFrame:
    """Deduplicate (lon, lat). Repartition explicitly so Spark does not coalesce these small but CPU-heavy tasks."""
    num_partitions = max(get_default_parallelism(points), shuffle_partitions(points))
    return (
        points.select("lon", "lat").distinct().repartition(num_partitions, "lon", "lat")
    )


def with_covering_shapes(
    points: DataFrame,
    shapes: DataFrame,
    keys: Sequence[str],
    grid: Grid = Grid(),
    few_points: bool = False,
) -> DataFrame:
    """Add ``covering``: an array with the keys of each shape that covers the row's ``lon`` and ``lat``.

    Boundaries count as covered and hole interiors do not. The array is empty for a point outside all shapes
    or without coordinates. Each point joins at most one index row, so no aggregation is needed afterwards.
    The index is materialized and sized so it can be broadcast; ``few_points`` uses a shuffle hash join instead.
    """
    join_keys = ["_band", "_col"]
    polygon = F.struct(F.struct(*keys).alias("key"), "west", "east", "edges")
    by_cell = polygon_cells(shapes, keys, grid).groupBy("band", "col")
    index = by_cell.agg(F.collect_list(polygon)).toDF(*join_keys, "_polygons")
    point_cells = points.selectExpr(
        "*", f"{grid.band('lat')} AS _band", f"{grid.column('lon')} AS _col"
    )
    if few_points:
        candidates = point_cells.join(index.hint("shuffle_hash"), join_keys, "left")
    else:
        candidates = join_lookup(point_cells, materialize(index), join_keys)
    covering = f"coalesce(array_distinct(filter(_polygons, polygon -> {_COVERS}).key), array()) AS covering"
    return candidates.selectExpr(*points.columns, covering)


def explode_covering_shapes(points: DataFrame) -> DataFrame:
    """Explode ``covering`` to one row per shape. Points on shared boundaries yield several, unmatched points none."""
    passthrough_cols = [name for name in points.columns if name != "covering"]
    # With a plain inline, Spark would evaluate the covering predicate again to pre-filter empty arrays.
    exploded = points.selectExpr(*passthrough_cols, "inline_outer(covering)")
    return exploded.filter(f"{exploded.columns[-1]} IS NOT NULL")


def nearest_shape(
    points: DataFrame, shapes: DataFrame, keys: Sequence[str], max_distance: float
) -> DataFrame:
    """For each distinct (lon, lat), return the keys of the shape with the nearest edge and its ``distance`` in degrees.

    Keys and distance are null if no edge is within ``max_distance``. Ties go to the smallest keys.
    """
    margin = max_distance + 2 * DISTANCE_TIE
    grid = Grid(max_distance, max_distance)

    def explode_cells(
        df: DataFrame, west: str, east: str, south: str, north: str
    ) -> DataFrame:
        grid_columns = df.selectExpr(
            "*", f"explode(sequence({grid.column(west)}, {grid.column(east)})) AS col"
        )
        return grid_columns.selectExpr(
            "*", f"explode(sequence({grid.band(south)}, {grid.band(north)})) AS band"
        )

    edges = explode_edges(shapes, keys).drop("polygon_no", "side")
    edge_cells = materialize(
        explode_cells(edges, "least(x0, x1)", "greatest(x0, x1)", "y0", "y1")
    )
    distinct_points = distinct_places(points)
    search_cells = explode_cells(
        distinct_points,
        f"(lon - {margin})",
        f"(lon + {margin})",
        f"(lat - {margin})",
        f"(lat + {margin})",
    )
    distances = (
        join_lookup(search_cells, edge_cells, ["col", "band"])
        .selectExpr(
            "lon",
            "lat",
            *keys,
            "lon - x0 AS px",
            "lat - y0 AS py",
            "x1 - x0 AS dx",
            "y1 - y0 AS dy",
        )
        .withColumn(
            "along",
            F.expr(
                "greatest(0D, least(1D, try_divide(px * dx + py * dy, dx * dx + dy * dy)))"
            ),
        )
        .groupBy("lon", "lat", *keys)
        .agg(
            F.expr(
                "sqrt(min(pow(px - along * dx, 2) + pow(py - along * dy, 2))) AS distance"
            )
        )
    )
    is_nearest = f"nearest <= {max_distance}D AND distance <= nearest + {DISTANCE_TIE}"
    return (
        distances.withColumn(
            "nearest", F.min("distance").over(Window.partitionBy("lon", "lat"))
        )
        .groupBy("lon", "lat")
        .agg(
            F.min(F.when(F.expr(is_nearest), F.struct(*keys, "distance"))).alias(
                "winner"
            )
        )
        .select("lon", "lat", "winner.*")
    )


def intersection_areas(
    left: DataFrame,
    left_keys: Sequence[str],
    right: DataFrame,
    right_keys: Sequence[str],
    grid: Grid = Grid(),
) -> DataFrame:
    """Compute the intersection ``area`` of each left shape with each nearby right shape.

    No polygon is clipped. On any horizontal line, the length inside both shapes is minus half the sum, over
    all pairs of left and right edge crossings, of their distance times both edges' ``side``. Integrating over
    the y range that two edges share gives a plain sum, with no special cases for holes, ring orientation
    or touching boundaries. Shapes that do not overlap get 0, up to rounding error.
    """
    left_cells = polygon_cells(left, left_keys, grid, with_sides=True).alias("ours")
    right_cells = polygon_cells(right, right_keys, grid, with_sides=True).alias(
        "theirs"
    )
    # A polygon pair may match in several cells of a band; deduplicate by keeping the cell where the overlap begins.
    is_first_cell = f"col = {grid.column('greatest(ours.west, theirs.west)')}"
    keys = [*left_keys, *right_keys]

    def x_offset_at(y: str) -> str:
        """Build the SQL for the signed eastward offset of edge a from edge b at ``y``."""
        crossing = "({e}.x0 + ({e}.x1 - {e}.x0) * ({y} - {e}.y0) / ({e}.y1 - {e}.y0))"
        return f"{crossing.format(e='a', y=y)} - {crossing.format(e='b', y=y)}"

    # The offset varies linearly from g0 to g1 and passes through 0 where the edges cross.
    mean_abs_offset = (
        "IF(g0 * g1 >= 0, abs(g0 + g1), (g0 * g0 + g1 * g1) / abs(g0 - g1)) / 2"
    )
    return (
        left_cells.join(right_cells.hint("shuffle_hash"), ["band", "col"])
        .filter(
            f"ours.west < theirs.east AND theirs.west < ours.east AND {is_first_cell}"
        )
        .selectExpr(*keys, "band", "theirs.edges", "explode(ours.edges) AS a")
        .selectExpr(*keys, "band", "a", "explode(edges) AS b")
        .selectExpr(
            "*",
            f"greatest(a.y0, b.y0, band * {grid.height}D) AS low",
            f"least(a.y1, b.y1, (band + 1) * {grid.height}D) AS high",
        )
        .filter("low < high")
        .selectExpr("*", f"{x_offset_at('low')} AS g0", f"{x_offset_at('high')} AS g1")
        .groupBy(*keys)
        .agg(
            F.expr(
                f"sum(a.side * b.side * (high - low) * {mean_abs_offset}) / -2 AS area"
            )
        )
    )


def sum_weights_within_radii(
    points: DataFrame, weighted_points: DataFrame, radii_km: Sequence[int]
) -> DataFrame:
    """For each distinct (lon, lat) in ``points``, sum the ``weight`` within each great-circle radius.

    Totals are in columns ``within_<radius>km``, and points with no nearby candidates are omitted. The join
    uses an Earth-centred 3D grid, so the poles and the antimeridian need no special handling.
    """
    chords = {
        radius: 2 * math.sin(min(radius / EARTH_RADIUS_KM, math.pi) / 2)
        for radius in radii_km
    }
    cell_size = max(chords.values())
    axes = {
        "x": "cos(radians(lat)) * cos(radians(lon))",
        "y": "cos(radians(lat)) * sin(radians(lon))",
        "z": "sin(radians(lat))",
    }
    sources = (
        weighted_points.groupBy("lon", "lat")
        .agg(F.sum("weight").alias("weight"))
        .selectExpr(
            "weight",
            *[f"{value} AS source_{axis}" for axis, value in axes.items()],
            *[
                f"floor({value} / {cell_size}D) AS cube_{axis}"
                for axis, value in axes.items()
            ],
        )
    )
    targets = distinct_places(points)
    for axis, value in axes.items():
        search_cells = f"explode(sequence(floor({axis} / {cell_size}D) - 1, floor({axis} / {cell_size}D) + 1)) AS cube_{axis}"
        targets = targets.selectExpr("*", f"{value} AS {axis}").selectExpr(
            "*", search_cells
        )
    totals = [
        f"sum(IF(chord <= {chord}D, weight, 0)) AS within_{radius}km"
        for radius, chord in chords.items()
    ]
    return (
        join_lookup(
            targets, materialize(sources), [f"cube_{axis}" for axis in axes], "inner"
        )
        .withColumn(
            "chord",
            F.expr(
                "sqrt(pow(x - source_x, 2) + pow(y - source_y, 2) + pow(z - source_z, 2))"
            ),
        )
        .groupBy("lon", "lat")
        .agg(*map(F.expr, totals))
    )
