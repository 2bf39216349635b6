"""Clip shapes to a pyramid of square tiles and order the tiles for spatial locality.

Each shape is clipped to the tile columns it intersects, then each strip to its tile rows, one ring at a time with
the Sutherland-Hodgman algorithm (Reentrant polygon clipping, 1974). If a ring exits and re-enters a tile, its parts
stay connected by a zero-width bridge along the tile boundary. No group-by or Python UDF is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.geometry import shape_area, signed_ring_area
from turnout.workspace import spread

# Rings and polygons with at most this area are rounding artifacts along tile boundaries.
_NEGLIGIBLE_AREA = 0.01


def clip_to_tiles(
    shapes: DataFrame,
    base_tile_size: float,
    zooms: Sequence[int],
    min_area: float = 0.0,
) -> DataFrame:
    """Return one row per shape, zoom and tile whose intersection exceeds ``min_area``, preserving other columns.

    A tile's size is ``base_tile_size / 2**zoom``, and its lower left corner is (tile_x, tile_y) times that size.
    The output geometry is the intersection, with its ``area`` and its centroid in ``centre``.
    """
    passthrough_cols = [*shapes.drop("geometry").columns, "zoom"]
    df = spread(shapes.withColumn("zoom", F.explode(F.lit(list(zooms)))))
    for axis in "xy":
        with_tile_size = df.withColumn(
            "side", F.lit(float(base_tile_size)) / F.pow(2, "zoom")
        )
        df = with_tile_size.select(
            *passthrough_cols, F.inline(F.expr(_clip_to_slabs(axis)))
        )
        passthrough_cols.append(f"tile_{axis}")

    def drop_degenerate_rings(polygon: Column) -> Column:
        return F.filter(
            polygon, lambda ring: F.abs(signed_ring_area(ring)) > _NEGLIGIBLE_AREA
        )

    def with_area(shape: Column) -> Column:
        return F.struct(shape.alias("geometry"), shape_area(shape).alias("area"))

    cleaned_geometry = F.filter(
        F.transform("geometry", drop_degenerate_rings),
        lambda polygon: shape_area(F.array(polygon)) > _NEGLIGIBLE_AREA,
    )
    # A row filter on the area would be pushed down below these expressions and evaluate them again.
    above_min_area = F.filter(
        F.transform(F.array(cleaned_geometry), with_area),
        lambda clipped: clipped["area"] > min_area,
    )
    return df.select(*passthrough_cols, F.inline(above_min_area)).withColumn(
        "centre", _centroid()
    )


def hilbert_index(x: str, y: str, bits: int) -> Column:
    """Return a cell's Hilbert curve index within a square of side ``2**bits`` centred on the origin."""
    offset = 2 ** (bits - 1)
    x_bit = "bit_get(at.x, level)"
    y_bit = "bit_get(at.y, level)"
    rotation = (
        f"IF({y_bit} = 1, at.{{0}}, IF({x_bit} = 1, ~at.{{1}}, at.{{1}})) AS {{0}}"
    )
    return F.expr(f"""aggregate(
        sequence({bits - 1}, 0),
        struct({x} + {offset}L AS x, {y} + {offset}L AS y, 0L AS place),
        (at, level) -> struct(
            {rotation.format("x", "y")}, {rotation.format("y", "x")}, 4 * at.place + ((3 * {x_bit}) ^ {y_bit}) AS place)
    ).place""")


def _clip_to_slabs(axis: str) -> str:
    """Build the SQL for an array of the shape clipped to each tile column or row that its polygons span."""
    tile_bounds = [
        f"int(floor(array_{bound}(polygon[0].{axis}) / side))"
        for bound in ("min", "max")
    ]
    tile_indices = f"array_distinct(flatten(transform(geometry, polygon -> sequence({', '.join(tile_bounds)}))))"
    clipped_rings = f"transform(polygon, ring -> {_clip_ring(axis, 'tile * side', '(tile + 1) * side')})"
    clipped_polygons = f"filter(transform(geometry, polygon -> {clipped_rings}), rings -> size(rings[0]) > 2)"
    close_rings = "rings -> transform(filter(rings, ring -> size(ring) > 2), ring -> ring || array(ring[0]))"
    return f"transform({tile_indices}, tile -> struct(tile AS tile_{axis}, transform({clipped_polygons}, {close_rings}) AS geometry))"


def _clip_ring(axis: str, low: str, high: str) -> str:
    """Build the SQL to clip ``ring`` to [low, high] along ``axis``. The result omits the closing vertex."""
    other_axis = "y" if axis == "x" else "x"
    a = f"a.{axis}"
    b = f"b.{axis}"
    u = f"a.{other_axis}"
    v = f"b.{other_axis}"
    # This formula is symmetric in the endpoints, so adjacent shapes clip a shared edge at exactly the same point.
    interpolated = f"({u} * ({b} - at) - {v} * ({a} - at)) / ({b} - {a})"
    clamped = f"least(greatest({interpolated}, least({u}, {v})), greatest({u}, {v}))"
    crossing = (
        f"struct(at AS x, {clamped} AS y)"
        if axis == "x"
        else f"struct({clamped} AS x, at AS y)"
    )
    clip_lines = f"IF({a} < {b}, array({low}, {high}), array({high}, {low}))"
    crossings = f"transform(filter({clip_lines}, at -> at > least({a}, {b}) AND at < greatest({a}, {b})), at -> {crossing})"
    return f"""flatten(zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), (a, b) -> CASE
        WHEN greatest({a}, {b}) < {low} OR least({a}, {b}) > {high} THEN array()
        WHEN {a} < {low} OR {a} > {high} THEN {crossings}
        WHEN {b} < {low} OR {b} > {high} THEN array(a) || {crossings}
        ELSE array(a)
    END))"""


def _centroid() -> Column:
    """Compute the centroid by fan triangulation from the first vertex. Holes subtract, regardless of orientation."""
    ax, ay, bx, by = (
        f"(ring[{index}].{axis} - geometry[0][0][0].{axis})"
        for index in ("k - 1", "k")
        for axis in "xy"
    )
    cross = f"({ax} * {by} - {bx} * {ay})"
    zeros = "struct(0D AS size, 0D AS x, 0D AS y)"
    moments = f"""aggregate(
        sequence(1, size(ring) - 1),
        {zeros},
        (sum, k) -> struct(
            sum.size + {cross} AS size, sum.x + ({ax} + {bx}) * {cross} AS x, sum.y + ({ay} + {by}) * {cross} AS y),
        sum -> struct(signum(sum.size) * IF(ring_no = 0, 1, -1) AS sign, sum.x AS x, sum.y AS y))"""
    return F.expr(
        f"""aggregate(
        flatten(transform(geometry, polygon -> transform(polygon, (ring, ring_no) -> {moments}))),
        geometry[0][0][0],
        (at, ring) -> struct(at.x + ring.sign * ring.x / 6 / area AS x, at.y + ring.sign * ring.y / 6 / area AS y))"""
    )
