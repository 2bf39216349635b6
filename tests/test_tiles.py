"""Test the tile pyramid against triangle-based clipping, and the inverse projection from metres to degrees."""

import math
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tests import plane
from tests.small_world import box
from tests.support import assert_same_rows, load, list_published_files, collect_tuples
from turnout.functions.geometry import SHAPE_TYPE
from turnout.functions.projection import Albers
from turnout.operators.tiles import clip_to_tiles, hilbert_index
from turnout.plans.map_tiles import (
    ROOT_TILE_SIZE_M,
    county_map_tiles,
    county_map_viewport,
)
from turnout.plans.venues import audience_hub_places, audience_hubs
from turnout.sinks.tables import open_table
from turnout.sources.tables import InputError
from turnout.workspace import create_small_dataframe

COMB = [
    (-30, -30),
    (30, -30),
    (30, 29),
    (21, 29),
    (17, -20),
    (9, 25),
    (3, -21),
    (-17, 30),
    (-30, 13),
    (-30, -30),
]
SHAPES = {
    "comb": [[COMB]],
    "clockwise": [[COMB[::-1]]],
    "on the grid": [[box(-16, 0, 16, 32)]],
    "lake with an island": [
        [box(-31, -31, 29, 29), box(-27, -25, 26, 21)],
        [box(1, 1, 5, 11)],
    ],
    "slanting lake": [
        [box(3, 3, 45, 45), [(8, 24), (24, 8), (41, 24), (24, 40), (8, 24)]]
    ],
    "far islands": [
        [box(-1000, 1, -990, 3)],
        [box(1000, 1, 1001, 2)],
        [box(1002, 3, 1003, 4)],
    ],
    "sliver": [[box(1, 1, 8.1, 7)]],
}


def moments(shape) -> list[float]:
    """Return the first moments of area (area times centroid), using a triangle fan from the origin."""
    rings = [
        (ring, -1 if index else 1)
        for polygon in shape
        for index, ring in enumerate(polygon)
    ]
    return [
        sum(
            math.copysign(1, plane.ring_area(ring))
            * sign
            * plane.cross((0, 0), a, b)
            * (a[axis] + b[axis])
            / 6
            for ring, sign in rings
            for a, b in pairwise(ring)
        )
        for axis in (0, 1)
    ]


def test_clipped_geometry_matches_shape_tile_intersection(spark):
    shapes = create_small_dataframe(
        spark, list(SHAPES.items()), f"name string, geometry {SHAPE_TYPE}"
    )
    clipped = clip_to_tiles(shapes, 32, range(3), min_area=1)
    clipped = {
        row[:4]: row[4:]
        for row in collect_tuples(
            clipped.select("name", "zoom", "tile_x", "tile_y", *clipped.columns[-3:])
        )
    }
    expected = {}
    for (name, shape), zoom in product(SHAPES.items(), range(3)):
        tile_size = 32 >> zoom
        for shell, *_ in shape:
            for x, y in product(
                *(
                    range(int(min(axis) // tile_size), int(max(axis) // tile_size) + 1)
                    for axis in zip(*shell)
                )
            ):
                tile = [
                    [
                        box(
                            x * tile_size,
                            y * tile_size,
                            (x + 1) * tile_size,
                            (y + 1) * tile_size,
                        )
                    ]
                ]
                if (overlap_area := plane.intersection_area(shape, tile)) > 1 + 1e-9:
                    expected[name, zoom, x, y] = overlap_area
    assert {key: area for key, (_, area, _) in clipped.items()} == pytest.approx(
        expected
    )

    for (name, zoom, x, y), (geometry, area, centroid) in clipped.items():
        assert all(ring[0] == ring[-1] for polygon in geometry for ring in polygon)
        assert [plane.area(geometry), *moments(geometry)] == pytest.approx(
            [area, area * centroid[0], area * centroid[1]]
        )
        for dx, dy in product([0.1003, 0.5107, 0.9011], [0.0709, 0.4813, 0.9319]):
            point = ((x + dx) * (32 >> zoom), (y + dy) * (32 >> zoom))
            assert plane.covers(geometry, point) == plane.covers(SHAPES[name], point)


def test_hilbert_curve_visits_each_cell_once_in_adjacent_steps(spark):
    cells = spark.range(256).selectExpr(
        "int(id % 16 - 8) AS x", "int(id div 16 - 8) AS y"
    )
    path = sorted(
        collect_tuples(
            cells.select(hilbert_index("x", "y", 4).alias("place"), "x", "y")
        )
    )
    assert [index for index, _, _ in path] == list(range(256))
    assert all(math.dist(a[1:], b[1:]) == 1 for a, b in pairwise(path))


def test_tiles_preserve_area_at_every_zoom_and_viewport_prunes_files(
    spark, sample_dir, tmp_path
):
    tiles = county_map_tiles(spark, sample_dir, tmp_path)
    totals = Counter()
    for zoom, state, county, area in collect_tuples(
        tiles.select("zoom", "state_code", "county_code", "area_km2")
    ):
        totals[zoom, state, county] += area
    county_map = open_table(spark, f"{tmp_path}/county_map")
    areas = {row[:2]: plane.area(row[-1]) / 1e6 for row in collect_tuples(county_map)}
    expected = {
        (zoom, *county): area for zoom in range(9) for county, area in areas.items()
    }
    assert totals == pytest.approx(expected, abs=1e-5)
    choropleth_columns = ["state_code", "county_code", "n", "fill", "label"]
    assert_same_rows(
        tiles.select(*choropleth_columns).distinct(),
        county_map.select(*choropleth_columns),
    )

    x_range = (-150_000, 100_000)
    y_range = (1_500_000, 1_700_000)
    viewport = county_map_viewport(
        spark, "", f"{tmp_path}/county_tiles", 8, x_range, y_range
    )
    assert ROOT_TILE_SIZE_M / 2**8 == 16_000
    assert_same_rows(
        viewport,
        tiles.filter(
            "zoom = 8 AND tile_x BETWEEN -10 AND 6 AND tile_y BETWEEN 93 AND 106"
        ),
    )
    assert (
        0
        < len(viewport.inputFiles())
        <= len(list_published_files(spark, tmp_path / "county_tiles")) / 10
    )
    for area, centroid, geometry in collect_tuples(
        viewport.select("area_km2", Albers().project("lon", "lat"), "geometry")
    ):
        if area > 1:
            assert centroid == pytest.approx(
                [moment / area / 1e6 for moment in moments(geometry)], abs=0.01
            )
    assert county_map_viewport(
        spark, "", f"{tmp_path}/county_tiles", 8, (9e6, 1e7), y_range
    ).isEmpty()
    with pytest.raises(InputError, match="No tiles of zoom 9"):
        county_map_viewport(spark, "", f"{tmp_path}/county_tiles", 9)


@pytest.mark.parametrize("albers", [Albers(), Albers((-18, -36), 0, 132)])
def test_projection_round_trips_within_one_millimetre(spark, albers):
    grid = spark.range(40_000).selectExpr(
        "id % 200 * 1.8D - 179.9 AS lon", "id div 200 * 0.9D - 89.5 AS lat"
    )
    projected = grid.select(
        "*", F.explode(F.array(albers.project("lon", "lat"))).alias("at")
    )
    unprojected = projected.withColumn("back", albers.unproject("at.x", "at.y"))
    assert unprojected.selectExpr(
        "every(hypot(back.x - lon, back.y - lat) * 112e6 < 1 IS TRUE)"
    ).first()[0]


def test_unproject_returns_null_for_invalid_coordinates(spark):
    invalid_points = create_small_dataframe(
        spark,
        [(0.0, 9.9e6), (0.0, -3e7), (0.0, 1.9e7), (None, 0.0)],
        "x double, y double",
    )
    assert (
        collect_tuples(invalid_points.select(Albers().unproject("x", "y")))
        == [(None,)] * 4
    )


def test_hub_places_match_projected_hubs_and_covering_county(spark, messy_dir):
    places = audience_hub_places(spark, messy_dir, hubs=2)
    projected = places.withColumn("at", Albers().project("lon", "lat")).select(
        "hub", "at.*", "addresses"
    )
    assert_same_rows(
        projected, audience_hubs(spark, messy_dir, hubs=2).drop("squared_km")
    )
    for hub in places.collect():
        counties = [
            row[:2]
            for row in collect_tuples(load(messy_dir, "county_shapes"))
            if plane.covers(row[2], hub[1:3])
        ]
        assert (hub.state_code, hub.county_code) == min(counties, default=(None, None))
