"""Tests for spatial operators against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests import plane
from tests.small_world import box
from tests.support import assert_same_rows, load, collect_tuples
from turnout.functions.geometry import SHAPE_TYPE
from turnout.operators.shapes import Grid
from turnout.operators.simplify import simplify_shapes
from turnout.operators.spatial import (
    explode_covering_shapes,
    sum_weights_within_radii,
    with_covering_shapes,
)
from turnout.plans.geocoding import zip_county_overlay
from turnout.plans.maps import (
    county_shapes_simplified,
    dissolve_counties_by_state,
    state_outlines,
)
from turnout.sources.tables import SCHEMAS, read_table
from turnout.workspace import create_small_dataframe


@pytest.mark.parametrize("grid", [Grid(), Grid(0.1, 0.07), Grid(50, 50)])
def test_point_in_polygon_with_overlaps_is_independent_of_grid_size(
    spark, messy_dir, grid
):
    points = [(-111 + i / 8, 34 + j / 8) for i in range(0, 56, 3) for j in range(40)]
    shapes = collect_tuples(load(messy_dir, "zcta_shapes"))
    df = create_small_dataframe(
        spark, [*points, (None, 35.0), (math.nan, math.nan)], "lon double, lat double"
    )
    assert_same_rows(
        explode_covering_shapes(
            with_covering_shapes(
                df, read_table(spark, messy_dir, "zcta_shapes"), ["zip"], grid
            )
        ),
        [
            (*point, zip_code)
            for point in points
            for zip_code, shape in shapes
            if plane.covers(shape, point)
        ],
    )


def test_radius_search_at_pole_and_across_antimeridian(spark):
    points = [
        (0.0, 89.9, 1),
        (180.0, 89.9, 2),
        (179.9, 0.0, 4),
        (-179.9, 0.0, 8),
        (-179.2, 0.0, 16),
        (-179.2, 0.0, 32),
    ]
    df = create_small_dataframe(spark, points, "lon double, lat double, weight bigint")
    assert_same_rows(
        sum_weights_within_radii(df, df, [25, 100]),
        [
            (0.0, 89.9, 3, 3),
            (180.0, 89.9, 3, 3),
            (179.9, 0.0, 12, 12),
            (-179.9, 0.0, 12, 60),
            (-179.2, 0.0, 48, 56),
        ],
    )


def bounds(shape) -> tuple:
    xs, ys = zip(*(vertex for polygon in shape for vertex in polygon[0]))
    return min(xs), min(ys), max(xs), max(ys)


def expected_overlay(data_dir: str, zip_shapes: list[tuple]) -> list[tuple]:
    crosswalk = {row[:3] for row in collect_tuples(load(data_dir, "zip_county"))}
    counties = [
        (*county, bounds(county[-1]))
        for county in collect_tuples(load(data_dir, "county_shapes"))
    ]
    rows = []
    for zip_code, zip_shape in zip_shapes:
        west, south, east, north = bounds(zip_shape)
        shares = [
            (
                -round(
                    plane.intersection_area(zip_shape, shape) / plane.area(zip_shape),
                    10,
                ),
                state,
                county,
            )
            for state, county, shape, extent in counties
            if extent[0] < east
            and extent[2] > west
            and extent[1] < north
            and extent[3] > south
        ]
        for rank, (share, *county) in enumerate(sorted(shares)):
            if -share >= 0.001:
                rows.append(
                    (
                        zip_code,
                        *county,
                        float(-share),
                        rank == 0,
                        (zip_code, *county) in crosswalk,
                    )
                )
    return rows


def test_overlay_of_shapes_that_touch_nest_and_have_holes(spark, messy_dir):
    expected = expected_overlay(
        messy_dir, collect_tuples(load(messy_dir, "zcta_shapes"))
    )
    assert_same_rows(zip_county_overlay(spark, messy_dir), expected)


def test_overlay_of_sample_shapes(spark, sample_dir):
    overlay = collect_tuples(zip_county_overlay(spark, sample_dir))
    totals = Counter()
    for zip_code, _, _, share, _, _ in overlay:
        totals[zip_code] += share
    assert max(totals.values()) == pytest.approx(1)
    assert Counter(row[0] for row in overlay if row[4]) == Counter(totals.keys())
    zip_shapes = dict(
        random.Random(1).sample(collect_tuples(load(sample_dir, "zcta_shapes")), 200)
    )
    assert_same_rows(
        [row for row in overlay if row[0] in zip_shapes],
        expected_overlay(sample_dir, zip_shapes.items()),
    )


def assert_valid_outlines(outlines, counties: list[tuple]) -> None:
    by_state = defaultdict(list)
    for state, _, shape in counties:
        by_state[state].append(shape)
    outlines = collect_tuples(outlines)
    assert sorted(row[0] for row in outlines) == sorted(by_state)
    for state, count, area, perimeter, outline in outlines:
        boundary_edges = [
            edge
            for edge, uses in sum(map(plane.edges, by_state[state]), Counter()).items()
            if uses == 1
        ]
        assert count == len(by_state[state])
        assert plane.edges(outline) == Counter(boundary_edges)
        assert perimeter == pytest.approx(
            sum(math.dist(*edge) for edge in boundary_edges)
        )
        assert [area, plane.area(outline)] == pytest.approx(
            [sum(map(plane.area, by_state[state]))] * 2
        )
        for shell, *holes in outline:
            assert all(
                ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1
                for ring in [shell, *holes]
            )
            assert all(
                plane.covers([[shell]], vertex) for hole in holes for vertex in hole[:3]
            )


def test_state_outlines_of_sample_shapes(spark, sample_dir):
    assert_valid_outlines(
        state_outlines(spark, sample_dir),
        collect_tuples(load(sample_dir, "county_shapes")),
    )


def test_dissolve_handles_corner_touching_and_nested_polygons(spark):
    rng = random.Random(5)
    squares = [
        (
            f"random {state}",
            f"{i} {j}",
            [[box(i, j, i + 1, j + 1)[:: rng.choice([1, -1])]]],
        )
        for state in range(30)
        for i in range(8)
        for j in range(8)
        if rng.random() < 0.65
    ]
    nested_shapes = [
        ("nested", "inner", [[box(-2, -2, 2, 2), box(-1, -1, 1, 1)]]),
        ("nested", "outer", [[box(-4, -4, 4, 4), box(-3, -3, 3, 3)]]),
    ]
    outlines_df = dissolve_counties_by_state(
        create_small_dataframe(spark, squares + nested_shapes, SCHEMAS["county_shapes"])
    )
    assert_valid_outlines(outlines_df, collect_tuples(squares + nested_shapes))
    (nested_row,) = collect_tuples(
        outlines_df.filter("state_code = 'nested'").select("geometry")
    )
    assert [plane.area([polygon]) for polygon in nested_row[0]] == [28, 12]


def assert_valid_simplification(before: dict, after: dict, tolerance: float) -> None:
    assert before.keys() == after.keys()
    retained_vertices = {
        vertex
        for shape in after.values()
        for edge in plane.edges(shape)
        for vertex in edge
    }
    for key, shape in before.items():
        assert list(map(len, shape)) == list(map(len, after[key]))
        for ring, simplified in zip(sum(shape, ()), sum(after[key], ())):
            assert list(simplified[:-1]) == [
                vertex for vertex in ring[:-1] if vertex in retained_vertices
            ]
            assert simplified[0] == simplified[-1]
            assert plane.ring_area(ring) * plane.ring_area(simplified) > 0
            assert all(
                plane.distance_to_ring(vertex, simplified) <= tolerance
                for vertex in set(ring) - retained_vertices
            )
    assert (
        plane.count_crossings(
            {edge for shape in after.values() for edge in plane.edges(shape)}
        )
        == 0
    )


def test_simplification_preserves_topology_of_sample_shapes(spark, sample_dir):
    rows = collect_tuples(county_shapes_simplified(spark, sample_dir))
    assert sum(row[3] for row in rows) < sum(row[2] for row in rows) / 2
    before = {
        row[:2]: row[-1] for row in collect_tuples(load(sample_dir, "county_shapes"))
    }
    assert_valid_simplification(before, {row[:2]: row[-1] for row in rows}, 0.05)


def test_simplification_restores_vertex_to_avoid_overlapping_island(spark):
    bay, bump = (5, 1), (5, 10.5)
    shapes = {
        "mainland": [[[(0, 0), bay, (10, 0), (10, 10), bump, (0, 10), (0, 0)]]],
        "north": [
            [
                [(0, 10), bump, (10, 10), (10, 20), (0, 20), (0, 10)],
                box(4, 14, 4.25, 14.25),
            ]
        ],
        "island": [[box(4.875, 0.25, 5.125, 0.5)]],
        "enclave": [[box(4, 14, 4.25, 14.25)[::-1]]],
    }
    df = create_small_dataframe(
        spark, list(shapes.items()), f"name string, geometry {SHAPE_TYPE}"
    )
    simplified = dict(collect_tuples(simplify_shapes(df, ["name"], tolerance=2)))
    assert_valid_simplification(dict(collect_tuples(df)), simplified, 2)
    assert (
        bay in simplified["mainland"][0][0] and bump not in simplified["mainland"][0][0]
    )
    assert set(simplified["enclave"][0][0]) == set(simplified["north"][0][1])
