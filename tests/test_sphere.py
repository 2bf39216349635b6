"""Test spherical point-in-polygon joins against a gnomonic projection, which maps great circles to straight lines."""

import random

import numpy as np
import pytest

from tests import plane
from tests.small_world import box
from tests.support import assert_same_rows, collect_tuples, write_tables
from turnout.functions.geometry import SHAPE_TYPE
from turnout.operators.shapes import Grid
from turnout.operators.sphere import GLOBE_GRID, with_covering_shapes_on_globe
from turnout.plans.geocoding import spherical_county_check
from turnout.plans.households import households_by_county
from turnout.sources.tables import Inputs
from turnout.workspace import create_small_dataframe

SHAPES = {
    "bulging": [[box(-140, 40, -60, 60)]],
    "southern": [[box(10, -60, 100, -35)[::-1], box(40, -58, 60, -50)]],
    "across the antimeridian": [[box(160, -20, -150, 25), box(175, -5, -170, 10)]],
    "islands": [[box(170, 40, 180, 55)], [box(-180, 40, -165, 55)]],
    "arctic": [[[(0, 70), (100, 65), (-170, 72), (-90, 66), (0, 70)]]],
    "antarctic ring": [
        [
            [(0, -62), (-120, -62), (120, -62), (0, -62)],
            [(0, -80), (120, -80), (-120, -80), (0, -80)],
        ]
    ],
    "wedge to the pole": [[[(20, 50), (70, 50), (70, 90), (20, 90), (20, 50)]]],
}


def unit_vector(lon: float, lat: float) -> np.ndarray:
    lon, lat = np.radians([lon, lat])
    return np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def covered_points(shape, points: list[tuple]) -> set[tuple]:
    covered = set()
    for polygon in shape:
        centre = sum(unit_vector(*vertex) for vertex in polygon[0][1:])
        axes = np.linalg.svd(centre[None])[2][1:]

        def project(coords: tuple) -> tuple:
            return tuple(axes @ unit_vector(*coords) / (centre @ unit_vector(*coords)))

        rings = [list(map(project, ring)) for ring in polygon]
        covered |= {
            point
            for point in points
            if centre @ unit_vector(*point) > 0
            and plane.covers([rings], project(point))
        }
    return covered


def covering(spark, points: list[tuple], grid: Grid = GLOBE_GRID) -> dict:
    shapes = create_small_dataframe(
        spark, list(SHAPES.items()), f"name string, geometry {SHAPE_TYPE}"
    )
    covered = with_covering_shapes_on_globe(
        create_small_dataframe(spark, points, "lon double, lat double"),
        shapes,
        ["name"],
        grid,
    )
    return {
        (lon, lat): sorted(name for (name,) in names)
        for lon, lat, names in collect_tuples(covered)
    }


@pytest.mark.parametrize("grid", [GLOBE_GRID, Grid(7.0, 0.5)])
def test_random_points_match_gnomonic_reference(spark, grid):
    rng = random.Random(1)
    points = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(2500)]
    points += [
        (lon, rng.uniform(-90, 90)) for lon in (0, -90, 120, -120) for _ in range(50)
    ]
    points_by_shape = {
        name: covered_points(shape, points) for name, shape in SHAPES.items()
    }
    assert min(map(len, points_by_shape.values())) > 5
    expected = {
        point: sorted(name for name in SHAPES if point in points_by_shape[name])
        for point in points
    }
    assert covering(spark, points, grid) == expected


def test_handles_edges_vertices_poles_and_antimeridian(spark):
    expected = {
        (-140, 40): ["bulging"],
        (-60, 60): ["bulging"],
        (-60, 47.3): ["bulging"],
        (-60, 39.999999): [],
        (-100, 40.1): [],
        (-100, 65): ["bulging"],
        (180, 45): ["islands"],
        (-180, 20): ["across the antimeridian"],
        (180, 20): ["across the antimeridian"],
        (180, 0): [],
        (175, 0): ["across the antimeridian"],
        (-30, 90): ["arctic", "wedge to the pole"],
        (5, -90): [],
        (None, 5): [],
    }
    assert covering(spark, list(expected)) == expected


def test_county_assignment_near_long_edge_changes_only_in_spherical_mode(
    spark, world_dir, tmp_path
):
    shapes = [
        ("01", "001", [[box(-120, 30, -90, 40)]]),
        ("01", "003", [[box(-120, 40, -90, 50)]]),
    ]
    codes = [
        ("AA", "01", "Aland", "001", "South"),
        ("AA", "01", "Aland", "003", "North"),
    ]
    points = [
        (-105, 40.5),
        (-105, 40.5),
        (-105, 45),
        (-105, 30.5),
        (-105, None),
        (0, 0),
    ]
    data_dir = write_tables(
        tmp_path,
        county_shapes=shapes,
        region_codes=codes,
        zip_lookup=[("00501", "A", "AA", 40.5, -105.0)],
        address_points=[(str(index), *point) for index, point in enumerate(points)],
    )
    assert_same_rows(
        spherical_county_check(spark, data_dir),
        [("01", "001", 1, 2, 2, 1), ("01", "003", 3, 1, 0, 2)],
    )
    inputs = Inputs(data_dir, registrations=f"{world_dir}/registrations.parquet")
    assert collect_tuples(households_by_county(spark, inputs)) == [
        ("North", "Aland", 2)
    ]
    assert collect_tuples(households_by_county(spark, inputs, spherical=True)) == [
        ("South", "Aland", 2)
    ]
