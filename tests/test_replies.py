"""Tests for geocoder response validation, using synthetic addresses and geocoding errors."""

import json
import random
from datetime import datetime

import pytest

from tests.small_world import US
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_published_files,
    write_tables,
)
from turnout.plans.placing import (
    geocode_holdout_error,
    geocoder_reply_audit,
    vetted_participant_points,
)
from turnout.plans.placing_sql import GEOCODER_REPLY_AUDIT
from turnout.sources.tables import Inputs

ENTERED_AT = datetime(2020, 5, 1)
ASHBY = ("Ashby", "CO", "00501", US)
BIRK = ("Birk", "CO", "00502", US)
ISLAND = ("Vuna", None, "7001", "Fiji")


def elm_street_coordinates(house_number: int) -> tuple[float, float]:
    return -105 + house_number / 4096, 40.0


# (address, geocoder response, expected verdict, expected match level, expected point)
CASES = [
    *[
        (
            (f"{number} Elm St", *ASHBY),
            elm_street_coordinates(number),
            "sound",
            "exact",
            elm_street_coordinates(number),
        )
        for number in range(10, 400, 10)
    ],
    (
        ("25 Elm St", *ASHBY),
        (2.35, 48.85),
        "stray",
        "interpolated",
        elm_street_coordinates(25),
    ),
    (
        ("25 Elm Street", *ASHBY),
        (2.35, 48.85),
        "stray",
        "interpolated",
        elm_street_coordinates(25),
    ),
    (("27 Elm St", *ASHBY), None, None, "interpolated", elm_street_coordinates(27)),
    (("35 Elm St", *ASHBY), (-104.9, 40.1), "coarse", "coarse", (-104.9, 40.1)),
    (("8 Oak Ln", *ASHBY), (-104.9, 40.1), "coarse", "coarse", (-104.9, 40.1)),
    (
        ("36 Elm St", *ASHBY),
        (None, 40.0),
        "no_point",
        "interpolated",
        elm_street_coordinates(36),
    ),
    (("PO Box 1", *ASHBY), (-90.0, 40.0), "stray", "zip", (-104.9, 40.1)),
    (("1 Ash Rd", *BIRK), (20.0, 20.0), "unchecked", "exact", (20.0, 20.0)),
    (("West Quay", *ISLAND), (179.99, 0.0), "sound", "exact", (179.99, 0.0)),
    (("West Hill", *ISLAND), (179.98, 0.0), "sound", "exact", (179.98, 0.0)),
    (("East Quay", *ISLAND), (-179.99, 0.0), "sound", "exact", (-179.99, 0.0)),
    (("East Hill", *ISLAND), (-179.98, 0.0), "sound", "exact", (-179.98, 0.0)),
    (("Market", *ISLAND), None, None, "area", (180.0, 0.0)),
    (
        (None, None, "CO", None, US),
        (-105.5, 39.0),
        "unchecked",
        "exact",
        (-105.5, 39.0),
    ),
    ((None,) * 5, None, None, "none", (None, None)),
]


def format_address(address: tuple) -> str:
    return ", ".join("NA" if field is None else field for field in address[:4])


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("replies"),
        registrations=[
            (i, "Pots", None, 1, *case[0], ENTERED_AT, ENTERED_AT)
            for i, case in enumerate(2 * CASES)
        ],
        address_points=[
            (format_address(address), *response)
            for address, response, *_ in CASES
            if response
        ],
        zip_lookup=[
            ("00501", "ASHBY", "CO", 40.1, -104.9),
            ("00502", "BIRK", "CO", 41.0, -104.0),
        ],
    )


@pytest.mark.parametrize("large", [False, True])
def test_invalid_geocodes_are_replaced_and_excluded_from_interpolation(
    spark, request, data_dir, tmp_path, large
):
    if large:
        request.getfixturevalue("as_if_huge")
    expected = [
        (*address, format_address(address), verdict, level, *point)
        for address, _, verdict, level, point in CASES
    ]
    assert_same_rows(vetted_participant_points(spark, data_dir, tmp_path), expected)
    files = list_published_files(spark, tmp_path / "vetted_participant_points")
    features = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert not any(feature["properties"] for feature in features)
    exported_lons = sorted(
        round(feature["geometry"]["coordinates"][0], 6) for feature in features
    )
    assert exported_lons == sorted(round(row[-2], 6) for row in expected if row[-2])


def test_trusted_points_reduce_holdout_error(spark, data_dir, tmp_path):
    geocoder_reply_audit(spark, data_dir, tmp_path)
    trusted_inputs = Inputs(
        data_dir, address_points=f"{tmp_path}/trusted_address_points"
    )
    before_df, after_df = (
        geocode_holdout_error(spark, inputs) for inputs in (data_dir, trusted_inputs)
    )
    assert before_df.filter("match_level = 'interpolated'").first().max_km > 1000
    assert after_df.filter("match_level = 'interpolated'").first().max_km < 0.001


def test_detects_all_injected_outliers_with_skewed_areas(spark, tmp_path, as_if_huge):
    rng = random.Random(3)
    responses = []
    outliers = set()
    for number in range(1500):
        area = rng.choice([0] * 10 + list(range(10)))
        address = f"{number} Elm St, Ashby, CO, {area:05}"
        is_outlier = rng.random() < 0.15
        offset = rng.choice([-1, 1]) * rng.uniform(3, 40) * is_outlier
        responses.append(
            (
                address,
                10 * area + rng.gauss(0, 0.03) + offset,
                30 + rng.gauss(0, 0.03) + offset,
            )
        )
        outliers |= {address} if is_outlier else set()
    data_dir = write_tables(tmp_path, address_points=responses, zip_lookup=[])
    audit_df = geocoder_reply_audit(spark, data_dir)
    assert {
        row.address for row in audit_df.filter("verdict != 'sound'").collect()
    } == outliers
    assert_matches_sql(audit_df, data_dir, GEOCODER_REPLY_AUDIT)


def test_empty_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, registrations=[], address_points=[], zip_lookup=[]
    )
    assert vetted_participant_points(spark, data_dir).isEmpty()
