"""Test fallback geocoding against a reference that scans every cached response. All addresses are synthetic."""

import math
import random
import re
from collections import defaultdict
from datetime import datetime
from statistics import mean, median

import pytest

from tests.small_world import US
from tests.support import assert_same_rows, write_tables
from turnout.plans.placing import (
    MATCH_LEVELS,
    geocode_holdout_error,
    geocode_with_fallback,
)
from turnout.sinks.tables import open_table

ENTERED_AT = datetime(2020, 5, 1)
ZIPS = [
    ("00501", "ASHBY", "CO", 40.0, -105.0),
    ("00502", " Ashby\N{NO-BREAK SPACE}", "co", 41.0, -104.0),
    ("00503", "ASHBY", "CO", None, -100.0),
    ("00504", None, "CO", 10.0, 179.5),
]
STREET_ABBREVIATIONS = {
    "street": "st",
    "avenue": "ave",
    "road": "rd",
    "drive": "dr",
    "lane": "ln",
    "court": "ct",
}


def line_of(address: tuple) -> str:
    return ", ".join("NA" if field is None else field for field in address[:4]).replace(
        "#", "", 1
    )


def parse_house_address(line: str) -> tuple:
    if not (number_match := re.match(r"[0-9]{1,9} ", line)):
        return None, None
    tokens = [
        STREET_ABBREVIATIONS.get(word.lower(), word.lower())
        for word in re.findall("[A-Za-z]+", line)
        if word.lower() != "apt"
    ]
    return (*tokens, line.rpartition(", ")[2][:5]), int(number_match[0])


def zip_point(address: tuple) -> tuple | None:
    matches = [
        (lon, lat)
        for zip_code, _, _, lat, lon in ZIPS
        if zip_code == (address[3] or "").strip()[:5] and lat
    ]
    return matches[0] if matches and address[4] == US else None


def estimate(address: tuple, geocoded_houses: list[tuple], hide: bool) -> tuple:
    (road, number), points_by_number = parse_house_address(
        line_of(address)
    ), defaultdict(list)
    for (other_road, other_number), lon, lat in geocoded_houses:
        if (
            road
            and other_road == road
            and None not in (lon, lat)
            and not (hide and other_number == number)
        ):
            points_by_number[other_number].append((lon, lat))
    centroids = {
        n: tuple(map(mean, zip(*points))) for n, points in points_by_number.items()
    }
    lower = [n for n in points_by_number if n <= number]
    higher = [n for n in points_by_number if n >= number]
    if lower and higher:
        fraction = (number - max(lower)) / (min(higher) - max(lower) or 1)
        return "interpolated", *(
            a + fraction * (b - a)
            for a, b in zip(centroids[max(lower)], centroids[min(higher)])
        )
    if points_by_number:
        return "road", *centroids[min(points_by_number, key=lambda n: abs(n - number))]
    if zip_point(address):
        return "zip", *zip_point(address)
    if address[4] == US and [
        (field or "").strip().upper() for field in address[1:3]
    ] == ["ASHBY", "CO"]:
        return "town", -104.5, 40.5
    return "none", None, None


def reference_distance_km(point_a: tuple, point_b: tuple) -> float:
    endpoints = [map(math.radians, point) for point in (point_a, point_b)]
    endpoints = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lon, lat in endpoints
    ]
    return 2 * 6371.0088 * math.asin(math.dist(*endpoints) / 2)


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory) -> tuple[str, set, dict]:
    """Write a skewed dataset with most addresses on one road and a third at a single house number on it."""
    rng = random.Random(1)

    def generate_address() -> tuple:
        number = rng.choice(
            [rng.randint(0, 400)] * 6
            + ["007", "12B", "1234567890", "999999999", "", "\N{SUPERSCRIPT TWO}"]
        )
        road = rng.choice(
            [
                "Elm Street",
                "ELM ST.",
                "Elm St #4",
                "Elm St Apt 9",
                "Elmst",
                "Oak Lane",
                "Rue d'Été\n",
            ]
        )
        if rng.random() < 1 / 3:
            return f"200 Elm St Apt {rng.randint(1, 999)}", "Ashby", "CO", "00501", US
        zip_code = rng.choice(
            ["00501"] * 4 + ["00501-1234", "\t00502", "00503", "00504", "99999", None]
        )
        city = rng.choice(["Ashby"] * 4 + [" ashby ", "Birk", None])
        country = rng.choice([US] * 5 + ["USA", None])
        return (
            rng.choice([f"{number} {road}"] * 20 + [None]),
            city,
            "CO",
            zip_code,
            country,
        )

    addresses = [generate_address() for _ in range(900)]
    geocodes = {
        line: (rng.uniform(-105, -104), rng.choice([rng.uniform(40, 41)] * 9 + [None]))
        for line in sorted(set(map(line_of, addresses)))
        if rng.random() < 0.4
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("town"),
        registrations=[
            (record_id, "Pots", None, 1, *row, ENTERED_AT, ENTERED_AT)
            for record_id, row in enumerate(addresses)
        ],
        address_points=[(line, *point) for line, point in geocodes.items()],
        zip_lookup=ZIPS,
    )
    return (
        data_dir,
        set(addresses),
        {line: point for line, point in geocodes.items() if None not in point},
    )


@pytest.mark.parametrize("large", [False, True])
def test_geocodes_each_address_at_best_available_match_level(
    spark, request, town, tmp_path, large
):
    if large:
        request.getfixturevalue("as_if_huge")
    data_dir, addresses, geocodes = town
    geocoded_houses = [
        (parse_house_address(line), *point) for line, point in geocodes.items()
    ]
    expected = []
    for address in addresses:
        line = line_of(address)
        match = (
            ("exact", *geocodes[line])
            if line in geocodes
            else estimate(address, geocoded_houses, hide=False)
        )
        expected.append((*address, line, *match))
    assert {row[6] for row in expected} == {"exact", *MATCH_LEVELS}
    geocode_with_fallback(spark, data_dir, tmp_path)
    assert_same_rows(open_table(spark, f"{tmp_path}/placed_addresses"), expected)


def test_holdout_errors_match_leave_one_out_reference(spark, town, as_if_huge):
    data_dir, addresses, geocodes = town
    geocoded_houses = [
        (parse_house_address(line), *point) for line, point in geocodes.items()
    ]
    trials_by_level = defaultdict(list)
    for address in (address for address in addresses if line_of(address) in geocodes):
        level, *predicted = estimate(address, geocoded_houses, hide=True)
        trials_by_level[level].append(
            (geocodes[line_of(address)], predicted, zip_point(address))
        )
    expected = [("none", len(trials_by_level.pop("none")), None, None, None, None)]
    for level, trials in trials_by_level.items():
        errors = [
            reference_distance_km(true_point, predicted)
            for true_point, predicted, _ in trials
        ]
        zip_errors = [
            reference_distance_km(true_point, centroid)
            for true_point, _, centroid in trials
            if centroid
        ]
        expected.append(
            (
                level,
                len(trials),
                mean(errors),
                median(errors),
                max(errors),
                mean(zip_errors) if zip_errors else None,
            )
        )
    assert_same_rows(geocode_holdout_error(spark, data_dir), expected)
