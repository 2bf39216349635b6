"""Tests for the main reports against hand-calculated results, and for their published files."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from tests.spreadsheets import read_sheet_values
from tests.support import (
    assert_same_rows,
    load,
    list_published_files,
    read_published_rows,
    collect_tuples,
)
from turnout.operators.addresses import attendance_rows
from turnout.plans import (
    attendance,
    donations,
    geocoding,
    households,
    maps,
    quality,
    registrations,
    viewing,
)
from turnout.plans.steps.addresses import country_spellings
from turnout.plans.steps.charts import event_calendar
from turnout.plans.steps.files import donations_csv_export
from turnout.sinks.editions import Output
from turnout.sinks.tables import open_table
from turnout.sources.tables import InputError, read_table
from turnout.workspace import create_small_dataframe

APRIL_1, APRIL_2, APRIL_9, APRIL_16 = (date(2020, 4, day) for day in (1, 2, 9, 16))


def test_households_by_city(spark, world_dir, tmp_path):
    expected = [
        ("North-Fork", "CO", 2),
        ("St. Ana", "NM", 2),
        (None, None, 2),
        ("Edge Town", "CO", 1),
        ("Isle", "HI", 1),
        ("Nowhere", "NM", 1),
        ("O'hole", "CO", 1),
    ]
    assert collect_tuples(
        households.households_by_city(spark, world_dir, tmp_path, "Canada")
    ) == [(None, None, 1)]
    assert_same_rows(
        households.households_by_city(spark, world_dir, tmp_path), expected
    )
    (workbook,) = list_published_files(spark, tmp_path / "cities_workbook")
    assert workbook.name == "cities.xlsx"
    assert read_sheet_values(workbook.read_bytes()) == [
        ("city", "state", "n"),
        *expected,
    ]


def test_households_by_county(spark, world_dir, tmp_path):
    expected = [
        ("Alpha County", "Colorado", 3),
        ("Alpha County", "New Mexico", 2),
        ("Beta County", "Colorado", 1),
        ("Isle County", "Hawaii", 1),
    ]
    assert_same_rows(
        households.households_by_county(spark, world_dir, tmp_path), expected
    )
    (workbook,) = list_published_files(spark, tmp_path / "counties_workbook")
    assert read_sheet_values(workbook.read_bytes()) == [
        ("county", "state", "n"),
        *expected,
    ]


def test_empty_report_writes_header_only_workbook(spark, world_dir, tmp_path):
    assert households.households_by_city(
        spark, world_dir, tmp_path, "Atlantis"
    ).isEmpty()
    (workbook,) = list_published_files(spark, tmp_path / "cities_workbook")
    assert read_sheet_values(workbook.read_bytes()) == [("city", "state", "n")]


def test_state_workbooks_match_manifest(spark, sample_dir, tmp_path):
    manifest = households.state_report_workbooks(spark, sample_dir, tmp_path).collect()
    assert sorted(Path(entry.path) for entry in manifest) == list_published_files(
        spark, tmp_path / "state_workbooks"
    )
    all_rows = []
    for entry in manifest:
        header, *rows = read_sheet_values(Path(entry.path).read_bytes())
        counts = [n for _, _, n in rows]
        assert header == ("city", "state", "n")
        assert {state for _, state, _ in rows} == {entry.state}
        assert counts == sorted(counts, reverse=True)
        assert (len(rows), sum(counts), counts[0]) == (
            entry.sheet_rows,
            entry.households,
            entry.largest,
        )
        all_rows += rows
    assert_same_rows(all_rows, households.households_by_city(spark, sample_dir))


def test_cleaning_preserves_row_count_and_identifies_international_rows(
    spark, world_dir
):
    assert registrations.clean_registrations(spark, world_dir).count() == 16
    assert collect_tuples(
        registrations.international_registrations(spark, world_dir)
    ) == [(14, "B", APRIL_9, 2, "9 Rue", "Typed", "QC", "H2X 1Y4", "Canada")]


def test_cleaning_rejects_invalid_schema(spark, world_dir, tmp_path):
    df = (
        spark.read.parquet(f"{world_dir}/registrations.parquet")
        .drop("zip")
        .withColumnRenamed("participants", "zip")
    )
    df.write.parquet(f"{tmp_path}/registrations.parquet")
    with pytest.raises(
        InputError,
        match="participants should be int but is missing.*zip should be string but is int",
    ):
        registrations.clean_registrations(spark, str(tmp_path))


def test_attendance_by_county_event(spark, world_dir, tmp_path):
    expected = [
        ("08001", "Alpha County", "CO", "A", APRIL_2, 3, 6),
        ("08001", "Alpha County", "CO", "B", APRIL_9, 3, 8),
        ("35001", "Alpha County", "NM", "A", APRIL_2, 2, None),
        ("08003", "Beta County", "CO", "A", APRIL_2, 1, 2),
        ("15001", "Isle County", "HI", "B", APRIL_9, 1, 1),
        ("NANA", None, None, "A", APRIL_2, 2, 2),
    ]
    assert_same_rows(
        attendance.attendance_by_county_event(spark, world_dir, tmp_path), expected
    )
    csv_rows = []
    for file in list_published_files(spark, tmp_path / "attendance_csv"):
        header, *rows = csv.reader(file.read_text().splitlines())
        assert header == [
            "id",
            "county",
            "state",
            "event",
            "event_date",
            "households",
            "participants",
        ]
        csv_rows += rows
    assert csv_rows == [
        ["NA" if value is None else str(value) for value in row] for row in expected
    ]


def test_nested_and_paginated_events_flatten_to_same_rows(spark, messy_dir, tmp_path):
    flat_df = attendance.county_registrations_unnested(spark, messy_dir)
    attendance.events_nested_by_zip(spark, messy_dir, tmp_path)
    pages_df = attendance.event_pages_by_zip(spark, messy_dir, tmp_path, page_size=7)
    assert pages_df.selectExpr("max(size(events))").first()[0] == 7
    for name in ("events_by_zip", "event_pages_by_zip"):
        assert_same_rows(
            attendance.county_registrations_unnested(
                spark, messy_dir, f"{tmp_path}/{name}"
            ),
            flat_df,
        )
        zips = [row["zip"] for row in read_published_rows(spark, tmp_path / name)]
        assert zips == sorted(zips, key=lambda code: (code is None, code))


def test_participation_series(spark, world_dir):
    chart_df = viewing.participation_series(spark, world_dir)
    assert_same_rows(
        chart_df.filter("name != 'A'").select(
            "name", "registered", "platform", "views", "ymin", "ymax"
        ),
        [
            ("Opening", 80, "Zoom", 60, 0, 60),
            ("Opening", 80, "Youtube", 0, 60, 60),
            ("Opening", 80, "Facebook", 0, 60, 60),
            ("B", 120, "Zoom", 90, 0, 90),
            ("B", 120, "Youtube", 0, 90, 90),
            ("B", 120, "Facebook", 10, 90, 100),
            ("B2", 30, "Zoom", 25, 100, 125),
            ("B2", 30, "Youtube", 2, 125, 127),
            ("B2", 30, "Facebook", 0, 127, 127),
            ("C", None, "Zoom", 10, 0, 10),
            ("C", None, "Youtube", 1, 10, 11),
            ("C", None, "Facebook", 1, 11, 12),
        ],
    )
    assert chart_df.filter("name = 'C' AND platform = 'Zoom'").first()[-3:] == (
        "C\n2020-04-16\nZoom Views: 10",
        "C\n2020-04-16\nRegistrants: NA",
        "Apr",
    )


def test_donation_totals(spark, world_dir, tmp_path):
    donations.donation_totals(spark, world_dir, tmp_path)
    assert collect_tuples(read_published_rows(spark, tmp_path / "donation_totals")) == [
        (
            APRIL_1,
            "Opening",
            None,
            None,
            None,
            "Opening\n2020-04-01\nAmount: NA",
            "Apr",
        ),
        (APRIL_2, "A", 1055, 1055, "$1,055", "A\n2020-04-02\nAmount: 1055", "Apr"),
        (APRIL_9, "B", 3150, None, None, "B\n2020-04-09\nAmount: 3150", "Apr"),
        (APRIL_9, "B2", 3150, None, None, "B2\n2020-04-09\nAmount: 3150", "Apr"),
        (APRIL_16, "C", 0, 0, "$0", "C\n2020-04-16\nAmount: 0", "Apr"),
    ]


def test_donation_spread(spark, world_dir, tmp_path):
    donations.donation_spread(spark, world_dir, tmp_path)
    rows = collect_tuples(read_published_rows(spark, tmp_path / "donation_spread"))
    assert [row[1:8] for row in rows] == [
        ("Opening", None, None, None, None, None, None),
        ("A", 10, 22.5, 1000, 10, 22.5, 1000),
        ("B", 50, 100, 3000, 50, 100, None),
        ("B2", 50, 100, 3000, 50, 100, None),
        ("C", None, None, None, None, None, None),
    ]
    assert rows[1][8] == "A\n2020-04-02\nMedian: 22.5\nMin: 10\nMax: 1000"


def test_county_map_from_registrations_and_workbook(spark, world_dir, tmp_path):
    map_df = maps.county_map_table(spark, world_dir)
    assert_same_rows(
        map_df.select("county_code", "n", "fill", "label"),
        [
            ("001", 3, 2 / 199, "Alpha County, Colorado\nHouseholds: 3"),
            ("001", 2, 1 / 199, "Alpha County, New Mexico\nHouseholds: 2"),
            ("003", 1, 0.0, "Beta County, Colorado\nHouseholds: 1"),
            ("003", None, None, "Empty County, New Mexico\nHouseholds: NA"),
            ("099", None, None, "NA, NA\nHouseholds: NA"),
        ],
    )
    workbook = f"{tmp_path}/counties_workbook"
    with pytest.raises(InputError, match="No county workbook"):
        maps.county_map_table(spark, world_dir, county_workbook=workbook)
    households.households_by_county(spark, world_dir, tmp_path)
    assert_same_rows(
        maps.county_map_table(spark, world_dir, county_workbook=workbook), map_df
    )


def test_county_map_rejects_shapes_in_another_coordinate_system(spark, world_dir):
    with pytest.raises(ValueError, match="EPSG:3857"):
        maps.county_map_table(spark, world_dir, shapes_epsg=3857)


def test_exported_points_omit_addresses(spark, world_dir, tmp_path):
    points_df = geocoding.participant_points(spark, world_dir, tmp_path)
    assert points_df.count() == 16
    assert collect_tuples(
        points_df.filter("street = '3 Ash'").select("lon", "lat")
    ) == [(None, None)]
    lines = [
        line
        for file in list_published_files(spark, tmp_path / "participant_points")
        for line in file.open()
    ]
    assert list(map(json.loads, lines)) == [
        {
            "type": "Feature",
            "properties": {},
            "geometry": {"type": "Point", "coordinates": [-108.25, 37.25]},
        }
    ]


def test_funnel_publishes_dropped_registrations(spark, world_dir, tmp_path):
    funnel_df = quality.address_loss_funnel(spark, world_dir, tmp_path).orderBy("stage")
    assert [row.registrations for row in funnel_df.collect()] == [
        1,
        2,
        2,
        1,
        1,
        1,
        1,
        1,
        6,
    ]
    dropped_df = open_table(spark, f"{tmp_path}/dropped_registrations")
    assert dict(dropped_df.select("registration_id", "outcome").collect()) == {
        7: "no_place",
        8: "no_place",
        9: "zip_unknown",
        10: "no_zip",
        11: "no_point",
        12: "outside",
        14: "other_country",
        15: "no_country",
        16: "other_country",
    }


def test_donations_export_includes_all_rows(spark, sample_dir):
    assert_same_rows(
        donations_csv_export(spark, sample_dir), load(sample_dir, "donations")
    )


def test_spellings_sort_by_frequency_and_events_sort_nulls_last(spark, messy_dir):
    spellings = collect_tuples(country_spellings(spark, messy_dir))
    assert spellings == sorted(
        spellings, key=lambda row: (-row[1], row[0] is None, row[0])
    )
    events = collect_tuples(event_calendar(spark, messy_dir))
    assert events == sorted(
        events, key=lambda row: [(value is None, value) for value in row]
    )
    assert events[-1][0] is None and any(name is None for _, name in events)


def test_nest_events_rejects_oversized_list(spark, messy_dir):
    with pytest.raises(
        ValueError, match="ZIP 00510 do not fit one list. Use event_pages_by_zip"
    ):
        attendance.nest_events(
            attendance_rows(read_table(spark, messy_dir, "registrations")),
            max_list_bytes=20_000,
        )


def test_rejects_state_exceeding_workbook_row_limit(spark, tmp_path):
    counts_df = create_small_dataframe(
        spark, [("A", "CO", 1), ("B", "CO", 1)], "city string, state string, n bigint"
    )
    with pytest.raises(ValueError, match="State CO"):
        households.write_state_workbooks(
            counts_df, Output(spark, tmp_path), sheet_rows=1
        )
