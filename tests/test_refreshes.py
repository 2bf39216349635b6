"""Test lookup table refreshes and their downstream jobs. All downloaded files are synthetic."""

import json
import os
from datetime import date

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests import messy_world, plane
from tests.small_world import box
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    interrupted,
    load,
    run_sql,
    collect_tuples,
    write_tables,
)
from tests.test_lookup_files import read_csv_records, feature
from turnout.catalogue import get_sql_statements
from turnout.operators.interior import interior_points
from turnout.plans import geocoding, hindsight, hindsight_sql, ingest, lookups, runs
from turnout.sinks.tables import open_quarantine
from turnout.sources.lookup_files import CROSSWALK_HEADERS
from turnout.sources.tables import SCHEMAS, InputError, Inputs
from turnout.workspace import create_small_dataframe

MARCH = date(2020, 3, 31)
MAY = date(2020, 5, 20)
JUNE = date(2020, 6, 1)
CROSSWALK_HEADER = "ZCTA5,STATE,COUNTY,POPPT\n"


def county(county_code: str, *rings) -> str:
    return feature("Polygon", rings, [("STATEFP", "01"), ("COUNTYFP", county_code)])


def test_crosswalk_corrections_upsert_by_zip_and_county(spark, tmp_path):
    existing_rows = [
        ("00501", "01", "001", "5"),
        ("00501", "01", "003", "7"),
        ("00502", "01", "001", None),
    ]
    newer_file = (
        1,
        "zip_county",
        JUNE,
        f"{CROSSWALK_HEADER}00501,01,001,6\n00501,01,001,NA\n00502,01,001,\n00503,,001,1",
    )
    lookups.zip_county_refresh(
        spark,
        write_tables(
            tmp_path / "a", zip_county=existing_rows, lookup_files=[newer_file]
        ),
        tmp_path,
    )
    older_file = (2, "zip_county", MAY, f"{CROSSWALK_HEADER}00501,01,001,9\n501,1,1,2")
    older_dir = write_tables(
        tmp_path / "b", zip_county=existing_rows, lookup_files=[older_file]
    )
    expected = [
        ("00501", "01", "001", None, 1, "updated"),
        ("00501", "01", "003", "7", None, "unchanged"),
        ("00502", "01", "001", None, 1, "unchanged"),
        ("501", "1", "1", "2", 2, "inserted"),
    ]
    for _ in range(2):
        assert_same_rows(
            lookups.zip_county_refresh(spark, older_dir, tmp_path), expected
        )
    rejected = open_quarantine(spark, f"{tmp_path}/zip_county_corrections")
    assert collect_tuples(rejected.select("zip", "reason")) == [
        ("00503", "no_state_code")
    ]


def test_same_day_files_are_ordered_by_mtime_then_name(spark, tmp_path):
    (tmp_path / "landed").mkdir()
    for i in range(10):
        # Only the first five pairs differ in mtime; their name order is the reverse of their mtime order.
        files = [(f"z{i}", 0), (f"a{i}", 60)] if i < 5 else [(f"a{i}", 0), (f"z{i}", 0)]
        for (name, mtime_offset), city in zip(files, ("LOSES", "WINS")):
            (tmp_path / "landed" / name).write_text(f"Zipcode,City\n{i},{city}")
            os.utime(tmp_path / "landed" / name, (0, 1_590_000_000 + mtime_offset))
    refreshed = lookups.zip_lookup_refresh(
        spark, write_tables(tmp_path, zip_lookup=[]), folder=f"{tmp_path}/landed"
    )
    assert_same_rows(
        refreshed.select("zip", "zip_city"), [(str(i), "WINS") for i in range(10)]
    )


def test_finds_interior_point_of_multipolygon_with_small_distant_parts(spark):
    islands = [[box(179.9, 51, 179.91, 51.01)], [box(-179.92, 51, -179.9, 51.02)]]
    shapes = create_small_dataframe(spark, [("99546", islands)], SCHEMAS["zcta_shapes"])
    assert collect_tuples(interior_points(shapes, "zip").drop("zip")) == [
        pytest.approx((-179.91, 51.01), abs=0.001)
    ]


def test_county_shapes_refresh_reports_overlaps_and_lost_neighbours(spark, tmp_path):
    existing_shapes = [("01", f"00{i}", [[box(i, 0, i + 1, 1)]]) for i in range(4)]
    lines = [
        county("001", box(9, 9, 10, 10)),
        county("001", box(1.25, 0, 2.5, 1)[::-1]),
        county("003", box(3, 0, 4, 1)),
        county("009", box(2.25, 0.5, 3.5, 2), box(3.125, 0.625, 3.375, 0.875)),
        county("000", box(0, 0, 5, 5)[:-1]),
    ]
    data_dir = write_tables(
        tmp_path,
        county_shapes=existing_shapes,
        lookup_files=[(7, "county_shapes", MAY, "\n".join(lines))],
    )
    expected = [
        ("000", None, "unchanged", 0, 0.0, 1),
        ("001", 7, "updated", 2, 0.5 + 0.125, 2),
        ("002", None, "unchanged", 2, 0.5 + 0.375, 1),
        ("003", 7, "unchanged", 1, 0.25 - 0.0625, 0),
        ("009", 7, "inserted", 3, 0.125 + 0.375 + 0.1875, 0),
    ]
    for _ in range(2):
        refreshed = lookups.county_shapes_refresh(spark, data_dir, tmp_path)
        assert_same_rows(refreshed.drop("state_code", "geometry"), expected)
    rejected = open_quarantine(spark, f"{tmp_path}/county_shapes_corrections")
    assert collect_tuples(rejected.select("line_no", "reason")) == [(5, "bad_ring")]


def test_overlay_accepts_ingested_zip_areas(spark, world_dir, tmp_path):
    area = box(-108.5, 37, -107.5, 37.5)
    properties = [("ZCTA5CE10", "00501")]
    lines = [
        feature("Polygon", [ring], properties)
        for ring in (box(0, 0, 1, 1), area, area[1:])
    ] + [county("001", area)]
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "areas.geojsonl").write_text("\n".join(lines))
    loaded = ingest.scan_zip_area_files(
        spark, world_dir, tmp_path, f"{tmp_path}/landed"
    )
    assert_same_rows(
        loaded.drop("geometry"),
        [*[("00501", "ok")] * 2, ("00501", "bad_ring"), (None, "no_codes")],
    )
    overlay = geocoding.zip_county_overlay(
        spark, Inputs(world_dir, zcta_shapes=tmp_path / "zcta_shapes")
    )
    assert_same_rows(
        overlay.select("county_code", "area_share"), [("001", 0.5), ("003", 0.5)]
    )


def test_zip_point_repair_maximizes_boundary_distance_and_is_idempotent(
    spark, world_dir, tmp_path
):
    areas = {
        "00501": [[box(0, 0, 4, 4), box(0.5, 0.5, 3.75, 3.75)]],
        "islands": [[box(10, 0, 10.5, 0.5)], [box(13, 0, 14, 1)]],
        "bay": [[[(20, 0), (24, 0), (24, 1), (20.5, 0.5), (21, 4), (20, 4), (20, 0)]]],
        "border": [[box(30, 0, 31, 1)]],
    }
    zip_rows = [
        ("00501", "A", "CO", 2.0, 2.0),
        ("bay", "B", None, None, 20.1),
        ("border", "C", "CO", 1.0, 30.5),
    ]
    data_dir = write_tables(
        tmp_path,
        zcta_shapes=areas.items(),
        zip_lookup=[*zip_rows, ("box", None, "CO", None, 5.0)],
    )
    registrations_path = f"{world_dir}/registrations.parquet"
    rows = lookups.zip_point_repair(
        spark, Inputs(data_dir, registrations=registrations_path), tmp_path
    ).collect()
    assert {row.zip: (row.status, row.households) for row in rows} == {
        "00501": ("moved", 2),
        "islands": ("filled", 0),
        "bay": ("filled", 0),
        "border": ("kept", 0),
        "box": ("no_area", 0),
    }

    def get_interior_distance(shape, point) -> float:
        rings = [ring for polygon in shape for ring in polygon]
        return plane.covers(shape, point) * min(
            plane.distance_to_ring(point, ring) for ring in rings
        )

    for row in (row for row in rows if row.status in ("moved", "filled")):
        shape, grid_offsets = areas[row.zip], np.linspace(0, 4, 65)
        max_distance = max(
            get_interior_distance(shape, (shape[0][0][0][0] + x, y))
            for x in grid_offsets
            for y in grid_offsets
        )
        assert get_interior_distance(shape, (row.lon, row.lat)) >= 0.95 * max_distance

    repaired_inputs = Inputs(
        data_dir,
        registrations=registrations_path,
        zip_lookup=tmp_path / "repaired_zip_lookup",
    )
    assert_same_rows(
        lookups.zip_point_repair(spark, repaired_inputs).drop("status", "households"),
        [row[:5] for row in rows],
    )


@pytest.fixture(scope="module")
def corrected_world():
    """Return the messy tables with correction files for all four lookups, and the expected refreshed lookups."""
    tables = messy_world.tables(seed=5, size=400)
    large_boundary = box(-111, 34, -107.5, 37)
    correction_files = [
        (1, "zip_county", MARCH, f"{CROSSWALK_HEADER}00502,01,001,1"),
        (
            2,
            "zip_county",
            MAY,
            f"{CROSSWALK_HEADER}00501,02,555,1\n00510,02,555,\n,01,001,3",
        ),
        (
            3,
            "zip_lookup",
            JUNE,
            "Zipcode,City,State,Lat,Long\n00510,NEW TOWN,AA,35.75,-108.75",
        ),
        (4, "zip_lookup", MAY, "Zipcode,City,State,Lat,Long\n00510,STALE,BB,0,0"),
        (
            5,
            "region_codes",
            MAY,
            "state,state_code,state_name,county_code,county\nAA,01,Aland,555,Newest",
        ),
        (6, "county_shapes", MAY, county("555", large_boundary)),
    ]
    inserted_rows = [
        ("00502", "01", "001", "1"),
        ("00501", "02", "555", "1"),
        ("00510", "02", "555", None),
    ]
    expected_lookups = {
        "zip_county": tables["zip_county"] + inserted_rows,
        "zip_lookup": [row for row in tables["zip_lookup"] if row[0] != "00510"]
        + [("00510", "NEW TOWN", "AA", 35.75, -108.75)],
        "region_codes": [
            *tables["region_codes"],
            ("AA", "01", "Aland", "555", "Newest"),
        ],
        "county_shapes": [*tables["county_shapes"], ("01", "555", [[large_boundary]])],
    }
    return tables | {"lookup_files": correction_files}, expected_lookups


@pytest.mark.parametrize("messy", [False, True])
def test_attendance_as_of_matches_monthly_point_in_time_reference(
    spark, sample_dir, corrected_world, tmp_path, messy
):
    tables = corrected_world[0]
    # No registrations arrive in May, so that month's corrections first appear in June.
    registrations = [row for row in tables["registrations"] if row[-1].month != 5]
    data_dir = (
        write_tables(tmp_path, **tables | {"registrations": registrations})
        if messy
        else sample_dir
    )
    rows = [
        (date.min, *row[:3]) for row in collect_tuples(load(data_dir, "zip_county"))
    ]
    rows += [
        (row[1], *row[3:6])
        for row in read_csv_records(data_dir, "zip_county", CROSSWALK_HEADERS)
        if all(row[3:6])
    ]
    with duckdb.connect() as connection:
        connection.register(
            "listings",
            pa.table(
                list(zip(*rows)), ["published", "zip", "state_code", "county_code"]
            ),
        )
        connection.register(
            "registrations", pa.Table.from_pylist(load(data_dir, "registrations"))
        )
        expected = connection.sql(hindsight_sql.REPLAYED_ATTENDANCE).fetchall()
    assert_same_rows(hindsight.attendance_as_of(spark, data_dir), expected)


def expected_reports(base_dir, tables: dict, expected_lookups: dict) -> list[tuple]:
    sql = get_sql_statements()
    upserted_rows = collect_tuples(
        run_sql(write_tables(base_dir / "given", **tables), sql["registrations_upsert"])
    )
    reports_query = f"""
        SELECT 'attendance', * FROM ({sql["attendance_by_county_event"]})
        UNION ALL SELECT 'cities', NULL, city, state, NULL, NULL, n, NULL FROM ({sql["households_by_city"]})
        UNION ALL SELECT 'counties', NULL, county, state, NULL, NULL, n, NULL FROM ({sql["households_by_county"]})
        UNION ALL
        SELECT 'map', state_code || county_code, county, state, NULL, NULL, n, NULL FROM ({sql["county_map_table"]})"""
    final_dir = write_tables(
        base_dir / "final",
        registrations=[row[:-1] for row in upserted_rows],
        **expected_lookups,
    )
    return collect_tuples(run_sql(final_dir, reports_query))


def test_reports_run_handles_incremental_batches_lookup_changes_and_interruptions(
    spark, corrected_world, tmp_path
):
    (tables, expected_lookups), output_dir = corrected_world, tmp_path / "out"
    batches = [
        {name: tables[name][offset::2] for name in ("feed_responses", "lookup_files")}
        for offset in (0, 1)
    ]
    # In the first batch, each lookup is missing half of its rows and has one row that is later deleted.
    deleted_rows = {
        "zip_lookup": ("00540", "WITHDRAWN", "AA", 35.5, -109.0),
        "zip_county": ("00503", "01", "001", "1"),
        "region_codes": ("AA", "01", "Aland", "001", "Withdrawn"),
        "county_shapes": ("02", "666", [[box(-111, 34, -105, 39)]]),
    }
    batches[0] |= {
        name: [*tables[name][::2], row] for name, row in deleted_rows.items()
    }
    first_dir, second_dir = (
        write_tables(tmp_path / f"{i}", **tables | batch)
        for i, batch in enumerate(batches)
    )
    runs.refreshed_reports_run(spark, first_dir, output_dir)
    for name in ("zip_county", "county_map"):
        with interrupted(name):
            runs.refreshed_reports_run(spark, second_dir, output_dir)
    expected = expected_reports(tmp_path, tables, expected_lookups)
    assert_same_rows(
        runs.refreshed_reports_run(spark, second_dir, output_dir), expected
    )
    exported = spark.read.csv(
        f"{output_dir}/attendance_csv/current", header=True, multiLine=True, escape='"'
    )
    assert exported.count() == sum(row[0] == "attendance" for row in expected)


def test_reports_run_reads_raw_files_from_landing_directories(
    spark, corrected_world, tmp_path
):
    tables, expected_lookups = corrected_world
    record = {
        "RecordId": 1,
        "DateChanged": "2020-09-01T00:00:00",
        "AddressPrimaryCountry": "United States",
    }
    body = json.dumps({"value": [record | {"AddressPrimaryZIP": "00510"}]})
    correction_files = {
        f"fixes/{kind}/{file_id}.txt": (day, text)
        for file_id, kind, day, text in tables["lookup_files"]
    }
    for name, (day, text) in (correction_files | {"feed/1.json": (JUNE, body)}).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (0, (day - date(1970, 1, 1)).total_seconds()))
    data_dir = write_tables(
        tmp_path / "in", **{name: tables[name] for name in runs.LOOKUPS}
    )
    landing_dirs = {
        "feed_folder": f"{tmp_path}/feed",
        "corrections_folder": f"{tmp_path}/fixes",
    }
    with pytest.raises(InputError, match="table registrations is missing"):
        runs.refreshed_reports_run(spark, data_dir, tmp_path / "out", **landing_dirs)
    assert not (tmp_path / "out").exists()

    append_parquet_file(data_dir, "registrations", tables["registrations"])
    equivalent_tables = tables | {
        "feed_responses": [(1, tables["feed_responses"][0][1], body)]
    }
    result = runs.refreshed_reports_run(
        spark, data_dir, tmp_path / "out", **landing_dirs
    )
    assert_same_rows(
        result, expected_reports(tmp_path, equivalent_tables, expected_lookups)
    )
