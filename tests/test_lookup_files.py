"""Tests for reading downloaded CSV and GeoJSON files, checked against Python's parsers. Edge-case files are synthetic."""

import csv
import io
import json
from datetime import date

import pytest

from tests.small_world import box
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    load,
    collect_tuples,
    write_tables,
)
from turnout.plans.ingest import (
    scan_boundary_files,
    scan_crosswalk_csv,
    scan_zip_lookup_csv,
)
from turnout.plans.lookups import region_codes_refresh, zip_lookup_refresh
from turnout.plans.steps.files import (
    crosswalk_corrections,
    region_code_versions,
    zip_corrections,
)
from turnout.sinks.tables import open_quarantine, open_table
from turnout.sources.boundaries import read_line_folder
from turnout.sources.lookup_files import (
    CROSSWALK_HEADERS,
    REGION_CODE_HEADERS,
    ZIP_LOOKUP_HEADERS,
    read_lookup_records,
)
from turnout.sources.tables import SCHEMAS
from turnout.workspace import create_small_dataframe

MAY, JUNE = date(2020, 5, 1), date(2020, 6, 1)


def read_csv_records(data_dir: str, file_kind: str, headers) -> list[tuple]:
    """Parse lookup CSVs into (file_id, published, record_no, *values) tuples, oldest correction first."""

    def parse_value(header: str, text: str | None):
        text = (text or "").strip(" ")
        if text in ("", "NA") or (header in ("Lat", "Long") and not text[-1].isdigit()):
            return None
        return float(text) if header in ("Lat", "Long") else text

    return [
        (
            file["file_id"],
            file["published"],
            record_no,
            *(parse_value(header, record.get(header)) for header in headers),
        )
        for file in sorted(
            load(data_dir, "lookup_files"),
            key=lambda file: (file["published"], file["file_id"]),
        )
        if file["kind"] == file_kind
        for record_no, record in enumerate(
            csv.DictReader(io.StringIO(file["body"], newline="")), 1
        )
    ]


def test_sample_csv_files_match_reference_parser(spark, sample_dir):
    zip_rows = read_csv_records(sample_dir, "zip_lookup", ZIP_LOOKUP_HEADERS)
    crosswalk_rows = read_csv_records(sample_dir, "zip_county", CROSSWALK_HEADERS)
    assert_same_rows(zip_corrections(spark, sample_dir), zip_rows)
    assert_same_rows(
        scan_zip_lookup_csv(spark, sample_dir), [row[:1] + row[3:] for row in zip_rows]
    )
    assert_same_rows(
        scan_crosswalk_csv(spark, sample_dir),
        [row[:1] + row[3:] for row in crosswalk_rows],
    )
    assert_same_rows(crosswalk_corrections(spark, sample_dir), crosswalk_rows)
    region_code_rows = read_csv_records(sample_dir, "region_codes", REGION_CODE_HEADERS)
    existing_rows = [
        (None, None, None, *row)
        for row in collect_tuples(load(sample_dir, "region_codes"))
    ]
    assert_same_rows(
        region_code_versions(spark, sample_dir), region_code_rows + existing_rows
    )


@pytest.mark.parametrize("from_table", [False, True])
def test_parses_csv_edge_cases(spark, tmp_path, from_table):
    long_name = '"x", ' * 50_000 + "y"
    escaped_long_name = long_name.replace('"', '""')
    (tmp_path / "odd.csv").write_bytes(
        (
            '\N{BYTE ORDER MARK}"Lat",Notes, City ,Zipcode\r\n\r\n'
            '-1.5e1,"a,\r\nb", "O""HARE, ""OLD""" ,00501\r\n'
            'NaN,5" pipe,"NA",""\n'
            '1d,,"two\n\nlines",NA,surplus\n'
            f'.5,,"{escaped_long_name}",1\n'
            "unknown"
        ).encode()
    )
    body = (tmp_path / "odd.csv").read_bytes().decode()
    files_df = create_small_dataframe(
        spark, [(1, "zip_lookup", MAY, body)], SCHEMAS["lookup_files"]
    )
    records_df = read_lookup_records(
        spark, files_df if from_table else str(tmp_path), "zip_lookup"
    ).orderBy("record_no")
    assert collect_tuples(records_df.select("zip", "zip_city", "lat", "lon")) == [
        ("00501", 'O"HARE, "OLD"', -15.0, None),
        (None, None, None, None),
        (None, "two\n\nlines", None, None),
        ("1", long_name, 0.5, None),
        (None, None, None, None),
    ]


def test_zip_lookup_refresh_on_sample_tables(spark, sample_dir, tmp_path):
    existing = {row[0]: row for row in collect_tuples(load(sample_dir, "zip_lookup"))}
    expected = {
        zip_code: (*row, None, "unchanged") for zip_code, row in existing.items()
    }
    records = read_csv_records(sample_dir, "zip_lookup", ZIP_LOOKUP_HEADERS)
    for file_id, _, _, zip_code, *values in records:
        action = (
            "inserted"
            if zip_code not in existing
            else "unchanged" if existing[zip_code] == (zip_code, *values) else "updated"
        )
        expected[zip_code] = (zip_code, *values, file_id, action)
    del expected[None]
    for _ in range(2):
        assert_same_rows(
            zip_lookup_refresh(spark, sample_dir, tmp_path), expected.values()
        )
    quarantine_df = open_quarantine(spark, f"{tmp_path}/zip_lookup_corrections")
    assert_same_rows(
        quarantine_df, [(*record, "no_zip") for record in records if record[3] is None]
    )


def test_region_codes_refresh_on_sample_tables(spark, sample_dir):
    existing_rows = collect_tuples(load(sample_dir, "region_codes"))
    county_names = {
        (state, code): county for _, state, _, code, county in existing_rows
    }
    corrections = [
        row[3:]
        for row in read_csv_records(sample_dir, "region_codes", REGION_CODE_HEADERS)
        if None not in row
    ]
    expected = {}
    for abbreviation, state, state_name, code, county in existing_rows + corrections:
        previous_name = county_names.get((state, code))
        renamed_from = None if previous_name == county else previous_name
        expected[state, code] = (
            state,
            code,
            abbreviation,
            state_name,
            county,
            renamed_from,
            not previous_name,
        )
    assert_same_rows(region_codes_refresh(spark, sample_dir), expected.values())


def test_late_arriving_file_does_not_overwrite_newer_records(spark, tmp_path):
    existing_rows = [("00501", "OLD", "CO", 1.0, 2.0)]
    june_file = (1, "zip_lookup", JUNE, "Zipcode,City\n00501,A\n00501,B")
    may_file = (2, "zip_lookup", MAY, "Zipcode,City\n00501,C\n7,D")
    june_dir = write_tables(
        tmp_path / "a", zip_lookup=existing_rows, lookup_files=[june_file]
    )
    may_dir = write_tables(
        tmp_path / "b", zip_lookup=existing_rows, lookup_files=[may_file]
    )
    zip_lookup_refresh(spark, june_dir, tmp_path)
    assert_same_rows(
        zip_lookup_refresh(spark, may_dir, tmp_path),
        [
            ("00501", "B", None, None, None, 1, "updated"),
            ("7", "D", None, None, None, 2, "inserted"),
        ],
    )


def parse_boundary_row(line: str) -> tuple:
    try:
        feature = json.loads(line)
    except ValueError:
        return None, None, "bad_json", None
    fips_codes = [
        (feature.get("properties") or {}).get(name) for name in ("STATEFP", "COUNTYFP")
    ]
    geometry = feature.get("geometry") or {}
    if None in fips_codes:
        return *fips_codes, "no_codes", None
    if (
        geometry.get("type") not in ("Polygon", "MultiPolygon")
        or not geometry["coordinates"]
    ):
        return *fips_codes, "not_polygon", None
    polygons = (
        geometry["coordinates"]
        if geometry["type"] == "MultiPolygon"
        else [geometry["coordinates"]]
    )
    rings = [ring for polygon in polygons for ring in polygon]
    if any(len(ring) < 4 or ring[0] != ring[-1] for ring in rings):
        return *fips_codes, "bad_ring", None
    if any(abs(x) > 180 or abs(y) > 90 for ring in rings for x, y in ring):
        return *fips_codes, "out_of_range", None
    return *fips_codes, "ok", polygons


def test_sample_boundary_files_match_reference_parser(spark, sample_dir):
    expected = [
        (file["file_id"], line_no, *parse_boundary_row(line))
        for file in load(sample_dir, "lookup_files")
        if file["kind"] == "county_shapes"
        for line_no, line in enumerate(file["body"].split("\n"), 1)
        if line
    ]
    assert_same_rows(scan_boundary_files(spark, sample_dir), expected)


def feature(
    geometry_type: str, coordinates, properties=(("STATEFP", "08"), ("COUNTYFP", "001"))
) -> str:
    return json.dumps(
        {
            "geometry": {"coordinates": coordinates, "type": geometry_type},
            "properties": dict(properties),
        }
    )


def test_assigns_boundary_statuses_and_quarantines_invalid_features(spark, tmp_path):
    square = box(179, 89, 180, 90)
    status_by_line = {
        feature("Polygon", [square]) + "\r": "ok",
        feature("MultiPolygon", [[[(*vertex, 12.5) for vertex in square]]]): "ok",
        feature("Polygon", [square])[:-1]: "bad_json",
        feature("Polygon", [square]) + "}": "bad_json",
        "[1, 2]": "bad_json",
        "null": "bad_json",
        '{"properties": 3}': "no_codes",
        feature("Point", [1, 2], [("STATEFP", "08")]): "no_codes",
        feature("Point", [1, 2]): "not_polygon",
        feature("MultiLineString", [square]): "not_polygon",
        feature("Polygon", []): "not_polygon",
        feature("MultiPolygon", [[]]): "not_polygon",
        feature("Polygon", None): "not_polygon",
        feature("Polygon", [[]]): "bad_ring",
        feature("Polygon", [square[:-1]]): "bad_ring",
        feature("Polygon", [square, [(0, 0), (1, 99), (0, 0)]]): "bad_ring",
        feature("Polygon", [[(0, 0), (1,), (1, 1), (0, 0)]]): "bad_ring",
        feature("MultiPolygon", [square]): "bad_ring",
        feature("Polygon", [box(0, 0, 1, 90.5)]): "out_of_range",
    }
    append_parquet_file(
        tmp_path,
        "lookup_files",
        [(1, "county_shapes", MAY, "\n" + "\n".join(status_by_line) + "\n")],
    )
    rows = (
        scan_boundary_files(spark, str(tmp_path), tmp_path).orderBy("line_no").collect()
    )
    assert [row.line_no for row in rows] == list(range(2, len(status_by_line) + 2))
    assert dict(zip(status_by_line, (row.status for row in rows))) == status_by_line
    assert collect_tuples(
        open_table(spark, f"{tmp_path}/boundaries").select("geometry")
    ) == collect_tuples([([[square]],)] * 2)
    quarantined = dict(
        open_quarantine(spark, f"{tmp_path}/boundaries")
        .select("line", "reason")
        .collect()
    )
    assert quarantined == {
        line: status for line, status in status_by_line.items() if status != "ok"
    }


def test_preserves_line_numbers_across_input_partitions(spark, tmp_path):
    lines = [f"line {i}\r" * (i % 4) for i in range(3000)]
    (tmp_path / "nation.geojsonl").write_bytes("\n".join(lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    try:
        lines_df = read_line_folder(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(lines_df.select("line_no", "line"), enumerate(lines, 1))


def test_open_table_raises_for_unpublished_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_table(spark, str(tmp_path))
