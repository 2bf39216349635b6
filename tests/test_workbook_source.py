"""Test the workbook data source and its filter pushdown. The corrupt file is synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.spreadsheets import build_workbook, build_row_xml, expected_upload_rows
from tests.support import assert_same_rows, load, count_scanned_rows, collect_tuples
from turnout.plans.viewing import views_from_workbook_folder
from turnout.sources.workbook_source import read_workbook_rows, scan_workbooks
from turnout.sources.workbooks import (
    DONATIONS_SHEET,
    METRICS_SHEET,
    read_workbook_folder,
    parse_donation_workbooks,
)
from turnout.workspace import session_options

START = date(2021, 6, 1)


@pytest.fixture(scope="module")
def uploads(sample_dir, tmp_path_factory) -> tuple[str, list[tuple]]:
    folder = tmp_path_factory.mktemp("uploads")
    workbooks = load(sample_dir, "workbooks")
    for upload in (upload for upload in workbooks if upload["kind"] == "metrics"):
        (folder / f"{upload['workbook_id']}.xlsx").write_bytes(upload["content"])
    return str(folder), expected_upload_rows(workbooks, "metrics", list(METRICS_SHEET))


def test_views_from_folder_are_filtered_by_start_date(spark, uploads):
    folder, rows = uploads
    expected = [
        (day, name, registered, platform, views or 0)
        for _, _, day, name, registered, *view_counts in rows
        for platform, views in zip(("Zoom", "Youtube", "Facebook"), view_counts)
        if day and day >= START
    ]
    assert_same_rows(
        views_from_workbook_folder(spark, "", folder, START).drop("platform_rank"),
        expected,
    )


def test_filter_pushdown_reduces_scanned_rows(spark, uploads):
    folder, rows = uploads
    recent_rows = [row for row in rows if row[2] and row[2] >= START]
    with session_options(spark, {"spark.sql.python.filterPushdown.enabled": "true"}):
        filtered_by_date = scan_workbooks(spark, folder, METRICS_SHEET).filter(
            f"event_date >= '{START}' AND sheet_row > 2"
        )
        assert (
            count_scanned_rows(filtered_by_date) == [len(recent_rows)]
            and len(recent_rows) < len(rows) / 2
        )
        assert len(filtered_by_date.collect()) == sum(row[1] > 2 for row in recent_rows)
        filtered_by_file = scan_workbooks(spark, folder, METRICS_SHEET).filter(
            F.col("file_name") == f"{rows[0][0]}.xlsx"
        )
        assert count_scanned_rows(filtered_by_file) == [
            sum(row[0] == rows[0][0] for row in rows)
        ]


def test_dates_and_errors_match_whole_file_scan(spark, tmp_path):
    days = [
        -1,
        0,
        59,
        60,
        61,
        43923.99,
        2_957_003,
        2_957_004,
        2_958_465,
        2_958_466,
        1e300,
        "2020-04-09T10",
        "2021-02-30",
    ]
    sheet = build_row_xml("Event Date", "Donation Amount") + "".join(
        build_row_xml(day, 1.005) for day in [*days, "20200409"]
    )
    for from_1904 in (False, True):
        (tmp_path / f"{from_1904}.xlsx").write_bytes(
            build_workbook(sheet, from_1904=from_1904)
        )
    (tmp_path / "cut off.xlsx").write_bytes(build_workbook(sheet)[:99])
    (tmp_path / "notes.txt").write_text("not a workbook")
    actual = read_workbook_rows(spark, str(tmp_path), DONATIONS_SHEET, F.lit(True))
    expected = parse_donation_workbooks(
        read_workbook_folder(spark, str(tmp_path), "donations")
    )
    assert_same_rows(
        actual.drop("file_name"),
        expected.select("sheet_row", "event_date", "amount", "rejection.reason"),
    )
    assert collect_tuples(actual.dropna(subset="problem").select("file_name")) == [
        ("cut off.xlsx",)
    ]
