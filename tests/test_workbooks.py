"""Test reading and writing .xlsx files."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.spreadsheets import (
    build_workbook,
    build_row_xml,
    read_sheet_values,
    expected_upload_rows,
)
from tests.support import (
    assert_same_rows,
    load,
    list_published_files,
    collect_tuples,
    write_tables,
)
from turnout.plans.ingest import scan_donation_workbooks, scan_metrics_workbooks
from turnout.plans.steps.files import workbook_uploads
from turnout.sinks.editions import Output
from turnout.sinks.sheets import serialize_workbook
from turnout.sinks.tables import open_quarantine
from turnout.sinks.workbooks import safe_file_name, write_workbooks
from turnout.sources.sheets import read_first_sheet
from turnout.sources.workbooks import (
    DONATIONS_SHEET,
    METRICS_SHEET,
    read_workbook_folder,
    parse_donation_workbooks,
)

DONATION_HEADER = build_row_xml("Event Date", "Donation Amount")


@pytest.mark.parametrize(
    "scan, kind, layout",
    [
        (scan_metrics_workbooks, "metrics", METRICS_SHEET),
        (scan_donation_workbooks, "donations", DONATIONS_SHEET),
    ],
)
def test_parses_sample_uploads(spark, sample_dir, scan, kind, layout):
    assert_same_rows(
        scan(spark, sample_dir),
        expected_upload_rows(load(sample_dir, "workbooks"), kind, list(layout)),
    )


def test_parses_all_cell_types(spark, tmp_path):
    rich_text = "<r><t> Pots </t></r><r><rPr><b/></rPr><t>&amp; Pans\t</t></r><rPh><t>pottsu</t></rPh>"
    sheet = build_row_xml(
        "Name",
        "Notes",
        "Date",
        "Facebook Views",
        "Youtube Views",
        "Zoom Unique Viewers",
        "Registered",
    ) + (
        '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="C3"><v>43923.99</v></c><c r="D3"><v>7.9</v></c>'
        '<c r="E3" t="str"><f>T(1)</f><v>12</v></c><c r="F3"><f>1+1</f><v>2</v></c><c r="G3"><v>1.5E2</v></c></row>'
        '<row r="4"><c r="A4"/><c r="B4"><v>1</v></c></row>'
        '<row r="9"><c r="D9"><v>-7.9</v></c><c r="E9" t="b"><v>1</v></c><c r="F9" t="e"><v>#N/A</v></c></row>'
    )
    sheet += (
        build_row_xml(" ", "", "2020-04-09T10:00")
        + build_row_xml("x", "", "2021-02-30")
        + build_row_xml("y", "", 1e300)
    )
    data_dir = write_tables(
        tmp_path,
        workbooks=[(1, "a.xlsx", "metrics", build_workbook(sheet, [rich_text]))],
    )
    assert_same_rows(
        scan_metrics_workbooks(spark, data_dir).drop("workbook_id"),
        [
            (3, date(2020, 4, 2), "Pots & Pans", 150, 2, None, 7),
            (9, None, None, None, None, None, -7),
            (10, date(2020, 4, 9), None, None, None, None, None),
            (11, None, "x", None, None, None, None),
            (12, None, "y", None, None, None, None),
        ],
    )


def test_folder_scan_parses_both_date_systems_and_rounds_to_cents(spark, tmp_path):
    edge_case_rows = (
        build_row_xml(59, 1.005)
        + build_row_xml(60, -2.675)
        + build_row_xml(61, 1e30)
        + build_row_xml(-1, "n/a")
    )
    (tmp_path / "1900.xlsx").write_bytes(
        build_workbook(DONATION_HEADER + edge_case_rows)
    )
    (tmp_path / "1904.xlsx").write_bytes(
        build_workbook(DONATION_HEADER + build_row_xml(42461, 5), from_1904=True)
    )
    (tmp_path / "notes.txt").write_text("not a workbook")
    donations = parse_donation_workbooks(
        read_workbook_folder(spark, str(tmp_path), "donations")
    )
    assert_same_rows(
        donations.select("event_date", "amount"),
        [
            (date(1900, 2, 28), Decimal("1.01")),
            (None, Decimal("-2.68")),
            (date(1900, 3, 1), None),
            (None, None),
            (date(2020, 4, 2), Decimal("5.00")),
        ],
    )


def test_invalid_workbooks_are_quarantined_entirely(spark, tmp_path):
    valid_workbook = build_workbook(DONATION_HEADER + build_row_xml(43923, 5))
    # All malformed workbooks below are synthetic.
    contents = {
        "good": valid_workbook,
        "header only": build_workbook(DONATION_HEADER),
        "cut off": valid_workbook[:200],
        "plain text": b"Event Date,Donation Amount",
        "broken after a good row": build_workbook(
            DONATION_HEADER + build_row_xml(43923, 5) + "<row><c>"
        ),
        "lost string": build_workbook(
            DONATION_HEADER + '<row><c t="s"><v>4</v></c></row>'
        ),
        "row beyond the sheet": build_workbook(
            DONATION_HEADER + '<row r="99999999999"><c><v>4</v></c></row>'
        ),
        "renamed column": build_workbook(
            build_row_xml("Event Date", "Amount") + build_row_xml(43923, 5)
        ),
        "header too low": build_workbook("<row/>" + DONATION_HEADER),
    }
    uploads = [
        (workbook_id, name, "donations", content)
        for workbook_id, (name, content) in enumerate(contents.items())
    ]
    data_dir = write_tables(tmp_path, workbooks=uploads)
    assert collect_tuples(scan_donation_workbooks(spark, data_dir, tmp_path)) == [
        (0, 2, date(2020, 4, 2), 5)
    ]
    reasons = dict(
        open_quarantine(spark, f"{tmp_path}/uploaded_donations")
        .select("file_name", "reason")
        .collect()
    )
    assert reasons.pop("renamed column") == "missing column: Donation Amount"
    assert (
        reasons.pop("header too low") == "missing column: Event Date, Donation Amount"
    )
    assert set(reasons) == {
        "cut off",
        "plain text",
        "broken after a good row",
        "lost string",
        "row beyond the sheet",
    }
    assert all(reason.startswith("unreadable") for reason in reasons.values())
    summary = (
        workbook_uploads(spark, data_dir)
        .orderBy("workbook_id")
        .selectExpr("sheet_rows", "problem IS NULL")
    )
    assert collect_tuples(summary) == [(1, True), (0, True)] + [(0, False)] * 7


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.text(min_size=1) | st.just("_x0041_\r\n") | st.none(), st.integers()
        ),
        max_size=5,
    )
)
def test_arbitrary_text_round_trips_through_workbook(rows):
    header = [f"column {index}" for index in range(30)]
    sheet = read_first_sheet(
        serialize_workbook(header, [[None] * 28 + list(row) for row in rows]),
        header[-2:],
    )
    assert [
        (text and text[0], int(number[0])) for _, (text, number) in sheet.rows
    ] == rows


def test_output_splits_into_multiple_workbooks_at_row_limit(spark, tmp_path):
    write_workbooks(
        spark.range(25), Output(spark, tmp_path), "ids", [F.desc("id")], sheet_rows=10
    )
    files = {
        file.name: read_sheet_values(file.read_bytes())[1:]
        for file in list_published_files(spark, tmp_path)
    }
    assert files.keys() == {"ids.xlsx", "ids.2.xlsx", "ids.3.xlsx"}
    assert files["ids.xlsx"] + files["ids.2.xlsx"] + files["ids.3.xlsx"] == [
        (24 - index,) for index in range(25)
    ]


def test_keys_map_to_safe_unique_file_names(spark, tmp_path):
    keys = [
        "CO",
        "co",
        "../up",
        "a/b",
        "a b",
        "",
        "unknown",
        "É" * 500,
        "_hidden",
        None,
    ]
    df = spark.createDataFrame([(key, 1) for key in keys], "state string, n int")
    write_workbooks(
        df, Output(spark, tmp_path / "a folder"), safe_file_name("state"), [F.asc("n")]
    )
    files = list_published_files(spark, tmp_path / "a folder")
    assert len({file.name.lower() for file in files}) == len(keys)
    assert_same_rows([read_sheet_values(file.read_bytes())[1] for file in files], df)
