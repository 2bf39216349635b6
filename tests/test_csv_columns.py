"""Tests for CSV schema inference, using synthetic files with deliberate edge-case values."""

import csv
import io
from collections import Counter
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, load, write_tables
from turnout.plans.csv_columns import csv_column_types, csv_inferred_records

NOON = datetime(2020, 3, 8, 12)
MIDNIGHT = datetime(2020, 3, 8)

# Column name -> (three raw values, inferred type, dominant type, nonconforming value, parsed values).
COLUMN_CASES = {
    "Code": (["501", "00501", "7"], "string", "bigint", "00501", ["501", "00501", "7"]),
    "Count": (["0", "-12", "NA"], "bigint", "bigint", None, [0, -12, None]),
    "Day": (
        ["2020-02-29", "", " NA "],
        "date",
        "date",
        None,
        [date(2020, 2, 29), None, None],
    ),
    "Due": (
        ["2020-02-30", *["2020-01-01"] * 2],
        "string",
        "date",
        "2020-02-30",
        ["2020-02-30", *["2020-01-01"] * 2],
    ),
    "Empty": (["", "NA", '""'], "string", "string", None, [None] * 3),
    "Flag": (
        ["TRUE", "false", '"True"'],
        "boolean",
        "boolean",
        None,
        [True, False, True],
    ),
    "Huge": (["1", "2", "9" * 20], "string", "bigint", "9" * 20, ["1", "2", "9" * 20]),
    "Lat. N": (["40", "-0.5", ".25e1"], "double", "double", None, [40.0, -0.5, 2.5]),
    "Rate": (["0.5", "1e999", "2"], "string", "double", "1e999", ["0.5", "1e999", "2"]),
    "Seen": (
        ["2020-03-08", "2020-03-08T12:00", ""],
        "timestamp_ntz",
        "timestamp_ntz",
        None,
        [MIDNIGHT, NOON, None],
    ),
    "code": (['"a,\nb"', "1", 'c"d'], "string", "string", None, ["a,\nb", "1", 'c"d']),
}


def body(columns: list[str], row_indices: range) -> str:
    return "\r\n".join(
        [
            ",".join(columns),
            *[
                ",".join(COLUMN_CASES[name][0][i] for name in columns)
                for i in row_indices
            ],
        ]
    )


@pytest.mark.parametrize("plain_files", [False, True])
def test_infers_lossless_types_from_all_values(spark, tmp_path, plain_files):
    bodies = [
        body(list(COLUMN_CASES), range(2)),
        body([*reversed(COLUMN_CASES), "Count"], range(2, 3)),
    ]
    files = [
        (file_id, "zip_lookup", date(2020, 1, 1), text)
        for file_id, text in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path / "in", lookup_files=files)
    csv_dir = tmp_path / "files"
    csv_dir.mkdir()
    for file_id, text in enumerate(bodies):
        (csv_dir / f"{file_id}.csv").write_bytes(text.encode())
    options = {"folder": str(csv_dir)} if plain_files else {}
    profile_df = csv_column_types(spark, data_dir, **options)
    records_df = csv_inferred_records(spark, data_dir, **options)

    expected = [
        (
            name,
            3 - values.count(None),
            values.count(None),
            dtype,
            dominant_type,
            int(nonconforming is not None),
            nonconforming,
        )
        for name, (
            _,
            dtype,
            dominant_type,
            nonconforming,
            values,
        ) in COLUMN_CASES.items()
    ]
    assert_same_rows(profile_df.drop("kind"), expected)
    assert records_df.dtypes[2:] == [
        (name.replace("code", "code#2"), dtype)
        for name, (_, dtype, *_) in COLUMN_CASES.items()
    ]
    assert_same_rows(
        records_df.drop("file_id", "record_no"),
        zip(*[column[-1] for column in COLUMN_CASES.values()]),
    )


def test_sample_cell_counts_match_stdlib_csv_reader(spark, sample_dir):
    non_null_counts = Counter()
    total_counts = Counter()
    for file in (
        file
        for file in load(sample_dir, "lookup_files")
        if file["kind"] != "county_shapes"
    ):
        for record in csv.DictReader(
            io.StringIO(file["body"].lstrip("\ufeff"), newline=""),
            skipinitialspace=True,
        ):
            for name, text in record.items():
                total_counts[file["kind"], name.strip()] += 1
                non_null_counts[file["kind"], name.strip()] += (text or "").strip(
                    " "
                ) not in ("", "NA")
    profile = csv_column_types(spark, sample_dir).collect()
    assert_same_rows(
        [row[:4] for row in profile],
        [
            (*key, non_null_counts[key], total_counts[key] - non_null_counts[key])
            for key in total_counts
        ],
    )
    assert {row.name: row.usual_type for row in profile}["Lat"] == "double"


def test_empty_input_infers_no_columns(spark, tmp_path):
    records_df = csv_inferred_records(spark, write_tables(tmp_path, lookup_files=[]))
    assert records_df.columns == ["file_id", "record_no"] and records_df.isEmpty()
