"""Tests for raw feed records and schema drift, using synthetic responses, some deliberately malformed."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    collect_tuples,
    write_tables,
)
from turnout.cli import main
from turnout.plans.drift import feed_inferred_records, feed_schema_drift
from turnout.sinks.tables import open_quarantine, open_table
from turnout.sources.feed import FIELD_TO_COLUMN

JSON_TYPES = {
    list: "array",
    bool: "boolean",
    int: "number",
    float: "number",
    dict: "object",
    str: "string",
}

RESPONSE_BODIES_BY_MONTH = {
    1: [
        r'{"value": [{"RecordId": 1, "Guests": 2, "Gone": true, "Unset": null}, {}, 5, null, "{\"a\": 1}", [{"b": 1}]]}'
    ],
    2: ['{"value": []}', '{"value": [7]}'],
    3: [
        r'{"value": [{"RecordId": "2", "RecordId": 2, "Guests": "2", "Unset": 1.50, "recordid": [], "": 0}]}',
        '{"value": [{"Guests": 3, "a.b `c`": {"d": 1, "d": [2]}, "Gone": 1, "Gone": null}], "other": {"e": 1, "e": 2}}',
    ],
    4: ['{"value": [{"RecordId": null, "Guests": "null", "Unset": 1e400}]}'] * 2,
    5: [
        None,
        "",
        '{"value": [{"Late": 1}]} x',
        '{"value": [{"Late": 1}',
        '{"value": {"Late": 1}}',
        '[{"value": []}]',
    ],
}


def build_responses(months) -> list[tuple]:
    return [
        (10 * month + i, datetime(2020, month, 1), body)
        for month in months
        for i, body in enumerate(RESPONSE_BODIES_BY_MONTH[month])
    ]


def parse_month_records(month: int) -> list[dict]:
    return [
        record
        for body in RESPONSE_BODIES_BY_MONTH[month]
        for record in json.loads(body)["value"]
        if isinstance(record, dict)
    ]


def brute_force_drift(months: list[int]) -> list[tuple]:
    rows = []
    for field in {
        name
        for month in months
        for record in parse_month_records(month)
        for name in record
    } | set(FIELD_TO_COLUMN):
        previous = None
        for month in months:
            values = [
                record[field]
                for record in parse_month_records(month)
                if field in record
            ]
            types = ",".join(
                sorted(
                    {JSON_TYPES[type(value)] for value in values if value is not None}
                )
            )
            if previous is None:
                change = None
            elif bool(values) != bool(previous[0]):
                change = "new" if values else "lost"
            else:
                change = (
                    "retyped"
                    if types and previous[1] and types != previous[1]
                    else "same"
                )
            counts = (
                len(parse_month_records(month)),
                len(values),
                sum(value is None for value in values),
            )
            rows.append(
                (
                    date(2020, month, 1),
                    field,
                    field in FIELD_TO_COLUMN,
                    *counts,
                    types,
                    change,
                )
            )
            previous = values, types
    return rows


def test_detects_added_removed_and_retyped_fields_across_loads(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", feed_responses=build_responses([1, 5]))
    assert_same_rows(
        feed_schema_drift(spark, data_dir, tmp_path), brute_force_drift([1])
    )
    append_parquet_file(data_dir, "feed_responses", build_responses([2, 3, 4]))
    expected = brute_force_drift([1, 3, 4])
    assert {row[-1] for row in expected} == {None, "new", "lost", "retyped", "same"}
    assert_same_rows(feed_schema_drift(spark, data_dir, tmp_path), expected)

    stored_df = open_table(spark, f"{tmp_path}/whole_feed_records").filter(
        "response_id < 40"
    )
    json_rows = (
        stored_df.orderBy("response_id", "record_no")
        .selectExpr("to_json(record)")
        .collect()
    )
    assert [json.loads(text) for (text,) in json_rows] == parse_month_records(
        1
    ) + parse_month_records(3)
    reasons_df = (
        open_quarantine(spark, f"{tmp_path}/whole_feed_records")
        .orderBy("response_id")
        .select("reason")
    )
    assert [reason for (reason,) in reasons_df.collect()] == [
        "no_body",
        *["bad_json"] * 3,
        *["no_value"] * 2,
    ]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


@pytest.mark.parametrize("renamed", [False, True])
def test_strict_mode_reports_missing_field_and_month(spark, tmp_path, capsys, renamed):
    first_record = dict.fromkeys(FIELD_TO_COLUMN)
    second_record = {
        name.replace("ZIP", "Zip") if renamed else name: None
        for name in FIELD_TO_COLUMN
    }
    bodies = [
        json.dumps({"value": [record]}) for record in (first_record, second_record)
    ]
    rows = [
        (month, datetime(2020, month, 9), body) for month, body in enumerate(bodies, 1)
    ]
    assert (
        main(
            [
                "feed_schema_drift",
                "--input",
                write_tables(tmp_path, feed_responses=rows),
                "--strict",
            ]
        )
        == renamed
    )
    assert ("has AddressPrimaryZIP in 2020-02." in capsys.readouterr().err) == renamed


def test_infers_lossless_column_type_for_every_field(spark, tmp_path):
    records_df = feed_inferred_records(
        spark, write_tables(tmp_path, feed_responses=build_responses([1, 3]))
    )
    field_columns = ["", "Gone", "Guests", "RecordId", "Unset", "a.b `c`", "recordid#2"]
    assert records_df.columns == [
        "response_id",
        "record_no",
        "fetched_at",
        *field_columns,
    ]
    assert [row[:2] + row[3:] for row in sorted(records_df.collect())] == [
        (10, 1, None, True, "2", 1, None, None, None),
        (10, 2, *[None] * 7),
        (30, 1, 0, None, "2", 2, Decimal("1.5"), None, "[]"),
        (31, 1, None, None, "3", None, None, '{"d":[2]}', None),
    ]
