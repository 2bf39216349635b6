"""Tests for ingesting raw feed responses. All response bodies, including the malformed ones, are synthetic."""

import json
from datetime import datetime

from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    collect_tuples,
    write_tables,
)
from turnout.plans.ingest import feed_ingest, feed_response_audit
from turnout.plans.ingest_sql import FEED_INGEST
from turnout.sinks.tables import open_quarantine

INGESTED_AT = datetime(2020, 4, 1)

EXPECTED_STATUS_BY_BODY = {
    '{"value": [{"RecordId": 1}]}': "ok",
    ' {"other": 1, "other": 2, "value": [3, null]}\n': "ok",
    '{"value": []}': "empty",
    None: "no_body",
    "": "bad_json",
    "<html>503</html>": "bad_json",
    '{"value": [{"RecordId": 1}]': "bad_json",
    '{"value": [{"RecordId": 1}]} and more': "bad_json",
    '{"value": [{"RecordId": 1}]}]}': "bad_json",
    '{"value": []},{"value": []}': "bad_json",
    '{"value": [{"RecordId": 1},]}': "bad_json",
    "{'value': []}": "bad_json",
    '{"value": [NaN]}': "bad_json",
    '{"note": "bad \\q escape", "value": []}': "bad_json",
    "null": "no_value",
    '[{"value": []}]': "no_value",
    '{"Value": []}': "no_value",
    '{"value": {"RecordId": 1}}': "no_value",
    '{"value": "[]"}': "no_value",
    '{"error": {"value": []}}': "no_value",
}


def build_responses(*bodies, first_id=0):
    return [
        (response_id, INGESTED_AT, body)
        for response_id, body in enumerate(bodies, first_id)
    ]


def test_ingests_valid_responses_and_quarantines_invalid_ones(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, feed_responses=build_responses(*EXPECTED_STATUS_BY_BODY)
    )
    audit_rows = feed_response_audit(spark, data_dir).orderBy("response_id").collect()
    assert (
        dict(zip(EXPECTED_STATUS_BY_BODY, (row.status for row in audit_rows)))
        == EXPECTED_STATUS_BY_BODY
    )
    records_df = feed_ingest(spark, data_dir, tmp_path)
    assert_same_rows(
        records_df.select("response_id", "record_no"), [(0, 1), (1, 1), (1, 2)]
    )
    quarantined = dict(
        open_quarantine(spark, f"{tmp_path}/feed_records")
        .select("body", "reason")
        .collect()
    )
    assert quarantined == {
        body: status
        for body, status in EXPECTED_STATUS_BY_BODY.items()
        if status not in ("ok", "empty")
    }


def test_unparseable_values_do_not_affect_other_fields_or_records(spark, tmp_path):
    body = r"""{"value": [
        {"RecordId": 9007199254740993, "RegistrantNumberofguests": "two", "AddressPrimaryCity": " a\"b\n",
         "DateChanged": "2020-03-08T02:30:00.25"},
        "stray text",
        {"RecordId": "x", "RegistrantNumberofguests": 99999999999, "AddressPrimaryCity": "", "DateChanged": "2020"},
        {"DateChanged": 5, "Extra": {"RecordId": 4}, "RegistrantNumberofguests": -1}
    ]}"""
    records_df = feed_ingest(
        spark, write_tables(tmp_path, feed_responses=build_responses(body))
    ).orderBy("record_no")
    assert collect_tuples(
        records_df.select("registration_id", "participants", "city", "changed_at")
    ) == [
        (9007199254740993, None, ' a"b\n', datetime(2020, 3, 8, 2, 30, 0, 250_000)),
        (None, None, None, None),
        (None, None, "", None),
        (None, -1, None, None),
    ]


def test_rerun_ingests_only_new_responses(spark, tmp_path):
    body = '{"value": [{"RecordId": 1}, {"RecordId": 1}]}'
    data_dir = write_tables(tmp_path, feed_responses=build_responses(body, "oops"))
    assert feed_ingest(spark, data_dir, tmp_path).count() == 2
    assert feed_ingest(spark, data_dir, tmp_path).count() == 2
    append_parquet_file(data_dir, "feed_responses", build_responses(body, first_id=7))
    assert sorted(
        row.response_id for row in feed_ingest(spark, data_dir, tmp_path).collect()
    ) == [0, 0, 7, 7]
    assert open_quarantine(spark, f"{tmp_path}/feed_records").count() == 1


def test_ingests_responses_from_landing_directory(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    (landing_dir / "first.json").write_text(
        '{\n "value": [\n  {"AddressPrimaryCity": "Étang"}\n ]\n}', "utf-8"
    )
    (landing_dir / "second.json").write_text('{"value": [')
    assert collect_tuples(
        feed_ingest(spark, tmp_path, tmp_path, folder=str(landing_dir)).select("city")
    ) == [("Étang",)]
    assert collect_tuples(
        open_quarantine(spark, f"{tmp_path}/feed_records").select("reason")
    ) == [("bad_json",)]

    (landing_dir / "second.json").write_text(
        '{"value": [{"AddressPrimaryCity": "Repaired"}]}'
    )
    for _ in range(2):
        records_df = feed_ingest(spark, tmp_path, tmp_path, folder=str(landing_dir))
        assert_same_rows(records_df.select("city"), [("Étang",), ("Repaired",)])


def test_string_fields_nullify_objects_and_arrays_but_keep_json_like_strings(
    spark, tmp_path
):
    cities = [{"a": 1}, [], ["x"], '{"a":1}', "[sic]", 'a\\": "b', "plain"]
    records = [
        {"AddressPrimaryCity": city, "AddressPrimaryZIP": "[1"} for city in cities
    ]
    bodies = [
        json.dumps({"value": records}),
        json.dumps({"value": [*records, 3]}, indent=1, separators=(",", " : ")),
    ]
    data_dir = write_tables(tmp_path, feed_responses=build_responses(*bodies))
    expected = [(city if isinstance(city, str) else None, "[1") for city in cities]
    assert_same_rows(
        feed_ingest(spark, data_dir).select("city", "zip"),
        [*expected, *expected, (None, None)],
    )
    assert_matches_sql(feed_ingest(spark, data_dir), data_dir, FEED_INGEST)
