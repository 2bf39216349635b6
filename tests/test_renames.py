"""Tests for renamed feed fields, using small synthetic responses and deliberately modified sample responses."""

import json
from collections import Counter
from datetime import datetime
from itertools import groupby

import pytest

from tests.support import (
    assert_same_rows,
    load,
    collect_shuffle_metrics,
    write_tables,
    written_frames,
)
from turnout.plans.ingest import feed_ingest
from turnout.plans.renames import feed_member_matches, feed_recovered_records
from turnout.plans.runs import refreshed_reports_run, registration_reports_run
from turnout.sinks.editions import Output
from turnout.sources.feed import FIELD_TO_COLUMN
from turnout.sources.tables import InputError, Inputs, read_table

INGESTED_AT = datetime(2020, 5, 1, 9, 30)
LOADED_ROWS = [
    (
        101,
        "Pots",
        "2020-06-01",
        1,
        "1 Elm St",
        "Ashby",
        "CO",
        "00501",
        "United States",
        INGESTED_AT,
        INGESTED_AT,
    ),
    (
        102,
        "Pots",
        "2020-06-01",
        2,
        "22 Oak Ln",
        "Éze",
        "CO",
        "00502-1234",
        None,
        INGESTED_AT,
        INGESTED_AT,
    ),
    (
        103,
        "Old Maps",
        None,
        1,
        None,
        "Ashby",
        "UT",
        "00501",
        "United States",
        INGESTED_AT,
        INGESTED_AT,
    ),
]
RECORDS = [
    {
        "RecordId": 104,
        "AddressPrimaryZip": "00501",
        "AddressPrimaryCity": "CO",
        "Partner": 205,
        "Tags": ["00501"],
    },
    {
        "RecordId": 105,
        "AddressPrimaryZip": "00777",
        "AddressPrimaryCity": "UT",
        "Partner": 101,
        "Unset": None,
    },
    {
        "RecordId": 106,
        "AddressPrimaryZIP": "00501",
        "a.b `c`": "Ashby",
        "Paid": True,
        "Tags": {"a": 1},
    },
    {},
]


def outline(text: str) -> str:
    classes = (
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.isalpha() else char
        )
        for char in text
    )
    return "".join(
        char_class if char_class in "Aa" else "".join(group)
        for char_class, group in groupby(classes)
    )


def shares(values: list) -> Counter:
    normalized = [
        value.isoformat() if isinstance(value, datetime) else value for value in values
    ]
    texts = [
        value if isinstance(value, str) else json.dumps(value)
        for value in normalized
        if isinstance(value, str | int)
    ]
    counts = Counter(
        feature for text in texts for feature in enumerate((text, outline(text)))
    )
    return Counter({feature: count / len(texts) for feature, count in counts.items()})


def build_responses() -> list[tuple]:
    return [(1, INGESTED_AT, json.dumps({"value": RECORDS})), (2, INGESTED_AT, None)]


@pytest.mark.parametrize("large", [False, True])
def test_field_similarity_matches_brute_force_comparison(
    spark, request, tmp_path, large
):
    if large:
        request.getfixturevalue("as_if_huge")
    profiles = dict(
        sorted(zip(FIELD_TO_COLUMN.values(), map(shares, zip(*LOADED_ROWS))))
    )
    # Partner looks like an ID but co-occurs with RecordId, so it is not a rename.
    renames = {
        "AddressPrimaryZip": "AddressPrimaryZIP",
        "a.b `c`": "AddressPrimaryCity",
    }
    expected = []
    for field in {name for record in RECORDS for name in record}:
        values = [record[field] for record in RECORDS if field in record]
        similarity = {
            name: (shares(values) & profile).total() / 2
            for name, profile in profiles.items()
        }
        best = max(similarity, key=similarity.get)
        best_match = (
            best if similarity[best] else None,
            round(similarity[best], 9),
            renames.get(field),
        )
        expected.append((field, field in FIELD_TO_COLUMN, len(values), *best_match))
    data_dir = write_tables(
        tmp_path, registrations=LOADED_ROWS, feed_responses=build_responses()
    )
    assert_same_rows(feed_member_matches(spark, data_dir), expected)


def test_recovers_records_when_all_fields_are_renamed(spark, sample_dir, tmp_path):
    renames = {
        f"Field{number}": field for number, field in enumerate(sorted(FIELD_TO_COLUMN))
    }
    responses = []
    for response in load(sample_dir, "feed_responses"):
        for new_name, old_name in (
            renames.items()
            if response["body"] and response["fetched_at"].year > 2020
            else []
        ):
            response["body"] = response["body"].replace(
                f'"{old_name}"', f'"{new_name}"'
            )
        responses.append(
            (response["response_id"], response["fetched_at"], response["body"])
        )
    write_tables(tmp_path, feed_responses=responses)
    renamed_inputs = Inputs(
        sample_dir, feed_responses=f"{tmp_path}/feed_responses.parquet"
    )
    recovered_df = feed_recovered_records(spark, renamed_inputs, tmp_path)
    expected_df = feed_ingest(spark, sample_dir)
    assert Output(spark, f"{tmp_path}/recovered_records").facts["renames"] == renames
    assert_same_rows(recovered_df.select(*expected_df.columns), expected_df)
    recovered_inputs = Inputs(sample_dir, registrations=f"{tmp_path}/recovered_records")
    assert (
        read_table(spark, recovered_inputs, "registrations").count()
        == expected_df.count()
    )


def test_infers_no_renames_without_existing_registrations(spark, tmp_path):
    recovered_df = feed_recovered_records(
        spark,
        write_tables(tmp_path, registrations=[], feed_responses=build_responses()),
    )
    expected = [(104, None), (105, None), (106, "00501"), (None, None)]
    assert_same_rows(recovered_df.select("registration_id", "zip"), expected)


@pytest.mark.parametrize("run", [registration_reports_run, refreshed_reports_run])
def test_strict_run_publishes_no_reports_when_feed_field_is_missing(
    spark, sample_dir, tmp_path, run
):
    write_tables(tmp_path, feed_responses=build_responses())
    inputs = Inputs(sample_dir, feed_responses=f"{tmp_path}/feed_responses.parquet")
    with pytest.raises(InputError, match="DateChanged in 2020-05"):
        run(spark, inputs, f"{tmp_path}/reports", strict=True)
    assert [path.name for path in (tmp_path / "reports").iterdir()] == [
        "whole_feed_records"
    ]


def run_with_long_history(job, spark, data_dir):
    """Run the job with a renamed ID field and a large registration history.

    Return its result and the average shuffle rows per task when counting the historical values.
    """
    history = [(number, *LOADED_ROWS[0][1:]) for number in range(10_000, 30_000)]
    body = json.dumps({"value": [{"Id": number} for number in range(29_999, 30_003)]})
    with written_frames() as written_dfs:
        result_df = job(
            spark,
            write_tables(
                data_dir, registrations=history, feed_responses=[(1, INGESTED_AT, body)]
            ),
        )
    (counts_df,) = [
        df for df in written_dfs if df.columns == ["column", "text", "count"]
    ]
    shuffled_rows, num_tasks = collect_shuffle_metrics(counts_df)[-1]
    return result_df, shuffled_rows / num_tasks


def test_high_cardinality_value_counts_limit_rows_per_task(spark, tmp_path, task_rows):
    original_conf = spark.conf.getAll
    matches_df, rows_per_task = run_with_long_history(
        feed_member_matches, spark, tmp_path
    )
    assert_same_rows(
        matches_df, [("Id", False, 4, "registration_id", 0.500025, "RecordId")]
    )
    assert rows_per_task <= task_rows
    assert spark.conf.getAll == original_conf


def test_recovery_with_long_history_limits_rows_per_task(spark, tmp_path, task_rows):
    recovered_df, rows_per_task = run_with_long_history(
        feed_recovered_records, spark, tmp_path
    )
    assert_same_rows(
        recovered_df.select("registration_id"),
        [(number,) for number in range(29_999, 30_003)],
    )
    assert rows_per_task <= task_rows


def test_value_counts_avoid_round_robin_repartition_sort(spark, tmp_path, task_rows):
    history = [(number, *LOADED_ROWS[0][1:]) for number in range(10_000, 30_000)]
    body = json.dumps(
        {
            "value": [
                {"Id": number, "AddressPrimaryState": "CO"}
                for number in range(10_000, 60_000)
            ]
        }
    )
    data_dir = write_tables(
        tmp_path, registrations=history, feed_responses=[(1, INGESTED_AT, body)]
    )
    with written_frames() as written_dfs:
        recovered_df = feed_recovered_records(spark, data_dir)
    expected = [(number, "CO") for number in range(10_000, 60_000)]
    assert_same_rows(recovered_df.select("registration_id", "state"), expected)
    count_dfs = [df for df in written_dfs if df.columns[1:] == ["text", "count"]]
    assert [
        "RoundRobin" in df._jdf.queryExecution().executedPlan().toString()
        for df in count_dfs
    ] == [False, False]
