"""Tests that incremental loads produce the same tables regardless of batching, ordering, replays or interruptions."""

from collections.abc import Iterator
from unittest.mock import patch

import pytest

from tests import messy_world
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    interrupted,
    collect_shuffle_metrics,
    write_tables,
    written_frames,
)
from turnout.plans import maintenance
from turnout.plans.incremental import (
    IncrementalAttendanceTable,
    attendance_incremental_refresh,
)
from turnout.plans.incremental_sql import ATTENDANCE_INCREMENTAL_REFRESH
from turnout.plans.maintenance import (
    current_registrations,
    history_table,
    registration_history,
    registrations_upsert,
)
from turnout.plans.maintenance_sql import REGISTRATION_HISTORY, REGISTRATIONS_UPSERT
from turnout.sinks.editions import Output
from turnout.sinks.tables import open_quarantine
from turnout.sources.tables import InputError, read_tables


@pytest.fixture(scope="module")
def tables():
    return messy_world.tables(seed=11)


def test_multi_batch_upsert_recovers_from_interruption(spark, tables, tmp_path):
    responses = tables["feed_responses"]
    data_dir = write_tables(
        tmp_path, registrations=tables["registrations"], feed_responses=responses[6:]
    )
    table_path = f"{tmp_path}/current_registrations"
    assert_matches_sql(
        registrations_upsert(spark, data_dir, tmp_path), data_dir, REGISTRATIONS_UPSERT
    )

    committed_parts = Output(spark, table_path).parts
    append_parquet_file(data_dir, "feed_responses", responses[:6])
    with interrupted("current_registrations"):
        registrations_upsert(spark, data_dir, tmp_path)
    assert Output(spark, table_path).parts == committed_parts

    for _ in range(2):
        assert_matches_sql(
            registrations_upsert(spark, data_dir, tmp_path),
            data_dir,
            REGISTRATIONS_UPSERT,
        )
    table = current_registrations(spark, table_path)
    assert table.rows_of(table.parts[-1:]).isEmpty()
    reasons = {
        row.reason
        for row in open_quarantine(spark, f"{tmp_path}/registration_updates").collect()
    }
    assert reasons == {
        "no_body",
        "bad_json",
        "no_value",
        "no_registration_id",
        "no_changed_at",
    }


def test_upsert_parses_only_new_responses_and_preserves_quarantine(
    spark, tables, tmp_path
):
    valid_response, *other_responses = tables["feed_responses"]
    first_dir = write_tables(
        tmp_path / "a",
        registrations=tables["registrations"],
        feed_responses=other_responses,
    )
    registrations_upsert(spark, first_dir, tmp_path)
    second_dir = write_tables(
        tmp_path / "b",
        registrations=[],
        feed_responses=[valid_response, *other_responses[:3]],
    )
    with patch.object(
        maintenance, "screen_responses", wraps=maintenance.screen_responses
    ) as validation_spy:
        merged_df = registrations_upsert(spark, second_dir, tmp_path)
    assert [row.response_id for row in validation_spy.call_args.args[0].collect()] == [
        valid_response[0]
    ]
    append_parquet_file(first_dir, "feed_responses", [valid_response])
    assert_matches_sql(merged_df, first_dir, REGISTRATIONS_UPSERT)
    assert (
        open_quarantine(spark, f"{tmp_path}/registration_updates")
        .filter("reason = 'bad_json'")
        .count()
        == 4
    )


def test_upsert_merges_registrations_loaded_after_feed(spark, tables, tmp_path):
    data_dir = write_tables(tmp_path, feed_responses=tables["feed_responses"])
    for batch_index in range(2):
        append_parquet_file(
            data_dir, "registrations", tables["registrations"][batch_index::2]
        )
        assert_matches_sql(
            registrations_upsert(spark, data_dir, tmp_path),
            data_dir,
            REGISTRATIONS_UPSERT,
        )


def test_history_merges_late_arriving_versions(spark, tables, tmp_path):
    data_dir = str(tmp_path)
    for batch_index in range(3):
        append_parquet_file(
            data_dir, "registrations", tables["registrations"][batch_index::3]
        )
        with patch.object(
            maintenance, "merge_history", wraps=maintenance.merge_history
        ) as merge_spy:
            assert_matches_sql(
                registration_history(spark, data_dir, tmp_path),
                data_dir,
                REGISTRATION_HISTORY,
            )
        assert merge_spy.call_args.args[1].count() == len(
            tables["registrations"][batch_index::3]
        )
    registration_history(spark, data_dir, tmp_path)
    assert history_table(spark, f"{tmp_path}/registration_history").edition == 3

    append_parquet_file(data_dir, "registrations", tables["registrations"])
    registration_history(spark, data_dir, tmp_path)
    table = history_table(spark, f"{tmp_path}/registration_history")
    assert table.rows_of(table.parts[-1:]).isEmpty()


def load_months(spark, data_dir: str) -> Iterator[str]:
    attendance_table = IncrementalAttendanceTable(
        spark, f"{data_dir}/current_attendance"
    )
    return attendance_table.load_months(
        *read_tables(spark, data_dir, "registrations", "zip_county")
    )


def assert_refresh_matches_sql(spark, data_dir: str, output_dir) -> None:
    report_df = attendance_incremental_refresh(spark, data_dir, output_dir)
    assert_matches_sql(report_df, data_dir, ATTENDANCE_INCREMENTAL_REFRESH)


def test_attendance_matches_sql_after_each_monthly_load(spark, tables, tmp_path):
    data_dir = write_tables(
        tmp_path, registrations=tables["registrations"], zip_county=tables["zip_county"]
    )
    loaded_months = []
    for month in load_months(spark, data_dir):
        cumulative_rows = [
            row for row in tables["registrations"] if f"{row[-1]:%Y-%m}-01" <= month
        ]
        cumulative_dir = write_tables(
            tmp_path / month,
            registrations=cumulative_rows,
            zip_county=tables["zip_county"],
        )
        report_df = IncrementalAttendanceTable(
            spark, f"{data_dir}/current_attendance"
        ).report()
        assert_matches_sql(report_df, cumulative_dir, ATTENDANCE_INCREMENTAL_REFRESH)
        loaded_months.append(month)
    assert loaded_months == ["2020-03-01", "2020-04-01", "2020-05-01", "2020-06-01"]


def test_attendance_handles_out_of_order_monthly_batches(spark, tables, tmp_path):
    data_dir = write_tables(
        tmp_path, registrations=tables["registrations"], zip_county=tables["zip_county"]
    )
    registrations_df, zip_county_df = read_tables(
        spark, data_dir, "registrations", "zip_county"
    )
    attendance_table = IncrementalAttendanceTable(spark, f"{data_dir}/ledger")
    for month in (4, 6, 3, 5):
        batch_df = registrations_df.filter(f"month(fetched_at) = {month}")
        assert list(attendance_table.load_months(batch_df, zip_county_df)) == [
            f"2020-0{month}-01"
        ]
    assert_matches_sql(
        attendance_table.report(), data_dir, ATTENDANCE_INCREMENTAL_REFRESH
    )


def test_attendance_resumes_and_applies_late_rows_and_crosswalk_updates(
    spark, tables, tmp_path
):
    rows = tables["registrations"]
    crosswalk = tables["zip_county"]
    data_dir = write_tables(
        tmp_path, registrations=rows[100:], zip_county=crosswalk[::2]
    )
    with interrupted("current_attendance", editions=2):
        attendance_incremental_refresh(spark, data_dir, tmp_path)
    assert list(load_months(spark, data_dir)) == ["2020-05-01", "2020-06-01"]
    assert list(load_months(spark, data_dir)) == []
    assert_refresh_matches_sql(spark, data_dir, tmp_path)

    append_parquet_file(data_dir, "registrations", rows[:100])
    assert_refresh_matches_sql(spark, data_dir, tmp_path)

    append_parquet_file(data_dir, "zip_county", crosswalk[1::2])
    assert_refresh_matches_sql(spark, data_dir, tmp_path)


def test_attendance_loads_equal_sized_batches_and_keeps_prior_months_on_crosswalk_change(
    spark, tables, tmp_path
):
    march_rows = [row for row in tables["registrations"] if row[-1].month == 3]
    later_rows = [row for row in tables["registrations"] if row[-1].month > 3]
    crosswalk = tables["zip_county"]
    cumulative_rows = []
    batches = [
        (march_rows[:40], crosswalk[::2]),
        (march_rows[40:80], crosswalk[::2]),
        (later_rows, crosswalk),
    ]
    for batch_index, (rows, zip_county) in enumerate(batches):
        cumulative_rows += rows
        batch_dir = write_tables(
            tmp_path / f"new {batch_index}", registrations=rows, zip_county=zip_county
        )
        cumulative_dir = write_tables(
            tmp_path / f"all {batch_index}",
            registrations=cumulative_rows,
            zip_county=zip_county,
        )
        report_df = attendance_incremental_refresh(spark, batch_dir, tmp_path)
        assert_matches_sql(report_df, cumulative_dir, ATTENDANCE_INCREMENTAL_REFRESH)
    with pytest.raises(InputError, match="counts the rows from United States"):
        attendance_incremental_refresh(
            spark, batch_dir, tmp_path, home_country="Canada"
        )


@pytest.mark.parametrize(
    ("ids", "most_moved"),
    [(20_000, 20_000), (1, 1_000)],
    ids=["all different", "one flood"],
)
def test_merge_shuffles_each_version_at_most_once(spark, tmp_path, ids, most_moved):
    timestamp_expr = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2020-01-01')"
    updates_df = spark.range(20_000).selectExpr(
        f"id % {ids} AS registration_id",
        f"{timestamp_expr} AS changed_at",
        "id AS event",
    )
    table = current_registrations(spark, str(tmp_path))
    with written_frames() as written_dfs:
        maintenance.merge_versions(table, updates_df)
    assert sorted(int(row.event) for row in table.read().collect()) == list(
        range(20_000 - ids, 20_000)
    )
    assert (
        sum(
            shuffled_rows
            for df in written_dfs
            for shuffled_rows, _ in collect_shuffle_metrics(df)
        )
        <= most_moved
    )
