"""Test streaming jobs across micro-batches with out-of-order events, empty batches and mid-batch failures."""

import re
from datetime import datetime, timedelta

import pytest

from tests import messy_world
from tests.small_world import US
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    interrupted,
    count_rows_per_task,
    run_sql,
    write_tables,
    written_frames,
)
from turnout.catalogue import jobs, get_sql_statements
from turnout.sinks.editions import StreamPartTracker
from turnout.sinks.tables import DailyTable
from turnout.sources.tables import read_tables, stream_table
from turnout.streaming.counties import StreamingCountyHouseholds
from turnout.streaming.feed import StreamingFeedRecords
from turnout.streaming.signups import StreamingDailySignups
from turnout.streaming.visits import sessionize_signups, stream_signup_visits
from turnout.workspace import materialize

# Streaming job name -> (source table, last table written).
STREAMS = {
    "stream_feed_ingest": ("feed_responses", "records"),
    "stream_households_by_county": ("registrations", "counts"),
    "stream_attendance_by_county_event": ("registrations", "attendance"),
    "stream_donation_totals": ("donations", "totals"),
    "stream_daily_signups": ("registrations", "daily_counts"),
    "stream_signup_visits": ("registrations", "visits"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(spark, tmp_path, name):
    job, (source, last_table) = jobs()[name], STREAMS[name]
    tables = messy_world.tables(seed=13)
    rows = tables[source]
    data_dir = write_tables(tmp_path, **tables | {source: rows[::3]})
    job(spark, data_dir, tmp_path)

    append_parquet_file(data_dir, source, rows[1::3])
    with interrupted(last_table):
        job(spark, data_dir, tmp_path)
    with interrupted(last_table, editions=1, at_once=True):
        job(spark, data_dir, tmp_path)

    append_parquet_file(data_dir, source, [])
    job(spark, data_dir, tmp_path)
    append_parquet_file(data_dir, source, rows[2::3])
    assert_matches_sql(
        job(spark, data_dir, tmp_path), data_dir, get_sql_statements()[name]
    )


def test_running_stream_quarantines_each_invalid_response_once(spark, tmp_path):
    rows = messy_world.tables()["feed_responses"]
    data_dir = write_tables(tmp_path, feed_responses=rows[::2])
    stream = StreamingFeedRecords(spark, f"{tmp_path}/live")
    query = stream.start(
        stream_table(spark, data_dir, "feed_responses"),
        processingTime="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        append_parquet_file(data_dir, "feed_responses", rows)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        stream.read(), data_dir, get_sql_statements()["stream_feed_ingest"]
    )
    reason_counts = stream.table().quarantine().groupBy("reason").count()
    assert_same_rows(reason_counts, [("bad_json", 4), ("no_body", 1), ("no_value", 2)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_side_table_contains_exactly_the_late_changes(spark, tmp_path):
    rows = messy_world.tables(size=3000)["registrations"]
    for batch_index in range(3):
        append_parquet_file(tmp_path, "registrations", rows[batch_index::3])
    stream = StreamingDailySignups(spark, f"{tmp_path}/live")
    counts = stream.catch_up(
        stream_table(spark, str(tmp_path), "registrations", files_per_batch=1)
    )
    assert_matches_sql(counts, tmp_path, get_sql_statements()["stream_daily_signups"])
    late_changes_sql = """SELECT registration_id, changed_at, event, min(fetched_at) FROM registrations GROUP BY ALL
        HAVING min(fetched_at) > changed_at + INTERVAL 72 HOURS"""
    assert_same_rows(stream.late_changes(), run_sql(tmp_path, late_changes_sql))


def test_existing_table_without_checkpoint_raises(spark, messy_dir, tmp_path):
    stream = StreamingDailySignups(spark, str(tmp_path))
    stream.table().publish([], {"batch": 0})
    with pytest.raises(ValueError, match="lost its checkpoint"):
        stream.catch_up(stream_table(spark, messy_dir, "registrations"))


def test_late_row_merges_two_visits_across_midnight(spark, tmp_path):
    def time_at(minutes: float) -> datetime:
        return datetime(2020, 4, 1, 23, 40) + timedelta(minutes=minutes)

    def process_batch(*minutes: float):
        address = ("1 Elm", None, None, "00501", US)
        append_parquet_file(
            tmp_path,
            "registrations",
            [
                (int(m), "A", None, 1, *address, time_at(m), time_at(999))
                for m in minutes
            ],
        )
        return stream_signup_visits(spark, tmp_path, tmp_path).select(
            "started_at", "ended_at", "registrations"
        )

    separate_visit = (time_at(90.001), time_at(90.001), 1)
    assert_same_rows(
        process_batch(0, 60, 90.001),
        [(time_at(0), time_at(0), 1), (time_at(60), time_at(60), 1), separate_visit],
    )
    assert_same_rows(process_batch(30), [(time_at(0), time_at(60), 3), separate_visit])


@pytest.mark.parametrize(
    "name", ["stream_daily_signups", "stream_signup_visits", "stream_feed_ingest"]
)
def test_batch_reads_only_affected_days(spark, tmp_path, capsys, name):
    def append_batch(days, minute: int) -> None:
        times = {
            60 * day + minute: datetime(2020, 1, 1, 12, minute) + timedelta(day)
            for day in days
        }
        signup = ("A", None, 1, "1 Elm", None, None, "00501", US)
        append_parquet_file(
            tmp_path,
            "registrations",
            [(row_id, *signup, time, time) for row_id, time in times.items()],
        )
        body = '{{"value": [{{"DateChanged": "{}"}}]}}'
        append_parquet_file(
            tmp_path,
            "feed_responses",
            [(row_id, time, body.format(time)) for row_id, time in times.items()],
        )

    append_batch(range(100), 0)
    jobs()[name](spark, tmp_path, tmp_path)
    append_batch([2, 99, 100], 10)
    with written_frames() as written_dfs:
        result = jobs()[name](spark, tmp_path, tmp_path)
    history_files = [
        file for df in written_dfs for file in df.inputFiles() if "/_parts/" in file
    ]
    assert {re.search("on=([0-9-]+)", file)[1] for file in history_files} == {
        "2020-01",
        "2020-04",
    }
    for df in written_dfs:
        df.explain("formatted")
    pushed_days = ",".join(
        re.findall(r"PushedFilters: .*In\(day, \[(.*?)\]", capsys.readouterr().out)
    )
    assert set(pushed_days.split(",")) == {"2020-01-03", "2020-04-09", "2020-04-10"}
    assert_matches_sql(result, tmp_path, get_sql_statements()[name])


def test_daily_table_writes_one_file_per_month_and_reads_daily_partitions(
    spark, tmp_path
):
    year_df = spark.range(366).selectExpr(
        "id", "date_add(DATE '2020-01-01', int(id)) AS day"
    )
    table = DailyTable(spark, str(tmp_path), year_df.schema)
    table.append(year_df)
    assert len(table.read().inputFiles()) == 12

    daily_part = table.new_part()
    year_df.filter("id < 3").selectExpr("*", "day AS `on`").write.partitionBy(
        "on"
    ).parquet(table.path_of(daily_part))
    table.publish([*table.parts, daily_part])
    assert_same_rows(
        table.on_days_of(year_df.filter("id IN (1, 70)")).read().select("id"),
        [(1,), (1,), (70,)],
    )
    assert table.on_days_of(year_df.limit(0)).read().isEmpty()


def test_running_stream_cleans_up_only_its_own_parts(spark, tmp_path):
    tables = messy_world.tables(size=200)
    data_dir = write_tables(
        tmp_path, **tables | {"registrations": tables["registrations"][::7]}
    )

    def run_stream() -> StreamingCountyHouseholds:
        lookups = read_tables(
            spark, data_dir, "zip_lookup", "county_shapes", "region_codes"
        )
        stream = StreamingCountyHouseholds(f"{tmp_path}/live", *lookups)
        stream.catch_up(
            stream_table(spark, data_dir, "registrations", files_per_batch=1)
        )
        return stream

    previous_run_paths = run_stream().table().paths()
    for batch_index in range(1, 7):
        append_parquet_file(
            data_dir, "registrations", tables["registrations"][batch_index::7]
        )
    stream = run_stream()
    assert (
        stream.table().superseded()[: -StreamPartTracker.GRACE_BATCHES]
        == previous_run_paths
    )
    assert_matches_sql(
        stream.read(), data_dir, get_sql_statements()["stream_households_by_county"]
    )


def test_sessionizing_large_batch_limits_rows_per_task(spark, task_rows):
    signups = spark.range(20_000).selectExpr(
        "string(id div 2) AS street",
        *[f"'A' AS {name}" for name in ("city", "state", "zip", "event")],
        "make_timestamp_ntz(2020, 4, 1, 12, id % 2, 0) AS changed_at",
        "id AS registration_id",
    )
    visits_per_task = count_rows_per_task(
        sessionize_signups(materialize(signups)).filter(
            "registrations = 2 AND events = 1"
        )
    )
    assert sum(visits_per_task) == 10_000
    assert max(visits_per_task) <= task_rows
