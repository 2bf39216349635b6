"""Tests for end-to-end pipeline runs and the CLI."""

import pyarrow.parquet as pq
import pytest

from tests import messy_world
from tests.spreadsheets import expected_upload_rows
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    interrupted,
    load,
    run_sql,
    collect_tuples,
    write_tables,
)
from turnout.catalogue import get_sql_statements
from turnout.cli import build_parser, main
from turnout.plans.households import households_by_city
from turnout.plans.runs import LOOKUPS, dashboard_tables_run, registration_reports_run
from turnout.plans.runs_sql import REGISTRATION_REPORTS_RUN
from turnout.plans.shared_sql import TOTAL_VIEWS, DAILY_DONATIONS, METRICS
from turnout.sinks.editions import Output
from turnout.sinks.tables import open_table
from turnout.sources.tables import InputError, stream_table
from turnout.sources.workbooks import DONATIONS_SHEET, METRICS_SHEET


def get_output_editions(spark, output_dir, *names: str) -> list[int]:
    return [Output(spark, f"{output_dir}/{name}").edition for name in names]


def test_registration_run_rebuilds_only_missing_or_stale_outputs(spark, tmp_path):
    tables = messy_world.tables()
    data_dir = write_tables(tmp_path / "in", **tables)
    output_dir = tmp_path / "out"
    outputs = (
        "report_records",
        "cities_workbook",
        "counties_workbook",
        "attendance_csv",
        "registration_reports",
    )
    with interrupted("counties_workbook"):
        registration_reports_run(spark, data_dir, output_dir)
    assert get_output_editions(spark, output_dir, *outputs) == [1, 1, 0, 1, 0]

    for _ in range(2):
        assert_matches_sql(
            registration_reports_run(spark, data_dir, output_dir),
            data_dir,
            REGISTRATION_REPORTS_RUN,
        )
        assert get_output_editions(spark, output_dir, *outputs) == [1] * 5

    append_parquet_file(
        data_dir, "feed_responses", [(99, *tables["feed_responses"][3][1:])]
    )
    assert_matches_sql(
        registration_reports_run(spark, data_dir, output_dir),
        data_dir,
        REGISTRATION_REPORTS_RUN,
    )
    assert get_output_editions(spark, output_dir, *outputs) == [2] * 5


def test_registration_run_writes_nothing_when_lookup_is_missing(spark, tmp_path):
    tables = messy_world.tables()
    del tables["region_codes"]
    with pytest.raises(InputError, match="table region_codes is missing"):
        registration_reports_run(
            spark, write_tables(tmp_path / "in", **tables), tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()


def test_dashboard_run_resumes_after_interruption(spark, sample_dir, tmp_path):
    uploads = load(sample_dir, "workbooks")
    decoded_dir = write_tables(
        tmp_path / "decoded",
        event_metrics=[
            row[2:]
            for row in expected_upload_rows(uploads, "metrics", list(METRICS_SHEET))
        ],
        donations=[
            (*row[1:], None)
            for row in expected_upload_rows(uploads, "donations", list(DONATIONS_SHEET))
        ],
    )
    with interrupted("donation_spread"):
        dashboard_tables_run(spark, sample_dir, tmp_path)
    summary_sql = f"""WITH {METRICS}, {DAILY_DONATIONS}
        SELECT event_date, name, sum({TOTAL_VIEWS}), donations, min_amount, median_amount::double, max_amount
        FROM metrics LEFT JOIN daily_gifts USING (event_date) GROUP BY ALL"""
    assert_same_rows(
        dashboard_tables_run(spark, sample_dir, tmp_path),
        run_sql(decoded_dir, summary_sql),
    )
    chart_jobs = {
        "participation": "participation_series",
        "donation_totals": "donation_totals",
        "donation_spread": "donation_spread",
    }
    assert (
        get_output_editions(spark, tmp_path, *chart_jobs, "dashboard_tables") == [1] * 4
    )
    for table, job in chart_jobs.items():
        assert_matches_sql(
            open_table(spark, f"{tmp_path}/{table}"),
            decoded_dir,
            get_sql_statements()[job],
        )


def test_cli_forwards_options_to_jobs(spark, world_dir, tmp_path, capsys):
    path_args = ["--input", world_dir, "--output", str(tmp_path)]
    assert (
        main(
            [
                "donation_totals",
                *path_args,
                "--start",
                "2020-04-09",
                "--limits",
                "1",
                "5000",
            ]
        )
        == 0
    )
    plotted_df = (
        open_table(spark, f"{tmp_path}/donation_totals")
        .orderBy("name")
        .select("plotted")
    )
    assert collect_tuples(plotted_df) == [(3150,), (3150,), (None,)]

    assert (
        main(["international_registrations", *path_args, "--home-country", "Canada"])
        == 0
    )
    assert main(["where", f"{tmp_path}/international_registrations"]) == 0
    assert spark.read.parquet(capsys.readouterr().out.splitlines()[-1]).count() == 14

    assert main(["address_loss_funnel", *path_args, "--save-result"]) == 0
    assert open_table(spark, f"{tmp_path}/address_loss_funnel_result").count() == 9


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    assert main(["dashboard_tables_run", "--input", str(tmp_path)]) == 1
    assert "table workbooks is missing" in capsys.readouterr().err
    assert "registration_reports_run" in build_parser().format_help()


def test_cli_chains_jobs_with_table_overrides(spark, tmp_path):
    tables = messy_world.tables()
    output_dir = tmp_path / "out"
    correction = (
        1,
        "zip_lookup",
        messy_world.PEAK_DAY,
        "Zipcode,City,State\n00510,NEW TOWN,AA",
    )
    data_dir = write_tables(tmp_path / "in", **tables | {"lookup_files": [correction]})

    def run_job(job: str, **overrides: str) -> None:
        table_args = [
            arg
            for name, table in overrides.items()
            for arg in ("--table", name, f"{output_dir}/{table}")
        ]
        assert (
            main([job, "--input", data_dir, "--output", str(output_dir), *table_args])
            == 0
        )

    for job in ("registrations_upsert", "zip_lookup_refresh", "clean_registrations"):
        run_job(job)
    run_job(
        "households_by_city",
        registrations="current_registrations",
        zip_lookup="zip_lookup",
    )
    run_job("attendance_by_county_event", registrations="clean_registrations")
    unchanged_rows = [row for row in tables["zip_lookup"] if row[0] != "00510"]
    merged_dir = write_tables(
        tmp_path / "merged",
        registrations=[
            row[:-1]
            for row in collect_tuples(
                run_sql(data_dir, get_sql_statements()["registrations_upsert"])
            )
        ],
        zip_lookup=[("00510", "NEW TOWN", "AA", None, None), *unchanged_rows],
    )
    assert_matches_sql(
        open_table(spark, f"{output_dir}/cities"),
        merged_dir,
        get_sql_statements()["households_by_city"],
    )
    assert_matches_sql(
        open_table(spark, f"{output_dir}/attendance"),
        data_dir,
        get_sql_statements()["attendance_by_county_event"],
    )


def test_missing_column_fails_only_dependent_jobs(spark, world_dir, tmp_path):
    append_parquet_file(
        tmp_path,
        "registrations",
        pq.read_table(f"{world_dir}/registrations.parquet").drop_columns("country"),
    )
    for name in ("zip_lookup", "event_metrics"):
        append_parquet_file(tmp_path, name, collect_tuples(load(world_dir, name)))
    with pytest.raises(
        InputError, match="registrations.country should be string but is missing"
    ):
        households_by_city(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()
    with pytest.raises(InputError, match="registrations.country"):
        stream_table(spark, tmp_path, "registrations")
    assert main(["views_by_platform", "--input", str(tmp_path)]) == 0


def test_dashboard_and_registration_runs_read_raw_file_directories(
    spark, data_root, tmp_path
):
    tables = messy_world.tables()
    small_dir = str(data_root / "sf0.001")
    files = {
        f"feed/{response_id}.json": body.encode()
        for response_id, _, body in tables["feed_responses"]
        if body
    }
    files |= {
        f"{row['kind']}/{row['workbook_id']}.xlsx": row["content"]
        for row in load(small_dir, "workbooks")
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    folders = {
        f"{kind}_folder": f"{tmp_path}/{kind}" for kind in ("metrics", "donations")
    }
    assert_same_rows(
        dashboard_tables_run(spark, tmp_path, **folders),
        dashboard_tables_run(spark, small_dir),
    )

    data_dir = write_tables(tmp_path / "in", **{name: tables[name] for name in LOOKUPS})
    reports_df = registration_reports_run(
        spark, data_dir, feed_folder=f"{tmp_path}/feed"
    )
    append_parquet_file(data_dir, "feed_responses", tables["feed_responses"])
    assert_matches_sql(reports_df, data_dir, REGISTRATION_REPORTS_RUN)
