"""Check every job's physical plan for operations that do not scale, and its handling of empty inputs."""

import re
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import write_tables, written_frames
from turnout.catalogue import jobs
from turnout.operators.addresses import attendance_rows
from turnout.operators.places import join_crosswalk_counties
from turnout.plans import attendance, donations, households, maintenance, maps, viewing
from turnout.plans.steps.charts import daily_median_gifts
from turnout.plans.steps.geography import address_counties
from turnout.sources.tables import SCHEMAS, read_table, read_tables

JOBS = jobs()

# Expected row counts for jobs that return a fixed number of rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "address_loss_funnel": 9,
    "donation_drivers_fit": 4,
    "geocode_holdout_error": 5,
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


@contextmanager
def plans_of_writes():
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    (data_dir / "metrics_workbooks").mkdir()
    (data_dir / "zip_lookup_release.csv").write_text("Zipcode\n")
    (data_dir / "zip_county_release.csv").write_text("ZCTA5,STATE,COUNTY\n")
    return write_tables(data_dir, **dict.fromkeys(SCHEMAS, ()))


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input_and_avoids_cross_joins_and_row_udfs(
    spark, empty_dir, name
):
    with plans_of_writes() as plans:
        result = JOBS[name](spark, empty_dir)
    for plan in [*plans, get_physical_plan(result)]:
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_attendance_report_shuffles_once_and_prunes_street_column(spark, sample_dir):
    registrations, *lookups = read_tables(
        spark, sample_dir, "registrations", "zip_county", "region_codes"
    )
    report = attendance.build_attendance_report(
        attendance_rows(registrations), *lookups
    )
    assert count_shuffles(report) == 1
    assert "street" not in get_physical_plan(report)


def test_lookup_above_size_threshold_is_not_broadcast(spark, sample_dir, as_if_huge):
    joined = join_crosswalk_counties(
        *read_tables(spark, sample_dir, "registrations", "zip_county")
    )
    assert "Broadcast" not in get_physical_plan(joined)


def test_start_date_filter_is_pushed_down(spark, sample_dir):
    assert "GreaterThanOrEqual(event_date,2020-04-01)" in get_physical_plan(
        viewing.views_by_platform(spark, sample_dir)
    )


def test_medians_scan_donations_once_with_start_date_pushdown(spark, sample_dir):
    with written_frames() as written_dfs:
        donations.donation_spread(spark, sample_dir)
    for df in (daily_median_gifts(spark, sample_dir), *written_dfs):
        df.collect()
        (scan,) = re.findall(
            "FileScan.*donations.*", get_physical_plan(df).partition("Initial Plan")[0]
        )
    assert "GreaterThanOrEqual(event_date,2020-04-01)" in scan


def test_point_in_polygon_is_evaluated_once_without_shuffle(spark, sample_dir):
    address_counties_df = address_counties(spark, sample_dir)
    assert count_shuffles(address_counties_df) == 0
    assert get_physical_plan(address_counties_df).count("aggregate(") == 1


def test_unskewed_groups_are_shuffled_once(spark, sample_dir):
    assert count_shuffles(households.household_directory(spark, sample_dir)) == 1
    assert (
        count_shuffles(
            maintenance.assign_version_numbers(
                read_table(spark, sample_dir, "registrations")
            )
        )
        == 1
    )


def test_sample_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(maps.map_point_sample(spark, sample_dir)),
    )
