"""Compare every job that can be expressed in SQL against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, assert_same_rows
from turnout.catalogue import jobs, get_sql_statements

JOBS, STATEMENTS = jobs(), get_sql_statements()

# Jobs that use a different code path for skewed keys or lookup tables too large to broadcast.
JOBS_WITH_LARGE_INPUT_PATHS = [
    "attendance_by_county_event",
    "attendance_incremental_refresh",
    "event_audience_overlap",
    "event_pages_by_zip",
    "feed_response_audit",
    "geocoded_households_by_county",
    "household_directory",
    "household_resolution",
    "households_within_radius",
    "nearest_county_for_stray_points",
    "new_and_returning_households",
    "participation_series",
    "recover_city_without_zip",
    "registration_history",
    "registrations_upsert",
    "stream_households_by_county",
    "stream_signup_visits",
    "widest_reach_events",
]


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since jobs this small mostly wait on a single task."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(name: str) -> None:
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, STATEMENTS[name])

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, name) for name in dict.fromkeys(selected_jobs)
        }


@pytest.mark.parametrize("name", JOBS_WITH_LARGE_INPUT_PATHS)
def test_large_input_code_paths_match_sql(spark, messy_dir, as_if_huge, name):
    assert_matches_sql(JOBS[name](spark, messy_dir), messy_dir, STATEMENTS[name])


@pytest.mark.parametrize(
    "other",
    [
        [(1, 0.5)],
        [(1, 0.5), (1, 0.5001)],
        [(1, 0.5), (1, None)],
        [(1, 0.5), ("1", 0.5)],
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5), (1, 0.5)], other)
