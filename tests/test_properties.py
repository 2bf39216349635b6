"""Property-based tests for invariants that must hold for any input."""

from collections import Counter
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.small_world import US, ZIP_COUNTY, ZIP_LOOKUP
from tests.support import assert_same_rows, collect_tuples
from turnout.operators.addresses import households_per_zip
from turnout.plans.attendance import apportion, nest_events, unnest_events
from turnout.plans.households import count_by_city
from turnout.plans.viewing import unpivot_platform_views, stack_views
from turnout.sources.tables import SCHEMAS
from turnout.workspace import create_small_dataframe

# Each example runs a Spark job, so prefer a few large examples to many small ones.
few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)

texts = st.none() | st.text(max_size=3)
days = st.none() | st.dates(date(2020, 4, 29), date(2020, 5, 2))
counts = st.none() | st.integers(1, 2**31 - 1)
zips = texts | st.sampled_from([row[0] for row in ZIP_LOOKUP])

ATTENDANCE_SCHEMA = "zip string, event string, event_date date, participants int"


def table_strategy(*column_strategies):
    return st.lists(st.tuples(*column_strategies), min_size=20, max_size=60)


@few_examples
@given(table_strategy(zips, texts, days, counts))
def test_nest_and_unnest_round_trip(spark, rows):
    assert_same_rows(
        unnest_events(
            nest_events(create_small_dataframe(spark, rows, ATTENDANCE_SCHEMA))
        ),
        rows,
    )


@few_examples
@given(table_strategy(zips, texts, days, counts))
def test_apportion_preserves_household_and_participant_totals(spark, rows):
    apportioned_df = apportion(
        create_small_dataframe(spark, rows, ATTENDANCE_SCHEMA),
        create_small_dataframe(spark, ZIP_COUNTY, SCHEMAS["zip_county"]),
    )
    totals = apportioned_df.selectExpr("sum(households)", "sum(participants)")
    assert_same_rows(totals, [(len(rows), sum(row[-1] or 0 for row in rows))])


@few_examples
@given(table_strategy(texts, texts, texts, zips))
def test_city_counts_sum_to_household_total(spark, addresses):
    schema = "street string, city string, state string, zip string, country string"
    zip_counts = households_per_zip(
        create_small_dataframe(spark, [(*address, US) for address in addresses], schema)
    )
    city_counts = count_by_city(
        zip_counts, create_small_dataframe(spark, ZIP_LOOKUP, SCHEMAS["zip_lookup"])
    )
    locatable_addresses = {
        address for address in addresses if (address[1], address[3]) != (None, None)
    }
    assert sum(row.n for row in city_counts.collect()) == len(locatable_addresses)


@few_examples
@given(table_strategy(days, texts, counts, counts, counts, counts))
def test_stacked_views_have_three_bands_per_event_and_are_contiguous_per_date(
    spark, metrics
):
    bands = stack_views(
        unpivot_platform_views(
            create_small_dataframe(spark, metrics, SCHEMAS["event_metrics"])
        )
    )
    sorted_bands = collect_tuples(
        bands.orderBy("ymin", "ymax").select("event_date", "ymin", "ymax")
    )
    assert len(sorted_bands) == 3 * len(metrics)
    heights, totals = Counter(), Counter()
    for day, ymin, ymax in sorted_bands:
        assert ymin == heights[day]
        heights[day] = ymax
    for day, _, _, *views in metrics:
        totals[day] += sum(view_count or 0 for view_count in views)
    assert heights == totals
