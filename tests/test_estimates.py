"""Compare approximate aggregations and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, load, run_sql, collect_tuples
from turnout.plans import estimates
from turnout.plans.maps import map_point_sample, sample_per_cell
from turnout.plans.shared_sql import HOUSEHOLD_KEY, HOUSEHOLD_ROWS
from turnout.sinks.tables import open_table
from turnout.sources.tables import read_table
from turnout.workspace import create_small_dataframe


def query_dated_households(data_dir: str) -> list[tuple]:
    sql = f"""WITH {HOUSEHOLD_ROWS}
        SELECT zip_state, event_date, dense_rank() OVER (ORDER BY {HOUSEHOLD_KEY})
        FROM household_rows LEFT JOIN zip_lookup USING (zip) WHERE event_date IS NOT NULL"""
    return collect_tuples(run_sql(data_dir, sql))


def test_approx_households_by_state_within_tolerance(spark, any_dir):
    households_by_group = defaultdict(set)
    for state, day, household in query_dated_households(any_dir):
        households_by_group[state, day.replace(day=1)].add(household)
        households_by_group[state, None].add(household)
    actual = {
        row[:2]: row.households
        for row in estimates.approx_households_by_state(spark, any_dir).collect()
    }
    assert actual == pytest.approx(
        {key: len(households) for key, households in households_by_group.items()},
        rel=0.05,
        abs=2,
    )


def test_estimates_rolling_and_date_range_reach_from_stored_sketches(
    spark, any_dir, tmp_path
):
    households_by_day = defaultdict(set)
    for _, day, household in query_dated_households(any_dir):
        households_by_day[day].add(household)

    def count_households(end_date: date, window_days: float) -> int:
        return len(
            set().union(
                *(
                    households
                    for day, households in households_by_day.items()
                    if 0 <= (end_date - day).days < window_days
                )
            )
        )

    rows = estimates.approx_rolling_reach(spark, any_dir, tmp_path).collect()
    assert sorted(row.day for row in rows) == sorted(households_by_day)
    for day, *reach in rows:
        assert reach == pytest.approx(
            [count_households(day, 90), count_households(day, math.inf)],
            rel=0.05,
            abs=2,
        )
    sketches_df = open_table(spark, f"{tmp_path}/daily_household_sketches")
    april_reach = (
        estimates.estimate_reach_between(
            sketches_df, date(2020, 4, 1), date(2020, 4, 30)
        )
        .first()
        .households
    )
    assert april_reach == pytest.approx(
        count_households(date(2020, 4, 30), 30), rel=0.05
    )


def test_donation_quantiles_within_rank_tolerance(spark, any_dir):
    amounts_by_date = defaultdict(list)
    for donation in load(any_dir, "donations"):
        if donation["event_date"] and donation["amount"] is not None:
            amounts_by_date[donation["event_date"]].append(donation["amount"])
    rows = estimates.approx_donation_spread(spark, any_dir).collect()
    assert sorted(row.event_date for row in rows) == sorted(amounts_by_date)
    for row in rows:
        sorted_amounts = sorted(amounts_by_date[row.event_date])
        assert (row.gifts, row.min_amount, row.max_amount) == (
            len(sorted_amounts),
            sorted_amounts[0],
            sorted_amounts[-1],
        )
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(sorted_amounts, row[name]) + 1
            max_rank = bisect_right(sorted_amounts, row[name])
            tolerance = row.gifts / 200 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.gifts <= max_rank + tolerance
            )


def test_quantiles_preserve_precision_of_large_amounts(spark):
    amounts = [
        Decimal(text)
        for text in (
            "1234567890123456.78",
            "9999999999999999.99",
            "-9999999999999999.99",
        )
    ]
    donations = [(date(2020, 4, day), amount) for day, amount in enumerate(amounts, 1)]
    quantiles_df = estimates.estimate_quantiles(
        create_small_dataframe(
            spark, donations, "event_date date, amount decimal(18,2)"
        )
    )
    assert_same_rows(
        quantiles_df, [(day, 1, *[amount] * 6) for day, amount in donations]
    )


def test_quantiles_of_large_group_within_tolerance(spark):
    donations_df = spark.range(0, 10**6, numPartitions=16).selectExpr(
        "DATE '2020-04-02' AS event_date",
        "CAST(id * 7919 % 1000000 AS decimal(18,2)) AS amount",
    )
    row = estimates.estimate_quantiles(donations_df).first()
    normalized_ranks = {name: float(row[name]) / 10**6 for name in estimates.QUANTILES}
    assert normalized_ranks == pytest.approx(estimates.QUANTILES, abs=0.002)


def test_point_sample_weights_sum_to_cell_counts(spark, any_dir):
    points = {
        row
        for row in collect_tuples(load(any_dir, "address_points"))
        if None not in row
    }
    cell_counts = Counter((math.floor(lon), math.floor(lat)) for _, lon, lat in points)
    sample = collect_tuples(map_point_sample(spark, any_dir, per_cell=3))
    assert_same_rows(
        [(*row[:3], row[-1]) for row in sample],
        [
            (*cell, i + 1, count / min(count, 3))
            for cell, count in cell_counts.items()
            for i in range(min(count, 3))
        ],
    )
    assert len({row[3:6] for row in sample} & points) == len(sample)
    assert all((math.floor(row[4]), math.floor(row[5])) == row[:2] for row in sample)
    assert_same_rows(
        sample_per_cell(
            read_table(spark, any_dir, "address_points").repartition(7), 3, seed=0
        ),
        sample,
    )
    assert set(
        collect_tuples(map_point_sample(spark, any_dir, per_cell=3, seed=1))
    ) != set(sample)


def test_sampling_is_uniform_within_each_cell(spark):
    points_df = spark.range(40_000).selectExpr(
        "string(id) AS address",
        "double(id div 4 % 100) AS lon",
        "id div 400 - 50D AS lat",
    )
    selection_counts = Counter(
        int(row.address) % 4 for row in sample_per_cell(points_df, 1, seed=0).collect()
    )
    assert list(selection_counts.values()) == pytest.approx([2500] * 4, abs=200)
