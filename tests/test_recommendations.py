"""Test that recommendations scale to more households by adding tasks while keeping task size bounded."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

from tests.support import assert_same_rows, count_rows_per_task
from turnout.plans.recommendations import generate_candidates, recommend_events
from turnout.workspace import create_small_dataframe


def test_candidates_for_hot_keys_are_spread_across_bounded_tasks(spark, task_rows):
    attendance_df = spark.range(4000).selectExpr(
        "id AS household_id", "1L AS event_id", "1L AS own_events", "1L AS steps"
    )
    ranking_exprs = [
        "explode(array(0L, 1L)) AS source",
        "id + 1 AS event_id",
        "id AS rank",
        "0 AS page",
    ]
    task_sizes = count_rows_per_task(
        generate_candidates(
            attendance_df, spark.range(1, 13).selectExpr(*ranking_exprs), 10
        ).filter("cost > 0")
    )
    assert sum(task_sizes) == 4000 * 2 * 11
    assert max(task_sizes) <= 6 * task_rows


def test_recommendations_match_brute_force_with_small_tasks_and_long_history(
    spark, task_rows
):
    rng = Random(1)
    histories = {
        f"{number} Elm": sorted(rng.sample(range(30), rng.randint(1, 6)))
        for number in range(150)
    }
    histories["1 Oak"] = sorted(rng.sample(range(1200), 1010))
    histories["2 Oak"] = list(range(0, 1200, 30))
    start_date = date(2020, 1, 1)
    rows = [
        (street, None, None, "00501", "A", start_date + timedelta(day))
        for street, days in histories.items()
        for day in days
    ]
    eligible_households = [
        street for street, days in histories.items() if len(days) >= 3
    ]
    weights = defaultdict(Counter)
    for street, days in histories.items():
        if street in eligible_households:
            days.pop()
        weights["popular"].update(days)
        for lag in (2**power for power in range(11)):
            for source, day in zip(days, days[lag:]):
                weights[source][day] += 1 / lag
    expected = []
    for street in eligible_households:
        costs = {}
        for lag, source in [
            *enumerate(reversed(histories[street]), 1),
            (16, "popular"),
        ]:
            for rank, day in enumerate(
                sorted(weights[source], key=lambda day: (-weights[source][day], day)), 1
            ):
                costs[day] = min(rank * lag, costs.get(day, rank * lag))
        top_days = sorted(
            costs.keys() - set(histories[street]), key=lambda day: (costs[day], -day)
        )[:10]
        expected += [
            (street, position, start_date + timedelta(day))
            for position, day in enumerate(top_days, 1)
        ]
    schema = "street string, city string, state string, zip string, event string, event_date date"
    assert_same_rows(
        recommend_events(create_small_dataframe(spark, rows, schema), 10).select(
            "street", "place", "event_date"
        ),
        expected,
    )
