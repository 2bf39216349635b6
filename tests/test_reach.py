"""Test stored audience bitmaps against Python sets."""

from collections import defaultdict
from datetime import date
from unittest.mock import patch

from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows, load, collect_tuples
from turnout.operators.addresses import household_events
from turnout.operators.bitmaps import build_bitmaps, greedy_cover, with_member_numbers
from turnout.operators.groups import top_per_key
from turnout.plans import reach, reach_sql
from turnout.sinks.tables import open_table
from turnout.sources.tables import read_table
from turnout.workspace import create_small_dataframe


def test_reach_of_any_union_is_computed_from_stored_audiences_only(
    spark, messy_dir, tmp_path
):
    reach.exact_reach_rollup(spark, messy_dir, tmp_path)
    audiences_df = open_table(spark, f"{tmp_path}/audiences")
    counties_by_zip = defaultdict(list)
    assert audiences_df.columns == [
        "event",
        "event_date",
        "state_code",
        "county_code",
        "word",
        "bits",
    ]
    for row in load(messy_dir, "zip_county"):
        counties_by_zip[row["zip"]].append(row["state_code"] + row["county_code"])
    attendance = collect_tuples(
        household_events(read_table(spark, messy_dir, "registrations"))
    )
    rows = [
        (row[:4], *row[4:], county)
        for row in attendance
        for county in counties_by_zip[row[3]] or [None]
    ]
    predicates = {
        "true": lambda event, day, county: True,
        "false": lambda event, day, county: False,
        "state_code IS NULL": lambda event, day, county: county is None,
        "event IN ('Pots', 'NA')": lambda event, day, county: event in ("Pots", "NA"),
        "event_date > '2020-06-01' OR state_code || county_code IN ('01001', '02401')": (
            lambda event, day, county: day > date(2020, 6, 1)
            or county in ("01001", "02401")
        ),
    }
    for condition, predicate in predicates.items():
        assert reach.count_reach(audiences_df, F.expr(condition)) == len(
            {row[0] for row in rows if predicate(*row[1:])}
        )
    rollup = reach.exact_reach_rollup(
        spark, "nowhere", audiences=f"{tmp_path}/audiences"
    )
    assert_matches_sql(rollup, messy_dir, reach_sql.EXACT_REACH_ROLLUP)


def test_greedy_cover_counts_only_new_members_and_stops_at_full_coverage(spark):
    sets = {
        "large": range(200),
        "overlapping": range(10, 205),
        "b": range(300, 310),
        "a": range(305, 315),
        "old": [63],
    }
    rows = [
        ("all", name, member) for name, members in sets.items() for member in members
    ] + [("other", "old", 63)]
    bitmaps = build_bitmaps(
        create_small_dataframe(
            spark, rows * 2, "area string, name string, number long"
        ),
        ["area", "name"],
    )
    selected_df = greedy_cover(bitmaps, "area", ["name"], picks=9)
    expected = [
        ("all", 1, "large", 200, 200, 200, 220),
        ("all", 2, "a", 10, 10, 210, 220),
        ("all", 3, "b", 10, 5, 215, 220),
        ("all", 4, "overlapping", 195, 5, 220, 220),
        ("other", 1, "old", 1, 1, 1, 1),
    ]
    assert_same_rows(
        selected_df.select(
            "area", "pick", "name", "members", "added", "reach", "total"
        ),
        expected,
    )


def create_bitmaps_df(spark, sets: dict):
    rows = [
        ("all", name, member) for name, members in sets.items() for member in members
    ]
    return build_bitmaps(
        create_small_dataframe(spark, rows, "area string, name string, number long"),
        ["area", "name"],
    )


def test_greedy_cover_does_not_rescore_small_sets_on_every_iteration(spark):
    sets = {f"large {i}": range(100 * i, 100 * i + 90) for i in range(3)}
    sets |= {f"small {member}": [member] for member in range(1000, 3000)}
    with patch(
        "turnout.operators.bitmaps.top_per_key", wraps=top_per_key
    ) as top_per_key_spy:
        selected_df = greedy_cover(
            create_bitmaps_df(spark, sets), "area", ["name"], picks=3
        )
    assert_same_rows(
        selected_df.select("pick", "name", "total"),
        [(n + 1, f"large {n}", 2270) for n in range(3)],
    )
    assert sum(call.args[0].count() for call in top_per_key_spy.call_args_list) < 2100


def test_greedy_cover_selects_small_set_once_large_sets_have_no_higher_marginal_gain(
    spark,
):
    sets = {
        "m": range(103),
        "n": range(3, 106),
        "o": range(100),
        "p": range(100),
        "a": range(500, 503),
        "z": [900],
    }
    selected_df = greedy_cover(
        create_bitmaps_df(spark, sets), "area", ["name"], picks=4
    )
    assert_same_rows(
        selected_df.select("pick", "name", "added"),
        [(1, "m", 103), (2, "a", 3), (3, "n", 3), (4, "z", 1)],
    )


def test_member_numbers_are_unique_and_ordered_under_skew(spark):
    df = spark.range(12_000).selectExpr("IF(id < 9000, 50, id % 100) AS member", "id")
    numbered_df = with_member_numbers(df, "member")
    assert_same_rows(numbered_df.select("member", "id"), df)
    numbers = [
        number
        for _, number in sorted(
            collect_tuples(numbered_df.select("member", "number").distinct())
        )
    ]
    assert len(numbers) == 100 and numbers == sorted(set(numbers))
