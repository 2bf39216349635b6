"""Test join, window, median, graph and fuzzy matching operators against brute-force references."""

import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, count_rows_per_task, collect_tuples
from turnout.operators import skew
from turnout.operators.components import connected_components
from turnout.operators.groups import OrderedGroups, SlicedGroups, split_hot_groups
from turnout.operators.joins import join_lookup, null_safe_join
from turnout.operators.medians import exact_min_median_max
from turnout.operators.overlap import count_shared_members
from turnout.operators.skew import hot_key_condition
from turnout.operators.spelling import find_closest_spelling, links_within_one_edit
from turnout.operators.tasks import repartition_for_rows
from turnout.workspace import materialize, create_small_dataframe


def test_null_safe_join_matches_null_keys_and_suffixes_duplicate_columns(spark):
    left = create_small_dataframe(
        spark, [("a", 1), (None, 2), ("c", 3)], "code string, n int"
    )
    right = create_small_dataframe(
        spark, [("a", 4), ("a", 5), (None, 6)], "key string, n int"
    )
    joined = null_safe_join(left, right, {"code": "key"})
    assert joined.columns == ["code", "n_x", "n_y"]
    assert_same_rows(joined, [("a", 1, 4), ("a", 1, 5), (None, 2, 6), ("c", 3, None)])
    with pytest.raises(ValueError, match="at least one key"):
        null_safe_join(left.drop("n"), right)


def create_skewed_df(spark):
    """Create a DataFrame in which a third of the rows have key 0 and a third have a null key."""
    df = spark.range(0, 60_000, numPartitions=8)
    return df.selectExpr("id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key")


def test_hot_key_condition_matches_only_oversized_groups(spark):
    df = create_skewed_df(spark)
    assert_same_rows(
        df.filter(hot_key_condition(df, ["key"])).select("key").distinct(),
        [(0,), (None,)],
    )
    assert hot_key_condition(df, ["id"]) is None


def test_all_groups_are_treated_as_hot_when_hot_key_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "_MAX_HOT_KEYS", 1)
    regular_df, hot_df = split_hot_groups(create_skewed_df(spark), ["key"])
    assert (regular_df.count(), hot_df.count()) == (0, 60_000)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    facts = create_skewed_df(spark)
    lookup = spark.range(2000).selectExpr("id div 2 AS key", "id AS value")
    joined = join_lookup(facts, lookup, ["key"], how)
    assert "_salt" in joined._jdf.queryExecution().analyzed().toString()
    assert Counter(collect_tuples(joined)) == Counter(
        collect_tuples(facts.join(lookup, "key", how))
    )


def test_hot_key_detection_does_not_evaluate_aggregated_facts(spark, as_if_huge):
    aggregated_df = (
        spark.range(9)
        .selectExpr("bigint(raise_error('computed early')) AS key")
        .groupBy("key")
        .count()
    )
    assert join_lookup(aggregated_df, spark.range(9).toDF("key"), ["key"]).columns == [
        "key",
        "count",
    ]


def test_hot_group_of_identical_rows_is_sliced_evenly(spark):
    df = create_skewed_df(spark).selectExpr("0 AS key", "0 AS moment")
    sliced = SlicedGroups(["key"], ["moment"]).arrange(df)
    slice_sizes = [row["count"] for row in sliced.groupBy("_slice").count().collect()]
    assert sum(slice_sizes) == 60_000 and max(slice_sizes) < 60_000 / 8


def test_sliced_groups_match_ordered_groups(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "b", None]), moment, rng.choice([None] * 30 + [1, 2]))
        for moment in range(400)
    ]
    df = create_small_dataframe(spark, rows, "key string, moment int, value int")

    def apply_window_functions(groups: OrderedGroups):
        result = groups.with_running_total(groups.arrange(df), "moment", "total")
        result = groups.with_next(
            groups.with_previous(result, "value", "before"), "value", "after"
        )
        return result.select(*df.columns, "total", "before", "after")

    window_args = ["key"], [F.desc("moment")]
    assert_same_rows(
        apply_window_functions(SlicedGroups(*window_args)),
        apply_window_functions(OrderedGroups(*window_args)),
    )


def test_exact_medians(spark):
    rng = random.Random(4)
    groups = {
        key
        or None: [
            Decimal(rng.randint(-cents, cents) + offset) / 100
            for _ in range(rng.randint(1, 40))
        ]
        for key, (cents, offset) in enumerate(
            [(1, 0), (10, 0), (100, 10**6), (10**4, 0), (10**17, 0)] * 8
        )
    }
    rows = [
        (key, amount)
        for key, amounts in [*groups.items(), (99, [None])]
        for amount in [*amounts, None]
    ]
    assert_same_rows(
        exact_min_median_max(
            create_small_dataframe(spark, rows, "key int, amount decimal(18,2)"),
            ["key"],
            "amount",
        ),
        [
            (key, min(amounts), statistics.median(amounts), max(amounts))
            for key, amounts in groups.items()
        ],
    )


def reference_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


@pytest.mark.parametrize("task_links", [10**6, 40])
def test_connected_components_on_path_star_and_random_graphs(spark, task_links):
    rng = random.Random(6)
    path = rng.sample(range(400), 400)
    edges = [
        *zip(path, path[1:]),
        *((1000, 1000 + leaf) for leaf in range(100)),
        (7000, 7000),
    ]
    edges += [
        (2000 + rng.randrange(300), 2000 + rng.randrange(300)) for _ in range(150)
    ]
    edges_df = create_small_dataframe(
        spark, [(0, *edge) for edge in edges], "block int, a int, b int"
    )
    actual = collect_tuples(connected_components(edges_df, task_links))
    assert len(actual) == len(dict(actual))
    assert reference_components(actual) == reference_components(edges)
    assert len({component for _, component in actual}) == len(
        reference_components(edges)
    )


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def random_texts(seed: int, alphabet: str, count: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    return sorted(
        {
            (rng.randrange(6), "".join(rng.choices(alphabet, k=rng.randint(0, 9))))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_closest_spelling(spark, max_distance):
    queries = random_texts(1, "AÉ\U0001f3fa", 900)
    candidates = random_texts(2, "AÉ\U0001f3fa", 90)
    expected = []
    for block, text in queries:
        distance, match = min(
            (edit_distance(text, other), other)
            for other_block, other in candidates
            if other_block == block
        )
        if distance <= max_distance:
            expected.append((block, text, match, distance))
    input_dfs = [
        create_small_dataframe(spark, rows, "block int, text string")
        for rows in (queries, candidates)
    ]
    assert_same_rows(find_closest_spelling(*input_dfs, max_distance), expected)


def test_links_within_one_edit_yield_same_components_as_pairwise_comparison(spark):
    texts = [
        (text_id, *text) for text_id, text in enumerate(random_texts(3, "abc", 900))
    ]
    edges_df = links_within_one_edit(
        materialize(
            create_small_dataframe(spark, texts, "id bigint, block int, text string")
        )
    )
    expected = [
        (a[0], b[0])
        for a, b in combinations(texts, 2)
        if a[1] == b[1] and edit_distance(a[2], b[2]) == 1
    ]
    assert reference_components(
        collect_tuples(edges_df.select("a", "b"))
    ) == reference_components(expected)


@pytest.mark.parametrize("tile_size, hubs", [(1000, 10), (4, 100), (4, 3)])
def test_shared_members_with_and_without_hubs_and_tiles(spark, tile_size, hubs):
    rng = random.Random(8)
    sets_by_member = [
        rng.sample(range(60), size)
        for size in [55, 30, 30, 20, 12, 9, 5] + [1, 2, 3, 4] * 30
    ]
    pair_counts = Counter(
        pair for set_ids in sets_by_member for pair in combinations(sorted(set_ids), 2)
    )
    rows = [
        (member, set_id)
        for member, set_ids in enumerate(sets_by_member)
        for set_id in set_ids
    ]
    assert_same_rows(
        count_shared_members(
            create_small_dataframe(spark, rows, "member int, set_id bigint"),
            tile_size,
            hubs,
        ),
        [(*pair, count) for pair, count in pair_counts.items() if count >= 2],
    )


def test_member_of_every_set_does_not_cause_pair_explosion(spark):
    """Enumerating all pairs of this member's sets would produce twenty billion rows."""
    hub_df = spark.range(200_000).selectExpr("-1L AS member", "id AS set_id")
    regular_df = spark.range(1000).selectExpr("id div 2 AS member", "id AS set_id")
    assert_same_rows(
        count_shared_members(hub_df.union(regular_df)),
        [(a, a + 1, 2) for a in range(0, 1000, 2)],
    )


def test_repartition_spreads_duplicate_rows_across_tasks(spark, task_rows):
    duplicates_df = spark.range(20_000, numPartitions=100).select(
        F.lit("Ashby").alias("city")
    )
    task_sizes = count_rows_per_task(repartition_for_rows(duplicates_df, 20_000))
    assert sum(task_sizes) == 20_000 and max(task_sizes) <= 4 * task_rows
