"""Test overlap counting for hubs (members of many sets), where candidate pairs must scale with the output size."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import assert_same_rows
from turnout.operators.overlap import _candidate_memberships, count_shared_members
from turnout.workspace import materialize, create_small_dataframe


def count_candidate_pairs(spark, hubs_by_set: list[list[int]]) -> int:
    set_hubs_df = create_small_dataframe(
        spark, list(enumerate(hubs_by_set)), "set_id long, hubs array<long>"
    )
    return sum(
        size * (size - 1) // 2
        for _, size in _candidate_memberships(set_hubs_df)
        .groupBy("member")
        .count()
        .collect()
    )


def test_candidate_pair_counts_are_bounded_for_uncorrelated_and_correlated_hubs(spark):
    hub_pairs = [list(pair) for pair in combinations(range(30), 2)]
    assert count_candidate_pairs(spark, hub_pairs * 2) == len(hub_pairs)
    assert count_candidate_pairs(spark, [list(range(30))] * 10) == 29 * 45


@pytest.mark.parametrize("hubs", [7, 100])
def test_mixed_uncorrelated_and_correlated_hubs_match_brute_force(spark, hubs):
    rng = random.Random(5)
    sets_by_member = [
        rng.sample(range(200), size) for size in [40] * 12 + [3] * 300
    ] + [range(150, 200)] * 5
    pair_counts = Counter(
        pair for set_ids in sets_by_member for pair in combinations(sorted(set_ids), 2)
    )
    rows = [
        (member, set_id)
        for member, set_ids in enumerate(sets_by_member)
        for set_id in set_ids
    ]
    actual = count_shared_members(
        materialize(create_small_dataframe(spark, rows, "member long, set_id long")),
        tile_size=8,
        hubs=hubs,
    )
    assert_same_rows(
        actual, [(*pair, count) for pair, count in pair_counts.items() if count > 1]
    )
