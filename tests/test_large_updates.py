"""Tests that updates with too many keys to broadcast avoid shuffling a table's unaffected rows."""

import pytest

from tests.support import assert_same_rows, collect_shuffle_metrics
from turnout.operators.joins import semi_join_on_id
from turnout.settings import BROADCAST_BYTES
from turnout.sinks.tables import KeyedTable


@pytest.fixture
def table(spark, tmp_path, as_if_huge) -> KeyedTable:
    spark.conf.set(BROADCAST_BYTES.key, "1024")
    table = KeyedTable(spark, tmp_path, "key bigint, value string", ["key"])
    table.upsert(
        spark.range(-10_000, 10_000).selectExpr(
            "nullif(id, 0) AS key", "'old' AS value"
        )
    )
    return table


@pytest.mark.parametrize(
    "first", [-10_000, -9_999], ids=["null key changed", "null key kept"]
)
def test_read_after_upsert_avoids_full_table_shuffle(spark, table, first):
    table.upsert(
        spark.range(first, 10_400, 40).selectExpr(
            "nullif(id, 0) AS key", "'new' AS value"
        )
    )
    expected = dict.fromkeys(range(-10_000, 10_000), "old") | dict.fromkeys(
        range(first, 10_400, 40), "new"
    )
    assert_same_rows(
        table.read(), [(key or None, value) for key, value in expected.items()]
    )
    assert (
        sum(shuffled_rows for shuffled_rows, _ in collect_shuffle_metrics(table.read()))
        < 5_000
    )


def test_semi_join_on_batch_keys_avoids_full_table_shuffle(spark, table):
    matched_df = semi_join_on_id(
        table.read(), spark.range(-9_999, 10_400, 8).selectExpr("int(id) AS key"), "key"
    )
    assert_same_rows(matched_df, [(key, "old") for key in range(-9_999, 10_000, 8)])
    assert (
        max(shuffled_rows for shuffled_rows, _ in collect_shuffle_metrics(matched_df))
        < 10_000
    )
