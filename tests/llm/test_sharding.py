import math
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, load_sample_documents
from tests.support import assert_same_rows, collect_tuples
from turnout.llm import jobs
from turnout.llm.sharding import MEDIAN_BINS, assign_shards, write_shards
from turnout.sources.tables import InputError
from turnout.workspace import create_small_dataframe


def shard_sizes(sharded_df) -> dict[int, int]:
    """Assert that each shard's slots are contiguous from zero and return the size of each shard in bytes."""
    rows_by_shard = defaultdict(list)
    for row in sharded_df.collect():
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    return {
        shard: sum(row.size for row in rows) for shard, rows in rows_by_shard.items()
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_balances_shards_and_colocates_duplicates_on_sample_corpus(
    spark, data_root, scale
):
    sample_dir = str(data_root / scale)
    sharded_df = jobs.document_shards(spark, sample_dir)
    texts = dict(load_sample_documents(sample_dir))
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(sharded_df.select("doc_id", "size", "text_crc32"), expected)
    sizes = shard_sizes(sharded_df)
    max_doc_size = max(size for _, size, _ in expected)
    assert sorted(sizes) == list(range(24))
    assert (
        max(abs(size - sum(sizes.values()) / 24) for size in sizes.values())
        <= max_doc_size
    )
    assert len({(texts[row.doc_id], row.shard) for row in sharded_df.collect()}) == len(
        set(texts.values())
    )


def reference_tree_shards(points: list[tuple], shards: range) -> list[tuple]:
    """Return (id, shard) for each (id, size, x, y) point, building a k-d tree by sorting at each node."""
    if len(shards) == 1:
        return [(point[0], shards[0]) for point in points]
    axis = max(
        (2, 3),
        key=lambda axis: max(point[axis] for point in points)
        - min(point[axis] for point in points),
    )
    points, half = sorted(points, key=lambda point: point[axis]), (len(shards) + 1) // 2
    remaining_bytes = sum(point[1] for point in points) * half / len(shards)
    split_index = 0
    while points[split_index][1] <= 2 * remaining_bytes:
        remaining_bytes = remaining_bytes - points[split_index][1]
        split_index = split_index + 1
    return reference_tree_shards(
        points[:split_index], shards[:half]
    ) + reference_tree_shards(points[split_index:], shards[half:])


def test_shard_assignments_match_reference_kd_tree(spark, settings):
    settings(MEDIAN_BINS.key, 32)
    rng = random.Random(0)
    xs, ys = (rng.sample(range(600), 600) for _ in range(2))
    rows = [
        (doc_id, f"{doc_id:{rng.randint(4, 90)}}", xs[doc_id], ys[doc_id])
        for doc_id in range(600)
    ]
    points = [
        (doc_id, len(text) + 8, math.log1p(x), math.log1p(y))
        for doc_id, text, x, y in rows
    ]
    sharded_df = assign_shards(
        create_small_dataframe(spark, rows, "doc_id long, text string, x int, y int"),
        7,
        dimensions=["x", "y"],
    )
    assert_same_rows(
        sharded_df.select("doc_id", "shard"), reference_tree_shards(points, range(7))
    )


def test_balances_shards_without_splitting_large_duplicate_group_at_median(spark):
    text_expr = "lpad(if(id BETWEEN 400 AND 599, 'copy', string(id)), 12) AS text"
    sharded_df = assign_shards(
        spark.range(1000).selectExpr("id AS doc_id", text_expr),
        2,
        dimensions=["doc_id"],
    )
    assert shard_sizes(sharded_df) == {0: 10_000, 1: 10_000}
    assert (
        sharded_df.filter("doc_id BETWEEN 400 AND 599")
        .select("shard")
        .distinct()
        .count()
        == 1
    )


def test_missing_dimension_error_includes_column_name(spark):
    with pytest.raises(InputError, match="lack lang"):
        assign_shards(documents(spark, [(1, "text")]).drop("lang"), 2)


def test_partitions_grid_into_quadrants_of_target_size(spark):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id", "lpad(string(id), 8) AS text", "id % 32 AS x", "id div 32 AS y"
    )
    sharded_df = assign_shards(
        grid_df, target_bytes=4096, dimensions=["x", "y"], keep=["x", "y"]
    )
    bounds_df = (
        sharded_df.groupBy("shard")
        .agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"))
        .orderBy("shard")
    )
    assert collect_tuples(bounds_df) == [
        (0, 0, 15, 0, 15),
        (1, 0, 15, 16, 31),
        (2, 16, 31, 0, 15),
        (3, 16, 31, 16, 31),
    ]


def test_shards_are_balanced_and_deterministic_with_skewed_text_and_source(
    spark, as_if_huge
):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        "lpad(if(id % 3 = 0, 'copy', string(id)), 12) AS text",
        "string(greatest(id % 9, 2)) AS source",
    )
    sharded_df = assign_shards(docs, 7, dimensions=["source"])
    assert list(shard_sizes(sharded_df).values()) == pytest.approx(
        [60_000 / 7] * 7, abs=20
    )
    assert_same_rows(
        assign_shards(docs.repartition(5), 7, dimensions=["source"]), sharded_df
    )


def test_shards_are_balanced_and_deterministic_with_heavily_duplicated_row(spark):
    docs = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS doc_id")
    docs = docs.selectExpr(
        "doc_id", "lpad(string(doc_id), 12) AS text", "doc_id % 5 AS source"
    )
    sharded_df = assign_shards(docs, 4, dimensions=["source"])
    assert list(shard_sizes(sharded_df).values()) == pytest.approx([15_000] * 4, abs=20)
    assert_same_rows(
        assign_shards(docs.repartition(5), 4, dimensions=["source"]), sharded_df
    )


def test_writes_all_edge_case_rows(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True).withColumn(
        "rate", F.expr("double(if(doc_id > 5, 'NaN', '-Inf'))")
    )
    written_df = write_shards(
        docs, str(tmp_path), shards=24, dimensions=["lang", "n_chars", "rate", "a.b"]
    )
    assert set(shard_sizes(written_df)) <= set(range(24))
    assert_same_rows(
        written_df.select("doc_id", "text", "keys"),
        [(*row, "mine") for row in EDGE_CASE_ROWS],
    )


def test_job_writes_one_partition_per_shard_at_target_size(spark, tmp_path):
    documents(spark, [(doc_id, f"{doc_id:12}") for doc_id in range(30)]).write.parquet(
        f"{tmp_path}/documents"
    )
    summary_df = jobs.sharded_documents(
        spark, str(tmp_path), str(tmp_path), target_bytes=200
    )
    assert_same_rows(summary_df, [(shard, 10, 200) for shard in range(3)])
    assert (
        spark.read.parquet(f"{tmp_path}/sharded_documents/current/shard=2").count()
        == 10
    )
