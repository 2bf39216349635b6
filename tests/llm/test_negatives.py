import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_columns_match_sql
from tests.llm.embeddings import (
    EDGE_CASE_VECTORS,
    Rows,
    generate_clustered_vectors,
    embeddings,
    is_finite_vector,
)
from tests.support import assert_same_rows
from turnout.llm import jobs, jobs_sql
from turnout.llm.multi_index import (
    QUERY_BLOCK,
    SHARD_VECTORS,
    _ShardSearcher,
    build_index,
    multi_sequence,
)
from turnout.llm.negatives import mine_negatives
from turnout.llm.vectors import as_matrix, quantize_vector


def brute_force_triplets(rows: Rows, anchor_stride: int) -> list[tuple]:
    valid_rows = [
        (id_, [math.floor(256 * x) for x in vector], label)
        for id_, vector, label in rows
        if None not in (id_, label) and is_finite_vector(vector)
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor_vector, candidate)), id_, label)
            for id_, candidate, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for pos_score, pos_id, _ in [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ][:5]:
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 30 * pos_score <= 100 * row[0] <= 90 * pos_score
            ]
            triplets += [
                (anchor_id, pos_id, rank, row[1], pos_score, row[0])
                for rank, row in enumerate(negatives[:10], 1)
            ]
    return triplets


def build_test_index(spark, rows: Rows):
    columns = ["vec_id AS number", "vec_id AS id", "bigint(label) AS label", "vector"]
    return build_index(
        embeddings(spark, rows)
        .withColumn("vector", quantize_vector())
        .selectExpr(*columns)
    )


def test_hard_negatives_match_sql_on_sample_data(spark, sample_dir):
    embeddings_df = jobs.read_corpus(spark, sample_dir, "embeddings")
    assert_columns_match_sql(
        jobs.hard_negatives(spark, sample_dir),
        jobs_sql.HARD_NEGATIVES,
        embeddings=embeddings_df,
    )


def test_heavily_duplicated_vector_with_many_shards_and_query_blocks(spark, settings):
    settings(SHARD_VECTORS.key, 100)
    settings(QUERY_BLOCK.key, 60)
    rows = generate_clustered_vectors(1, 2000, 40, 0.1, length=4)
    rows = [
        (id_, vector if id_ % 3 else rows[0][1], label) for id_, vector, label in rows
    ]
    expected = brute_force_triplets(rows, 20)
    assert len(expected) > 4000
    assert_same_rows(
        mine_negatives(embeddings(spark, rows), F.col("vec_id") % 20 == 0), expected
    )


def test_handles_ties_score_range_boundaries_and_non_positive_scores(spark, settings):
    settings(SHARD_VECTORS.key, 100)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (400, 3)) / 256
    labels = rng.integers(60, size=400)
    rows = list(zip(range(-200, 200), vectors.tolist(), labels.tolist()))
    expected = brute_force_triplets(rows, 2)
    assert {(0, 0), (10, 9)} <= {row[4:] for row in expected}
    assert_same_rows(
        mine_negatives(embeddings(spark, rows), F.col("vec_id") % 2 == 0), expected
    )


@pytest.mark.parametrize("magnitude", [2**13, 2**28])
def test_scores_beyond_float_precision_are_exact(spark, magnitude):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-magnitude, magnitude, (120, 4)) / 256
    labels = rng.integers(3, size=120)
    rows = list(zip(range(120), vectors.tolist(), labels.tolist()))
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    assert_same_rows(
        mine_negatives(embeddings_df, F.col("vec_id") % 10 == 0),
        brute_force_triplets(rows, 10),
    )


def test_matches_brute_force_on_edge_case_rows(spark):
    expected = brute_force_triplets(EDGE_CASE_VECTORS, 1)
    assert expected
    assert_same_rows(
        mine_negatives(
            embeddings(spark, EDGE_CASE_VECTORS, clashing=True), F.lit(True)
        ),
        expected,
    )


def test_multi_sequence_yields_each_pair_once_by_descending_sum():
    first = [9.0, 4.0, 4.0, -1.0]
    second = [5.0, 2.5, 0.0]
    visited = list(multi_sequence(first, second))
    assert [total for total, _, _ in visited] == sorted(
        map(sum, product(first, second)), reverse=True
    )
    assert sorted((i, j) for _, i, j in visited) == list(product(range(4), range(3)))


def test_score_bounds_are_valid_and_prune_most_rows_and_shards(spark, settings):
    settings(SHARD_VECTORS.key, 400)
    index = build_test_index(spark, generate_clustered_vectors(3, 20_000, 16, 0.05))
    rows = index.rows.toArrow()
    directory = index.directory
    vectors = as_matrix(rows["vector"], directory.length)
    shards = rows["shard"].to_numpy()
    assert len(rows) == 20_000 and np.bincount(shards).max() < 500
    for query in vectors[::4000]:
        scores, (lower_bounds, upper_bounds) = vectors @ query, directory.shard_bounds(
            query
        )
        assert (lower_bounds[shards] <= scores).all() and (
            scores <= upper_bounds[shards]
        ).all()
        threshold = int(np.sort(scores)[-10])
        assert (upper_bounds >= threshold).mean() < 0.3
        assert sum(
            map(
                len, _ShardSearcher(rows, directory)._visit(query, [threshold], [2**62])
            )
        ) < 0.2 * len(rows)


def test_rejects_request_for_zero_negatives(spark):
    with pytest.raises(ValueError, match="At least one"):
        mine_negatives(embeddings(spark, []), F.lit(True), negatives=0)
