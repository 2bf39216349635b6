import math

import numpy as np
import pytest

from tests.llm.embeddings import (
    EDGE_CASE_VECTORS,
    Rows,
    generate_clustered_vectors,
    embeddings,
    is_finite_vector,
    padded,
    load_sample_vectors,
)
from tests.support import assert_same_rows, collect_tuples, written_frames
from turnout.llm import jobs
from turnout.llm.near_vectors import CHUNK_VECTORS, find_near_duplicate_vectors
from turnout.llm.stable_hashing import Hashing, normalize_vectors

HIGH_RECALL = 1 - 1e-9


def brute_force_near_duplicates(rows: Rows, min_cosine: float = 0.98) -> list[tuple]:
    dim = max(len(vector or []) for _, vector, _ in rows)
    vectors = np.array(
        [
            padded(vector if is_finite_vector(vector) else [], dim)
            for _, vector, _ in rows
        ],
        float,
    )
    norms = np.linalg.norm(vectors, axis=1)
    labels = np.array([label for *_, label in rows], float)
    adjacency = (vectors @ vectors.T >= min_cosine * np.outer(norms, norms)) & (
        np.outer(norms, norms) > 0
    )
    adjacency &= (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    components = np.arange(len(rows))
    while (
        components
        != (
            next_components := np.where(adjacency, components, components[:, None]).min(
                axis=1
            )
        )
    ).any():
        components = next_components
    results = []
    for row_index, (id_, _, _) in enumerate(rows):
        member_ids = [
            rows[member_index][0]
            for member_index in np.flatnonzero(components == components[row_index])
        ]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        results.append((id_, int(adjacency[row_index].sum()), min_id, id_ == min_id))
    return results


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    assert_same_rows(
        jobs.near_duplicate_embeddings(spark, sample_dir),
        brute_force_near_duplicates(load_sample_vectors(sample_dir)),
    )


def test_recall_for_pairs_near_similarity_threshold(spark):
    rows = generate_clustered_vectors(1, 3000, 150, 0.14, length=64)
    expected = brute_force_near_duplicates(rows)
    actual = sorted(
        collect_tuples(find_near_duplicate_vectors(embeddings(spark, rows)))
    )
    assert all(
        row[1] <= expected_row[1] and row[2] >= expected_row[2]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual) >= 0.99 * sum(row[1] for row in expected) > 5000
    )


@pytest.mark.parametrize("peers", [10, 10**6, 10**10])
def test_lsh_meets_target_recall_at_every_scale(peers):
    rng = np.random.default_rng(0)
    hashing = Hashing.fitted(64, peers, 0.98, 0.95)
    queries, noise = normalize_vectors(rng.normal(size=(2000, 64))), rng.normal(
        size=(2000, 64)
    )
    orthogonal = normalize_vectors(
        noise - queries * (queries * noise).sum(axis=1, keepdims=True)
    )
    near = 0.98 * queries + math.sqrt(1 - 0.98**2) * orthogonal
    queries, near, far = (
        hashing.buckets(unit_vectors, np.zeros(2000, np.int64))
        for unit_vectors in (queries, near, orthogonal)
    )
    assert (queries == near).any(axis=1).mean() > 0.93
    assert (queries == far).mean() <= 0.05 / peers


@pytest.mark.parametrize("chunk", [12, 60])
def test_skewed_buckets_with_dense_clusters_outliers_and_duplicates(
    spark, settings, as_if_huge, chunk
):
    settings(CHUNK_VECTORS.key, chunk)
    rows = generate_clustered_vectors(
        2, 300, 2, 0.11, labels=1
    ) + generate_clustered_vectors(3, 200, 60, 0.13)
    rows += [rows[0]] * 250
    rows = [(vec_id, vector, label) for vec_id, (_, vector, label) in enumerate(rows)]
    assert_same_rows(
        find_near_duplicate_vectors(embeddings(spark, rows), recall=HIGH_RECALL),
        brute_force_near_duplicates(rows),
    )


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark, settings):
    settings(CHUNK_VECTORS.key, 50)
    with written_frames() as written_dfs:
        result_df = find_near_duplicate_vectors(
            embeddings(spark, generate_clustered_vectors(4, 5000, 1, 0.01, labels=1))
        )
    assert_same_rows(
        result_df, [(vec_id, 4999, 0, vec_id == 0) for vec_id in range(5000)]
    )
    (tiles_df,) = (df for df in written_dfs if "tile" in df.columns)
    assert tiles_df.count() < 1000


def test_transitive_matches_form_one_connected_component(spark):
    rows = [
        (99 - step, [math.cos(0.15 * step), math.sin(0.15 * step)], step % 2)
        for step in range(20)
    ]
    result_df = find_near_duplicate_vectors(
        embeddings(spark, rows), within=None, recall=HIGH_RECALL
    )
    assert_same_rows(
        result_df,
        [(id_, 1 if id_ in (80, 99) else 2, 80, id_ == 80) for id_, _, _ in rows],
    )


def test_matches_brute_force_on_edge_case_rows(spark):
    result_df = find_near_duplicate_vectors(
        embeddings(spark, EDGE_CASE_VECTORS, clashing=True),
        keep=["vec_id", "kept", "block"],
    )
    assert_same_rows(
        result_df,
        [
            (id_, 0, *rest)
            for id_, *rest in brute_force_near_duplicates(EDGE_CASE_VECTORS)
        ],
    )
