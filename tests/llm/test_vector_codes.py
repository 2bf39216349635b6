import math
from collections import Counter
from hashlib import sha256
from unittest.mock import patch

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
from tests.support import assert_same_rows, collect_tuples
from turnout.llm import jobs, vector_codes
from turnout.llm.vector_codes import (
    Codebooks,
    compress,
    decompress,
    encode,
    nearest_entries,
    update_assignments,
)
from turnout.sinks.tables import open_table
from turnout.sources.tables import InputError


def reference_lloyd(
    rows: Rows, n_subspaces: int = 16, n_centroids: int = 64, n_iterations: int = 2
) -> tuple[list[tuple], list]:
    """Run brute-force k-means in each subspace and return (id, label, code, error) rows and the codebooks."""
    scaled_rows = [
        (id_, [math.floor(256 * x) for x in vector], label)
        for id_, vector, label in rows
        if is_finite_vector(vector)
    ]
    scaled_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = -(-max(len(vector) for _, vector, _ in scaled_rows) // n_subspaces)
    codebooks, subspace_assignments = [], []
    for subspace in range(n_subspaces):
        subvectors = [
            padded(vector, n_subspaces * width)[
                subspace * width : (subspace + 1) * width
            ]
            for _, vector, _ in scaled_rows
        ]
        codebook = subvectors[:n_centroids]
        for iteration in range(n_iterations + 1):
            distances = (
                ((np.array(subvectors)[:, None] - np.array(codebook)) ** 2)
                .sum(axis=2)
                .tolist()
            )
            nearest = [(row.index(min(row)), min(row)) for row in distances]
            for centroid_id in range(len(codebook) if iteration < n_iterations else 0):
                if members := [
                    subvector
                    for subvector, (assigned_id, _) in zip(subvectors, nearest)
                    if assigned_id == centroid_id
                ]:
                    codebook[centroid_id] = [
                        sum(values) // len(members) for values in zip(*members)
                    ]
        codebooks.append(codebook)
        subspace_assignments.append(nearest)
    encoded_rows = [
        (
            id_,
            label,
            bytes(centroid_id for centroid_id, _ in assignments),
            sum(distance for _, distance in assignments),
        )
        for (id_, _, label), assignments in zip(scaled_rows, zip(*subspace_assignments))
    ]
    return encoded_rows, codebooks


def test_codes_and_reconstruction_errors_match_reference_on_sample_vectors(
    spark, sample_dir, tmp_path
):
    expected_codes, expected_codebooks = reference_lloyd(
        load_sample_vectors(sample_dir)
    )
    error_by_label = Counter()
    for _, label, _, error in expected_codes:
        error_by_label[label] += error
    digest = sha256(
        ",".join(
            str(x)
            for codebook in expected_codebooks
            for centroid in codebook
            for x in centroid
        ).encode()
    ).hexdigest()
    expected = [
        (id_, code.hex(), error, error_by_label[label], digest)
        for id_, label, code, error in expected_codes
    ]
    assert_same_rows(
        jobs.compressed_vectors(spark, sample_dir, str(tmp_path)), expected
    )

    codebooks = Codebooks.from_table(open_table(spark, f"{tmp_path}/vector_codebooks"))
    reconstructed = dict(
        collect_tuples(
            decompress(open_table(spark, f"{tmp_path}/vector_codes"), codebooks)
        )
    )
    errors = {id_: error for id_, _, _, error in expected_codes}
    for id_, vector, _ in load_sample_vectors(sample_dir):
        assert (
            sum(
                (math.floor(256 * x) - math.floor(256 * y)) ** 2
                for x, y in zip(vector, reconstructed[id_])
            )
            == errors[id_]
        )


@pytest.mark.parametrize("rounds", [0, 2, 5])
def test_matches_reference_with_ties_and_converged_centroids(spark, rounds):
    coarse_vectors = np.random.default_rng(0).integers(-4, 5, (400, 6)) / 256
    rows = [(id_, vector, 0) for id_, vector in enumerate(coarse_vectors.tolist())]
    expected_codes, expected_codebooks = reference_lloyd(rows, 3, 20, rounds)
    codes_df, codebooks = compress(
        embeddings(spark, rows[::-1]), 3, 20, rounds, keep=["vec_id", "label"]
    )
    assert codebooks.entries.tolist() == expected_codebooks
    assert_same_rows(codes_df, expected_codes)


def test_points_with_unchanged_centroid_scan_only_moved_centroids_and_break_ties_by_lowest_index():
    points = np.array([[4], [8], [20]])
    codebook = np.array([[2], [6], [10], [30]])
    assignments = np.array([1, 1, 2])
    distances = np.array([4, 4, 1])
    with patch.object(
        vector_codes, "nearest_entries", wraps=nearest_entries
    ) as nearest_spy:
        update_assignments(
            points,
            codebook,
            np.array([True, False, True, False]),
            assignments,
            distances,
        )
    assert [
        (len(call.args[0]), len(call.args[1])) for call in nearest_spy.call_args_list
    ] == [(2, 2), (1, 4)]
    assert (assignments.tolist(), distances.tolist()) == ([0, 1, 2], [4, 4, 100])


@pytest.mark.parametrize("entries", [3, 64])
def test_matches_reference_on_edge_cases(spark, entries):
    expected_codes, expected_codebooks = reference_lloyd(EDGE_CASE_VECTORS, 3, entries)
    codes_df, codebooks = compress(
        embeddings(spark, EDGE_CASE_VECTORS, clashing=True),
        3,
        entries,
        keep=["vec_id", "label", "code"],
    )
    assert codebooks.entries.tolist() == expected_codebooks
    assert_same_rows(codes_df, expected_codes)


def test_label_error_aggregation_handles_null_and_skewed_labels(
    spark, tmp_path, as_if_huge
):
    rows = [
        (id_, vector, [None, 1, id_][id_ % 3])
        for id_, vector, _ in generate_clustered_vectors(1, 150, 150, 0, length=32)
    ]
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings")
    errors = {id_: error for id_, _, _, error in reference_lloyd(rows)[0]}
    expected = [
        (
            id_,
            sum(
                errors[other_id]
                for other_id, _, other_label in rows
                if other_label == label
            ),
        )
        for id_, _, label in rows
    ]
    assert_same_rows(
        jobs.compressed_vectors(spark, str(tmp_path)).select("vec_id", "label_error"),
        expected,
    )


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(InputError, match="smaller scale"):
        compress(embeddings(spark, [(1, [1e30, 0.0], 1)]))


def test_encoding_with_published_codebooks_reproduces_training_codes(
    spark, sample_dir, tmp_path
):
    trained_df = jobs.compressed_vectors(spark, sample_dir, str(tmp_path))
    encoded_df = jobs.encoded_vectors(spark, sample_dir, f"{tmp_path}/vector_codebooks")
    assert_same_rows(
        encoded_df.selectExpr("vec_id", "lower(hex(code))", "error"),
        trained_df.select("vec_id", "code", "error"),
    )


def test_encode_handles_edge_cases_and_rejects_oversized_vectors(spark):
    codebooks = Codebooks(np.array([[[0], [2]], [[0], [4]]]), scale=1)
    rows = [
        (1, [1.0, 3.0], 0),
        (1, [1.0, 3.0], 0),
        (None, [5.0], 0),
        (2, None, 0),
        (3, [float("nan"), 0.0], 0),
    ]
    expected = [(1, b"\0\1", 2), (1, b"\0\1", 2), (None, b"\1\0", 9)]
    assert_same_rows(
        encode(embeddings(spark, rows, clashing=True), codebooks), expected
    )
    assert encode(embeddings(spark, []), codebooks).isEmpty()
    with pytest.raises(InputError, match="3 components"):
        encode(embeddings(spark, [(1, [1.0, 2.0, 3.0], 0)]), codebooks)
