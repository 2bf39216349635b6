import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Rows,
    ascii_lower,
    documents,
    generate_text,
    load_sample_documents,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples
from turnout.llm import jobs, simhash
from turnout.workspace import create_small_dataframe


def reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_components(nodes: list, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in component_by_node[b]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return set(component_by_node.values())


def group_by_hamming_distance(
    fingerprints: list[int], max_distance: int
) -> set[frozenset]:
    return find_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def brute_force_near_duplicates(rows: Rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    expected = []
    for group in group_by_hamming_distance(
        list({value for _, value in fingerprints}), 4
    ):
        members = [row for row in fingerprints if row[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members]
    return expected


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    assert_same_rows(
        jobs.near_duplicates(spark, sample_dir).drop("is_first"),
        brute_force_near_duplicates(load_sample_documents(sample_dir)),
    )


def test_matches_brute_force_on_edge_cases(spark, as_if_huge):
    grouped = collect_tuples(
        simhash.find_near_duplicate_groups(
            documents(spark, EDGE_CASE_ROWS, clashing=True)
        )
    )
    assert_same_rows(
        [row[:3] for row in grouped], brute_force_near_duplicates(EDGE_CASE_ROWS)
    )
    assert sorted(row[1] for row in grouped if row[3]) == sorted(
        {row[1] for row in grouped}
    )


def test_fingerprint_matches_reference_when_shingles_exceed_batch_size():
    text = generate_text(1, 140_000)
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    "distance, task_postings", [(4, 250_000), (4, 150), (0, 150), (7, 250_000)]
)
def test_connected_components_match_brute_force(
    spark, settings, distance, task_postings
):
    settings(simhash.TASK_POSTINGS.key, task_postings)
    rng = random.Random(distance)

    def flip_random_bits(value: int, n_flips: int, bits: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bits), n_flips))

    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(400):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints), distance + rng.randint(0, 1))
        )
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(1, 7)) for _ in range(400)
    ]
    fingerprints += [
        flip_random_bits(fingerprints[1], rng.randint(3, 12), bits=28)
        for _ in range(300)
    ]
    fingerprints = list({value - 2**63 for value in fingerprints})

    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    assert find_components(
        fingerprints,
        collect_tuples(simhash.link_fingerprints(fingerprints_df, distance)),
    ) == group_by_hamming_distance(fingerprints, distance)


@pytest.mark.parametrize("distance", [2, 4])
def test_large_table_uses_two_byte_shuffle_key(spark, settings, distance):
    settings(simhash.TASK_POSTINGS.key, 3)
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    fingerprints += [
        value
        ^ sum(1 << 8 * byte for byte in rng.sample(range(8), distance + value % 2))
        for value in fingerprints
    ]
    fingerprints = [value - 2**63 for value in fingerprints]
    edges_df = simhash.link_fingerprints(
        create_small_dataframe(
            spark, [(value,) for value in fingerprints], "fingerprint long"
        ),
        distance,
    )
    assert str(0xFFFF) in edges_df._jdf.queryExecution().analyzed().toString()
    assert find_components(
        fingerprints, collect_tuples(edges_df)
    ) == group_by_hamming_distance(fingerprints, distance)


def test_edge_count_is_bounded_for_dense_near_duplicate_cluster(spark):
    cluster = [(1 << a | 1 << b,) for a in range(60) for b in range(a)]
    assert simhash.link_fingerprints(
        create_small_dataframe(spark, cluster, "fingerprint long")
    ).count() <= 5 * len(cluster)


def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_text(1, 2000)
    docs = documents(
        spark,
        [
            (3, text),
            (2, f"{text} more"),
            (2, f"{text} more"),
            (None, text),
            (9, "other"),
        ],
        True,
    )
    deduplicated_df = simhash.without_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(collect_tuples(deduplicated_df.select("doc_id", "fingerprint"))) == [
        (2, "mine"),
        (9, "mine"),
    ]
