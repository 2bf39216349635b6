import hashlib
import random
from bisect import bisect_left
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings as search_settings, strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Rows,
    documents,
    generate_text,
    load_sample_documents,
)
from tests.support import assert_same_rows, collect_tuples
from turnout.llm import jobs
from turnout.llm.exchange import FAN_OUT
from turnout.llm.repeats import BUCKET_SEGMENTS, remove_repeats, without_repeats
from turnout.llm.rows import with_content_row_id
from turnout.llm.suffix_sort import compute_suffix_ranks

RUNS = st.lists(st.tuples(st.binary(max_size=3), st.integers(1, 40)), max_size=8)


def brute_force_remove_repeats(rows: Rows, min_length: int = 50) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - min_length + 1):
            first_doc_ids.setdefault(text[start : start + min_length], doc_id)
    result = []
    for doc_id, text in texts:
        removal_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + min_length]] < doc_id
            ):
                removal_mask[start : start + min_length] = True
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if removed
        ]
        remaining = np.frombuffer(text, np.uint8)[~removal_mask].tobytes()
        result.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], remaining)
        )
    return result


def generate_overlapping_texts(seed: int) -> Rows:
    """Generate documents from overlapping substrings, some periodic, with lengths around the repeat threshold."""
    rng = random.Random(seed)
    sources = [
        generate_text(seed, 150),
        "ab" * 200,
        "a" * 300,
        "\x00" * 200,
        "".join(rng.choices("aé", k=400)),
    ]

    def sample_substring() -> str:
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([1, 20, 48, 49, 50, 51, 80, 200])]

    return [
        (
            rng.randrange(-50, 500),
            "".join(sample_substring() for _ in range(rng.randint(0, 6))),
        )
        for _ in range(150)
    ]


@search_settings(deadline=None, max_examples=200)
@given(RUNS, st.integers(0, 120), st.integers(1, 3))
def test_suffix_ranks_match_sorted_order(runs, depth, n_buckets):
    text = b"".join(chunk * count for chunk, count in runs) * 2
    starts = np.arange(len(text))
    suffixes = [
        (start % n_buckets, text[start : start + depth]) for start in range(len(text))
    ]
    padded = np.frombuffer(text + bytes(8), np.uint8)
    ranks = compute_suffix_ranks(
        padded, starts, np.minimum(starts + depth, len(text)), starts % n_buckets
    )
    sorted_suffixes = sorted(suffixes)
    assert ranks.tolist() == [
        bisect_left(sorted_suffixes, suffix) for suffix in suffixes
    ]


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_remove_repeats(
            load_sample_documents(sample_dir)
        )
    ]
    assert_same_rows(jobs.repeated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize("length, passes", [(50, 2), (20, 1), (77, 3)])
def test_matches_brute_force_on_overlapping_and_periodic_substrings(
    spark, length, passes
):
    rows = generate_overlapping_texts(length)
    assert_same_rows(
        remove_repeats(documents(spark, rows), length, passes=passes),
        brute_force_remove_repeats(rows, length),
    )


def test_matches_brute_force_on_edge_cases(spark):
    assert_same_rows(
        remove_repeats(documents(spark, EDGE_CASE_ROWS, clashing=True)),
        brute_force_remove_repeats(EDGE_CASE_ROWS),
    )


def test_heavily_duplicated_row_is_searched_once(spark, as_if_huge):
    other_rows = [
        *generate_overlapping_texts(3),
        (-99, generate_text(1, 30)),
        (None, generate_text(1, 30)),
        (None, generate_text(1, 30)),
        (7, generate_text(2, 30)),
    ]
    rows = other_rows + [(7, f"{generate_text(2, 30)} {generate_text(1, 30)}")] * 77
    flagged_df = with_content_row_id(documents(spark, rows), ["doc_id"])
    assert_same_rows(
        flagged_df.filter("is_first").select("doc_id", "text"), list(set(rows))
    )
    assert_same_rows(
        remove_repeats(documents(spark, rows)), brute_force_remove_repeats(rows)
    )


def test_matches_brute_force_with_boilerplate_small_buckets_and_multi_stage_shuffle(
    spark, settings
):
    settings(BUCKET_SEGMENTS.key, 16)
    settings(FAN_OUT.key, 4)
    phrase = "a phrase that stands in nearly every text"
    rows = generate_overlapping_texts(1) + [
        (1000 + n, f"{generate_text(n % 40, 4)} {phrase} {generate_text(n % 7, 4)}")
        for n in range(120)
    ]
    assert_same_rows(
        remove_repeats(documents(spark, rows)), brute_force_remove_repeats(rows)
    )


def test_repeat_removal_preserves_schema_and_utf8_boundaries(spark):
    passage = "p" * 30 + "q" * 30
    # The two accented letters share their first UTF-8 byte, so the repeated span ends mid-character.
    docs = documents(
        spark,
        [(1, f"{passage}é"), (2, f"own {passage}è end"), (3, passage), (4, None)],
        clashing=True,
    )
    cleaned_df = without_repeats(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert sorted(
        collect_tuples(cleaned_df.select("doc_id", "text", "n_chars", "spans"))
    ) == [
        (1, f"{passage}é", 61, "mine"),
        (2, "own  end", 8, "mine"),
        (4, None, None, "mine"),
    ]
