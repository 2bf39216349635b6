import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Rows,
    ascii_lower,
    assert_columns_match_sql,
    documents,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples
from turnout.llm import bloom, jobs, jobs_sql, language_model
from turnout.llm.exchange import FAN_OUT
from turnout.sources.tables import InputError, Inputs
from turnout.workspace import temporary_stages


def generate_markov_texts(seed: int, num_docs: int) -> Rows:
    """Generate texts from a second-order Markov chain with two possible next words per state."""
    rng, rows = random.Random(seed), []
    for doc_id in range(num_docs):
        words = [rng.randrange(12), rng.randrange(12)]
        for _ in range(60):
            words.append((words[-2] * 5 + words[-1] + rng.randrange(2)) % 12)
        rows.append((doc_id, " ".join(f"w{word}" for word in words)))
    return rows


def exact_scores(training_rows: Rows, rows: Rows) -> list[float]:
    """Score rows with a dict-based reference model that has quantized counts but no Bloom filter false positives."""

    def iter_ngrams(text: str | None):
        tokens = ["", *split_words(ascii_lower(text)), ""]
        for end in range(2, len(tokens) + 1):
            yield [
                tuple(tokens[end - order : end]) for order in (1, 2, 3) if order <= end
            ]

    def quantize(count: int) -> float:
        return bloom.LEVEL_COUNTS[bloom.quantize_counts(count)]

    counts = Counter(
        ngram
        for _, text in training_rows
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    )
    discounted_totals = Counter()
    type_counts = Counter()
    for ngram, count in counts.items():
        discounted_totals[ngram[:-1]] += count - 1
        type_counts[ngram[:-1]] += 1

    def compute_probability(ngrams: list[tuple]) -> float:
        prob = (quantize(counts[ngrams[0]]) + 0.5) / (
            discounted_totals[()] + 1.5 * type_counts[()] + 0.5
        )
        for ngram in (ngram for ngram in ngrams[1:] if discounted_totals[ngram[:-1]]):
            weight = quantize(type_counts[ngram[:-1]])
            prob = (quantize(counts[ngram] - 1) + weight * prob) / (
                quantize(discounted_totals[ngram[:-1]]) + weight
            )
        return prob

    return [
        sum(math.log10(compute_probability(ngrams)) for ngrams in iter_ngrams(text))
        for _, text in rows
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 60_000, np.uint64)
    counts = rng.zipf(1.5, 60_000) - 1
    cells = bloom.build_shard(keys, [counts])
    level_errors = bloom.read_levels(
        cells, np.array([0, len(cells)]), keys, 0
    ) - bloom.quantize_counts(counts)
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.02
    assert np.allclose(
        bloom.LEVEL_COUNTS[bloom.quantize_counts(counts)], counts, rtol=0.2
    )


def test_scores_approximate_reference_and_predict_held_out_text(spark):
    training_rows = generate_markov_texts(1, 200)
    held_out_rows = generate_markov_texts(2, 30)
    reversed_rows = [
        (100 + doc_id, " ".join(text.split()[::-1])) for doc_id, text in held_out_rows
    ]
    model = language_model.train(documents(spark, training_rows))
    scored_rows = (
        language_model.score(documents(spark, held_out_rows + reversed_rows), model)
        .orderBy("doc_id")
        .collect()
    )
    scores = np.array([row.score for row in scored_rows])
    expected = np.array(exact_scores(training_rows, held_out_rows + reversed_rows))
    assert np.abs(scores / expected - 1).mean() < 0.02
    assert all(row.score > row.base_score / 2 for row in scored_rows[:30])
    assert scores[:30].min() > scores[30:].max()


def test_unigram_columns_match_sql_on_sample_data(spark, sample_dir):
    scored_df = jobs.language_model_scores(spark, sample_dir)
    assert_columns_match_sql(
        scored_df,
        jobs_sql.UNIGRAM_SCORES,
        documents=jobs.read_corpus(spark, sample_dir),
    )
    assert (
        scored_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score) AND max(score) < 0")
        .first()[0]
    )


def test_edge_case_scores_are_unchanged_without_broadcast(spark, settings, request):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    baseline = collect_tuples(
        language_model.score(docs, language_model.train(docs.filter("doc_id != 9")))
    )
    assert sorted(row[1] for row in baseline) == sorted(
        len(split_words(text)) + 1 for _, text in EDGE_CASE_ROWS
    )
    expected = exact_scores(
        [row for row in EDGE_CASE_ROWS if row[0] not in (9, None)], EDGE_CASE_ROWS
    )
    assert sum(row[4] for row in baseline) == pytest.approx(sum(expected), rel=0.01)

    request.getfixturevalue("as_if_huge")
    settings(language_model.FILTER_BROADCAST_BYTES.key, 0)
    settings(language_model.COMMON_WORDS.key, 20)
    settings(FAN_OUT.key, 8)
    assert_same_rows(
        language_model.score(docs, language_model.train(docs.filter("doc_id != 9"))),
        baseline,
    )


def test_job_scores_are_unchanged_when_filter_exceeds_broadcast_threshold(
    spark, data_root, settings
):
    data_dir = str(data_root / "sf0.001")
    baseline = collect_tuples(jobs.language_model_scores(spark, data_dir))
    settings(language_model.FILTER_BROADCAST_BYTES.key, 0)
    assert_same_rows(jobs.language_model_scores(spark, data_dir), baseline)


def test_published_model_scores_another_corpus(spark, tmp_path):
    training_df = documents(spark, generate_markov_texts(1, 50))
    crawl_df = documents(spark, [*generate_markov_texts(2, 5), (None, None)])
    training_df.write.parquet(f"{tmp_path}/documents")
    crawl_df.write.parquet(f"{tmp_path}/crawl")
    inputs = Inputs(str(tmp_path), documents=f"{tmp_path}/crawl")
    with pytest.raises(InputError, match="No language model"):
        jobs.document_perplexities(spark, inputs)

    with temporary_stages():
        assert jobs.trained_language_model(spark, str(tmp_path), str(tmp_path)).first()[
            :3
        ] == (3, 50 * 63, 13)
    scored_rows = language_model.score(
        crawl_df, language_model.train(training_df)
    ).collect()
    expected = [
        (row.doc_id, row.n_tokens, row.score, 10 ** (-row.score / row.n_tokens))
        for row in scored_rows
    ]
    assert_same_rows(jobs.document_perplexities(spark, inputs), expected)


def test_model_trained_on_empty_corpus_scores_zero(spark):
    scored_df = language_model.score(
        documents(spark, [(1, "two words")]), language_model.train(documents(spark, []))
    )
    assert collect_tuples(scored_df) == [(1, 3, 0, 0.0, 0.0)]
