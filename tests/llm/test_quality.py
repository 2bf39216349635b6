import random
import unicodedata
from collections import Counter
from itertools import groupby, pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_match_sql,
    documents,
    generate_text,
    load_sample_documents,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples
from turnout.llm import jobs, jobs_sql, quality
from turnout.sources.tables import InputError, Inputs
from turnout.workspace import create_small_dataframe

CLEAN_TEXT = generate_text(1, 100)

# Synthetic texts, each designed to fail one quality rule.
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{CLEAN_TEXT} {generate_text(1, 30)}",
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": "".join(
        f"{generate_text(i, 9)}\nmenu\nhome\n" for i in range(12)
    ),
    "odd_word_length": " ".join(
        generate_text(i, 8).replace(" ", "") for i in range(30)
    ),
    "few_letters": " ".join(str(1000 + 37 * i) for i in range(40)),
    "shouting": CLEAN_TEXT.upper(),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "blocked_words": f"Grawlix! {CLEAN_TEXT} grawlix",
}


def reference_quality_metrics(text: str | None, blocklist: set[str]) -> tuple:
    """Compute the quality metrics and failed-rule bitmask for one text in plain Python."""
    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    category_counts = Counter(map(unicodedata.category, text))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_words, n_chars, n_symbols = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
    )
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_duplicate_lines = len(lines) - len(set(lines))
    n_adjacent_repeats = sum(a == b for a, b in pairwise(words))
    n_letters = sum(
        count for category, count in category_counts.items() if category[0] in "LM"
    )
    n_blocked_words = sum(
        "".join(run) in blocklist for _, run in groupby(text.lower(), str.isalpha)
    )
    failures = [
        n_words < 20,
        10 * n_repeated_words > 3 * n_words,
        5 * n_symbols > n_words,
        2 * n_duplicate_lines > len(lines),
        not 2 * n_words <= n_chars <= 15 * n_words,
        5 * n_letters < 2 * n_chars,
        2 * category_counts["Lu"] > n_letters,
        10 * n_adjacent_repeats > 3 * n_words,
        n_blocked_words >= 2 and 100 * n_blocked_words >= n_words,
    ]
    bitmask = sum(failed << bit for bit, failed in enumerate(failures))
    return (
        n_words,
        n_chars,
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        len(lines),
        category_counts["Lu"],
        n_adjacent_repeats,
        n_blocked_words,
        n_letters,
        bitmask,
    )


def test_metrics_match_reference_on_sample_corpus(spark, sample_dir):
    docs = jobs.read_corpus(spark, sample_dir)
    blocklist_df = jobs.blocked_words(docs, sample_dir)
    blocklist = {row.word for row in blocklist_df.collect()}
    expected = [
        (doc_id, *reference_quality_metrics(text, blocklist))
        for doc_id, text in load_sample_documents(sample_dir)
    ]
    assert blocklist
    assert_same_rows(quality.evaluate_rules(docs, blocklist_df), expected)


def test_each_rule_flags_only_its_failing_text(spark):
    docs = documents(
        spark, list(enumerate([CLEAN_TEXT, *FAILING_TEXT_BY_RULE.values()]))
    )
    verdicts_df = quality.apply_policy(
        quality.evaluate_rules(docs, ["grawlix"])
    ).orderBy("doc_id")
    expected = [
        (0, True, ()),
        *[(1 << bit, False, (name,)) for bit, name in enumerate(quality.RULES)],
    ]
    assert (
        collect_tuples(verdicts_df.select("failed_rules", "kept", "reasons"))
        == expected
    )


def test_verdicts_match_sql_and_labels_on_sample_corpus(spark, sample_dir):
    verdicts_df = jobs.quality_verdicts(spark, sample_dir)
    docs = jobs.read_corpus(spark, sample_dir)
    assert_columns_match_sql(verdicts_df, jobs_sql.QUALITY_MEASUREMENTS, documents=docs)
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        jobs.read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = {
        row[:2]: row[2]
        for row in collect_tuples(
            labelled_df.groupBy("quality", "toxic").agg(F.expr("avg(int(kept))"))
        )
    }
    assert (
        pass_rates[1, 0] > 0.99
        and pass_rates[0, 0] < 0.01
        and pass_rates[0, 1] < 0.01
        and pass_rates[1, 1] < 0.5
    )


def test_metrics_match_sql_on_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        " ".join(rng.choices("aab", k=size)) for size in range(60)
    ]
    docs = documents(spark, list(enumerate(texts)), clashing=True)
    metrics_df = quality.evaluate_rules(docs).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps()
    )
    assert_columns_match_sql(
        metrics_df,
        jobs_sql.QUALITY_MEASUREMENTS,
        documents=docs.select("doc_id", "text"),
    )


def test_filter_by_policy_preserves_schema_and_tokenizes_once(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    filtered_df = quality.filter_by_policy(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert [row.doc_id for row in filtered_df.orderBy("doc_id").collect()] == [
        None,
        None,
        6,
        7,
        7,
        8,
        9,
        9,
    ]
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count(r"x0D]+, 0)")
        == 1
    )


def test_computes_ablations_from_stored_metrics(spark):
    metrics_df = create_small_dataframe(
        spark,
        [(0, 50), (1, 5), (1, 7), (3, 9), (4, 100)],
        "failed_rules long, n_words long",
    )
    ablations = {
        row[:2]: row[2:]
        for row in collect_tuples(quality.compute_ablations(metrics_df))
    }
    assert ablations[1, "too_short"] == (2, 3, 2, 12, 0)
    assert ablations[1, "repeated_passages"] == (2, 1, 0, 0, 1)
    assert ablations[2, "symbols"] == (1, 1, 1, 100, 0)
    assert ablations[3, "shouting"] == (1, 0, 0, 0, None)


def test_reapplies_policies_to_published_metrics_without_source_text(spark, tmp_path):
    documents(
        spark, list(enumerate([CLEAN_TEXT, FAILING_TEXT_BY_RULE["shouting"], None]))
    ).write.parquet(f"{tmp_path}/documents")
    metrics_dir = f"{tmp_path}/out"
    jobs.quality_verdicts(spark, str(tmp_path), metrics_dir)
    assert collect_tuples(
        jobs.policy_verdicts(spark, metrics_dir).filter("kept").select("doc_id")
    ) == [(0,)]
    expected_v1 = [(0, 1, True, ()), (1, 1, True, ()), (2, 1, False, ("too_short",))]
    assert (
        collect_tuples(
            jobs.policy_verdicts(spark, metrics_dir, version=1).orderBy("doc_id")
        )
        == expected_v1
    )
    ablations_df = jobs.quality_ablations(spark, metrics_dir).filter(
        "rule = 'shouting'"
    )
    assert_same_rows(
        ablations_df.select("policy", "regained_words"), [(2, 100), (3, 100)]
    )
    with pytest.raises(InputError, match="no policy 99"):
        jobs.policy_verdicts(spark, metrics_dir, version=99)


def test_mistyped_labels_path_raises_instead_of_disabling_blocklist(spark, tmp_path):
    with pytest.raises(InputError, match="table labels is missing"):
        jobs.blocked_words(
            documents(spark, []), Inputs(str(tmp_path), labels=f"{tmp_path}/lables")
        )


@pytest.mark.parametrize("labelled", [True, False])
def test_learns_blocked_words_from_distinct_texts_not_duplicates(spark, labelled):
    texts = [
        f"{generate_text(i, 30)} grawlix {generate_text(-i - 99, 30)}"
        for i in range(10)
    ] + [CLEAN_TEXT] * 10
    texts += [generate_text(i, 300) for i in range(200, 260)]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(len(texts))] + [
        (None, 1),
        (3, None),
    ]
    labels_df = create_small_dataframe(
        spark, labels * labelled, "doc_id long, toxic int"
    )
    blocklist_df = quality.learn_blocked_words(
        documents(spark, list(enumerate(texts))), labels_df
    )
    assert collect_tuples(blocklist_df) == [("grawlix",)] * labelled


def test_large_blocklist_is_not_truncated(spark):
    words = [
        "zz" + "".join(letters) for letters in product("abcdefghijklmn", repeat=3)
    ][:2500]
    texts = [f"{i} {' '.join(words)} {i}" for i in range(8)]
    labels_df = create_small_dataframe(
        spark, [(doc_id, 1) for doc_id in range(8)], "doc_id long, toxic int"
    )
    blocklist_df = quality.learn_blocked_words(
        documents(spark, list(enumerate(texts))), labels_df
    )
    rows = [
        *EDGE_CASE_ROWS,
        (20, texts[0]),
        (20, texts[0]),
        (21, f"{CLEAN_TEXT} {words[-1].upper()}, {words[-1]}"),
    ]
    metrics_df = quality.evaluate_rules(
        documents(spark, rows, clashing=True), blocklist_df
    )
    assert_same_rows(
        metrics_df,
        [
            (doc_id, *reference_quality_metrics(text, set(words)))
            for doc_id, text in rows
        ],
    )
    assert metrics_df.agg(F.max("n_blocked_words")).first()[0] == 2500
