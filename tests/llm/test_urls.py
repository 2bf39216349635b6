"""Tests for URL filtering. All URLs in this module are synthetic."""

import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import assert_columns_match_sql, add_conflicting_columns
from tests.support import assert_same_rows, collect_tuples
from turnout.llm import jobs, jobs_sql
from turnout.llm.urls import (
    find_candidate_rules,
    compile_rules,
    index_rules,
    classify_urls,
    pattern_rule,
    build_rule_table,
    site_rule,
)
from turnout.workspace import create_small_dataframe

RULE_LIST_SCHEMA = "kind string, action string, rule string"

CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?a=/en/", "example.net", "", None, "allow"),
    (
        "HTTP://WWW.É.Example.NET/en/1#x",
        "www.É.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net:80/x", "example.net:80", "/x", None, "allow"),
    (
        "http://a.test/example.net/?u=http://b.net/",
        "a.test",
        "/example.net/",
        None,
        "allow",
    ),
    ("http://casino.example.org/fr/", "casino.example.org", "/fr/", "org/fr/", "allow"),
    ("http://a.test/x?game=CASINO", "a.test", "/x", "^casino^", "block"),
    ("http://a.test/casinos#casino", "a.test", "/casinos", None, "allow"),
    (
        "http://a.net/\n" + "x." * 50_000,
        "a.net",
        "/\n" + "x." * 50_000,
        "net/",
        "block",
    ),
]


def pages(spark, rows):
    return create_small_dataframe(spark, list(rows), "page_id long, url string")


@pytest.mark.parametrize("large", [False, True])
def test_classify_urls_returns_host_path_and_matched_rule(spark, request, large):
    if large:
        request.getfixturevalue("as_if_huge")
    rules_df = build_rule_table(
        spark,
        [
            *(site_rule(*rule) for rule in jobs.SITE_RULES),
            pattern_rule("block", "^casino^"),
        ]
        * 2,
    )
    rows = [*enumerate(CASES), (3, CASES[3]), (None, CASES[3])]
    verdicts_df = classify_urls(
        add_conflicting_columns(
            pages(spark, [(page_id, case[0]) for page_id, case in rows])
        ),
        rules_df,
    )
    assert_same_rows(
        verdicts_df.drop("kind"), [(page_id, *case[1:]) for page_id, case in rows]
    )


def test_indexed_lookup_matches_cross_join(spark):
    rng = random.Random(1)
    fragments = ["ad", "Ads", "x", "1", "/", ".", "-"]
    pages_df = pages(
        spark,
        [
            (page_id, "http://h/" + "".join(rng.choices(fragments, k=8)))
            for page_id in range(300)
        ],
    )
    patterns = {
        "".join(rng.choices([*fragments, "*", "^", "^"], k=rng.randint(4, 6)))
        for _ in range(300)
    }
    rules_df = build_rule_table(
        spark,
        [
            pattern_rule(rng.choice(["allow", "block"]), pattern)
            for pattern in sorted(patterns)
        ],
    )
    matches_by_page = (
        pages_df.crossJoin(rules_df)
        .filter("rlike(substr(url, 8), regex)")
        .groupBy("page_id")
    )
    expected_df = matches_by_page.agg(
        F.expr("max_by(rule, struct(length(rule), action, rule))")
    )
    assert expected_df.count() > 100
    assert_same_rows(
        classify_urls(pages_df, rules_df).select("page_id", "rule").dropna(),
        expected_df,
    )


def test_indexes_each_rule_by_its_rarest_complete_token(spark):
    postings_df = create_small_dataframe(
        spark, [("example",)] * 3 + [("net",)] * 2 + [("en",)] * 4, "token string"
    )
    rules = [site_rule("allow", "example.net", "/en/ne")]
    rules += [pattern_rule("block", pattern) for pattern in ("/en/rare/*", "ad", "^^")]
    indexed_df = index_rules(build_rule_table(spark, rules), postings_df).select(
        "rule", "token"
    )
    assert dict(collect_tuples(indexed_df)) == {
        "example.net/en/ne": "net",
        "/en/rare/*": "rare",
        "ad": "*ad",
        "^^": "",
    }


def test_unanchored_patterns_yield_few_false_positive_candidates(spark):
    rng = random.Random(2)
    names = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(5, 9)))
        for _ in range(15_000)
    ]
    patterns = [
        rng.choice(["{}", "{}.net", ".{}", "/www.{}", "{}*.exe"]).format(name)
        for name in names[:10_000]
    ]
    addresses = [
        f"h.test/www.{rng.choice(names)}.net/x{rng.choice(names)}.exe"
        for _ in range(1_000)
    ]
    literals = [pattern.removesuffix("*.exe") for pattern in patterns]
    matches = {
        (address, rule)
        for address in addresses
        for rule, literal in zip(patterns, literals)
        if literal in address
    }
    rules_df = build_rule_table(
        spark, [pattern_rule("block", pattern) for pattern in patterns]
    )
    candidates_df = find_candidate_rules(
        create_small_dataframe(
            spark, [(address,) for address in addresses], "address string"
        ),
        rules_df,
    )
    candidates = collect_tuples(candidates_df.select("address", "rule"))
    assert matches <= set(candidates) and 500 < len(candidates) < 1.5 * len(matches)


def test_loads_large_custom_rule_list_from_input_directory(spark, tmp_path):
    host_rules_df = spark.range(20_000).selectExpr(
        "'site' AS kind", "'block' AS action", "concat('H', id, '.test') AS rule"
    )
    extra_rules = [("site", "allow", " h7.test/open/\n"), ("pattern", "block", "^ad^")]
    extra_rules += [("pattern", "block", " "), (None, None, None)]
    host_rules_df.union(
        create_small_dataframe(spark, extra_rules, RULE_LIST_SCHEMA)
    ).write.parquet(f"{tmp_path}/url_rules")
    urls = [
        "http://www.h7.test/",
        "http://h7.test/open/ad",
        "http://h20000.test/ad/",
        "http://casino.net/",
    ]
    pages(spark, enumerate(urls)).write.parquet(f"{tmp_path}/pages")
    expected = [
        (0, "h7.test", "block", None),
        (1, "h7.test/open/", "allow", None),
        (2, None, "block", "^ad^"),
    ]
    verdicts_df = jobs.url_verdicts(spark, str(tmp_path)).drop("host", "path")
    assert_same_rows(verdicts_df, [*expected, (3, None, "allow", None)])


@pytest.mark.parametrize("row", [("site", None, "a.test"), ("host", "block", "a.test")])
def test_rejects_rule_with_unknown_kind_or_action(spark, row):
    with pytest.raises(PythonException, match="The rule 'a.test' must"):
        compile_rules(create_small_dataframe(spark, [row], RULE_LIST_SCHEMA)).collect()


def test_empty_rule_table_allows_all_urls(spark):
    verdicts_df = classify_urls(
        pages(spark, [(1, "http://a.net/")]), build_rule_table(spark, [])
    )
    assert collect_tuples(verdicts_df) == [(1, "a.net", "/", None, None, "allow")]


def test_verdicts_match_sql_on_sample_pages(spark, sample_dir):
    pages_df = jobs.read_corpus(spark, sample_dir, "pages")
    assert_columns_match_sql(
        jobs.url_verdicts(spark, sample_dir), jobs_sql.URL_SITE_RULES, pages=pages_df
    )
