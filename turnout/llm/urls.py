"""Allow or block URLs by pattern rules, using an inverted index to avoid testing every rule against every URL.

Each rule lists the literal tokens that a matching URL must contain, and is indexed under the one that is least
frequent among the URLs. Joining on a URL's tokens yields a few candidate rules, and only their regular expressions
are evaluated. Rules are stored in a DataFrame, so the list can be arbitrarily large.

A token is a maximal run of letters and digits. A pattern such as ``casino`` may match inside a longer run, so it
also lists *fragments*: character n-grams of its literal text, prefixed with ``*``. URL n-grams are generated
only for the lengths that the rules use.
"""

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.rows import (
    ascii_lower,
    pack_passthrough_columns,
    repartition_small_input,
    materialize_to_storage,
    unpack_passthrough_columns,
    text_or_empty,
)
from turnout.operators.joins import join_lookup, salted_join
from turnout.workspace import create_small_dataframe

RULE_SCHEMA = (
    "rule string, kind string, action string, regex string, tokens array<string>"
)

_TOKEN_PATTERN = "[a-z0-9]+"
_FRAGMENT_LENGTHS = (1, 2, 3, 4, 6, 8)
_WILDCARDS = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\z)"}


class Rule(NamedTuple):
    """A URL rule. ``regex`` is searched for in the host, path and query. Every match must contain all ``tokens``."""

    rule: str
    kind: str
    action: str
    regex: str
    tokens: list[str]


def site_rule(action: str, host: str, path: str = "") -> Rule:
    """Build a rule that matches a host and all its subdomains when the URL path starts with ``path``."""
    host = _lower(host)
    regex = rf"\A(?:[^/?]*\.)?{re.escape(host)}(?![^/?]){re.escape(path)}"
    return Rule(
        host + path, "site", action, regex, _extract_whole_tokens(f"^{host}^{path}")
    )


def pattern_rule(action: str, pattern: str) -> Rule:
    """Build an unanchored, case-insensitive rule. ``*`` matches any text, and ``^`` a separator or either end."""
    regex = "".join(
        _WILDCARDS.get(character) or re.escape(character)
        for character in pattern.strip("*")
    )
    return Rule(
        pattern,
        "pattern",
        action,
        f"(?is){regex}",
        _extract_whole_tokens(pattern) + _extract_fragments(pattern),
    )


def build_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    return create_small_dataframe(spark, list(map(_validate_rule, rules)), RULE_SCHEMA)


def compile_rules(raw_rules_df: DataFrame) -> DataFrame:
    """Compile a rule table from any number of rows with the columns kind (site or pattern), action and rule.

    A site rule is a host with an optional path prefix, such as ``example.com/de/``. Null or blank rules are
    skipped because they would match every URL. An unknown kind or action fails the job.
    """

    def compile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrow_type = pa.struct(
            {name: pa.string() for name in Rule._fields}
            | {"tokens": pa.list_(pa.string())}
        )
        for batch in batches:
            yield pa.RecordBatch.from_struct_array(
                pa.array(
                    [_compile_rule(**row) for row in batch.to_pylist()], arrow_type
                )
            )

    rule = F.btrim(text_or_empty("rule"), F.lit(string.whitespace)).alias("rule")
    return repartition_small_input(
        raw_rules_df.select("kind", "action", rule).filter("rule != ''")
    ).mapInArrow(compile_partition, RULE_SCHEMA)


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, keep: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Return one row per input row with ``keep``, host, path, the applied rule and its kind, and verdict.

    Site rules take precedence over patterns, then longer rules, then block rules. URLs that match no rule are
    allowed. The host follows the first ``://``, includes the port, and has A-Z lower-cased. A null URL, or
    one without ``://``, has an empty host and path. URLs are never truncated. Duplicate rows get the same
    verdict, and duplicate rules count once. Empty input returns no rows, and an output column replaces a
    ``keep`` column of the same name.
    """
    url = text_or_empty("url")
    host = ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))
    parsed_df = pages_df.select(
        pack_passthrough_columns(keep),
        host.alias("host"),
        F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
        F.concat(host, F.regexp_extract(url, "://[^/?#]*([^#]*)", 1)).alias("address"),
    )
    candidates_df = find_candidate_rules(parsed_df.select("address"), rules_df)
    precedence = F.struct(F.col("kind") == "site", F.length("rule"), "action", "rule")
    best_match_df = (
        candidates_df.filter(F.regexp_instr("address", "regex") > 0)
        .groupBy("address")
        .agg(F.max_by(F.struct("rule", "kind", "action"), precedence).alias("winner"))
    )
    joined_df = salted_join(
        parsed_df, materialize_to_storage(best_match_df).hint("merge"), ["address"]
    )
    verdict = F.coalesce("winner.action", F.lit("allow")).alias("verdict")
    return unpack_passthrough_columns(
        joined_df.select("row", "host", "path", "winner.rule", "winner.kind", verdict)
    )


def find_candidate_rules(addresses_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each ``address`` to the rules indexed under its tokens. Only rules with no literal text always join."""

    def build_postings(rule_tokens_df: DataFrame) -> DataFrame:
        fragment_lengths = (
            rule_tokens_df.filter("token LIKE '*%'")
            .agg(F.collect_set(F.length("token") - 1))
            .first()[0]
        )
        return addresses_df.select(
            "address",
            F.explode(_tokenise_url("address", sorted(fragment_lengths))).alias(
                "token"
            ),
        )

    rules_df = materialize_to_storage(rules_df)
    index_df = materialize_to_storage(
        index_rules(
            rules_df,
            build_postings(rules_df.select(F.explode("tokens").alias("token"))),
        )
    )
    return join_lookup(build_postings(index_df), index_df, ["token"], "inner")


def index_rules(rules_df: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Index each rule under its token with the fewest postings, or under the empty token if it has no tokens."""
    rule_cols = ["rule", "kind", "action", "regex"]
    rule_tokens_df = rules_df.select(
        *rule_cols, F.explode_outer("tokens").alias("token")
    ).fillna({"token": ""})
    distinct_tokens_df = materialize_to_storage(
        rule_tokens_df.select("token").distinct()
    )
    token_counts_df = (
        join_lookup(postings_df, distinct_tokens_df, ["token"], "left_semi")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)),
        F.col("token").startswith("*"),
        -F.length("token"),
        "token",
    )
    joined_df = join_lookup(
        rule_tokens_df, materialize_to_storage(token_counts_df), ["token"]
    )
    return joined_df.groupBy(*rule_cols).agg(F.min_by("token", sort_key).alias("token"))


def _compile_rule(kind: str, action: str, rule: str) -> Rule:
    if kind not in ("site", "pattern"):
        raise ValueError(
            f"The rule {rule!r} must be a site or a pattern, not {kind!r}."
        )
    host, slash, path = rule.partition("/")
    return _validate_rule(
        site_rule(action, host, slash + path)
        if kind == "site"
        else pattern_rule(action, rule)
    )


def _validate_rule(rule: Rule) -> Rule:
    if rule.action not in ("allow", "block"):
        raise ValueError(
            f"The rule {rule.rule!r} must allow or block, not {rule.action!r}."
        )
    return rule


def _tokenise_url(address_col: str, fragment_lengths: Sequence[int]) -> Column:
    """Return the distinct tokens and fragments, plus the empty token, which joins to rules with no literal text."""
    text = ascii_lower(F.col(address_col))
    ngram_arrays = [
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"))
        for length in fragment_lengths
    ]
    fragments = [
        F.transform(ngrams, lambda ngram: F.concat(F.lit("*"), ngram))
        for ngrams in ngram_arrays
    ]
    return F.array_distinct(
        F.concat(
            F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0),
            F.array(F.lit("")),
            *fragments,
        )
    )


def _extract_fragments(pattern: str) -> list[str]:
    """Return the longest fragments of each literal segment, or none if whole tokens already cover the pattern."""
    if (
        len(_extract_whole_tokens(pattern))
        == len(re.findall(_TOKEN_PATTERN, _lower(pattern)))
        > 0
        and pattern.isascii()
    ):
        return []
    fragments = []
    for literal in re.findall(r"[^*^]+", _lower(pattern)):
        length = max(length for length in _FRAGMENT_LENGTHS if length <= len(literal))
        fragments += [
            f"*{literal[start : start + length]}"
            for start in range(len(literal) - length + 1)
        ]
    return list(dict.fromkeys(fragments))


def _extract_whole_tokens(pattern: str) -> list[str]:
    """Return tokens delimited on both sides. Those next to ``*`` or an unanchored end could be part of a longer token."""
    return re.findall(f"(?<=[^a-z0-9*]){_TOKEN_PATTERN}(?=[^a-z0-9*])", _lower(pattern))


def _lower(text: str) -> str:
    return text.encode().lower().decode()
