"""Rule-based text quality filtering: metrics are computed once, and policies are bitmasks over the rule results.

Changing a policy or measuring a rule's impact never rescans the text. All logic uses Spark SQL expressions,
and computing the metrics requires no shuffle unless the blocklist is large. The rules are designed for prose
with space-separated words.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.rows import (
    WORD_PATTERN,
    pack_passthrough_columns,
    with_row_id,
    repartition_small_input,
    materialize_to_storage,
    unpack_passthrough_columns,
    text_or_empty,
)
from turnout.operators.joins import join_lookup
from turnout.settings import Setting

MIN_WORDS = 20
REPEAT_WINDOW = 8

# Blocklist tables with up to this many words are inlined into the query plan as literals. Larger ones are joined.
MAX_INLINE_WORDS = Setting("spark.turnout.llm.listedWords", 2_000)

# A sequence of words, or a materialized table with a ``word`` column.
Words = Sequence[str] | DataFrame

# Failure condition for each rule. A rule's position is its bit in persisted results, so append new rules at the end.
RULES = {
    "too_short": f"n_words < {MIN_WORDS}",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "shouting": "2 * n_capitals > n_letters",
    "stuttering": "100 * n_stutters > 30 * n_words",
    "blocked_words": "n_blocked_words >= 2 AND 100 * n_blocked_words >= n_words",
}


class Policy(NamedTuple):
    """The rules a document must pass. Published versions are immutable; add a new version to make changes."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(name) for name in set(self.rules))

    def keeps(self) -> Column:
        return F.col("failed_rules").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(1, ("too_short", "repeated_passages"))
FORM_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
        "stuttering",
    ),
)
CURRENT_POLICY = Policy(3, (*FORM_POLICY.rules, "blocked_words"))
POLICIES = (BASE_POLICY, FORM_POLICY, CURRENT_POLICY)


def evaluate_rules(
    docs: DataFrame, blocked_words: Words = (), keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep``, the metrics used by ``RULES`` and the failed_rules bitmask for each input row.

    n_repeat_words counts words covered by an 8-gram that repeats within the text, n_dup_lines counts non-blank
    lines that duplicate an earlier line, and n_stutters counts words identical to the preceding word.
    Null text is treated as empty and fails too_short. Texts are processed in full, in O(n log n) time. Rows are
    evaluated independently, so ids may be null or duplicated. Empty input returns no rows. Result columns
    overwrite ``keep`` columns with the same name.
    """
    return unpack_passthrough_columns(_compute_rule_metrics(docs, blocked_words, keep))


def apply_policy(rule_results: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the columns kept, reasons (the names of the policy's failed rules) and policy (its version)."""
    failure_exprs = [F.when(~Policy(0, (name,)).keeps(), name) for name in policy.rules]
    reasons = F.array_compact(F.array(*failure_exprs)).cast("array<string>")
    return rule_results.withColumns(
        {"kept": policy.keeps(), "reasons": reasons, "policy": F.lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, blocked_words: Words = (), policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Return the documents that pass the policy, preserving all columns."""
    return (
        _compute_rule_metrics(docs, blocked_words, docs.columns)
        .filter(policy.keeps())
        .select("row.*")
    )


def compute_ablations(
    rule_results: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count kept documents, rule failures, and what removing the rule would recover.

    always_with is the bitmask of other rules that fail whenever this one does, making it redundant.
    Empty input returns no rows.
    """
    ablations = [
        F.named_struct(
            *map(
                F.lit,
                (
                    "policy",
                    policy.version,
                    "mask",
                    policy.mask,
                    "rule",
                    name,
                    "bit",
                    1 << bit_idx,
                ),
            )
        )
        for policy in policies
        for bit_idx, name in enumerate(RULES)
        if name in policy.rules
    ]
    counts_by_mask = rule_results.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    return (
        counts_by_mask.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            F.expr("sum(if(failed_rules & mask = 0, documents, 0)) AS kept_documents"),
            F.expr(
                "sum(if(failed_rules & bit != 0, documents, 0)) AS failed_documents"
            ),
            F.expr(
                "sum(if(failed_rules & mask = bit, documents, 0)) AS regained_documents"
            ),
            F.expr("sum(if(failed_rules & mask = bit, words, 0)) AS regained_words"),
            F.expr(
                "bit_and(if(failed_rules & bit != 0, failed_rules & mask & ~bit, NULL)) AS always_with"
            ),
        )
    )


def learn_blocked_words(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> DataFrame:
    """Return a materialized table of each ``word`` found in toxic documents but rarely in other labelled ones.

    The blocklist is fitted on up to ``max_documents`` labelled rows, sampled by doc_id hash. Documents with the
    same prefix or suffix count once, so words from one heavily duplicated text are not mistaken for abuse.
    Unlabelled rows are ignored, and the result is empty if there are no labels.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sample = materialize_to_storage(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    texts = join_lookup(
        repartition_small_input(docs.select("doc_id", text_or_empty().alias("text"))),
        sample,
        ["doc_id"],
        "inner",
    )
    fingerprints = {
        "opening": F.expr("xxhash64(left(text, 40))"),
        "closing": F.expr("xxhash64(right(text, 40))"),
    }
    doc_words = _add_columns_without_inlining(texts, **fingerprints).select(
        "toxic", *fingerprints, F.explode(F.array_distinct(_spellings())).alias("word")
    )
    # Setting one bit per hash approximates small distinct counts, which is enough for the threshold.
    distinct_estimates = [
        F.expr(f"bit_count(bit_or(if(toxic, shiftleft(1L, int({name} & 63)), 0)))")
        for name in fingerprints
    ]
    word_stats = doc_words.groupBy("word").agg(
        F.count_if("toxic").alias("in_toxic"),
        F.count_if(~F.col("toxic")).alias("in_others"),
        F.least(*distinct_estimates).alias("variety"),
    )
    return materialize_to_storage(
        word_stats.filter("variety >= 4 AND in_toxic >= 5 * in_others").select("word")
    )


def _spellings() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)


def _add_columns_without_inlining(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so the optimizer cannot inline them into filters and array lambdas."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
        ),
    )


def _with_blocked_words(
    docs: DataFrame, blocked_words: Words, keep: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a DataFrame with row and text columns, and an expression for each document's blocked word count."""
    if isinstance(blocked_words, DataFrame):
        blocklist_df = blocked_words.selectExpr("lower(word) AS word").dropna()
        inline_limit = MAX_INLINE_WORDS.value(docs.sparkSession)
        blocked_words = [row.word for row in blocklist_df.head(inline_limit + 1)]
        if len(blocked_words) > inline_limit:
            rows = with_row_id(docs, keep)
            tokens = rows.select("row_id", F.explode(_spellings()).alias("word"))
            blocked_counts = materialize_to_storage(
                join_lookup(tokens, blocklist_df, ["word"], "semi")
                .groupBy("row_id")
                .count()
            )
            return join_lookup(
                repartition_small_input(rows), blocked_counts, ["row_id"]
            ), F.coalesce("count", F.lit(0))
    blocklist = [word.lower() for word in blocked_words]
    count_expr = (
        F.size(F.filter(_spellings(), lambda word: word.isin(blocklist)))
        if blocklist
        else F.lit(0)
    )
    return (
        repartition_small_input(
            docs.select(pack_passthrough_columns(keep), text_or_empty().alias("text"))
        ),
        count_expr,
    )


def _compute_rule_metrics(
    docs: DataFrame, blocked_words: Words, keep: Sequence[str]
) -> DataFrame:
    texts, n_blocked_words = _with_blocked_words(docs, blocked_words, keep)
    tokenized = _add_columns_without_inlining(
        texts,
        words=F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    metric_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(
            f"aggregate(transform(repeats, (at, k) -> least({REPEAT_WINDOW}, get(repeats, k + 1) - at)),"
            " 0, (total, covered) -> total + covered)"
        ),
        "n_lines": F.size("lines"),
        "n_other": F.regexp_count("text", F.lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_stutters": F.expr(
            "size(filter(words, (word, k) -> word = get(words, k - 1)))"
        ),
        "n_blocked_words": n_blocked_words,
    }
    metrics = _add_columns_without_inlining(
        _with_repeats(tokenized),
        **{name: expr.cast("long") for name, expr in metric_exprs.items()},
    )
    metrics = metrics.select(
        "row", *metric_exprs, F.expr("word_chars - n_other AS n_letters")
    ).drop("n_other")
    bitmask_expr = " | ".join(
        f"if({condition}, {1 << bit_idx}L, 0L)"
        for bit_idx, condition in enumerate(RULES.values())
    )
    return metrics.withColumn("failed_rules", F.expr(bitmask_expr))


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start positions of n-grams that occur more than once.

    A hash check rules out duplicates for most texts, so only the remaining texts need their n-grams sorted.
    """
    num_ngrams = f"size(words) - {REPEAT_WINDOW - 1}"
    ngram = f"slice(words, at, {REPEAT_WINDOW})"
    hashes = f"transform(sequence(1, {num_ngrams}), at -> xxhash64({ngram}))"
    ngrams = f"transform(sequence(1, {num_ngrams}), at -> named_struct('words', concat_ws(' ', {ngram}), 'at', at))"
    has_duplicate_hashes = (
        f"{num_ngrams} > 1 AND size(array_distinct({hashes})) < {num_ngrams}"
    )
    df = _add_columns_without_inlining(
        df, windows=F.expr(f"if({has_duplicate_hashes}, sort_array({ngrams}), array())")
    )
    is_duplicate = "(one, k) -> one.words IN (get(windows, k - 1).words, get(windows, k + 1).words)"
    return _add_columns_without_inlining(
        df,
        repeats=F.expr(
            f"sort_array(transform(filter(windows, {is_duplicate}), one -> one.at))"
        ),
    )
