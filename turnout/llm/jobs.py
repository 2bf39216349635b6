"""Jobs that run the corpus operators on a data directory with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm import (
    bpe,
    chat,
    decontamination,
    language_model,
    near_vectors,
    negatives,
    quality,
    repeats,
    sharding,
    simhash,
    training_order,
    urls,
    vector_codes,
)
from turnout.llm.rows import materialize_to_storage
from turnout.llm.tables import has_table, read_corpus
from turnout.operators.joins import join_lookup
from turnout.sinks.tables import open_table, publish_table
from turnout.sources.tables import InputError
from turnout.workspace import resolve_output_path

# Site rules as (action, host, path). These take precedence over URL patterns.
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# URL patterns for gambling, pornography, online pharmacies, advertising, spam and non-prose pages.
BLOCKED_PATTERNS = (
    *("^casino^", "^bets^", "^betting^", "^poker^"),
    *("^adult^", "^porn^", "^xxx^"),
    *("^pills^", "^viagra^"),
    *("^ads.", "^adserver^", "^spam^"),
    *(
        "/wp-admin/",
        "/wp-login.php^",
        "/cart/*/checkout^",
        "^sessionid=",
        ".exe^",
        ".apk^",
    ),
)


def blocked_words(docs: DataFrame, data_dir: str) -> quality.Words:
    """Learn a blocklist of words that indicate abuse from the labels table. Empty if the table is missing."""
    if not has_table(docs.sparkSession, data_dir, "labels"):
        return []
    return quality.learn_blocked_words(
        docs, read_corpus(docs.sparkSession, data_dir, "labels")
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the documents as token shards in a shuffled training order and return each sequence's location."""
    path = resolve_output_path(spark, output_dir, "training_shards")
    vocabulary = bpe.load_vocabulary(tokenizer)
    return training_order.write_training_order(
        read_corpus(spark, data_dir), path, vocabulary, key, sequence_length
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each document's quality metrics and failed rules, and report whether it passes the current policy."""
    docs = read_corpus(spark, data_dir)
    metrics = publish_table(
        quality.evaluate_rules(docs, blocked_words(docs, data_dir)),
        output_dir,
        "quality_ledger",
    )
    verdicts = quality.apply_policy(metrics).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps()
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return verdicts.select(
        *leading_cols, *[name for name in verdicts.columns if name not in leading_cols]
    )


def policy_verdicts(
    spark: SparkSession, data_dir: str, version: int = quality.CURRENT_POLICY.version
) -> DataFrame:
    """Evaluate the documents against the given policy version. Skips reading text if quality_ledger exists."""
    policies = {policy.version: policy for policy in quality.POLICIES}
    if version not in policies:
        raise InputError(
            f"There is no policy {version}; the versions are {', '.join(map(str, policies))}."
        )
    verdicts = quality.apply_policy(
        _compute_quality_metrics(spark, data_dir), policies[version]
    )
    return verdicts.select("doc_id", "policy", "kept", "reasons")


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for every policy, what each rule rejects and what removing that rule would recover.

    Skips reading text if quality_ledger exists.
    """
    return quality.compute_ablations(_compute_quality_metrics(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL, and report the site rule or pattern that applied.

    The url_rules table, if present, replaces the built-in rules.
    """
    verdicts = urls.classify_urls(
        read_corpus(spark, data_dir, "pages"), _build_url_rules(spark, data_dir)
    )
    site_expr = "if(kind = 'site', rule, NULL) AS rule"
    pattern_expr = "if(kind = 'pattern', rule, NULL) AS pattern"
    return verdicts.selectExpr(
        "page_id", "host", "path", site_expr, "verdict", pattern_expr
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, match_bytes: int = repeats.MATCH_BYTES
) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the remaining text."""
    deduplicated = repeats.remove_repeats(read_corpus(spark, data_dir), match_bytes)
    removal_stats = [
        "n_bytes - octet_length(remainder) AS n_removed",
        "bigint(size(spans)) AS n_spans",
    ]
    return deduplicated.selectExpr(
        "doc_id", "n_bytes", *removal_stats, "sha2(remainder, 256) AS kept_sha256"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        read_corpus(spark, data_dir), max_distance=max_distance
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for some word substitutions."""
    return decontamination.flag_contaminated(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn, with the preceding turns as context."""
    return chat.expand_examples(read_corpus(spark, data_dir, "conversations")).filter(
        "trainable"
    )


def chat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation and compute digests of the turns and trainable text parsed back from it."""
    return chat.audit_formatting(read_corpus(spark, data_dir, "conversations"))


def token_ids(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode every document as a list of token ids."""
    return bpe.encode(read_corpus(spark, data_dir), bpe.load_vocabulary(tokenizer))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the ids and decoded text."""
    return bpe.encode(
        read_corpus(spark, data_dir), bpe.load_vocabulary(tokenizer), verify=True
    ).drop("token_ids")


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Score every document with an n-gram model trained on 80% of the corpus, holding out the rest."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False)
    )
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", held_out.alias("held_out")
    )
    model = language_model.train(docs.filter("NOT held_out"), order)
    scored = language_model.score(docs, model, keep=["doc_id", "held_out"])
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def trained_language_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, order: int = 3
) -> DataFrame:
    """Train an n-gram model on all documents, publish it as language_model and report its size."""
    model = language_model.train(read_corpus(spark, data_dir), order)
    language_model.publish_model(
        model, resolve_output_path(spark, output_dir, "language_model")
    )
    model_stats = [
        f"{order} AS order",
        f"{model.tokens}L AS tokens",
        f"{model.distinct_words}L AS distinct_words",
    ]
    return model.shards.selectExpr(
        *model_stats, "8 * coalesce(sum(size), 0) AS filter_bytes"
    )


def document_perplexities(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score every document with a published model, defaulting to language_model in the input directory."""
    model = language_model.load_model(spark, model_path or f"{data_dir}/language_model")
    scored = language_model.score(read_corpus(spark, data_dir), model)
    return scored.selectExpr(
        "doc_id", "n_tokens", "score", "pow(10, -score / n_tokens) AS perplexity"
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, by language, source and length."""
    assignments = sharding.assign_shards(read_corpus(spark, data_dir), shards)
    # Only byte balance is guaranteed. Adding a shard would change the partitioning tree, so grown_shard is null.
    strategy_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return assignments.selectExpr(
        "doc_id", "size", "text_crc32", strategy_expr, "shard", "slot", grown_shard_expr
    )


def sharded_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_bytes: int = 1024**3,
) -> DataFrame:
    """Write shards of roughly the target size, one directory each, and report their document counts and sizes."""
    path = resolve_output_path(spark, output_dir, "sharded_documents")
    sharded_docs = sharding.write_shards(
        read_corpus(spark, data_dir), path, target_bytes=target_bytes
    )
    return sharded_docs.groupBy("shard").agg(
        F.count("*").alias("documents"), F.sum("size").alias("size")
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, min_cosine: float = near_vectors.MIN_COSINE
) -> DataFrame:
    """Return each vector's near-duplicate count within its label and the first vector in its group."""
    return near_vectors.find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), min_cosine
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine training triplets from all vectors, for anchors whose vec_id is a multiple of ``anchor_every``."""
    return negatives.mine_negatives(
        read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % anchor_every == 0
    )


def compressed_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rounds: int = 2
) -> DataFrame:
    """Publish 16-byte vector codes and their codebooks, and report the quantization error per vector and label."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    codes, codebooks = vector_codes.compress(
        embeddings, rounds=rounds, keep=["vec_id", "label"]
    )
    if output_dir:
        metadata = {"codebooks_sha256": codebooks.digest()}
        publish_table(
            codebooks.as_table(spark), output_dir, "vector_codebooks", metadata
        )
        publish_table(codes, output_dir, "vector_codes", metadata)
    # Wrap the label in a struct to make the join null-safe.
    labelled = codes.withColumn("label", F.struct("label"))
    label_errors = materialize_to_storage(
        labelled.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    )
    output_exprs = [
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.digest()}' AS codebooks_sha256",
    ]
    return join_lookup(labelled, label_errors, ["label"]).selectExpr(
        "vec_id", *output_exprs
    )


def encoded_vectors(
    spark: SparkSession, data_dir: str, codebooks_path: str | None = None
) -> DataFrame:
    """Compress vectors with published codebooks, defaulting to vector_codebooks in the input directory."""
    codebooks = vector_codes.Codebooks.from_table(
        open_table(spark, codebooks_path or f"{data_dir}/vector_codebooks")
    )
    return vector_codes.encode(
        read_corpus(spark, data_dir, "embeddings"), codebooks, keep=["vec_id", "label"]
    )


def _compute_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    if has_table(spark, data_dir, "quality_ledger"):
        return read_corpus(spark, data_dir, "quality_ledger")
    docs = read_corpus(spark, data_dir)
    return materialize_to_storage(
        quality.evaluate_rules(docs, blocked_words(docs, data_dir))
    )


def _build_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    if has_table(spark, data_dir, "url_rules"):
        return urls.compile_rules(read_corpus(spark, data_dir, "url_rules"))
    patterns = [urls.pattern_rule("block", pattern) for pattern in BLOCKED_PATTERNS]
    return urls.build_rule_table(
        spark, [*(urls.site_rule(*rule) for rule in SITE_RULES), *patterns]
    )
