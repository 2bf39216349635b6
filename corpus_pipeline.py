"""Corpus pipeline: quality filtering, near-duplicate removal, passage deduplication, decontamination, BPE encoding.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of auxiliary tables. All
stages but the last preserve the document schema. Every stage processes texts of any length without truncation,
returns empty output for empty input, and passes extra columns through unchanged regardless of their names.

Decontamination runs after the two deduplication stages, so they must not leave the only copy of a clean text in a
contaminated document that will be dropped later. Both therefore rank contaminated documents last.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from turnout.cli import main
from turnout.llm import bpe, decontamination, quality, repeats, simhash
from turnout.llm.jobs import blocked_words
from turnout.llm.rows import lean_writes, materialize_to_storage
from turnout.llm.tables import read_corpus
from turnout.sinks.tables import publish_table
from turnout.sources.tables import InputError
from turnout.workspace import temporary_stages


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the current quality policy. Null and empty texts are dropped; duplicate rows get the same verdict."""
    return quality.filter_by_policy(docs, blocked_words(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, ranking uncontaminated rows first, then by doc_id (nulls last) and fingerprint.

    Null and empty texts form a single group. Exact duplicates of a row also share a group.
    """
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    return decontamination.deduplicate_preferring_clean(
        docs, benchmark, simhash.without_near_duplicates
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop trimmed documents that are too short or contaminated.

    Null and empty texts are kept. Rows with equal or null doc_id are not deduplicated against each other.
    """
    remove_repeats = partial(repeats.without_repeats, min_words=quality.MIN_WORDS)
    return decontamination.deduplicate_preferring_clean(
        docs, read_corpus(spark, sf_dir, "benchmark"), remove_repeats
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose own text overlaps the benchmark, regardless of doc_id. Null and empty texts are kept."""
    return decontamination.remove_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each text and verify the round trip. Null text yields no tokens. Only doc_id is passed through."""
    return bpe.encode(docs, bpe.load_vocabulary(), verify=True)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenise),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each result as Parquet in shared storage.

    If ``output_dir`` is set, each result is published there under its stage name for downstream jobs. An
    interrupted run can then be resumed by setting ``after`` to the last published stage.
    """
    stage_names = [name for name, _ in STAGES]
    if after and not (output_dir and after in stage_names[:-1]):
        raise InputError(
            f"To go on with a run, name its output folder and one of {', '.join(stage_names[:-1])}."
        )
    docs = read_corpus(spark, sf_dir, path=f"{output_dir}/{after}" if after else None)
    for name, stage in STAGES[stage_names.index(after) + 1 if after else 0 :]:
        if output_dir:
            with temporary_stages(), lean_writes(spark):
                docs = publish_table(stage(spark, docs, sf_dir), output_dir, name)
        else:
            docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    sys.exit(main(catalogue={"run": run}))
