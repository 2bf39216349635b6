"""Shared helpers for preparing operator inputs and outputs.

An operator returns the input columns named in its ``keep`` argument, followed by its output columns. During
processing, these passthrough columns are packed into a struct called ``row``, so their names cannot collide
with intermediate columns. An output column replaces a passthrough column of the same name.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.llm.arrays import BATCH_BYTES, split_batches
from turnout.operators.joins import join_lookup
from turnout.workspace import requires_shuffle, materialize, spread

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * BATCH_BYTES),
}


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def pack_passthrough_columns(keep: Sequence[str]) -> Column:
    return F.struct(*map(column, keep)).alias("row")


def unpack_passthrough_columns(df: DataFrame) -> DataFrame:
    """Select the passthrough columns from the ``row`` struct, followed by the operator's output columns."""
    output_cols = [name for name in df.columns if name != "row"]
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(
        *[F.col("row").getField(name).alias(name) for name in passthrough_cols],
        *output_cols,
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to give every core a file split."""
    return spread(df, megabytes_per_core=4)


@contextmanager
def lean_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batch size and clean up shuffle files as soon as each write finishes."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_SETTINGS}
    try:
        for key, value in _LOW_FOOTPRINT_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def materialize_to_storage(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialize ``df`` to shared storage so that its upstream shuffle files can be released."""
    with lean_writes(df.sparkSession):
        return materialize(df, compression)


def with_row_id(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the columns row, doc_id, text (never null) and a unique row_id.

    Uses doc_id as the row_id if all doc_ids are non-null and unique. Otherwise IDs are generated and
    materialized, so that a task retry cannot change them.
    """
    df = _normalize_documents(docs, keep)
    if _has_unique_ids(df):
        return df.withColumn("row_id", F.col("doc_id"))
    return materialize_to_storage(
        df.withColumn("row_id", F.monotonically_increasing_id())
    )


def with_content_row_id(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Like ``with_row_id``, but duplicates on (doc_id, text) share a row_id, and is_first flags one of them."""
    df = _normalize_documents(docs, keep)
    if _has_unique_ids(df):
        return df.withColumns({"row_id": F.col("doc_id"), "is_first": F.lit(True)})
    digest = F.expr("unhex(sha2(coalesce(string(doc_id), '') || ' ' || text, 256))")
    df = materialize_to_storage(
        df.withColumns({"number": F.monotonically_increasing_id(), "digest": digest})
    )
    digest_stats = df.groupBy("digest").agg(
        F.min("number").alias("first"), F.count("*").alias("copies")
    )
    first_id = F.coalesce("first", "number")
    flagged_df = join_lookup(
        df, materialize_to_storage(digest_stats.filter("copies > 1")), ["digest"]
    ).select(
        "row",
        "doc_id",
        "text",
        first_id.alias("row_id"),
        (first_id == F.col("number")).alias("is_first"),
    )
    return (
        materialize_to_storage(flagged_df)
        if requires_shuffle(flagged_df)
        else flagged_df
    )


def _normalize_documents(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    return docs.select(
        pack_passthrough_columns(keep),
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
    )


def _has_unique_ids(df: DataFrame) -> bool:
    return df.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]


def compute_text_metrics(
    df: DataFrame,
    metrics_fn: Callable[[pa.Array], dict],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns that ``metrics_fn`` computes from each batch of texts, passed as bytes."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            yield pa.record_batch(
                {field.name: batch[field.name] for field in passthrough_fields}
                | metrics_fn(batch["text"])
            )

    binary_df = df.withColumn("text", text_or_empty().cast("binary"))
    return binary_df.mapInArrow(
        process_batches, StructType([*passthrough_fields, *StructType.fromDDL(schema)])
    )
