"""Readers for the corpus tables, which are resolved like the library's other inputs. Extra columns are preserved."""

from pyspark.sql import DataFrame, SparkSession

from turnout.files import Folder
from turnout.sinks.tables import open_table
from turnout.sources.tables import (
    InputError,
    Inputs,
    as_inputs,
    find_table,
    is_published,
)

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "embeddings": ("vec_id", "embedding", "label"),
    "url_rules": ("kind", "action", "rule"),
    "quality_ledger": ("doc_id", "n_words", "failed_rules"),
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents", path: str | None = None
) -> DataFrame:
    """Read a corpus table from ``data_dir``, or from ``path`` if given.

    Raises ``InputError`` if the table or a required column is missing.
    """
    location = find_table(
        spark, Inputs(path, **{name: path}) if path else data_dir, name
    )
    df = (
        open_table(spark, location.path)
        if is_published(location)
        else spark.read.parquet(location.path)
    )
    if missing_cols := [
        column for column in REQUIRED_COLUMNS[name] if column not in df.columns
    ]:
        raise InputError(
            f"Unusable input in {location.path}: {name} lacks {', '.join(missing_cols)}."
        )
    as_inputs(data_dir).opened(name, df)
    return df


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an optional table should be read.

    Always true for a table with an explicit path, so that a mistyped path raises an error on read.
    """
    inputs = as_inputs(data_dir)
    return name in inputs.elsewhere or any(
        Folder(spark, path).has("") for path in inputs.places(name)
    )
