"""Schema inference for CSV downloads with an unknown layout. All columns are kept and typed from the data.

Inference scans every value, so a mismatch in the last record cannot be cast to null. Unlike Spark's built-in inference,
this keeps codes with leading zeros as strings, matches each file's columns by name, and reads a file in parallel.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.dates import ISO_DATE
from turnout.functions.numbers import DECIMAL_NUMBER
from turnout.sinks.tables import publish_table
from turnout.sources.lookup_files import read_downloads, read_raw_csv_records
from turnout.sources.tables import InputError
from turnout.workspace import materialize

# Exceeding this many distinct column names indicates that files are missing their header row.
MAX_COLUMNS = 2_000

# Regex for each candidate type, narrowest first. Numbers with a leading zero are treated as codes, and a double
# cannot represent every 16-digit integer exactly.
_TYPE_PATTERNS = {
    "boolean": "(?i:true|false)",
    "bigint": "[+-]?(0|[1-9][0-9]*)",
    "double": rf"(?![+-]?(0[0-9]|[0-9]{{16}})){DECIMAL_NUMBER}",
    "date": ISO_DATE,
    "timestamp_ntz": rf"{ISO_DATE}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]{{1,6}})?)?)?",
}
_METADATA_COLUMNS = ("file_id", "record_no")


def _matches_type(kind: str) -> Column:
    value = F.col("text").try_cast(kind)
    is_valid = F.abs(value) < float("inf") if kind == "double" else value.isNotNull()
    return F.col("text").rlike(rf"\A{_TYPE_PATTERNS[kind]}\z") & is_valid


def infer_column_types(records_df: DataFrame) -> DataFrame:
    """Infer a type and count non-null and null values for each download kind and column name.

    ``type`` is the narrowest type that matches every value, or string if none does or all values are null.
    ``usual_type`` is the type that matches the most values, provided it matches over half. ``misfits`` counts
    the values that do not match it, and ``example`` is the first of those in code point order.
    """
    cells_df = records_df.select(
        "kind", F.inline_outer(F.arrays_zip("names", "texts"))
    ).toDF("kind", "name", "text")
    type_checks = [
        _matches_type(data_type).alias(data_type) for data_type in _TYPE_PATTERNS
    ]
    grouped_cells = cells_df.filter("name IS NOT NULL").groupBy(
        "kind", "name", *type_checks
    )
    counts_df = grouped_cells.agg(
        F.count("*").alias("cells"),
        F.count("text").alias("filled"),
        F.min("text").alias("text"),
    )
    candidate_exprs = [
        f"""struct(sum(IF(`{data_type}`, 0, filled)) AS misfits, {rank} AS rank, '{data_type}' AS type,
            min(IF(`{data_type}`, NULL, text)) AS example)"""
        for rank, data_type in enumerate(_TYPE_PATTERNS)
    ]
    agg_exprs = [
        "sum(filled) AS filled",
        "sum(cells - filled) AS missing",
        f"least({', '.join(candidate_exprs)}) AS best",
    ]
    return (
        counts_df.groupBy("kind", "name")
        .agg(*map(F.expr, agg_exprs))
        .withColumn("best", F.expr("IF(2 * best.misfits < filled, best, NULL)"))
        .withColumn("type", F.expr("IF(best.misfits = 0, best.type, 'string')"))
        .withColumns(
            {
                "usual_type": F.expr("nvl(best.type, 'string')"),
                "misfits": F.expr("nvl(best.misfits, 0)"),
            }
        )
        .select(
            "kind",
            "name",
            "filled",
            "missing",
            "type",
            "usual_type",
            "misfits",
            "best.example",
        )
    )


def csv_column_types(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Infer the type of each column in the downloaded CSV files, and report mismatches with its majority type."""
    return infer_column_types(
        read_raw_csv_records(spark, read_downloads(spark, data_dir, folder))
    )


def with_inferred_types(records_df: DataFrame) -> DataFrame:
    """Expand materialized records of one download kind into typed columns, one per header name, sorted by name.

    Spark column names are case-insensitive, so colliding names get a numeric suffix, as in ``state#2``.
    """
    column_types = (
        infer_column_types(records_df).select("name", "type").head(MAX_COLUMNS + 1)
    )
    if len(column_types) > MAX_COLUMNS:
        raise InputError(
            f"Unusable input: the files' headers hold over {MAX_COLUMNS} different names."
        )
    name_counts = Counter(_METADATA_COLUMNS)
    columns = []
    for name, data_type in sorted(column_types):
        name_counts[name.lower()] += 1
        value = F.get("texts", F.array_position("names", name).cast("int") - 1).cast(
            data_type
        )
        columns.append(
            value.alias(
                name
                if name_counts[name.lower()] == 1
                else f"{name}#{name_counts[name.lower()]}"
            )
        )
    return records_df.select(*_METADATA_COLUMNS, *columns)


def csv_inferred_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    kind: str = "zip_lookup",
) -> DataFrame:
    """Publish the downloads of one kind, or any CSV files in a folder, with all their columns and inferred types."""
    records_df = read_raw_csv_records(spark, read_downloads(spark, data_dir, folder))
    records_df = materialize(
        records_df if folder else records_df.filter(F.col("kind") == kind)
    )
    return publish_table(
        with_inferred_types(records_df), output_dir, "inferred_records"
    )
