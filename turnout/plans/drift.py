"""Schema drift detection for the feed. The typed ingest reads ten fields and would load a renamed field as null.

This module stores each raw record as a VARIANT and infers its fields and their types from the data.
"""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.dates import month_start
from turnout.plans.ingest import load_responses
from turnout.sources.feed import (
    FIELD_TO_COLUMN,
    RAW_RECORDS_SCHEMA,
    read_responses,
    screen_whole_records,
)
from turnout.sources.tables import InputError
from turnout.workspace import (
    materialize,
    resolve_output_path,
    session_options,
    create_small_dataframe,
)

# Map the prefix of a variant's SQL type to its JSON type. JSON null maps to NULL.
_JSON_TYPE = """CASE left(nvl(schema_of_variant(value), 'VOID'), 3)
    WHEN 'VOI' THEN NULL WHEN 'ARR' THEN 'array' WHEN 'BOO' THEN 'boolean' WHEN 'OBJ' THEN 'object'
    WHEN 'STR' THEN 'string' ELSE 'number'
END"""

_CHANGE_TYPE = """CASE
    WHEN earlier_month IS NULL THEN NULL
    WHEN now IS NOT NULL AND before IS NULL THEN 'new'
    WHEN now IS NULL AND before IS NOT NULL THEN 'lost'
    WHEN now.types != before.types AND '' NOT IN (now.types, before.types) THEN 'retyped'
    ELSE 'same'
END"""

_AS_MAP = "cast(record AS map<string, variant>)"
_METADATA_COLUMNS = ("response_id", "record_no", "fetched_at")


def store_whole_records(responses_df: DataFrame, output_dir: str | None) -> DataFrame:
    """Add the new responses to the table whole_feed_records, and return all its rows. Unusable ones are quarantined."""
    spark = responses_df.sparkSession
    # Allow duplicate keys and keep the last value. Otherwise one duplicate would invalidate the whole response.
    with session_options(spark, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        path = resolve_output_path(spark, output_dir, "whole_feed_records")
        return load_responses(
            responses_df, path, screen_whole_records, RAW_RECORDS_SCHEMA
        ).read()


def detect_schema_drift(records_df: DataFrame) -> DataFrame:
    """Return each field's occurrence count, null count, types and schema change for every month with records."""
    fields_df = records_df.select(
        month_start("fetched_at").alias("month"), F.posexplode_outer(F.expr(_AS_MAP))
    )
    # Count each record once: at its first field, or at the null row emitted for a record with no fields.
    counts_df = materialize(
        fields_df.groupBy(
            "month", F.col("key").alias("member"), F.expr(f"{_JSON_TYPE} AS type")
        ).agg(F.count("*").alias("n"), F.expr("count_if(nvl(pos, 0) = 0) AS records"))
    )
    monthly_totals = sorted(counts_df.groupBy("month").agg(F.sum("records")).collect())
    calendar_df = create_small_dataframe(
        records_df.sparkSession,
        [
            (month, total, monthly_totals[i - 1].month if i else None)
            for i, (month, total) in enumerate(monthly_totals)
        ],
        "month date, records bigint, earlier_month date",
    )
    stats_sql = """struct(sum(n) AS present, sum(IF(type IS NULL, n, 0)) AS null_values,
        array_join(sort_array(collect_set(type)), ',') AS types) AS figures"""
    field_history_df = (
        counts_df.filter("member IS NOT NULL")
        .groupBy("member", "month")
        .agg(F.expr(stats_sql))
        .groupBy("member")
        .agg(
            F.expr("map_from_entries(collect_list(struct(month, figures))) AS history")
        )
        .join(
            create_small_dataframe(
                records_df.sparkSession,
                [(name,) for name in FIELD_TO_COLUMN],
                "member string",
            ),
            "member",
            "full",
        )
    )
    return (
        field_history_df.withColumn(
            "calendar", calendar_df.agg(F.collect_list(F.struct("*"))).scalar()
        )
        .select(
            "member",
            F.col("member").isin(*FIELD_TO_COLUMN).alias("expected"),
            "history",
            F.inline("calendar"),
        )
        .selectExpr(
            "*",
            "try_element_at(history, month) AS now",
            "try_element_at(history, earlier_month) AS before",
        )
        .selectExpr(
            "month",
            "member",
            "expected",
            "records",
            "now.*",
            f"{_CHANGE_TYPE} AS change",
        )
        .fillna({"present": 0, "null_values": 0, "types": ""})
    )


def feed_schema_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Store the raw feed records, and report which fields were added, were removed or changed type each month.

    If ``strict``, raise ``InputError`` when a field required by the reports is missing from every record in a month.
    """
    drift_df = detect_schema_drift(
        store_whole_records(read_responses(spark, data_dir, folder), output_dir)
    )
    missing_df = (
        drift_df.filter("expected AND present = 0")
        .groupBy("member")
        .agg(F.min("month"))
    )
    if strict and (
        missing_fields := [
            f"{field} in {month:%Y-%m}" for field, month in sorted(missing_df.collect())
        ]
    ):
        raise InputError(
            f"Unusable input: no record of the feed has {', '.join(missing_fields)}."
        )
    return drift_df


def infer_columns(records_df: DataFrame) -> DataFrame:
    """Expand records into one column per field, sorted by name and cast to a type that fits all its values.

    Fields with nested values or mixed types become strings to avoid data loss. Spark column names are
    case-insensitive, so colliding names get a numeric suffix, as in ``zip#2``.
    """
    fields_df = records_df.select(F.explode(F.expr(_AS_MAP)))
    scalar_value = F.expr(
        f"IF({_JSON_TYPE} IN ('array', 'object'), cast('' AS variant), value)"
    )
    name_counts = Counter(_METADATA_COLUMNS)
    columns = []
    for field, data_type in sorted(
        fields_df.groupBy("key").agg(F.schema_of_variant_agg(scalar_value)).collect()
    ):
        name_counts[field.lower()] += 1
        name = (
            field
            if name_counts[field.lower()] == 1
            else f"{field}#{name_counts[field.lower()]}"
        )
        value = F.try_element_at("members", F.lit(field))
        columns.append(
            value.cast(
                "string" if data_type in ("VARIANT", "VOID") else data_type
            ).alias(name)
        )
    return records_df.withColumn("members", F.expr(_AS_MAP)).select(
        *_METADATA_COLUMNS, *columns
    )


def feed_inferred_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Return the feed records with every field as a column, using an inferred schema."""
    return infer_columns(
        store_whole_records(read_responses(spark, data_dir, folder), output_dir)
    )
