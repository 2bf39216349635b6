"""Ingest raw files into typed tables. Unreadable input is quarantined with a rejection reason.

Files are read from their table in ``data_dir``, or as individual files from ``folder`` if it is given.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators.groups import latest_per_key
from turnout.operators.joins import join_lookup, semi_join_on_id
from turnout.sinks.tables import ScreenedTable, publish_with_quarantine, publish_table
from turnout.sources.boundaries import validate_boundaries
from turnout.sources.feed import (
    RECORD_COLUMNS,
    VALIDATED_RECORDS_SCHEMA,
    read_responses,
    parse_record_array,
    screen_responses,
    get_rejection_reason,
)
from turnout.sources.lookup_files import read_lookup_records, read_downloads
from turnout.sources.tables import read_table
from turnout.sources.workbooks import (
    read_uploads,
    parse_donation_workbooks,
    parse_metrics_workbooks,
)
from turnout.workspace import materialize, resolve_output_path, spread


def load_responses(
    responses: DataFrame,
    path: str,
    validate: Callable[[DataFrame], DataFrame] = screen_responses,
    schema: str = VALIDATED_RECORDS_SCHEMA,
) -> ScreenedTable:
    """Append responses to the table at ``path``, skipping those already loaded or quarantined.

    Each row is tagged with the ``load_no`` that added it, and the table metadata records the latest one.
    """
    table = ScreenedTable(responses.sparkSession, path, f"{schema}, load_no int")
    if table.parts:
        # Anti-join on the IDs alone first to avoid shuffling and parsing the bodies of processed responses.
        processed_ids = table.rows_of(table.parts).select("response_id").distinct()
        new_ids = responses.select("response_id").join(
            processed_ids, "response_id", "anti"
        )
        responses = semi_join_on_id(responses, new_ids, "response_id")
    load_no = table.facts.get("load_no", 0) + 1
    table.append(
        validate(responses).withColumn("load_no", F.lit(load_no)), {"load_no": load_no}
    )
    return table


def feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Parse raw feed responses into typed registration records. A rerun loads only new responses."""
    table = load_responses(
        read_responses(spark, data_dir, folder),
        resolve_output_path(spark, output_dir, "feed_records"),
    )
    return table.read().select("response_id", "record_no", *RECORD_COLUMNS)


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return each response's status, record count, and the ID of the earlier response it duplicates (``repeat_of``).

    The status is no_body, bad_json, no_value, empty or ok. Bodies are parsed once, and only their SHA-256
    digests are shuffled to detect duplicates.
    """
    status = F.when(F.isnull("records"), get_rejection_reason()).otherwise(
        F.expr("IF(records = 0, 'empty', 'ok')")
    )
    audited = materialize(
        spread(responses)
        .withColumn("records", F.array_size(parse_record_array()))
        .select(
            "response_id",
            status.alias("status"),
            "records",
            F.unhex(F.sha2("body", 256)).alias("digest"),
        )
    )
    duplicates = (
        audited.filter("status = 'ok'")
        .groupBy("digest")
        .agg(F.min("response_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return join_lookup(audited, duplicates, ["digest"]).selectExpr(
        "response_id", "status", "records", "nullif(first_id, response_id) AS repeat_of"
    )


def feed_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failed, truncated, empty and duplicate feed responses, since the fetch step does no validation."""
    return audit_responses(read_table(spark, data_dir, "feed_responses"))


def scan_metrics_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read the uploaded viewership metrics workbooks into one typed table."""
    records = parse_metrics_workbooks(read_uploads(spark, data_dir, folder, "metrics"))
    return publish_with_quarantine(records, output_dir, "uploaded_metrics").read()


def scan_donation_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read the uploaded donation workbooks into one typed table with exact amounts."""
    records = parse_donation_workbooks(
        read_uploads(spark, data_dir, folder, "donations")
    )
    return publish_with_quarantine(records, output_dir, "uploaded_donations").read()


def scan_zip_lookup_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read the downloaded ZIP lookup files into one typed table, preserving leading zeros."""
    records = read_lookup_records(
        spark, read_downloads(spark, data_dir, folder), "zip_lookup"
    )
    return records.drop("published", "arrival", "record_no")


def scan_crosswalk_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read the downloaded ZIP-to-county files with all columns as strings."""
    records = read_lookup_records(
        spark, read_downloads(spark, data_dir, folder), "zip_county"
    )
    return records.drop("published", "arrival", "record_no")


def scan_boundary_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Publish the valid county shapes from the GeoJSON downloads, and return the status of every line."""
    features = validate_boundaries(
        spark, read_downloads(spark, data_dir, folder), "county_shapes"
    )
    table = publish_with_quarantine(features, output_dir, "boundaries")
    return table.rows_of(table.parts).drop("published", "arrival", "rejection")


def scan_zip_area_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Publish the valid ZIP areas from the GeoJSON downloads as ``zcta_shapes``, and return the status of every line.

    Shapes are deduplicated by ZIP for downstream jobs, keeping the last valid shape in the latest file.
    """
    features = validate_boundaries(
        spark, read_downloads(spark, data_dir, folder), "zcta_shapes"
    )
    table = publish_with_quarantine(features, output_dir, "zip_area_lines")
    latest = latest_per_key(
        table.read(), ["zip"], ["published", "arrival", "file_id", "line_no"]
    )
    publish_table(latest, output_dir, "zcta_shapes")
    return table.rows_of(table.parts).select("zip", "status", "geometry")
