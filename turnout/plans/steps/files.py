"""Individual steps that parse each input file type and round-trip data through each output format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.geometry import vertices
from turnout.functions.text import county_id
from turnout.operators.addresses import households_per_zip
from turnout.sinks.editions import Output
from turnout.sinks.tables import publish_table
from turnout.sinks.text_files import read_csv, write_csv, write_point_features
from turnout.sinks.workbooks import write_workbooks
from turnout.sources.boundaries import parse_downloaded_shapes
from turnout.sources.feed import RECORD_COLUMNS, screen_responses
from turnout.sources.lookup_files import (
    parse_crosswalk_records,
    parse_region_code_records,
    parse_zip_lookup_records,
)
from turnout.sources.tables import read_table, read_tables
from turnout.sources.workbooks import (
    METRICS_SHEET,
    read_workbook_folder,
    parse_donation_workbooks,
    parse_metrics_workbooks,
)
from turnout.workspace import resolve_output_path


def landed_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed feed responses into records with the registrations table schema."""
    validated_responses = screen_responses(
        read_table(spark, data_dir, "feed_responses")
    )
    return validated_responses.filter("record_no IS NOT NULL").select(
        *RECORD_COLUMNS, "fetched_at"
    )


def zip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manual ZIP correction with the date, file and position that determine its precedence."""
    return parse_zip_lookup_records(read_table(spark, data_dir, "lookup_files"))


def crosswalk_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each downloaded crosswalk record as string columns, with its source date, file and position."""
    return parse_crosswalk_records(read_table(spark, data_dir, "lookup_files"))


def workbook_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded workbook's row count and date range, or its rejection reason."""
    workbooks = read_table(spark, data_dir, "workbooks")
    parsed_rows = parse_metrics_workbooks(workbooks).unionByName(
        parse_donation_workbooks(workbooks), True
    )
    workbook_stats = parsed_rows.groupBy("workbook_id").agg(
        F.count("sheet_row").alias("sheet_rows"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.max("rejection.reason").alias("problem"),
    )
    return (
        workbooks.drop("content")
        .join(workbook_stats, "workbook_id", "left")
        .fillna({"sheet_rows": 0})
    )


def boundary_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return polygon count, vertex count and bounding box for each stored county or ZCTA and valid downloaded shape."""
    county_shapes, zcta_shapes, lookup_files = read_tables(
        spark, data_dir, "county_shapes", "zcta_shapes", "lookup_files"
    )
    shapes = (
        county_shapes.select(
            F.lit("county").alias("kind"), county_id().alias("id"), "geometry"
        )
        .union(zcta_shapes.select(F.lit("zip"), "zip", "geometry"))
        .union(
            parse_downloaded_shapes(lookup_files).select(
                F.lit("download"), county_id(), "geometry"
            )
        )
        .withColumn("corners", vertices("geometry"))
    )
    return shapes.selectExpr(
        "kind",
        "id",
        "size(geometry) AS polygons",
        "size(corners) AS vertices",
        "array_min(corners.x) AS west",
        "array_max(corners.x) AS east",
        "array_min(corners.y) AS south",
        "array_max(corners.y) AS north",
    )


def region_code_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the downloaded and stored state and county code records. Stored records have null file metadata."""
    stored_codes, lookup_files = read_tables(
        spark, data_dir, "region_codes", "lookup_files"
    )
    return parse_region_code_records(lookup_files).unionByName(
        stored_codes, allowMissingColumns=True
    )


def donations_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the donations as CSV and read them back."""
    donations = read_table(spark, data_dir, "donations")
    output = Output(spark, resolve_output_path(spark, output_dir, "donations_csv"))
    write_csv(donations, output)
    return read_csv(output, donations.schema)


def monthly_metrics_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the event metrics as one workbook per month in the upload format and read them back."""
    headers = {column: header for header, (column, _) in METRICS_SHEET.items()}
    metrics = read_table(spark, data_dir, "event_metrics").withColumnsRenamed(headers)
    output = Output(spark, resolve_output_path(spark, output_dir, "metrics_workbooks"))
    month = F.coalesce(F.date_format("Date", "yyyy-MM"), F.lit("undated"))
    workbook_dir = write_workbooks(
        metrics, output, month, [F.asc("Date"), F.asc("Name")]
    )
    return parse_metrics_workbooks(
        read_workbook_folder(spark, workbook_dir, "metrics")
    ).select(*headers)


def zip_household_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the household counts per ZIP, the basis of all household reports, and return the published rows."""
    zip_counts = households_per_zip(read_table(spark, data_dir, "registrations"))
    return publish_table(zip_counts, output_dir, "households_per_zip")


def geocoder_points_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all geocoded points as GeoJSON and read their coordinates back."""
    output = Output(spark, resolve_output_path(spark, output_dir, "geocoder_points"))
    write_point_features(read_table(spark, data_dir, "address_points"), output)
    features = spark.read.schema("geometry struct<coordinates:array<double>>").json(
        output.paths()
    )
    return features.selectExpr(
        "geometry.coordinates[0] AS lon", "geometry.coordinates[1] AS lat"
    )
