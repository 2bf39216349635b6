"""Data quality checks that explain dropped records, merged records and discrepancies in the reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.dates import month_start, parse_date
from turnout.functions.text import tidy, trim_space, zip5
from turnout.operators.addresses import (
    ADDRESS_COLUMNS,
    COUNTY,
    attendance_rows,
    has_city_or_zip,
    households_per_zip,
)
from turnout.operators.joins import join_lookup
from turnout.operators.places import build_zip_centre_crosswalk, with_covering_counties
from turnout.settings import HOME_COUNTRY
from turnout.sinks.tables import publish_table
from turnout.sources.tables import read_table, read_tables
from turnout.workspace import materialize

# Possible outcomes for a registration in the county report pipeline. Only the last two are included in the report.
OUTCOMES = (
    "no_country",
    "other_country",
    "no_place",
    "no_zip",
    "zip_unknown",
    "no_point",
    "outside",
    "border",
    "placed",
)


def profile_fields(registrations: DataFrame) -> DataFrame:
    """Return null, blank, padded and distinct value counts and the maximum length, per month and field.

    Values are pre-aggregated, so each distinct value is trimmed and measured only once per month.
    """
    value_counts = (
        registrations.withColumn("month", month_start("fetched_at"))
        .unpivot("month", list(ADDRESS_COLUMNS), "field", "value")
        .groupBy("month", "field", "value")
        .count()
        .withColumn("trimmed", trim_space("value"))
    )
    return value_counts.groupBy("month", "field").agg(
        F.expr("sum(count) AS total"),
        F.expr("sum(IF(value IS NULL, count, 0)) AS null_values"),
        F.expr("sum(IF(trimmed = '', count, 0)) AS blank_values"),
        F.expr(
            "sum(IF(trimmed != '' AND trimmed != value, count, 0)) AS padded_values"
        ),
        F.expr("count(DISTINCT nullif(trimmed, '')) AS distinct_values"),
        F.expr("max(length(value)) AS max_length"),
    )


def address_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the address fields by ingestion month to show how much cleaning the feed needs."""
    return profile_fields(read_table(spark, data_dir, "registrations"))


def classify_zip_outcomes(zip_lookup: DataFrame, county_shapes: DataFrame) -> DataFrame:
    """Assign each known ZIP, keyed as short_zip, one of the last four ``OUTCOMES`` based on its centroid."""
    return with_covering_counties(zip_lookup, county_shapes).selectExpr(
        "zip AS short_zip",
        """CASE
            WHEN lon IS NULL OR lat IS NULL THEN 'no_point'
            WHEN size(covering) = 0 THEN 'outside'
            WHEN size(covering) > 1 THEN 'border'
            ELSE 'placed'
        END AS fate""",
    )


def with_outcome(
    addresses: DataFrame, zip_outcomes: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Add an ``outcome`` column with the first of ``OUTCOMES`` that applies to each row.

    ``zip_outcomes`` is the materialized output of ``classify_zip_outcomes``.
    """
    outcome = (
        F.when(F.isnull("country"), "no_country")
        .when(F.col("country") != home_country, "other_country")
        .when(~has_city_or_zip(), "no_place")
        .when(F.isnull("zip"), "no_zip")
        .otherwise(F.expr("coalesce(fate, 'zip_unknown')"))
    )
    joined = join_lookup(
        addresses.withColumn("short_zip", zip5("zip")), zip_outcomes, ["short_zip"]
    )
    return joined.select(*addresses.columns, outcome.alias("outcome"))


def count_outcomes(
    registrations: DataFrame, zip_outcomes: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Count registrations and distinct addresses for each of ``OUTCOMES``, numbered as funnel stages from 1.

    The outcome depends only on the address, so rows are pre-aggregated and each address is classified once.
    """
    addresses = (
        registrations.withColumn("zip", zip5("zip")).groupBy(*ADDRESS_COLUMNS).count()
    )
    counts = (
        with_outcome(addresses, zip_outcomes, home_country)
        .groupBy("outcome")
        .agg(F.sum("count").alias("registrations"), F.count("*").alias("addresses"))
    )
    stages = zip_outcomes.sparkSession.tvf.posexplode(F.lit(list(OUTCOMES))).toDF(
        "place", "outcome"
    )
    return (
        stages.join(counts, "outcome", "left")
        .selectExpr("place + 1 AS stage", *counts.columns)
        .fillna(0)
    )


def address_loss_funnel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Count the rows dropped at each stage of the county report, and publish those rows with their outcome."""
    registrations, *geo_tables = read_tables(
        spark, data_dir, "registrations", "zip_lookup", "county_shapes"
    )
    zip_outcomes = materialize(classify_zip_outcomes(*geo_tables))
    dropped = with_outcome(registrations, zip_outcomes, home_country).filter(
        "outcome NOT IN ('border', 'placed')"
    )
    publish_table(dropped, output_dir, "dropped_registrations")
    return count_outcomes(registrations, zip_outcomes, home_country)


def find_unmatched_zips(
    attendance: DataFrame, zip_lookup: DataFrame, zip_county: DataFrame
) -> DataFrame:
    """Return the ZIPs in ``attendance_rows`` that are missing from either lookup table, with registration counts.

    Spreadsheets drop leading zeros, so a three- or four-digit ZIP gets a suggested_zip if zero-padding it yields
    a known ZIP.
    """
    zips = (
        attendance.filter("zip IS NOT NULL")
        .groupBy("zip")
        .agg(F.count("*").alias("registrations"))
    )
    zips = join_lookup(zips, zip_lookup.selectExpr("zip", "true AS in_lookup"), ["zip"])
    zips = join_lookup(
        zips, zip_county.selectExpr("zip", "true AS in_crosswalk").distinct(), ["zip"]
    )
    padded_zip = F.when(
        F.col("zip").rlike(r"\A[0-9]{3,4}(-|\z)"),
        F.lpad(F.substring_index("zip", "-", 1), 5, "0"),
    )
    unmatched = (
        zips.fillna(False)
        .filter("NOT (in_lookup AND in_crosswalk)")
        .withColumn("padded", padded_zip)
    )
    return join_lookup(
        unmatched,
        zip_lookup.selectExpr("zip AS padded", "zip AS suggested_zip"),
        ["padded"],
    ).select("zip", "in_lookup", "in_crosswalk", "registrations", "suggested_zip")


def unmatched_zips(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """List domestic ZIPs missing from the lookup or the crosswalk, suggesting fixes for dropped leading zeros."""
    registrations, *lookups = read_tables(
        spark, data_dir, "registrations", "zip_lookup", "zip_county"
    )
    return find_unmatched_zips(attendance_rows(registrations, home_country), *lookups)


def _build_issue_rows(df: DataFrame, subject_expr: str, **conditions: str) -> DataFrame:
    """Return an (issue, subject) row for each named condition that an input row meets."""
    issue_exprs = ", ".join(
        f"IF({condition}, '{issue}', NULL)" for issue, condition in conditions.items()
    )
    return df.selectExpr(
        f"explode(array({issue_exprs})) AS issue", f"{subject_expr} AS subject"
    ).dropna()


def find_lookup_issues(
    zip_lookup: DataFrame,
    zip_county: DataFrame,
    region_codes: DataFrame,
    county_shapes: DataFrame,
) -> DataFrame:
    """Return one row per integrity issue and subject (a ZIP or county ID).

    Issue names are the keyword arguments passed to ``_build_issue_rows``.
    """
    counties_per_zip = zip_county.groupBy("zip").agg(
        F.collect_list(F.struct(*COUNTY)).alias("listed")
    )
    zip_issues = _build_issue_rows(
        with_covering_counties(zip_lookup, county_shapes).join(
            counties_per_zip, "zip", "full"
        ),
        "zip",
        zip_without_point="covering IS NOT NULL AND (lon IS NULL OR lat IS NULL)",
        point_outside_counties="lon IS NOT NULL AND lat IS NOT NULL AND size(covering) = 0",
        point_not_in_crosswalk_county="size(covering) > 0 AND NOT arrays_overlap(covering, listed)",
        zip_without_county="listed IS NULL",
        crosswalk_zip_unknown="covering IS NULL",
    )
    same_name_count = F.count("*").over(Window.partitionBy("county", "state_name"))
    county_references = (
        region_codes.select(
            *COUNTY, same_name_count.alias("namesakes"), F.lit(False).alias("drawn")
        )
        .union(county_shapes.selectExpr(*COUNTY, "0", "true"))
        .union(zip_county.selectExpr(*COUNTY, "0", "false"))
    )
    county_issues = _build_issue_rows(
        county_references.groupBy(*COUNTY).agg(
            F.max("namesakes").alias("namesakes"), F.max("drawn").alias("drawn")
        ),
        "state_code || county_code",
        county_without_name="namesakes = 0",
        county_without_shape="NOT drawn",
        name_repeated="namesakes > 1",
    )
    return zip_issues.union(county_issues.distinct())


def lookup_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the lookup tables for gaps that cause dropped, merged or blank locations in the reports."""
    return find_lookup_issues(
        *read_tables(
            spark, data_dir, "zip_lookup", "zip_county", "region_codes", "county_shapes"
        )
    )


def reconcile_counts(registrations: DataFrame, event_metrics: DataFrame) -> DataFrame:
    """Return each event's registrant count as ``reported`` in the sheet and ``counted`` in the feed, with a status.

    Event names are trimmed because the sheet is maintained manually. If an event has several reported counts,
    the maximum is used.
    """
    join_keys = ["event_date", "name"]
    feed_counts = (
        registrations.withColumns(
            {"event_date": parse_date("event_date"), "name": tidy("event")}
        )
        .groupBy(*join_keys)
        .agg(F.count_distinct("registration_id").alias("in_feed"))
    )
    sheet_counts = (
        event_metrics.withColumn("name", tidy("name"))
        .groupBy(*join_keys)
        .agg(F.max("registered").alias("reported"), F.count("*").alias("sheet_rows"))
    )
    return (
        sheet_counts.join(feed_counts, join_keys, "full")
        .dropna(subset=join_keys)
        .selectExpr(
            *join_keys,
            "reported",
            "coalesce(in_feed, 0) AS counted",
            "reported - coalesce(in_feed, 0) AS difference",
            """CASE
            WHEN sheet_rows IS NULL THEN 'feed_only'
            WHEN in_feed IS NULL THEN 'sheet_only'
            WHEN reported IS NULL THEN 'unreported'
            WHEN reported = in_feed THEN 'equal'
            ELSE 'differs'
        END AS status""",
        )
    )


def registered_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manually entered registrant counts in the metrics sheet against the registration feed."""
    return reconcile_counts(
        *read_tables(spark, data_dir, "registrations", "event_metrics")
    )


def compare_county_assignment_methods(
    zip_households: DataFrame,
    zip_lookup: DataFrame,
    zip_county: DataFrame,
    county_shapes: DataFrame,
) -> DataFrame:
    """Count the households assigned to each county by ZIP centroid, by crosswalk and by both.

    ``agreement`` is the Jaccard index: households assigned by both methods divided by those assigned by either.
    """
    by_point = build_zip_centre_crosswalk(zip_lookup, county_shapes).selectExpr(
        "*", "true AS covered"
    )
    by_crosswalk = zip_county.selectExpr("zip", *COUNTY, "true AS listed")
    return (
        by_point.join(by_crosswalk, ["zip", *COUNTY], "full")
        .join(zip_households, "zip")
        .groupBy(*COUNTY)
        .agg(
            F.expr("sum(IF(covered, households, 0)) AS by_point"),
            F.expr("sum(IF(listed, households, 0)) AS by_crosswalk"),
            F.expr("sum(IF(covered AND listed, households, 0)) AS by_both"),
        )
        .withColumn(
            "agreement", F.expr("by_both / (by_point + by_crosswalk - by_both)")
        )
    )


def county_method_comparison(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Compare household assignment by ZIP centroid with assignment by crosswalk for each county."""
    registrations, *lookups = read_tables(
        spark, data_dir, "registrations", "zip_lookup", "zip_county", "county_shapes"
    )
    return compare_county_assignment_methods(
        households_per_zip(registrations, home_country), *lookups
    )
