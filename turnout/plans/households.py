"""Domestic household reports by city and county."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.text import title_case
from turnout.operators.addresses import (
    HOUSEHOLD_COLUMNS,
    household_rows,
    households_per_zip,
)
from turnout.operators.groups import distinct_values, aggregate_groups
from turnout.operators.places import (
    join_covering_counties,
    with_county_names,
    with_zip_city,
)
from turnout.settings import HOME_COUNTRY
from turnout.sinks.editions import Metadata, Output
from turnout.sinks.tables import publish_table
from turnout.sinks.workbooks import MAX_SHEET_ROWS, safe_file_name, write_workbooks
from turnout.sources.tables import read_tables
from turnout.workspace import materialize, resolve_output_path


def count_desc_order(*tiebreakers: str) -> list[Column]:
    return [F.desc("n"), *map(F.asc_nulls_last, tiebreakers)]


def count_by_city(zip_counts: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Aggregate the output of ``households_per_zip`` by city. Returns columns city, state and n.

    The city is the title-cased name from the ZIP lookup, never the entered value. Unknown ZIPs are grouped
    under a null city and state, so ``n`` sums to the number of households.
    """
    with_cities = with_zip_city(zip_counts, zip_lookup)
    return with_cities.groupBy(
        title_case("zip_city").alias("city"), F.col("zip_state").alias("state")
    ).agg(F.sum("households").alias("n"))


def count_by_county(
    zip_counts: DataFrame,
    zip_lookup: DataFrame,
    county_shapes: DataFrame,
    region_codes: DataFrame,
    spherical: bool = False,
) -> DataFrame:
    """Aggregate the output of ``households_per_zip`` by county. Returns columns county, state and n.

    A ZIP whose centroid is on a border counts in each adjacent county, and one outside all shapes is dropped.
    Grouping is by name, so same-named counties within a state are merged, as are all unnamed counties. Borders
    are straight lines in longitude and latitude, or great-circle arcs if ``spherical`` is set.
    """
    with_counties = join_covering_counties(
        zip_counts, zip_lookup, county_shapes, spherical
    )
    named_counts = with_county_names(with_counties, region_codes, "state_name")
    return named_counts.groupBy("county", "state").agg(F.sum("households").alias("n"))


def publish_counts(
    counts: DataFrame,
    output_dir: str | None,
    name: str,
    metadata: Metadata | None = None,
) -> DataFrame:
    """Publish counts as the table ``name``, then export the stored rows to ``<name>_workbook``."""
    spark = counts.sparkSession
    published = publish_table(counts, output_dir, name, metadata)
    workbook_output = Output(
        spark, resolve_output_path(spark, output_dir, f"{name}_workbook")
    )
    write_workbooks(
        published,
        workbook_output,
        name,
        count_desc_order(*published.columns[:-1]),
        metadata,
    )
    return published


def households_by_city(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Count domestic households by the city and state of their ZIP, and publish the city workbook."""
    registrations, zip_lookup = read_tables(
        spark, data_dir, "registrations", "zip_lookup"
    )
    counts = count_by_city(households_per_zip(registrations, home_country), zip_lookup)
    return publish_counts(counts, output_dir, "cities")


def households_by_county(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_country: str = HOME_COUNTRY,
    spherical: bool = False,
) -> DataFrame:
    """Count domestic households by the county that covers their ZIP centroid, and publish the workbook."""
    registrations, *lookups = read_tables(
        spark, data_dir, "registrations", "zip_lookup", "county_shapes", "region_codes"
    )
    counts = count_by_county(
        households_per_zip(registrations, home_country), *lookups, spherical
    )
    return publish_counts(counts, output_dir, "counties")


def write_state_workbooks(
    city_counts: DataFrame, output: Output, sheet_rows: int = MAX_SHEET_ROWS
) -> DataFrame:
    """Write one workbook per state and return each one's path, row count, household total and largest city count."""
    counts = materialize(city_counts)
    file_name = safe_file_name("state")
    if (
        oversized := counts.groupBy("state")
        .count()
        .filter(F.col("count") > sheet_rows)
        .first()
    ):
        raise ValueError(
            f"State {oversized.state} has more towns than the {sheet_rows} rows that a workbook holds."
        )
    folder = write_workbooks(counts, output, file_name, count_desc_order("city"))
    return (
        counts.groupBy("state")
        .agg(
            F.count("*").alias("sheet_rows"),
            F.sum("n").alias("households"),
            F.max("n").alias("largest"),
        )
        .withColumn("path", F.concat(F.lit(f"{folder}/"), file_name, F.lit(".xlsx")))
        .select("state", "path", "sheet_rows", "households", "largest")
    )


def state_report_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Write one workbook per state with household counts by city, and list the files."""
    registrations, zip_lookup = read_tables(
        spark, data_dir, "registrations", "zip_lookup"
    )
    counts = count_by_city(households_per_zip(registrations, home_country), zip_lookup)
    return write_state_workbooks(
        counts, Output(spark, resolve_output_path(spark, output_dir, "state_workbooks"))
    )


def describe_households(
    household_records: DataFrame, zip_lookup: DataFrame
) -> DataFrame:
    """Aggregate ``household_rows`` to one row per household, with its city and distinct registration and event counts.

    ``last_event`` is the event with the latest date, with ties broken by ascending event name.
    """
    dated_event = F.expr(
        "IF(event_date IS NULL, NULL, struct(event_date AS day, event))"
    )
    sort_key_sql = "struct(-unix_date(occasion.day), occasion.event IS NULL, occasion.event AS event)"

    def aggregate_history(group: DataFrame) -> DataFrame:
        values = distinct_values(
            group.withColumn("occasion", dated_event),
            HOUSEHOLD_COLUMNS,
            ["registration_id", "occasion"],
        )
        return values.groupBy(*HOUSEHOLD_COLUMNS).agg(
            F.count("registration_id").alias("registrations"),
            F.count("occasion.event").alias("events"),
            F.min("occasion.day").alias("first_date"),
            F.max("occasion.day").alias("last_date"),
            F.expr(
                f"min(IF(occasion IS NULL, NULL, {sort_key_sql})).event AS last_event"
            ),
        )

    return with_zip_city(
        aggregate_groups(household_records, HOUSEHOLD_COLUMNS, aggregate_history),
        zip_lookup,
    ).select(
        *HOUSEHOLD_COLUMNS,
        "zip_city",
        "zip_state",
        "registrations",
        "events",
        "first_date",
        "last_date",
        "last_event",
    )


def household_directory(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Return one row per domestic household, with its city and registration history."""
    registrations, zip_lookup = read_tables(
        spark, data_dir, "registrations", "zip_lookup"
    )
    return describe_households(household_rows(registrations, home_country), zip_lookup)
