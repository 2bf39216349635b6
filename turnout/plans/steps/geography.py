"""Individual steps that join ZIP codes to cities, coordinates, counties and map shapes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.geometry import point
from turnout.functions.projection import NAD83, Albers
from turnout.functions.text import county_id, title_case
from turnout.operators.addresses import (
    COUNTY,
    HOUSEHOLD_COLUMNS,
    attendance_rows,
    geocode,
    households,
    households_per_zip,
    located,
)
from turnout.operators.joins import null_safe_join
from turnout.operators.places import (
    join_covering_counties,
    join_crosswalk_counties,
    with_county_names,
    with_zip_city,
    with_zip_point,
)
from turnout.operators.shapes import reproject_to_wgs84
from turnout.operators.spatial import explode_covering_shapes, with_covering_shapes
from turnout.plans.attendance import aggregate_attendance
from turnout.plans.households import count_by_county
from turnout.plans.maps import exclude_states
from turnout.sources.boundaries import parse_downloaded_shapes
from turnout.sources.tables import read_table, read_tables


def household_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's raw address with the city from the ZIP lookup."""
    registrations, zip_lookup = read_tables(
        spark, data_dir, "registrations", "zip_lookup"
    )
    return with_zip_city(households(registrations), zip_lookup)


def town_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household ZIP with its lookup city name and the title-cased name used in the city report."""
    registrations, zip_lookup = read_tables(
        spark, data_dir, "registrations", "zip_lookup"
    )
    return with_zip_city(households_per_zip(registrations), zip_lookup).withColumn(
        "city", title_case("zip_city")
    )


def crosswalk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join attendance rows to the ZIP crosswalk, giving one row per matching county or null codes if unmatched."""
    registrations, zip_county = read_tables(
        spark, data_dir, "registrations", "zip_county"
    )
    return join_crosswalk_counties(attendance_rows(registrations), zip_county)


def attended_county_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct ZIP and county pair that has attendance, with the county id used in the attendance report."""
    return (
        crosswalk_rows(spark, data_dir)
        .select("zip", *COUNTY)
        .distinct()
        .withColumn("id", county_id())
    )


def attended_county_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attendance by state and county code, and join the names from ``region_codes``."""
    county_counts = aggregate_attendance(
        crosswalk_rows(spark, data_dir), *COUNTY
    ).select(*COUNTY, "households")
    return null_safe_join(
        county_counts, read_table(spark, data_dir, "region_codes"), COUNTY
    )


def located_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geocoder results with non-null longitude and latitude."""
    return located(read_table(spark, data_dir, "address_points"))


def geocoded_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw address with its registration count and geocoded coordinates, if available."""
    registrations, address_points = read_tables(
        spark, data_dir, "registrations", "address_points"
    )
    return geocode(
        registrations.groupBy(*HOUSEHOLD_COLUMNS).agg(
            F.count("*").alias("registrations")
        ),
        address_points,
    )


def household_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household with its ZIP centroid as a point geometry."""
    registrations, zip_lookup = read_tables(
        spark, data_dir, "registrations", "zip_lookup"
    )
    households_with_coords = with_zip_point(households(registrations), zip_lookup)
    return households_with_coords.select(
        *HOUSEHOLD_COLUMNS, point("lon", "lat").alias("geometry")
    )


def address_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each geocoded address to every county whose shape covers it."""
    address_points, county_shapes = read_tables(
        spark, data_dir, "address_points", "county_shapes"
    )
    return explode_covering_shapes(
        with_covering_shapes(located(address_points), county_shapes, COUNTY)
    )


def zip_centre_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ZIP's household count with the counties that cover its centroid, without geometry columns."""
    registrations, *lookups = read_tables(
        spark, data_dir, "registrations", "zip_lookup", "county_shapes"
    )
    return join_covering_counties(households_per_zip(registrations), *lookups)


def county_report_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the county report to region codes by name. Counties sharing a name within a state yield multiple matches."""
    registrations, zip_lookup, county_shapes, region_codes = read_tables(
        spark, data_dir, "registrations", "zip_lookup", "county_shapes", "region_codes"
    )
    report = count_by_county(
        households_per_zip(registrations), zip_lookup, county_shapes, region_codes
    )
    return null_safe_join(
        report,
        region_codes.drop("state_abbr"),
        {"county": "county", "state": "state_name"},
    )


def attendance_on_the_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance per county after the mainland map's state filter, keeping counties with null names."""
    county_counts = aggregate_attendance(
        crosswalk_rows(spark, data_dir), *COUNTY
    ).select(*COUNTY, "households")
    return exclude_states(
        with_county_names(
            county_counts, read_table(spark, data_dir, "region_codes"), "state_name"
        )
    )


def county_shapes_in_wgs84(
    spark: SparkSession, data_dir: str, shapes_epsg: int = NAD83
) -> DataFrame:
    """Reproject the stored and downloaded county shapes to WGS84 to match the geocoded points."""
    stored_shapes, lookup_files = read_tables(
        spark, data_dir, "county_shapes", "lookup_files"
    )
    return reproject_to_wgs84(
        stored_shapes.unionByName(parse_downloaded_shapes(lookup_files)), shapes_epsg
    )


def projected_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each geocoded address to Albers equal-area coordinates, in metres."""
    projected_points = located_addresses(spark, data_dir).withColumn(
        "place", Albers().project("lon", "lat")
    )
    return projected_points.select("address", "place.*")
