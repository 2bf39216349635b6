"""Geocoding, spatial joins on address coordinates, and the ZIP-to-county area overlay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.geometry import shape_area
from turnout.functions.text import zip5
from turnout.operators.addresses import (
    ADDRESS_COLUMNS,
    COUNTY,
    HOUSEHOLD_COLUMNS,
    geocode,
    filter_by_country,
    located,
)
from turnout.operators.joins import join_lookup
from turnout.operators.places import with_county_names
from turnout.operators.spatial import (
    intersection_areas,
    nearest_shape,
    explode_covering_shapes,
    with_covering_shapes,
)
from turnout.operators.sphere import with_covering_shapes_on_globe
from turnout.settings import HOME_COUNTRY
from turnout.sinks.editions import Output
from turnout.sinks.text_files import write_point_features
from turnout.sources.tables import read_tables
from turnout.workspace import materialize, resolve_output_path, spread

# Smaller overlaps are sliver polygons caused by the different resolutions of ZIP and county boundaries.
MIN_AREA_SHARE = 0.001


def geocode_addresses(registrations: DataFrame, address_points: DataFrame) -> DataFrame:
    """Return the distinct raw addresses from all countries, with coordinates where geocoding succeeded."""
    return geocode(
        registrations.select(*ADDRESS_COLUMNS).distinct(), address_points
    ).select(*ADDRESS_COLUMNS, "address", "lon", "lat")


def participant_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Geocode all registration addresses and export only the coordinates as GeoJSON."""
    points = materialize(
        geocode_addresses(
            *read_tables(spark, data_dir, "registrations", "address_points")
        )
    )
    write_point_features(
        points,
        Output(spark, resolve_output_path(spark, output_dir, "participant_points")),
    )
    return points


def domestic_points(
    registrations: DataFrame,
    address_points: DataFrame,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return the entered ZIP and the coordinates of each distinct, successfully geocoded domestic address."""
    addresses = (
        filter_by_country(registrations, home_country)
        .select(*HOUSEHOLD_COLUMNS)
        .distinct()
    )
    return geocode(addresses, address_points, "inner").select("zip", "lon", "lat")


def count_points_by_county(
    points: DataFrame, county_shapes: DataFrame, region_codes: DataFrame
) -> DataFrame:
    """Count the addresses in each county. ``on_border`` counts those that also match a neighbouring county."""
    matched = with_covering_shapes(
        materialize(points.groupBy("lon", "lat").count()), county_shapes, COUNTY
    )
    counts = (
        explode_covering_shapes(
            matched.selectExpr(
                "count", "IF(size(covering) > 1, count, 0) AS shared", "covering"
            )
        )
        .groupBy(*COUNTY)
        .agg(F.sum("count").alias("addresses"), F.sum("shared").alias("on_border"))
    )
    named_counts = with_county_names(counts, region_codes, "state_name")
    return named_counts.select(*COUNTY, "county", "state", "addresses", "on_border")


def geocoded_households_by_county(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Count domestic addresses per county using street-level coordinates instead of ZIP centroids."""
    registrations, address_points, *lookups = read_tables(
        spark,
        data_dir,
        "registrations",
        "address_points",
        "county_shapes",
        "region_codes",
    )
    return count_points_by_county(
        domestic_points(registrations, address_points, home_country), *lookups
    )


def compare_border_models(points: DataFrame, county_shapes: DataFrame) -> DataFrame:
    """Count points per county with ``planar`` and ``spherical`` borders, and those gained or lost with the latter."""
    point_counts = spread(materialize(located(points).groupBy("lon", "lat").count()))
    planar_matches = with_covering_shapes(
        point_counts, county_shapes, COUNTY
    ).withColumnRenamed("covering", "flat")
    all_matches = materialize(
        with_covering_shapes_on_globe(planar_matches, county_shapes, COUNTY)
    )
    in_planar = "array_contains(flat, county)"
    in_spherical = "array_contains(covering, county)"
    conditions = {
        "planar": in_planar,
        "spherical": in_spherical,
        "gained": f"NOT {in_planar}",
        "lost": f"NOT {in_spherical}",
    }
    return (
        all_matches.selectExpr("*", "explode(array_union(flat, covering)) AS county")
        .groupBy(*[f"county.{column}" for column in COUNTY])
        .agg(
            *[
                F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            ]
        )
    )


def spherical_county_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each county's geocoded address count changes when borders are treated as great-circle arcs."""
    return compare_border_models(
        *read_tables(spark, data_dir, "address_points", "county_shapes")
    )


def compare_with_zip_areas(points: DataFrame, zcta_shapes: DataFrame) -> DataFrame:
    """Count each entered ZIP's points: ``inside`` its area, only in others (``elsewhere``), or in none (``nowhere``).

    ``likely_zip`` is the area covering the most ``elsewhere`` points. Areas may overlap, so a point contributes
    to every covering area when choosing ``likely_zip``, but only its first match is included in the counts.
    """
    point_counts = materialize(
        points.groupBy(zip5("zip").alias("zip"), "lon", "lat").count()
    )
    conditions = {
        "inside": "place = 0 AND at_home",
        "elsewhere": "place = 0 AND NOT at_home",
        "nowhere": "place IS NULL",
        "votes": "place IS NOT NULL AND NOT at_home",
    }
    area_counts = (
        with_covering_shapes(point_counts, zcta_shapes, ["zip"])
        .selectExpr("zip", "count", "covering.zip AS areas")
        .selectExpr(
            "*",
            "array_contains(areas, zip) IS TRUE AS at_home",
            "posexplode_outer(areas) AS (place, area)",
        )
        .groupBy("zip", "area")
        .agg(
            *[
                F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            ]
        )
    )
    return area_counts.groupBy("zip").agg(
        *[
            F.sum(category).alias(category)
            for category in ("inside", "elsewhere", "nowhere")
        ],
        F.expr("min(IF(votes > 0, struct(-votes, area), NULL)).area AS likely_zip"),
    )


def zip_area_check(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Validate entered ZIPs against the ZIP areas covering the geocoded addresses, and suggest corrections."""
    registrations, address_points, zcta_shapes = read_tables(
        spark, data_dir, "registrations", "address_points", "zcta_shapes"
    )
    return compare_with_zip_areas(
        domestic_points(registrations, address_points, home_country), zcta_shapes
    )


def assign_nearest_county(
    address_points: DataFrame, county_shapes: DataFrame, max_distance_deg: float
) -> DataFrame:
    """Return geocoded addresses outside all counties, with the nearest county within ``max_distance_deg``, if any."""
    with_counties = with_covering_shapes(located(address_points), county_shapes, COUNTY)
    unmatched = materialize(with_counties.filter("size(covering) = 0").drop("covering"))
    nearest = materialize(
        nearest_shape(unmatched, county_shapes, COUNTY, max_distance_deg)
    )
    return join_lookup(unmatched, nearest, ["lon", "lat"]).selectExpr(
        "address", *COUNTY, "distance AS distance_deg"
    )


def nearest_county_for_stray_points(
    spark: SparkSession, data_dir: str, reach_deg: float = 0.5
) -> DataFrame:
    """Assign the nearest county to geocoded addresses that fall offshore because of low-resolution boundaries."""
    return assign_nearest_county(
        *read_tables(spark, data_dir, "address_points", "county_shapes"), reach_deg
    )


def area_crosswalk(
    zcta_shapes: DataFrame, county_shapes: DataFrame, zip_county: DataFrame
) -> DataFrame:
    """Compute each ZIP's ``area_share`` per county, with ``is_main`` and ``in_crosswalk`` flags.

    Shares are compared at 11 decimal places so that floating-point error cannot break a tie or drop a row.
    They sum to less than 1 where a ZIP covers water.
    """
    zip_areas = zcta_shapes.select("zip", shape_area("geometry").alias("whole"))
    crosswalk_pairs = zip_county.select("zip", *COUNTY, F.lit(True).alias("listed"))
    rounded_share = F.round("area_share", 11)
    shares = (
        intersection_areas(zcta_shapes, ["zip"], county_shapes, COUNTY)
        .join(zip_areas, "zip")
        .withColumn("area_share", F.expr("try_divide(least(area, whole), whole)"))
        .filter(rounded_share >= MIN_AREA_SHARE)
        .withColumn(
            "is_main",
            F.row_number().over(
                Window.partitionBy("zip").orderBy(rounded_share.desc(), *COUNTY)
            )
            == 1,
        )
    )
    return join_lookup(shares, crosswalk_pairs, ["zip", *COUNTY]).selectExpr(
        "zip", *COUNTY, "area_share", "is_main", "listed IS NOT NULL AS in_crosswalk"
    )


def zip_county_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a ZIP-to-county crosswalk from the share of each ZIP's area that lies in each county."""
    return area_crosswalk(
        *read_tables(spark, data_dir, "zcta_shapes", "county_shapes", "zip_county")
    )
