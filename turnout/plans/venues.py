"""Geographic analysis of audience concentration, used to choose venues for in-person events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.geometry import vertices
from turnout.functions.projection import Albers
from turnout.functions.text import county_id
from turnout.operators.addresses import COUNTY, households_per_zip, located
from turnout.operators.centres import geometric_medians
from turnout.operators.clusters import k_means
from turnout.operators.components import connected_components
from turnout.operators.joins import join_lookup
from turnout.operators.places import (
    households_per_county,
    with_county_names,
    with_covering_counties,
)
from turnout.operators.spatial import sum_weights_within_radii
from turnout.plans.maps import project_mainland_points
from turnout.settings import HOME_COUNTRY
from turnout.sources.tables import read_table, read_tables
from turnout.workspace import materialize

RADII_KM = (25, 100)


def count_households_within_radii(
    zip_counts: DataFrame, zip_lookup: DataFrame
) -> DataFrame:
    """Return each geocoded ZIP with its ``own`` household count and the total within each radius, including ``own``.

    Households are pre-aggregated by ZIP, so the radius search compares ZIP centroids rather than households.
    """
    zips_with_counts = located(zip_lookup).join(zip_counts, "zip", "left")
    zip_points = materialize(
        zips_with_counts.selectExpr(
            "zip", "lon", "lat", "coalesce(households, 0) AS own"
        )
    )
    radius_totals = sum_weights_within_radii(
        zip_points,
        zip_points.filter("own > 0").withColumnRenamed("own", "weight"),
        RADII_KM,
    )
    return (
        zip_points.join(radius_totals, ["lon", "lat"], "left")
        .drop("lon", "lat")
        .fillna(0)
    )


def households_within_radius(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Count the households within 25 and 100 km of each ZIP centroid."""
    registrations, zip_lookup = read_tables(
        spark, data_dir, "registrations", "zip_lookup"
    )
    return count_households_within_radii(
        households_per_zip(registrations, home_country), zip_lookup
    )


def find_high_audience_regions(
    county_counts: DataFrame, county_shapes: DataFrame
) -> DataFrame:
    """Return each high-audience county with its region id (the region's minimum county id) and region totals.

    A county qualifies if its household count is at least the median among counties with households. Counties
    that share a vertex are adjacent. All table sizes here are bounded by the county geometry, not audience size.
    """
    counts_by_id = materialize(
        county_counts.select(county_id().alias("id"), "households")
    )
    high_audience_counties = counts_by_id.filter(
        F.col("households") >= counts_by_id.select(F.median("households")).scalar()
    )
    high_audience_shapes = county_shapes.select(
        county_id().alias("id"), "geometry"
    ).join(high_audience_counties, "id", "semi")
    adjacency_edges = (
        high_audience_shapes.select("id", F.inline(vertices("geometry")))
        .selectExpr("0 AS block", "id AS a", "min(id) OVER (PARTITION BY x, y) AS b")
        .filter("a != b")
        .distinct()
    )
    region_window = Window.partitionBy(F.coalesce("component", "id"))
    return high_audience_counties.join(
        connected_components(adjacency_edges).toDF("id", "component"), "id", "left"
    ).select(
        "id",
        "households",
        F.min("id").over(region_window).alias("region"),
        F.count("*").over(region_window).alias("region_counties"),
        F.sum("households").over(region_window).alias("region_households"),
    )


def audience_regions(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Group adjacent high-audience counties into regions using connected components."""
    registrations, zip_lookup, county_shapes = read_tables(
        spark, data_dir, "registrations", "zip_lookup", "county_shapes"
    )
    zip_counts = households_per_zip(registrations, home_country)
    return find_high_audience_regions(
        households_per_county(zip_counts, zip_lookup, county_shapes), county_shapes
    )


def compute_state_geometric_medians(
    zip_counts: DataFrame, zip_lookup: DataFrame
) -> DataFrame:
    """Return each ZIP lookup state's geocoded household count, geometric median and mean distance to it (``mean_km``)."""
    zip_centroids = (
        located(zip_lookup)
        .selectExpr("zip", "zip_state AS state", "lon", "lat")
        .filter("state IS NOT NULL")
    )
    weighted_points = join_lookup(
        zip_counts, zip_centroids, ["zip"], "inner"
    ).withColumnRenamed("households", "weight")
    return geometric_medians(weighted_points, "state").withColumnRenamed(
        "weight", "households"
    )


def audience_centre_by_state(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Find the location that minimizes the mean distance to each state's households."""
    registrations, zip_lookup = read_tables(
        spark, data_dir, "registrations", "zip_lookup"
    )
    return compute_state_geometric_medians(
        households_per_zip(registrations, home_country), zip_lookup
    )


def find_hubs(address_points: DataFrame, hubs: int, seed: int) -> DataFrame:
    """Run k-means and return each hub's projected centroid in metres, address count and sum of squared distances."""
    clusters = k_means(
        project_mainland_points(address_points), hubs, seed, tolerance=10_000
    )
    return clusters.selectExpr(
        "cluster AS hub",
        "x",
        "y",
        "points AS addresses",
        "squared_distance / 1e6 AS squared_km",
    )


def audience_hubs(
    spark: SparkSession, data_dir: str, hubs: int = 12, seed: int = 0
) -> DataFrame:
    """Cluster the geocoded mainland addresses into regional hubs."""
    return find_hubs(read_table(spark, data_dir, "address_points"), hubs, seed)


def audience_hub_places(
    spark: SparkSession, data_dir: str, hubs: int = 12, seed: int = 0
) -> DataFrame:
    """Return each regional hub's longitude and latitude, with the county that covers it, if any."""
    address_points, county_shapes, region_codes = read_tables(
        spark, data_dir, "address_points", "county_shapes", "region_codes"
    )
    unprojected_hubs = find_hubs(address_points, hubs, seed).withColumn(
        "place", Albers().unproject("x", "y")
    )
    hub_points = materialize(
        unprojected_hubs.selectExpr(
            "hub", "place.x AS lon", "place.y AS lat", "addresses"
        )
    )
    hub_counties = with_covering_counties(hub_points, county_shapes).selectExpr(
        "*", "inline(array(array_min(covering)))"
    )
    return with_county_names(hub_counties, region_codes, "state_name").select(
        *hub_points.columns, *COUNTY, "county", "state"
    )
