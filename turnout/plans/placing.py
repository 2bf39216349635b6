"""Fallback geocoding for addresses with missing or incorrect coordinates, and evaluation of its accuracy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.geometry import great_circle_km
from turnout.functions.text import address_line, trim_space, zip5
from turnout.operators.addresses import ADDRESS_COLUMNS, located
from turnout.operators.joins import join_lookup
from turnout.operators.medians import exact_min_median_max
from turnout.operators.replies import (
    MIN_OUTLIER_KM,
    MIN_REFERENCE_POINTS,
    classify_replies,
    build_postal_areas,
    with_postal_area,
)
from turnout.operators.roads import interpolate_between_neighbours, with_neighbours
from turnout.plans.geocoding import geocode_addresses
from turnout.settings import HOME_COUNTRY
from turnout.sinks.editions import Output
from turnout.sinks.tables import publish_table
from turnout.sinks.text_files import write_point_features
from turnout.sources.tables import read_tables
from turnout.workspace import materialize, resolve_output_path, create_small_dataframe

# Fallback levels, ordered from most precise to no match.
MATCH_LEVELS = ("interpolated", "road", "zip", "town", "none")


def _trim_and_upper(column: str) -> Column:
    return F.upper(trim_space(column))


def estimate_points(
    addresses: DataFrame,
    address_points: DataFrame,
    zip_lookup: DataFrame,
    home_country: str = HOME_COUNTRY,
    hide_own_number: bool = False,
) -> DataFrame:
    """Add the most precise available ``match_level``, plus ``estimate`` and ``zip_point`` as (lon, lat) structs.

    Coordinates are interpolated between known house numbers on the same road, or taken from the nearest number
    if the address is outside the known range. Domestic addresses then fall back to the ZIP centroid, and finally
    to the mean of the town's ZIP centroids.
    """
    geocoded_zips = located(zip_lookup)
    zip_centroids = geocoded_zips.selectExpr(
        "zip AS code", "struct(lon, lat) AS zip_point"
    )
    by_town = geocoded_zips.groupBy(
        _trim_and_upper("zip_city").alias("town"),
        _trim_and_upper("zip_state").alias("area"),
    )
    town_centroids = materialize(
        by_town.agg(F.expr("struct(avg(lon) AS lon, avg(lat) AS lat) AS town_point"))
    )

    join_keys = {
        "code": zip5(trim_space("zip")),
        "town": _trim_and_upper("city"),
        "area": _trim_and_upper("state"),
    }
    enriched = with_neighbours(addresses, address_points, hide_own_number)
    enriched = enriched.withColumns(
        {
            name: F.when(F.col("country") == home_country, key)
            for name, key in join_keys.items()
        }
    )
    enriched = join_lookup(
        join_lookup(enriched, zip_centroids, ["code"]), town_centroids, ["town", "area"]
    )

    nearest_point = F.coalesce("below", "above").dropFields("number")
    candidates = [
        interpolate_between_neighbours(),
        nearest_point,
        F.col("zip_point"),
        F.col("town_point"),
    ]
    level = F.coalesce(
        *[
            F.when(point.isNotNull(), name)
            for name, point in zip(MATCH_LEVELS, candidates)
        ],
        F.lit("none"),
    )
    estimate_columns = [
        level.alias("match_level"),
        F.coalesce(*candidates).alias("estimate"),
    ]
    return enriched.select(*addresses.columns, *estimate_columns, "zip_point")


def place_addresses(
    registrations: DataFrame,
    address_points: DataFrame,
    zip_lookup: DataFrame,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return each distinct address with its match_level, lon and lat.

    The level is ``exact`` if the geocoder has coordinates for the address line.
    """
    geocoded = materialize(geocode_addresses(registrations, address_points))
    estimated = estimate_points(
        geocoded.filter("lon IS NULL"), address_points, zip_lookup, home_country
    )
    exact_matches = located(geocoded).selectExpr(
        *ADDRESS_COLUMNS, "address", "'exact' AS match_level", "lon", "lat"
    )
    return exact_matches.unionByName(
        estimated.select(*ADDRESS_COLUMNS, "address", "match_level", "estimate.*")
    )


def geocode_with_fallback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Geocode and publish all registered addresses, falling back to interpolation, then ZIP or town centroids."""
    tables = read_tables(
        spark, data_dir, "registrations", "address_points", "zip_lookup"
    )
    return publish_table(
        place_addresses(*tables, home_country), output_dir, "placed_addresses"
    )


def compute_holdout_errors(
    registrations: DataFrame,
    address_points: DataFrame,
    zip_lookup: DataFrame,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return the geocoded address count and leave-one-out error statistics, in km, for each match level.

    zip_mean_km is the baseline error from using only the ZIP centroid. All addresses are evaluated in a single
    pass, since holding out a house number only requires using the next known number on the road.
    """
    ground_truth = located(geocode_addresses(registrations, address_points)).withColumn(
        "truth", F.struct("lon", "lat")
    )
    # Measure errors in millimetres because the median search uses buckets that are only fine-grained above 1.
    errors = materialize(
        estimate_points(
            ground_truth, address_points, zip_lookup, home_country, hide_own_number=True
        ).select(
            "match_level",
            (great_circle_km("estimate", "truth") * 1e6).alias("mm"),
            great_circle_km("zip_point", "truth").alias("zip_km"),
        )
    )
    mean_errors = errors.groupBy("match_level").agg(
        F.count("*").alias("addresses"),
        (F.avg("mm") / 1e6).alias("mean_km"),
        F.avg("zip_km").alias("zip_mean_km"),
    )
    median_max_exprs = ["median_mm / 1e6 AS median_km", "max_mm / 1e6 AS max_km"]
    return (
        create_small_dataframe(
            errors.sparkSession,
            [(level,) for level in MATCH_LEVELS],
            "match_level string",
        )
        .join(mean_errors, "match_level", "left")
        .join(
            exact_min_median_max(errors, ["match_level"], "mm"), "match_level", "left"
        )
        .selectExpr(
            "match_level",
            "nvl(addresses, 0) AS addresses",
            "mean_km",
            *median_max_exprs,
            "zip_mean_km",
        )
    )


def geocode_holdout_error(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Measure the error of each fallback level by leave-one-out validation on the geocoded addresses."""
    return compute_holdout_errors(
        *read_tables(spark, data_dir, "registrations", "address_points", "zip_lookup"),
        home_country,
    )


def _select_trusted_points(classified: DataFrame) -> DataFrame:
    """Return the geocoder responses that failed no validation check, with the address_points schema."""
    return classified.filter("verdict IN ('sound', 'unchecked')").select(
        "address", "lon", "lat"
    )


def geocoder_reply_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_outlier_km: float = MIN_OUTLIER_KM,
) -> DataFrame:
    """Flag geocoder responses that are far from their postal area or share coordinates across house numbers.

    The remaining points are published as trusted_address_points, a drop-in replacement for address_points.
    """
    address_points, zip_lookup = read_tables(
        spark, data_dir, "address_points", "zip_lookup"
    )
    classified = classify_replies(
        address_points, build_postal_areas(address_points, zip_lookup), min_outlier_km
    )
    classified = publish_table(classified, output_dir, "judged_replies")
    publish_table(
        _select_trusted_points(classified), output_dir, "trusted_address_points"
    )
    return classified


def geocode_with_validated_responses(
    registrations: DataFrame,
    address_points: DataFrame,
    zip_lookup: DataFrame,
    home_country: str = HOME_COUNTRY,
    min_outlier_km: float = MIN_OUTLIER_KM,
) -> DataFrame:
    """Geocode like ``place_addresses``, adding each response's ``verdict`` (null if there is no response).

    Outliers are re-estimated. Coarse responses keep their coordinates at level ``coarse`` but are not used to
    estimate neighbours. Addresses that match no other level, such as foreign ones, fall back to the centre of their
    postal area (level ``area``) if it has enough reference points and half of them are within ``min_outlier_km``.
    """
    areas = build_postal_areas(address_points, zip_lookup)
    classified = materialize(
        classify_replies(address_points, areas, min_outlier_km).select(
            "address", "lon", "lat", "verdict"
        )
    )
    addresses = (
        registrations.select(*ADDRESS_COLUMNS)
        .distinct()
        .withColumn("address", address_line())
    )
    geocoded = materialize(join_lookup(addresses, classified, ["address"]))
    base_columns = [*ADDRESS_COLUMNS, "address", "verdict"]
    has_usable_point = "nvl(verdict, 'no_point') NOT IN ('no_point', 'stray')"
    match_level_sql = "IF(verdict = 'coarse', verdict, 'exact') AS match_level"
    matched = geocoded.filter(has_usable_point).selectExpr(
        *base_columns, match_level_sql, "lon", "lat"
    )

    unmatched = geocoded.filter(f"NOT ({has_usable_point})").select(*base_columns)
    estimated = estimate_points(
        unmatched, _select_trusted_points(classified), zip_lookup, home_country
    )
    estimated = materialize(
        with_postal_area(estimated).withColumn(
            "area", F.expr("nvl2(estimate, NULL, area)")
        )
    )
    eligible_areas = areas.filter(
        (F.col("witnesses") >= MIN_REFERENCE_POINTS)
        & (F.col("spread_km") <= min_outlier_km)
    )
    area_fallback = {
        "match_level": F.expr("nvl2(centre, 'area', match_level)"),
        "estimate": F.coalesce("estimate", "centre"),
    }
    fallback_points = join_lookup(estimated, eligible_areas, ["area"]).withColumns(
        area_fallback
    )
    return matched.unionByName(
        fallback_points.select(*base_columns, "match_level", "estimate.*")
    )


def vetted_participant_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_country: str = HOME_COUNTRY,
    min_outlier_km: float = MIN_OUTLIER_KM,
) -> DataFrame:
    """Geocode and publish all registered addresses, re-estimating outliers, and export coordinate-only GeoJSON."""
    tables = read_tables(
        spark, data_dir, "registrations", "address_points", "zip_lookup"
    )
    geocoded = geocode_with_validated_responses(*tables, home_country, min_outlier_km)
    geocoded = publish_table(geocoded, output_dir, "vetted_addresses")
    write_point_features(
        geocoded,
        Output(
            spark, resolve_output_path(spark, output_dir, "vetted_participant_points")
        ),
    )
    return geocoded
