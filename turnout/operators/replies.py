"""Validate stored geocoder responses by comparing them with each other.

Geocoders rarely report a failed match. Instead they return a distant location, or the same point for many
addresses. Outliers are detected by their distance from the postal area's median, which is robust as long as
incorrect points are a minority. Coarse matches are detected by different house numbers sharing a point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.geometry import EARTH_RADIUS_KM, great_circle_km
from turnout.functions.text import tidy
from turnout.operators.addresses import located
from turnout.operators.joins import join_lookup
from turnout.operators.medians import median_from_flags, with_median_flag
from turnout.operators.roads import house_number
from turnout.settings import MISSING_TEXT
from turnout.workspace import materialize

# An outlier's distance from its area's centre exceeds both this minimum and this multiple of the median distance.
MIN_OUTLIER_KM = 50.0
OUTLIER_FACTOR = 10

# Minimum number of distinct points needed to identify one of them as an outlier.
MIN_REFERENCE_POINTS = 3

# Medians use 100 m buckets, so a task sorts at most 200,000 counts regardless of how many points an area has.
_STEPS_PER_KM = 10


def _with_area(df: DataFrame, fields: Sequence[Column]) -> DataFrame:
    """Add the ``area`` key, derived from the town, state and postal code in ``fields``."""
    names = ("_town", "_state", "_code")
    df = df.withColumns(dict(zip(names, fields)))
    df = df.withColumns(
        {name: F.nullif(F.upper(tidy(name)), F.lit(MISSING_TEXT)) for name in names}
    )
    return df.withColumn(
        "area", F.expr("nvl(_state, _town) || ', ' || nvl(left(_code, 5), _town)")
    ).drop(*names)


def with_postal_area(df: DataFrame) -> DataFrame:
    """Add ``area``: the state and five-character postal code parsed from the end of ``address``, for any country.

    Either part falls back to the town when missing. If the town is also missing, the area is null.
    """
    split_df = df.withColumn("_fields", F.expr("split(address, ', ')"))
    return _with_area(
        split_df, [F.try_element_at("_fields", F.lit(index)) for index in (-3, -2, -1)]
    ).drop("_fields")


def _median_distances(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's median ``km``, at bucket resolution, and its point count as ``witnesses``."""
    counts = df.groupBy(
        *keys, F.expr(f"floor(km * {_STEPS_PER_KM} + 0.5) AS steps")
    ).agg(F.count("*").alias("n"))
    median_km = (median_from_flags("steps").cast("double") / _STEPS_PER_KM).alias("km")
    return (
        with_median_flag(counts, keys, "steps")
        .groupBy(*keys)
        .agg(median_km, F.sum("n").alias("witnesses"))
    )


def build_postal_areas(address_points: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Materialize each area's reference point count, median ``centre`` and median distance from that centre.

    Reference points come from geocoder responses and the ZIP lookup, deduplicated so that spelling variants of an
    address count once. The median is computed per 3D Cartesian axis, so it is valid across the antimeridian.
    """
    zip_points = _with_area(
        located(zip_lookup), [F.col("zip_city"), F.col("zip_state"), F.col("zip")]
    )
    points = with_postal_area(located(address_points)).unionByName(
        zip_points, allowMissingColumns=True
    )
    reference_points = materialize(
        points.select("area", "lon", "lat").distinct()
    ).filter("area IS NOT NULL")

    lon, lat = F.radians("lon"), F.radians("lat")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cartesian = reference_points.withColumns(
        {axis: EARTH_RADIUS_KM * component for axis, component in axes.items()}
    )
    centres = materialize(
        _median_distances(
            cartesian.unpivot("area", list(axes), "axis", "km"), ["area", "axis"]
        )
        .groupBy("area", "witnesses")
        .agg(
            *[
                F.expr(f"max(km) FILTER (WHERE axis = '{axis}') AS {axis}")
                for axis in axes
            ]
        )
        .withColumn(
            "centre",
            F.expr(
                "struct(degrees(atan2(y, x)) AS lon, degrees(atan2(z, hypot(x, y))) AS lat)"
            ),
        )
        .drop(*axes)
    )
    distances = join_lookup(reference_points, centres, ["area"]).withColumn(
        "km", _km_from_centre()
    )
    return materialize(
        centres.join(
            _median_distances(distances, ["area"]).selectExpr(
                "area", "km AS spread_km"
            ),
            "area",
        )
    )


def _km_from_centre() -> Column:
    return great_circle_km(F.struct("lon", "lat"), "centre")


def classify_replies(
    address_points: DataFrame, areas: DataFrame, min_outlier_km: float = MIN_OUTLIER_KM
) -> DataFrame:
    """Return each geocoder response with its area, witnesses (reference point count), off_centre_km and verdict.

    The first matching ``verdict`` applies: no_point (missing coordinates), stray (outlier), coarse (point shared by
    different house numbers), unchecked (too few reference points in the area) or sound (passed all checks).
    """
    numbers = located(address_points).select(
        "lon", "lat", house_number().alias("number")
    )
    shared = (
        numbers.groupBy("lon", "lat")
        .agg(F.expr("min(number) < max(number) AS is_shared"))
        .filter("is_shared")
    )
    has_enough_points = F.col("witnesses") >= MIN_REFERENCE_POINTS
    is_outlier = F.col("off_centre_km") > F.greatest(
        F.lit(min_outlier_km), OUTLIER_FACTOR * F.col("spread_km")
    )
    verdict = (
        F.when(F.isnull("lon") | F.isnull("lat"), "no_point")
        .when(has_enough_points & is_outlier, "stray")
        .when(F.col("is_shared"), "coarse")
        .when(has_enough_points, "sound")
        .otherwise("unchecked")
    )
    responses = join_lookup(
        with_postal_area(address_points.select("address", "lon", "lat")),
        areas,
        ["area"],
    )
    with_distances = materialize(
        responses.withColumn("off_centre_km", _km_from_centre()).drop("centre")
    )
    enriched = join_lookup(with_distances, materialize(shared), ["lon", "lat"]).fillna(
        {"witnesses": 0}
    )
    return enriched.select(
        "address",
        "lon",
        "lat",
        "area",
        "witnesses",
        "off_centre_km",
        verdict.alias("verdict"),
    )
