"""Map ZIP codes to cities and counties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.addresses import COUNTY, located
from turnout.operators.joins import join_lookup
from turnout.operators.spatial import explode_covering_shapes, with_covering_shapes
from turnout.operators.sphere import with_covering_shapes_on_globe


def with_zip_city(df: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Add zip_city and zip_state, which are null for an unknown ZIP."""
    return join_lookup(df, zip_lookup.select("zip", "zip_city", "zip_state"), ["zip"])


def with_zip_point(df: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Add the lon and lat of the ZIP centroid, dropping rows whose ZIP has no coordinates."""
    return join_lookup(
        df, located(zip_lookup).select("zip", "lon", "lat"), ["zip"], "inner"
    )


def join_crosswalk_counties(
    df: DataFrame, zip_county: DataFrame, how: str = "left"
) -> DataFrame:
    """Join to the ZIP-county crosswalk, repeating each row per matching county without apportioning its values."""
    return join_lookup(df, zip_county.select("zip", *COUNTY), ["zip"], how)


def with_covering_counties(
    zip_points: DataFrame, county_shapes: DataFrame, spherical: bool = False
) -> DataFrame:
    """Add the array of counties ``covering`` each row's ZIP centroid. Assumes few rows per ZIP."""
    if spherical:
        return with_covering_shapes_on_globe(zip_points, county_shapes, COUNTY)
    return with_covering_shapes(zip_points, county_shapes, COUNTY, few_points=True)


def build_zip_centre_crosswalk(
    zip_lookup: DataFrame, county_shapes: DataFrame
) -> DataFrame:
    """Build a spatial crosswalk with zip, state_code and county_code for each county that covers a ZIP centroid."""
    return explode_covering_shapes(
        with_covering_counties(zip_lookup, county_shapes)
    ).select("zip", *COUNTY)


def join_covering_counties(
    df: DataFrame,
    zip_lookup: DataFrame,
    county_shapes: DataFrame,
    spherical: bool = False,
) -> DataFrame:
    """Spatially join each row to every county that covers its ZIP centroid. Aggregate by ZIP before calling."""
    with_counties = with_covering_counties(
        with_zip_point(df, zip_lookup), county_shapes, spherical
    )
    return explode_covering_shapes(with_counties).drop("lon", "lat")


def households_per_county(
    zip_counts: DataFrame, zip_lookup: DataFrame, county_shapes: DataFrame
) -> DataFrame:
    """Roll up household counts from ZIP to state_code and county_code, using the ZIP centroid."""
    with_counties = join_covering_counties(zip_counts, zip_lookup, county_shapes)
    return with_counties.groupBy(*COUNTY).agg(F.sum("households").alias("households"))


def with_county_names(
    df: DataFrame, region_codes: DataFrame, state_column: str
) -> DataFrame:
    """Add county and state, taking state from ``state_column``. Both are null for unknown codes."""
    return join_lookup(
        df,
        region_codes.selectExpr(*COUNTY, "county", f"{state_column} AS state"),
        COUNTY,
    )
