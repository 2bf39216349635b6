"""Tables for rendering maps: county choropleths, heat maps, dot maps and outlines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.charts import format_tooltip_line, scale_position, tooltip
from turnout.functions.dates import month_start
from turnout.functions.geometry import shape_area, vertices
from turnout.functions.numbers import parse_count
from turnout.functions.projection import CONUS_ALBERS, NAD83, Albers, transform_shape
from turnout.functions.text import join_text
from turnout.operators.addresses import (
    COUNTY,
    HOUSEHOLD_COLUMNS,
    household_rows,
    households_per_zip,
    located,
)
from turnout.operators.dissolve import dissolve
from turnout.operators.groups import top_per_key
from turnout.operators.places import (
    households_per_county,
    join_covering_counties,
    with_county_names,
)
from turnout.operators.shapes import reproject_to_wgs84
from turnout.operators.simplify import simplify_shapes
from turnout.plans.households import count_by_county
from turnout.settings import HOME_COUNTRY, MAP_FILL_LIMITS, OFF_MAP_STATES, Limits
from turnout.sinks.editions import Output
from turnout.sinks.tables import publish_table
from turnout.sources.tables import InputError, read_table, read_tables
from turnout.sources.workbooks import (
    count_cell,
    read_workbook_folder,
    parse_workbooks,
    text_cell,
)
from turnout.workspace import materialize

# Bounding box of the contiguous US, in degrees.
MAINLAND_FILTER = "lon BETWEEN -125 AND -66 AND lat BETWEEN 24 AND 50"

_COUNTY_SHEET_COLUMNS = {
    "county": ("county", text_cell),
    "state": ("state", text_cell),
    "n": ("n", count_cell),
}


def exclude_states(
    counties: DataFrame, states: Sequence[str] = OFF_MAP_STATES
) -> DataFrame:
    """Filter out counties in ``states``, keeping those with a null state."""
    return counties.filter(F.isnull("state") | ~F.col("state").isin(*states))


def read_county_workbook(spark: SparkSession, path: str) -> DataFrame:
    """Read the counts from the county workbook that ``households_by_county`` published at ``path``."""
    folders = Output(spark, path).paths()
    if not folders:
        raise InputError(f"No county workbook has been published at {path}.")
    rows = materialize(
        parse_workbooks(
            read_workbook_folder(spark, folders[0], "counties"), _COUNTY_SHEET_COLUMNS
        )
    )
    if rejected := rows.select("rejection.*").dropna(how="all").first():
        raise InputError(f"{rejected.file_name}: {rejected.reason}")
    return rows.select("county", "state", "n")


def build_county_choropleth(
    counts: DataFrame,
    county_shapes: DataFrame,
    region_codes: DataFrame,
    shapes_epsg: int = NAD83,
    off_map_states: Sequence[str] = OFF_MAP_STATES,
    limits: Limits = MAP_FILL_LIMITS,
) -> DataFrame:
    """Return each mapped county with its count ``n``, colour scale position, tooltip and geometry in metres.

    ``counts`` is joined on county and state name. A county with no count, or a count outside ``limits``, has a
    null ``fill`` and is rendered grey.
    """
    counties = exclude_states(
        with_county_names(county_shapes, region_codes, "state_name"), off_map_states
    )
    return counties.join(counts, ["county", "state"], "left").select(
        *COUNTY,
        "county",
        "state",
        "n",
        scale_position("n", limits).alias("fill"),
        tooltip(
            join_text(", ", "county", "state"), format_tooltip_line("Households", "n")
        ).alias("label"),
        transform_shape("geometry", shapes_epsg, CONUS_ALBERS).alias("geometry"),
    )


def county_map_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    county_workbook: str | None = None,
    home_country: str = HOME_COUNTRY,
    shapes_epsg: int = NAD83,
    off_map_states: Sequence[str] = OFF_MAP_STATES,
    limits: Limits = MAP_FILL_LIMITS,
) -> DataFrame:
    """Publish the county map: each mainland county's household count, colour, tooltip and projected geometry.

    Counts come from the published ``county_workbook`` if given, otherwise from the registrations.
    """
    county_shapes, region_codes = read_tables(
        spark, data_dir, "county_shapes", "region_codes"
    )
    if county_workbook:
        counts = read_county_workbook(spark, county_workbook)
    else:
        registrations, zip_lookup = read_tables(
            spark, data_dir, "registrations", "zip_lookup"
        )
        zip_counts = households_per_zip(registrations, home_country)
        counts = count_by_county(
            zip_counts,
            zip_lookup,
            reproject_to_wgs84(county_shapes, shapes_epsg),
            region_codes,
        )
    choropleth = build_county_choropleth(
        counts, county_shapes, region_codes, shapes_epsg, off_map_states, limits
    )
    return publish_table(choropleth, output_dir, "county_map")


def compute_household_density(
    zip_counts: DataFrame,
    zip_lookup: DataFrame,
    county_shapes: DataFrame,
    zip_county: DataFrame,
) -> DataFrame:
    """Compute each county's household density by area (equal-area projection) and by crosswalk population."""
    area_km2 = shape_area(transform_shape("geometry", NAD83, CONUS_ALBERS)) / 1e6
    county_population = zip_county.groupBy(*COUNTY).agg(
        F.sum(parse_count("population")).alias("population")
    )
    return (
        county_shapes.select(*COUNTY, area_km2.alias("area_km2"))
        .join(
            households_per_county(zip_counts, zip_lookup, county_shapes),
            list(COUNTY),
            "left",
        )
        .join(county_population, list(COUNTY), "left")
        .fillna(0, ["households", "population"])
        .selectExpr(
            *COUNTY,
            "households",
            "area_km2",
            "population",
            "try_divide(1000 * households, area_km2) AS per_1000_km2",
            "try_divide(10000 * households, population) AS per_10000_residents",
        )
    )


def county_household_density(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Normalize county household counts by land area and population, so that large counties don't dominate."""
    registrations, *lookups = read_tables(
        spark, data_dir, "registrations", "zip_lookup", "county_shapes", "zip_county"
    )
    return compute_household_density(
        households_per_zip(registrations, home_country), *lookups
    )


def build_monthly_frames(
    registrations: DataFrame,
    zip_lookup: DataFrame,
    county_shapes: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return ``new_households``, their running total ``n`` and its colour scale position per county and month.

    Each household in ``household_rows`` is new in the month of its first event. Households first seen before
    ``start_date`` also count towards ``n``.
    """
    first_month = F.lit(start_date.replace(day=1))
    last_month = F.lit(end_date.replace(day=1))
    first_seen = (
        registrations.groupBy(*HOUSEHOLD_COLUMNS)
        .agg(month_start(F.min("event_date")).alias("month"))
        .filter("month IS NOT NULL")
    )
    new_households = join_covering_counties(
        first_seen.groupBy("zip", "month").count(), zip_lookup, county_shapes
    ).drop("zip")
    months = F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
    county_month_spine = county_shapes.select(
        *COUNTY, F.explode(months).alias("month"), F.lit(0).alias("count")
    )
    return (
        new_households.unionByName(county_month_spine)
        .groupBy(*COUNTY, "month")
        .agg(F.sum("count").alias("new_households"))
        .withColumn(
            "n",
            F.sum("new_households").over(Window.partitionBy(*COUNTY).orderBy("month")),
        )
        .filter(F.col("month").between(first_month, last_month))
        .withColumn("fill", scale_position("n", MAP_FILL_LIMITS))
    )


def county_map_monthly_frames(
    spark: SparkSession,
    data_dir: str,
    home_country: str = HOME_COUNTRY,
    first: date = date(2020, 1, 1),
    last: date = date(2021, 12, 1),
) -> DataFrame:
    """Build the frames of an animated map: new and cumulative households for every county and month."""
    registrations, *lookups = read_tables(
        spark, data_dir, "registrations", "zip_lookup", "county_shapes"
    )
    return build_monthly_frames(
        household_rows(registrations, home_country), *lookups, first, last
    )


def project_mainland_points(points: DataFrame) -> DataFrame:
    """Return the projected x and y of each point within the mainland bounding box."""
    return (
        points.filter(MAINLAND_FILTER)
        .select(Albers().project("lon", "lat").alias("place"))
        .select("place.*")
    )


def compute_grid_density(
    points: DataFrame, base_cell_km: int = 5, zooms: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Compute the point count and mean position per square grid cell, at several resolutions.

    Points are aggregated once at the finest resolution, then rolled up into cells ``zoom`` times as wide.
    """
    cell_keys = [
        F.expr(f"floor({axis} / {base_cell_km * 1000}) AS cell_{axis}") for axis in "xy"
    ]
    base_grid = points.groupBy(*cell_keys).agg(
        F.count("*").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y")
    )
    rollup_keys = [
        F.expr(f"int(floor(cell_{axis} / zoom)) AS cell_{axis}") for axis in "xy"
    ]
    return (
        base_grid.withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy(F.expr(f"zoom * {base_cell_km} AS cell_km"), *rollup_keys)
        .agg(
            F.sum("n").alias("addresses"),
            F.expr("sum(x) / sum(n) AS mean_x"),
            F.expr("sum(y) / sum(n) AS mean_y"),
        )
    )


def address_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geocoded addresses in equal-area cells of 5, 20 and 80 km, for a heat map."""
    return compute_grid_density(
        project_mainland_points(read_table(spark, data_dir, "address_points"))
    )


def sample_per_cell(points: DataFrame, per_cell: int, seed: int) -> DataFrame:
    """Sample up to ``per_cell`` points from each one-degree cell, with weights that sum to the cell's count.

    Points are ranked by a hash of their address, so the sample is independent of row order and partitioning.
    """
    cell_keys = ["cell_lon", "cell_lat"]
    binned = located(points).selectExpr(
        "int(floor(lon)) AS cell_lon", "int(floor(lat)) AS cell_lat", "*"
    )
    hashed = binned.withColumn("lot", F.xxhash64(F.lit(seed), "address"))
    return (
        top_per_key(hashed, cell_keys, ["lot", "address"], per_cell, "pick")
        .join(binned.groupBy(*cell_keys).count(), cell_keys)
        .selectExpr(
            *cell_keys,
            "pick",
            "address",
            "lon",
            "lat",
            f"count / least(count, {per_cell}) AS weight",
        )
    )


def map_point_sample(
    spark: SparkSession, data_dir: str, per_cell: int = 20, seed: int = 0
) -> DataFrame:
    """Take a weighted, stratified sample of the geocoded points for a dot map, keeping sparse areas visible."""
    return sample_per_cell(
        read_table(spark, data_dir, "address_points"), per_cell, seed
    )


def dissolve_counties_by_state(county_shapes: DataFrame) -> DataFrame:
    """Return each state's county count, and the area, perimeter and geometry of the counties' union in degrees."""
    county_counts = county_shapes.groupBy("state_code").agg(
        F.count("*").alias("counties")
    )
    outlines = dissolve(county_shapes, "state_code")
    return county_counts.join(outlines, "state_code").withColumnsRenamed(
        {"area": "area_deg2", "perimeter": "perimeter_deg"}
    )


def state_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve county shapes into state outlines, keeping lakes, islands and exclaves."""
    return dissolve_counties_by_state(read_table(spark, data_dir, "county_shapes"))


def county_shapes_simplified(
    spark: SparkSession, data_dir: str, tolerance_deg: float = 0.05
) -> DataFrame:
    """Simplify county shapes without gaps or overlaps for a national map, where 0.05 degrees is about a pixel."""
    shapes = read_table(spark, data_dir, "county_shapes")
    vertex_count = F.size(vertices("geometry"))
    return (
        simplify_shapes(shapes, COUNTY, tolerance_deg)
        .join(
            shapes.select(*COUNTY, vertex_count.alias("vertices_before")), list(COUNTY)
        )
        .select(
            *COUNTY, "vertices_before", vertex_count.alias("vertices_after"), "geometry"
        )
    )
