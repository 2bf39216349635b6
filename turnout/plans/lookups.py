"""Persisted copies of the lookup tables, updated with downloaded corrections.

Each stored row retains its precedence columns, so merging files is idempotent and order-independent. Each run
reapplies the corrections to the current input lookup, so changes to that lookup are picked up too.
Any job can read a stored copy instead of the original by specifying it in ``Inputs`` or with ``--table``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.geometry import vertices
from turnout.operators.addresses import COUNTY, households_per_zip
from turnout.operators.groups import latest_per_key
from turnout.operators.interior import interior_points
from turnout.operators.spatial import intersection_areas, with_covering_shapes
from turnout.settings import HOME_COUNTRY
from turnout.sinks.tables import ScreenedTable, Table, publish_table
from turnout.sources.boundaries import validate_boundaries
from turnout.sources.lookup_files import read_lookup_records, read_downloads
from turnout.sources.tables import Downloads, read_table, read_tables
from turnout.workspace import materialize, resolve_output_path

# The highest values take precedence. These columns are null in the original rows, so any correction overrides them.
CORRECTION_ORDER = ("published", "arrival", "file_id", "record_no")

# Primary key columns of each lookup table.
KEYS = {
    "zip_lookup": ("zip",),
    "zip_county": ("zip", *COUNTY),
    "region_codes": COUNTY,
    "county_shapes": COUNTY,
}

# Intersections up to this area, in square degrees, count as touching rather than overlapping.
MIN_OVERLAP = 1e-6


def _reject_missing_required(
    records: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    null_checks = [
        f"IF({column} IS NULL, 'no_{column}', NULL)" for column in required_columns
    ]
    rejection = f"IF(reason IS NULL, NULL, struct({', '.join(records.drop('arrival').columns)}, reason)) AS rejection"
    return records.selectExpr(
        "*", f"coalesce({', '.join(null_checks)}) AS reason"
    ).selectExpr(*records.columns, rejection)


def validate_corrections(
    spark: SparkSession, downloads: Downloads, name: str
) -> DataFrame:
    """Return the downloaded records for the lookup ``name``, with ``rejection`` set on invalid records."""
    if name == "county_shapes":
        return (
            validate_boundaries(spark, downloads, name)
            .withColumnRenamed("line_no", "record_no")
            .drop("status")
        )
    records = read_lookup_records(spark, downloads, name)
    return _reject_missing_required(
        records,
        (
            records.drop(*CORRECTION_ORDER).columns
            if name == "region_codes"
            else KEYS[name]
        ),
    )


def apply_corrections(
    lookup: DataFrame, downloads: Downloads, name: str, output_dir: str | None
) -> DataFrame:
    """Apply ``downloads`` and all earlier corrections to ``lookup``, store the result as ``name`` and return it.

    Rejected records are quarantined in ``<name>_corrections``, along with those from earlier files.
    """
    spark = lookup.sparkSession
    validated = validate_corrections(spark, downloads, name)
    corrections_table = ScreenedTable(
        spark,
        resolve_output_path(spark, output_dir, f"{name}_corrections"),
        validated.schema,
    )
    if corrections_table.edition:
        validated = materialize(validated)
        rejected = corrections_table.rows_of(corrections_table.parts).filter(
            "rejection IS NOT NULL"
        )
        validated = validated.unionByName(
            rejected.join(validated.select("file_id").distinct(), "file_id", "anti")
        )
    corrections_table.replace(validated)
    accepted = corrections_table.read()
    table = Table(spark, resolve_output_path(spark, output_dir, name), accepted.schema)
    corrections = accepted.unionByName(table.read().filter("file_id IS NOT NULL"))
    table.replace(
        latest_per_key(
            corrections.unionByName(lookup, allowMissingColumns=True),
            KEYS[name],
            CORRECTION_ORDER,
        )
    )
    return table.read()


def _refresh(
    spark: SparkSession,
    data_dir: str,
    name: str,
    output_dir: str | None,
    folder: str | None,
) -> tuple[DataFrame, DataFrame]:
    """Apply the corrections and return both the input lookup and its refreshed stored copy."""
    # Materialize first: the input may be the stored copy itself, whose files are about to be replaced.
    lookup = materialize(read_table(spark, data_dir, name))
    return lookup, apply_corrections(
        lookup, read_downloads(spark, data_dir, folder), name, output_dir
    )


def with_merge_action(
    lookup: DataFrame, refreshed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the refreshed rows with their ``file_id`` and an ``action`` of inserted, updated or unchanged."""
    value_struct = f"struct({', '.join(lookup.drop(*keys).columns)})"
    return refreshed.join(
        lookup.selectExpr(*keys, f"{value_struct} AS before"), list(keys), "left"
    ).selectExpr(
        *lookup.columns,
        "file_id",
        f"IF(before IS NULL, 'inserted', IF(before = {value_struct}, 'unchanged', 'updated')) AS action",
    )


def zip_lookup_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Apply the downloaded corrections to a stored copy of the ZIP lookup and report the changes."""
    return with_merge_action(
        *_refresh(spark, data_dir, "zip_lookup", output_dir, folder), KEYS["zip_lookup"]
    )


def zip_county_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Upsert ZIP-county pairs and populations into a stored copy of the crosswalk, keeping a ZIP's other counties."""
    return with_merge_action(
        *_refresh(spark, data_dir, "zip_county", output_dir, folder), KEYS["zip_county"]
    )


def region_codes_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Merge new and renamed counties from the downloaded code files into a stored copy of the code table."""
    codes, refreshed = _refresh(spark, data_dir, "region_codes", output_dir, folder)
    return refreshed.join(
        codes.selectExpr(*COUNTY, "county AS before"), list(COUNTY), "left"
    ).selectExpr(
        *COUNTY,
        "state_abbr",
        "state_name",
        "county",
        "nullif(before, county) AS former_county",
        "before IS NULL AS is_new",
    )


def find_county_overlaps(shapes: DataFrame) -> DataFrame:
    """Return the overlap count and total overlap area, in square degrees, for each county that overlaps others."""
    other_shapes = shapes.selectExpr(
        "state_code AS other_state", "county_code AS other_county", "geometry"
    )
    return (
        intersection_areas(
            shapes, COUNTY, other_shapes, ["other_state", "other_county"]
        )
        .filter(
            f"(state_code != other_state OR county_code != other_county) AND area > {MIN_OVERLAP}D"
        )
        .groupBy(*COUNTY)
        .agg(
            F.count("*").alias("overlapping_counties"),
            F.sum("area").alias("overlap_deg2"),
        )
    )


def lost_neighbours(old_shapes: DataFrame, new_shapes: DataFrame) -> DataFrame:
    """Count each county's former neighbours that no longer share a vertex with it, omitting counties with none."""

    def explode_vertices(shapes: DataFrame) -> DataFrame:
        return shapes.select(
            F.struct(*COUNTY).alias("county"), F.inline(vertices("geometry"))
        )

    # The old shapes tile the map, so the set of counties collected per vertex stays small.
    vertex_counties = (
        explode_vertices(old_shapes)
        .groupBy("x", "y")
        .agg(F.sort_array(F.collect_set("county")).alias("met"))
        .select("met")
    )
    adjacency = vertex_counties.distinct().withColumn("county", F.explode("met"))
    new_vertices = (
        explode_vertices(new_shapes)
        .groupBy("county")
        .agg(F.collect_set(F.concat_ws(" ", "x", "y")).alias("ours"))
    )
    return (
        adjacency.selectExpr("county", "explode(met) AS other")
        .filter("county != other")
        .distinct()
        .join(new_vertices, "county")
        .join(new_vertices.toDF("other", "theirs"), "other")
        .filter("NOT arrays_overlap(ours, theirs)")
        .select("county.*")
        .groupBy(*COUNTY)
        .agg(F.count("*").alias("lost_neighbours"))
    )


def county_shapes_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Apply valid downloaded boundaries to a stored copy of the shapes, and report overlaps and lost neighbours."""
    shapes, refreshed = _refresh(spark, data_dir, "county_shapes", output_dir, folder)
    return (
        with_merge_action(shapes, refreshed, COUNTY)
        .join(find_county_overlaps(refreshed), list(COUNTY), "left")
        .join(lost_neighbours(shapes, refreshed), list(COUNTY), "left")
        .fillna(0, ["overlapping_counties", "overlap_deg2", "lost_neighbours"])
    )


def repair_points(zip_lookup: DataFrame, zcta_shapes: DataFrame) -> DataFrame:
    """Replace ZIP points that are missing or outside their ZCTA with an interior point, and add a ``status``.

    The status is no_area, filled (the point was missing), moved (it was outside the ZCTA) or kept.
    """
    status = """CASE
        WHEN geometry IS NULL THEN 'no_area'
        WHEN lon IS NULL OR lat IS NULL THEN 'filled'
        WHEN array_contains(covering.zip, zip) THEN 'kept'
        ELSE 'moved'
    END"""
    with_covering = with_covering_shapes(
        zip_lookup, zcta_shapes, ["zip"], few_points=True
    )
    zips = materialize(
        with_covering.join(zcta_shapes, "zip", "full")
        .withColumn("status", F.expr(status))
        .drop("covering")
    )
    replacement_points = interior_points(
        zips.filter("status IN ('filled', 'moved')"), "zip"
    )
    return zips.join(replacement_points, "zip", "left").selectExpr(
        "zip",
        "zip_city",
        "zip_state",
        "coalesce(y, lat) AS lat",
        "coalesce(x, lon) AS lon",
        "status",
    )


def zip_point_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Publish a ZIP lookup with each point inside its own ZCTA, and report the household count per ZIP."""
    zip_lookup, zcta_shapes, registrations = read_tables(
        spark, data_dir, "zip_lookup", "zcta_shapes", "registrations"
    )
    repaired = publish_table(
        repair_points(zip_lookup, zcta_shapes), output_dir, "repaired_zip_lookup"
    )
    return repaired.join(
        households_per_zip(registrations, home_country), "zip", "left"
    ).fillna({"households": 0})
