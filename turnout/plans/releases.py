"""Full releases of the lookup tables. Unlike a correction, a release is a full snapshot: omitted rows are deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.files import Folder
from turnout.operators.addresses import COUNTY, attendance_rows, households_per_zip
from turnout.operators.groups import latest_per_key
from turnout.operators.spatial import with_covering_shapes
from turnout.plans.lookups import CORRECTION_ORDER, KEYS, validate_corrections
from turnout.settings import HOME_COUNTRY
from turnout.sinks.tables import publish_with_quarantine, publish_table
from turnout.sources.tables import InputError, read_tables
from turnout.workspace import materialize

_CHANGE_TYPE_EXPR = """CASE
    WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' WHEN old = new THEN 'same' ELSE 'changed'
END AS action"""


def load_release(
    spark: SparkSession, path: str, name: str, output_dir: str | None
) -> DataFrame:
    """Publish the CSV file at ``path`` as ``released_<name>``, which any job can read in place of that lookup.

    Records are deduplicated by key, keeping the last one and its record_no. Records without a key are quarantined
    in ``<name>_release``.
    """
    if not Folder(spark, path).has(""):
        raise InputError(f"Unusable input: the release {path} is missing.")
    records = publish_with_quarantine(
        validate_corrections(spark, path, name), output_dir, f"{name}_release"
    ).read()
    latest_records = latest_per_key(records, KEYS[name], CORRECTION_ORDER).drop(
        *CORRECTION_ORDER[:-1]
    )
    return publish_table(latest_records, output_dir, f"released_{name}")


def compare_zip_lookups(
    current: DataFrame, released: DataFrame, zip_counts: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Return the change type, household count, and old and new counties for each ZIP in either lookup."""
    versions = with_covering_shapes(
        released.unionByName(current, allowMissingColumns=True), shapes, COUNTY
    )
    exprs_by_suffix = {
        "": "struct(zip_city, zip_state, lat, lon)",
        "_counties": "array_join(sort_array(transform(covering, one -> one.state_code || one.county_code)), ',')",
    }
    version_aggs = [
        F.expr(
            f"max(IF(record_no {null_check}, {value_expr}, NULL)) AS {version}{suffix}"
        )
        for version, null_check in (("old", "IS NULL"), ("new", "IS NOT NULL"))
        for suffix, value_expr in exprs_by_suffix.items()
    ]
    return (
        versions.groupBy("zip")
        .agg(F.max("record_no").alias("record_no"), *version_aggs)
        .join(zip_counts, "zip", "left")
        .selectExpr(
            "zip",
            "record_no",
            _CHANGE_TYPE_EXPR,
            "households",
            "old_counties",
            "new_counties",
        )
        .fillna({"households": 0, "old_counties": "", "new_counties": ""})
    )


def zip_release_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_file: str | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Load a full ZIP lookup release from a CSV file of any size and report its impact on households' counties.

    ``release_file`` defaults to zip_lookup_release.csv in the input folder.
    """
    current, registrations, shapes = read_tables(
        spark, data_dir, "zip_lookup", "registrations", "county_shapes"
    )
    # Materialize first: the current lookup may be the previous release, whose files are about to be replaced.
    current = materialize(current)
    released = load_release(
        spark,
        release_file or f"{data_dir}/zip_lookup_release.csv",
        "zip_lookup",
        output_dir,
    )
    return compare_zip_lookups(
        current, released, households_per_zip(registrations, home_country), shapes
    )


def crosswalk_release_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_file: str | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Load a full crosswalk release and report the attendance rows affected for each ZIP-county pair.

    ``release_file`` is a CSV file of any size and defaults to zip_county_release.csv in the input folder.
    Every column is read as a string.
    """
    current, registrations = read_tables(spark, data_dir, "zip_county", "registrations")
    join_keys = list(KEYS["zip_county"])
    current = materialize(current.selectExpr(*join_keys, "struct(population) AS old"))
    released = load_release(
        spark,
        release_file or f"{data_dir}/zip_county_release.csv",
        "zip_county",
        output_dir,
    )
    population_exprs = [
        "old.population AS old_population",
        "new.population AS new_population",
    ]
    return (
        current.join(
            released.selectExpr(*join_keys, "record_no", "struct(population) AS new"),
            join_keys,
            "full",
        )
        .join(
            attendance_rows(registrations, home_country).groupBy("zip").count(),
            "zip",
            "left",
        )
        .selectExpr(
            *join_keys,
            "record_no",
            _CHANGE_TYPE_EXPR,
            *population_exprs,
            "nvl(count, 0) AS attendance_rows",
        )
    )
