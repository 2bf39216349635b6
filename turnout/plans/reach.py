"""Exact distinct household counts for any set of events and counties, from stored bitmaps that contain no addresses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.dates import month_start
from turnout.operators.addresses import COUNTY, EVENT_COLUMNS, household_events
from turnout.operators.bitmaps import (
    build_bitmaps,
    count_union,
    greedy_cover,
    union_bitmaps,
    with_member_numbers,
)
from turnout.operators.places import join_crosswalk_counties
from turnout.settings import HOME_COUNTRY
from turnout.sinks.tables import open_table, publish_table
from turnout.sources.tables import read_tables

# Emit each row once for its state, if it has one, and once for the national total (null state_code).
_EXPLODE_AREAS = "explode(array_distinct(array(struct(state_code), struct(string(NULL) AS state_code)))) AS area"


def build_audience_bitmaps(
    registrations: DataFrame, zip_county: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Build a household bitmap per event and crosswalk county. Households with no county get null county codes.

    Households are numbered in ZIP order, so each county spans few bitmap words. The numbering is only valid
    within a single output table.
    """
    household = F.struct("zip", "street", "city", "state").alias("household")
    attended = household_events(registrations, home_country).select(
        household, *EVENT_COLUMNS
    )
    numbered = with_member_numbers(attended, "household").select(
        "household.zip", "number", *EVENT_COLUMNS
    )
    return build_bitmaps(
        join_crosswalk_counties(numbered, zip_county), [*EVENT_COLUMNS, *COUNTY]
    )


def count_reach(audiences: DataFrame, condition: Column) -> int:
    """Count distinct households in the audiences that match a condition on event, date and county codes."""
    return count_union(audiences.filter(condition)).first().members


def _load_or_build_audiences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    path: str | None,
    country: str,
) -> DataFrame:
    if path:
        return open_table(spark, path)
    bitmaps = build_audience_bitmaps(
        *read_tables(spark, data_dir, "registrations", "zip_county"), country
    )
    return publish_table(bitmaps, output_dir, "audiences")


def rank_events_by_incremental_reach(audiences: DataFrame, picks: int) -> DataFrame:
    """Greedily rank events by the number of new households each one adds, per state and nationally."""
    selected = greedy_cover(
        audiences.selectExpr("*", _EXPLODE_AREAS),
        "area",
        ["event_date", "event"],
        picks,
    )
    metric_exprs = ["members AS audience", "added", "reach", "reach / total AS share"]
    return selected.selectExpr("area.*", "pick", *EVENT_COLUMNS, *metric_exprs)


def widest_reach_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    picks: int = 10,
    audiences: str | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Greedily select the events that together reach the most distinct households, per state and nationally.

    The audience bitmaps are built and published first, unless ``audiences`` gives the path of a published table.
    """
    return rank_events_by_incremental_reach(
        _load_or_build_audiences(spark, data_dir, output_dir, audiences, home_country),
        picks,
    )


def exact_reach_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    audiences: str | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Count distinct households by state and event month, with national and all-month rollups.

    A null state_code marks the national total, and a null month marks the total across months. The audience
    bitmaps are built and published first, unless ``audiences`` gives the path of a published table.
    """
    bitmaps = _load_or_build_audiences(
        spark, data_dir, output_dir, audiences, home_country
    )
    monthly = union_bitmaps(
        bitmaps.withColumn("month", month_start("event_date")), ["state_code", "month"]
    )
    rollup_rows = monthly.selectExpr("*", _EXPLODE_AREAS).withColumn(
        "month", F.expr("explode(array(month, NULL))")
    )
    return count_union(rollup_rows, ["area", "month"]).selectExpr(
        "area.*", "month", "members AS households"
    )
