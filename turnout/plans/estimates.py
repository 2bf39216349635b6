"""Approximate aggregates from mergeable sketches, for when shuffling every address or donation is too expensive."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.dates import month_start
from turnout.operators.addresses import attendance_rows, household_hash, household_rows
from turnout.operators.places import with_zip_city
from turnout.settings import HOME_COUNTRY
from turnout.sinks.tables import publish_table
from turnout.sources.tables import read_table, read_tables
from turnout.workspace import materialize

# HyperLogLog with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

# A KLL sketch of this size has a rank error below 0.15% at 99% confidence.
QUANTILE_SKETCH_SIZE = 2048
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

REACH_DAYS = 90


def household_sketch() -> Column:
    """Return an aggregate expression for an HLL sketch of distinct households. The sketch stores no addresses."""
    return F.hll_sketch_agg(household_hash(), SKETCH_BITS)


def estimate_by_state(households_df: DataFrame, zip_lookup_df: DataFrame) -> DataFrame:
    """Estimate distinct households per ZIP state and event month from the output of ``household_rows``.

    A null month means all months. That estimate is computed by merging the state's monthly sketches.
    """
    monthly_df = (
        with_zip_city(households_df.filter("event_date IS NOT NULL"), zip_lookup_df)
        .groupBy("zip_state", month_start("event_date").alias("month"))
        .agg(household_sketch().alias("sketch"))
        .withColumnRenamed("zip_state", "state")
    )
    return monthly_df.groupingSets(
        [["state", "month"], ["state"]], "state", "month"
    ).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("households"))


def approx_households_by_state(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Estimate distinct households per state and month, and per state overall."""
    registrations_df, zip_lookup_df = read_tables(
        spark, data_dir, "registrations", "zip_lookup"
    )
    return estimate_by_state(
        household_rows(registrations_df, home_country), zip_lookup_df
    )


def daily_sketches(households_df: DataFrame) -> DataFrame:
    """Build one household ``sketch`` per ``day`` from the output of ``household_rows``."""
    dated_df = households_df.filter("event_date IS NOT NULL")
    return dated_df.groupBy(F.col("event_date").alias("day")).agg(
        household_sketch().alias("sketch")
    )


def estimate_reach_between(sketches_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return one row with the estimated distinct ``households`` from ``start`` to ``end``, inclusive."""
    in_range_df = sketches_df.filter(F.col("day").between(start, end))
    return in_range_df.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("households")
    )


def estimate_rolling_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate rolling 90-day and cumulative distinct households for each day in ``daily_sketches``.

    The windows process one sketch per calendar day, regardless of the number of registrations.
    """
    cumulative_window = Window.orderBy(F.unix_date("day"))
    rolling_window = cumulative_window.rangeBetween(1 - REACH_DAYS, 0)
    merged_sketch = F.hll_union_agg("sketch")
    return sketches_df.select(
        "day",
        F.hll_sketch_estimate(merged_sketch.over(rolling_window)).alias(
            f"reach_{REACH_DAYS}d"
        ),
        F.hll_sketch_estimate(merged_sketch.over(cumulative_window)).alias(
            "reach_to_date"
        ),
    )


def approx_rolling_reach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Publish daily sketches and use them to estimate rolling and cumulative household reach."""
    sketches_df = daily_sketches(
        household_rows(read_table(spark, data_dir, "registrations"), home_country)
    )
    return estimate_rolling_reach(
        publish_table(sketches_df, output_dir, "daily_household_sketches")
    )


def estimate_quantiles(donations_df: DataFrame) -> DataFrame:
    """Return approximate quantiles and the exact count, minimum and maximum of the amounts per event date.

    Each quantile is an observed amount. The sketch stores integer cents, since floating point would lose
    precision on very large amounts.
    """
    quantile_exprs = [
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {probability}D) * 0.01 AS decimal(18,2)) AS {name}"
        for name, probability in QUANTILES.items()
    ]
    return (
        donations_df.filter("event_date IS NOT NULL AND amount IS NOT NULL")
        .groupBy("event_date")
        .agg(
            F.count("*").alias("gifts"),
            F.min("amount").alias("min_amount"),
            F.expr(
                f"kll_sketch_agg_bigint(bigint(amount * 100), {QUANTILE_SKETCH_SIZE}) AS sketch"
            ),
            F.max("amount").alias("max_amount"),
        )
        .selectExpr("event_date", "gifts", "min_amount", *quantile_exprs, "max_amount")
    )


def approx_donation_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of donation amounts for each event date."""
    return estimate_quantiles(read_table(spark, data_dir, "donations"))


def find_busiest_zips(
    attendance_df: DataFrame, zip_lookup_df: DataFrame, min_share: float
) -> DataFrame:
    """Return ZIPs with at least ``min_share`` of ``total``, the count of ``attendance_rows`` with a non-null ZIP.

    ZIP cardinality is low enough that exact counts are as compact as a frequent-items sketch. They also
    merge in parallel and have no approximation error.
    """
    counts_df = materialize(
        attendance_df.filter("zip IS NOT NULL")
        .groupBy("zip")
        .agg(F.count("*").alias("registrations"))
    )
    with_total_df = counts_df.withColumn(
        "total", counts_df.select(F.sum("registrations")).scalar()
    )
    return with_zip_city(
        with_total_df.filter(f"registrations >= total * {min_share}"), zip_lookup_df
    ).select("zip", "zip_city", "zip_state", "registrations", "total")


def approx_busiest_zips(
    spark: SparkSession,
    data_dir: str,
    home_country: str = HOME_COUNTRY,
    min_share: float = 0.002,
) -> DataFrame:
    """Find the ZIPs that account for a large share of all domestic registrations."""
    registrations_df, zip_lookup_df = read_tables(
        spark, data_dir, "registrations", "zip_lookup"
    )
    return find_busiest_zips(
        attendance_rows(registrations_df, home_country), zip_lookup_df, min_share
    )
