"""Repeat attendance, retention and audience overlap. Only households with a street address can be tracked."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.dates import month_start
from turnout.operators.addresses import (
    EVENT_COLUMNS,
    HOUSEHOLD_COLUMNS,
    household_events,
    traceable_rows,
)
from turnout.operators.groups import split_hot_groups
from turnout.operators.joins import join_lookup, null_safe_join
from turnout.operators.medians import median_from_flags, with_median_flag
from turnout.operators.overlap import count_shared_members
from turnout.settings import HOME_COUNTRY
from turnout.sources.tables import read_table
from turnout.workspace import materialize


def with_previous_date(visits: DataFrame) -> DataFrame:
    """Deduplicate ``household_events`` rows and add the household's previous event date to each."""
    regular_rows, hot_rows = split_hot_groups(visits, HOUSEHOLD_COLUMNS)
    household_window = Window.partitionBy(*HOUSEHOLD_COLUMNS).orderBy(
        F.unix_date("event_date")
    )
    previous_date = F.max("event_date").over(
        household_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    result = regular_rows.distinct().withColumn("previous_date", previous_date)
    if hot_rows is None:
        return result
    # For hot keys, run the window over distinct dates, which bounds each partition by the date range.
    hot_dates = (
        hot_rows.drop("event").distinct().withColumn("previous_date", previous_date)
    )
    return result.unionByName(null_safe_join(hot_rows.distinct(), hot_dates))


def count_returning_households(visits: DataFrame) -> DataFrame:
    """Count total, new and returning households per event in ``household_events``, with the median gap in days.

    A household counts as new at every event on its first date. Counts are pre-aggregated by event and gap, so
    the median needs only one row per distinct gap.
    """
    gap_counts = (
        with_previous_date(visits)
        .groupBy(*EVENT_COLUMNS, F.datediff("event_date", "previous_date").alias("gap"))
        .agg(F.count("*").alias("n"))
    )
    return (
        with_median_flag(gap_counts, EVENT_COLUMNS, "gap")
        .groupBy(*EVENT_COLUMNS)
        .agg(
            F.sum("n").alias("households"),
            F.expr("sum(n) - max(total) AS new_households"),
            F.max("total").alias("returning_households"),
            median_from_flags("gap").cast("double").alias("median_gap_days"),
        )
    )


def new_and_returning_households(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Report new and returning households per event, and the median days since their previous event."""
    return count_returning_households(
        household_events(read_table(spark, data_dir, "registrations"), home_country)
    )


def build_cohort_table(registrations: DataFrame) -> DataFrame:
    """Count active households per ``cohort`` and ``months_since``, from the output of ``traceable_rows``.

    A cohort is the month of a household's first event. Each cohort gets a row for every month through the last
    month with any activity. The arrays, maps and window stay small, with one entry per calendar month.
    """
    activity = (
        registrations.groupBy(*HOUSEHOLD_COLUMNS)
        .agg(F.collect_set(month_start("event_date")).alias("months"))
        .selectExpr("array_min(months) AS cohort", "explode(months) AS month")
        .groupBy("cohort", "month")
        .count()
    )
    return (
        activity.groupBy("cohort")
        .agg(
            F.expr("map_from_entries(collect_list(struct(month, count))) AS by_month"),
            F.max("month").alias("last"),
        )
        .withColumn("last", F.max("last").over(Window.partitionBy()))
        .withColumn(
            "months_since",
            F.expr("explode(sequence(0, int(months_between(last, cohort))))"),
        )
        .selectExpr(
            "cohort",
            "months_since",
            "by_month[cohort] AS cohort_size",
            "coalesce(by_month[add_months(cohort, months_since)], 0) AS active",
        )
        .withColumn("retention", F.expr("active / cohort_size"))
    )


def household_cohort_retention(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Compute monthly retention for each cohort of first-time households."""
    return build_cohort_table(
        traceable_rows(read_table(spark, data_dir, "registrations"), home_country)
    )


def compute_audience_overlap(visits: DataFrame) -> DataFrame:
    """Return event pairs from ``household_events`` with at least two ``shared`` households, earlier event first.

    ``jaccard`` is the shared count divided by the number of households at either event. Events get surrogate
    keys first, so the aggregation shuffles integers instead of names.
    """
    events = materialize(
        visits.select(*EVENT_COLUMNS)
        .distinct()
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    keyed_visits = (
        join_lookup(visits, events, EVENT_COLUMNS, "inner")
        .select(*HOUSEHOLD_COLUMNS, "set_id")
        .distinct()
    )
    audiences = materialize(
        keyed_visits.select(F.struct(*HOUSEHOLD_COLUMNS).alias("member"), "set_id")
    )
    event_sizes = events.join(audiences.groupBy("set_id").count(), "set_id")
    event_details = materialize(
        event_sizes.select(
            "set_id", F.struct("event_date", "event", "count").alias("details")
        )
    )
    multi_household_events = event_details.filter("details.count > 1").select("set_id")
    pairs = count_shared_members(
        join_lookup(audiences, multi_household_events, ["set_id"], "semi")
    )
    for side in "ab":
        pairs = join_lookup(pairs, event_details.toDF(side, f"of_{side}"), [side])
    return pairs.selectExpr(
        "least(of_a, of_b) AS a", "greatest(of_a, of_b) AS b", "shared"
    ).selectExpr(
        "a.event AS event_a",
        "a.event_date AS date_a",
        "b.event AS event_b",
        "b.event_date AS date_b",
        "shared",
        "shared / (a.count + b.count - shared) AS jaccard",
    )


def event_audience_overlap(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Find event pairs with at least two households in common, and the Jaccard similarity of their audiences."""
    return compute_audience_overlap(
        household_events(read_table(spark, data_dir, "registrations"), home_country)
    )
