"""Historical reports: point-in-time attendance by month and cumulative daily sign-ups per event."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.dates import month_start, parse_date
from turnout.functions.text import county_id, zip5
from turnout.operators.addresses import COUNTY, EVENT_COLUMNS, clean, is_domestic
from turnout.operators.groups import aggregate_groups
from turnout.operators.joins import join_lookup
from turnout.settings import HOME_COUNTRY, MISSING_TEXT
from turnout.sources.lookup_files import parse_crosswalk_records
from turnout.sources.tables import read_table, read_tables
from turnout.workspace import materialize

PACE_DAYS = 28


def count_monthly_moves(
    registrations: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Count registrations by ZIP transition as of each month end. Returns columns month, old, new and count.

    ``old`` and ``new`` are structs wrapping a nullable ZIP. The struct is null for a missing or non-domestic version.
    """
    location = F.when(is_domestic(home_country), F.struct(zip5("zip").alias("zip")))
    version = F.struct("changed_at", "fetched_at", location.alias("place")).alias(
        "version"
    )
    versions = clean(registrations).select(
        "registration_id", month_start("fetched_at").alias("month"), version
    )
    history_window = Window.partitionBy("registration_id").orderBy("month")

    def compute_transitions(group: DataFrame) -> DataFrame:
        latest = group.groupBy("registration_id", "month").agg(
            F.max("version").alias("version")
        )
        old, new = (
            F.max("version").over(
                history_window.rowsBetween(Window.unboundedPreceding, end)
            )
            for end in (-1, 0)
        )
        return latest.select(
            "month", old["place"].alias("old"), new["place"].alias("new")
        )

    return (
        aggregate_groups(versions, ["registration_id"], compute_transitions)
        .groupBy("month", "old", "new")
        .count()
    )


def dated_crosswalk(zip_county: DataFrame, files: DataFrame) -> DataFrame:
    """Return each ZIP's ``counties`` as an array of county ``id`` and effective month (``since``)."""
    corrections = parse_crosswalk_records(files).dropna(subset=["zip", *COUNTY])
    mappings = zip_county.select(
        "zip", county_id().alias("id"), F.lit(None).cast("date").alias("since")
    ).union(corrections.select("zip", county_id(), month_start("published")))
    # Original crosswalk rows have a null date. Wrap it in a struct so min() treats it as earliest instead of skipping it.
    earliest = mappings.groupBy("zip", "id").agg(
        F.min(F.struct("since"))["since"].alias("since")
    )
    return earliest.groupBy("zip").agg(
        F.collect_list(F.struct("id", "since")).alias("counties")
    )


def _count_unmoved_registrations(
    transitions: DataFrame, crosswalk: DataFrame, months_sql: str
) -> DataFrame:
    """For each month and corrected ZIP, count the existing registrations that had no transition that month."""
    flows = transitions.selectExpr(
        "month", "stack(2, new, count, 0L, old, 0L, count) AS (place, came, went)"
    )
    corrected_zips = crosswalk.filter(
        "exists(counties, county -> county.since IS NOT NULL)"
    )
    month_spine = corrected_zips.selectExpr(
        f"explode({months_sql})", "struct(zip)", "0L", "0L"
    ).toDF(*flows.columns)
    running_total = F.sum(F.col("came") - F.col("went")).over(
        Window.partitionBy("place").orderBy("month")
    )
    return (
        flows.join(month_spine, "place", "semi")
        .unionByName(month_spine)
        .groupBy("place", "month")
        .agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
        .select("month", "place", "place", running_total - F.col("came"))
        .toDF(*transitions.columns)
    )


def replay_attendance(
    transitions: DataFrame, crosswalk: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute households per county at the end of each of the sorted ``months``, with gains and losses since the last.

    Only transitions are counted, which avoids replicating every registration for every month. Registrations
    that stay in a ZIP whose county mapping changes are treated as a transition from that ZIP to itself.
    """
    months_sql = (
        f"CAST(array({', '.join(f"'{month}'" for month in months)}) AS array<date>)"
    )
    changes = transitions.unionByName(
        _count_unmoved_registrations(transitions, crosswalk, months_sql)
    )
    for side, as_of_sql in (
        ("old", f"array_max(filter({months_sql}, earlier -> earlier < month))"),
        ("new", "month"),
    ):
        changes = (
            join_lookup(
                changes.selectExpr("*", f"{side}.zip", f"{as_of_sql} AS known"),
                crosswalk,
                ["zip"],
            )
            .withColumn(
                "ids",
                F.expr(
                    "filter(counties, county -> (county.since > known) IS NOT TRUE).id"
                ),
            )
            .withColumn(
                "ids", F.expr(f"IF(size(ids) > 0, ids, array('{2 * MISSING_TEXT}'))")
            )
            .withColumn(side, F.expr(f"IF({side} IS NULL, array(), ids)"))
            .select(*transitions.columns)
        )
    deltas_sql = "array_except(new, old), count, 0L, array_except(old, new), 0L, count"
    county_deltas = (
        changes.selectExpr("month", f"stack(2, {deltas_sql}) AS (ids, gained, lost)")
        .withColumn("id", F.explode("ids"))
        .groupBy("id", "month")
        .agg(F.expr("struct(sum(gained) AS gained, sum(lost) AS lost) AS change"))
        .groupBy("id")
        .agg(F.expr("map_from_entries(collect_list(struct(month, change))) AS changes"))
        .selectExpr("*", f"explode({months_sql}) AS month")
        .selectExpr(
            "month",
            "id",
            *[
                f"coalesce(changes[month].{name}, 0) AS {name}"
                for name in ("gained", "lost")
            ],
        )
    )
    households = F.sum(F.col("gained") - F.col("lost")).over(
        Window.partitionBy("id").orderBy("month")
    )
    snapshots = county_deltas.select(
        "month", "id", households.alias("households"), "gained", "lost"
    )
    return snapshots.filter("households + lost > 0")


def attendance_as_of(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Reconstruct county attendance as of each month end, using the versions and crosswalk known at that time."""
    registrations, zip_county, files = read_tables(
        spark, data_dir, "registrations", "zip_county", "lookup_files"
    )
    transitions = materialize(count_monthly_moves(registrations, home_country))
    months = sorted(
        month for (month,) in transitions.select("month").distinct().collect()
    )
    return replay_attendance(
        transitions, materialize(dated_crosswalk(zip_county, files)), months
    )


def compute_signup_pace(registrations: DataFrame, days: int = PACE_DAYS) -> DataFrame:
    """Compute cumulative sign-ups by days before each event, their share of the total, and the share for prior events.

    A registration's sign-up date is the date of its first record for the event. The baseline window runs over
    one row per event date, regardless of the number of events.
    """
    cumulative_signups = F.array(
        *[F.count_if(F.col("lead") >= days_before) for days_before in range(days + 1)]
    )
    events = materialize(
        registrations.withColumn("event_date", parse_date("event_date"))
        .dropna(subset=EVENT_COLUMNS)
        .groupBy(*EVENT_COLUMNS, "registration_id")
        .agg(
            F.max(F.datediff("event_date", F.col("changed_at").cast("date"))).alias(
                "lead"
            )
        )
        .groupBy(*EVENT_COLUMNS)
        .agg(cumulative_signups.alias("so_far"), F.count("*").alias("total"))
    ).selectExpr(
        *EVENT_COLUMNS, "posexplode(so_far) AS (days_before, signups_so_far)", "total"
    )
    prior_window = (
        Window.partitionBy("days_before")
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline = (
        events.groupBy("event_date", "days_before")
        .agg(F.sum("signups_so_far").alias("part"), F.sum("total").alias("whole"))
        .withColumn(
            "usual_share",
            F.sum("part").over(prior_window) / F.sum("whole").over(prior_window),
        )
    )
    with_baseline = events.join(baseline, ["event_date", "days_before"])
    return with_baseline.selectExpr(
        *events.columns, "signups_so_far / total AS share", "usual_share"
    )


def signup_pace(spark: SparkSession, data_dir: str, days: int = PACE_DAYS) -> DataFrame:
    """Compare each event's cumulative sign-ups with earlier events, by default over the four weeks before it."""
    return compute_signup_pace(read_table(spark, data_dir, "registrations"), days)
