"""End-to-end pipelines, from landed files to published reports.

Every output records the inputs and parameters it was built from. A run skips outputs that are already up to date,
so a restart builds only what is missing, while changed inputs trigger a full rebuild.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.files import Folder
from turnout.functions.text import county_id
from turnout.operators.addresses import attendance_rows, households_per_zip
from turnout.operators.joins import null_safe_join
from turnout.plans.attendance import build_attendance_report, publish_attendance
from turnout.plans.donations import spread_chart, totals_chart
from turnout.plans.drift import feed_schema_drift
from turnout.plans.households import count_by_city, count_by_county, publish_counts
from turnout.plans.lookups import apply_corrections
from turnout.plans.maintenance import merge_feed
from turnout.plans.maps import build_county_choropleth
from turnout.plans.viewing import build_participation_chart, since
from turnout.settings import (
    DONATION_SPREAD_LIMITS,
    DONATION_TOTAL_LIMITS,
    HOME_COUNTRY,
    PROGRAMME_START,
    Limits,
)
from turnout.sinks.editions import Metadata, Output
from turnout.sinks.tables import ScreenedTable, open_table, publish_table
from turnout.sources.feed import read_responses, screen_responses
from turnout.sources.tables import (
    SCHEMAS,
    Downloads,
    fingerprint,
    read_table,
    read_tables,
)
from turnout.sources.workbooks import (
    read_uploads,
    parse_donation_workbooks,
    parse_metrics_workbooks,
)
from turnout.workspace import (
    materialize,
    resolve_output_path,
    run_concurrently,
    create_small_dataframe,
)

LOOKUPS = ("zip_lookup", "zip_county", "county_shapes", "region_codes")

Steps = dict[tuple[str, ...], Callable[[], object]]


class Run:
    """A pipeline run whose outputs share one folder and the same input and parameter metadata (``facts``)."""

    def __init__(
        self, spark: SparkSession, output_dir: str | None, name: str, facts: Metadata
    ):
        self.spark = spark
        self.name = name
        self.facts = facts
        self.output_dir = output_dir or resolve_output_path(spark, None, name)

    def output(self, name: str) -> Output:
        return Output(self.spark, f"{self.output_dir}/{name}")

    def lacks(self, *names: str) -> bool:
        return not all(self.output(name).states(self.facts) for name in names)

    def land(self, validated: DataFrame, name: str) -> DataFrame:
        """Persist the parsed input and its quarantine once, so that all reports are built from the same rows."""
        table = ScreenedTable(self.spark, f"{self.output_dir}/{name}", validated.schema)
        if not table.states(self.facts):
            table.replace(validated, self.facts)
        return table.read()

    def complete(self, steps: Steps) -> None:
        """Run each step with a missing or stale output, then publish a marker recording each output's edition."""
        run_concurrently(
            self.spark, *[step for names, step in steps.items() if self.lacks(*names)]
        )
        metadata = {
            **self.facts,
            "outputs": {
                name: self.output(name).edition for names in steps for name in names
            },
        }
        if not (marker := self.output(self.name)).states(metadata):
            marker.publish([], metadata)

    def read(self, name: str) -> DataFrame:
        return open_table(self.spark, f"{self.output_dir}/{name}")


def _build_report_steps(
    run: Run, records: DataFrame, lookups: list[DataFrame], home_country: str
) -> Steps:
    """Build the steps for the three registration reports. ``lookups`` must be in ``LOOKUPS`` order."""
    zip_lookup, zip_county, county_shapes, region_codes = lookups
    zip_counts = households_per_zip(records, home_country)
    if run.lacks("cities") and run.lacks("counties"):
        zip_counts = materialize(zip_counts)

    def publish_city_report() -> None:
        publish_counts(
            count_by_city(zip_counts, zip_lookup), run.output_dir, "cities", run.facts
        )

    def publish_county_report() -> None:
        counts = count_by_county(zip_counts, zip_lookup, county_shapes, region_codes)
        publish_counts(counts, run.output_dir, "counties", run.facts)

    def publish_attendance_report() -> None:
        report = build_attendance_report(
            attendance_rows(records, home_country), zip_county, region_codes
        )
        publish_attendance(report, run.output_dir, run.facts)

    return {
        ("cities", "cities_workbook"): publish_city_report,
        ("counties", "counties_workbook"): publish_county_report,
        ("attendance", "attendance_csv"): publish_attendance_report,
    }


def _read_reports(run: Run) -> DataFrame:
    reports = (
        run.read("attendance")
        .selectExpr("'attendance' AS report", "*")
        .withColumnRenamed("county", "place")
    )
    for name in ("cities", "counties"):
        counts = (
            run.read(name)
            .toDF("place", "state", "households")
            .withColumn("report", F.lit(name))
        )
        reports = reports.unionByName(counts, allowMissingColumns=True)
    return reports


def registration_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_country: str = HOME_COUNTRY,
    feed_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the city workbook, county workbook and attendance CSV from landed feed responses.

    If ``strict``, fail without updating the reports when a field is missing from an entire month of the feed.
    """
    lookups = read_tables(spark, data_dir, *LOOKUPS)
    responses = read_responses(spark, data_dir, feed_folder)
    if strict:
        feed_schema_drift(spark, data_dir, output_dir, feed_folder, strict)
    input_fingerprint = fingerprint(
        spark, data_dir, ["feed_responses", *LOOKUPS], feed_responses=feed_folder
    )
    run = Run(
        spark,
        output_dir,
        "registration_reports",
        {"inputs": input_fingerprint, "home_country": home_country},
    )
    run.complete(
        _build_report_steps(
            run,
            run.land(screen_responses(responses), "report_records"),
            lookups,
            home_country,
        )
    )
    return _read_reports(run)


def _read_corrections(
    spark: SparkSession, data_dir: str, folder: str | None
) -> list[Downloads]:
    """Return the correction downloads for each table in ``LOOKUPS``."""
    if not folder:
        return [read_table(spark, data_dir, "lookup_files")] * len(LOOKUPS)
    empty_df = create_small_dataframe(spark, [], SCHEMAS["lookup_files"])
    return [
        f"{folder}/{name}" if Folder(spark, folder).has(name) else empty_df
        for name in LOOKUPS
    ]


def refreshed_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_country: str = HOME_COUNTRY,
    feed_folder: str | None = None,
    corrections_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge new feed records and all corrections, then publish the three reports and the map from the stored tables.

    ``corrections_folder`` contains one subfolder of plain files per corrected lookup, named after that lookup.
    If ``strict``, fail before merging when a field is missing from an entire month of the feed.
    """
    _, *base_lookups = read_tables(spark, data_dir, "registrations", *LOOKUPS)
    responses = read_responses(spark, data_dir, feed_folder)
    corrections = _read_corrections(spark, data_dir, corrections_folder)
    if strict:
        feed_schema_drift(spark, data_dir, output_dir, feed_folder, strict)
    folders = {"feed_responses": feed_folder, "lookup_files": corrections_folder}
    input_metadata = {
        "inputs": fingerprint(
            spark, data_dir, ["registrations", *folders, *LOOKUPS], **folders
        )
    }

    output_dir = output_dir or resolve_output_path(spark, None, "refreshed_reports")
    marker = Output(spark, f"{output_dir}/refreshed_tables")
    if not marker.states(input_metadata):
        # Invalidate the marker before updating the five tables, so an interrupted merge is always redone on restart.
        marker.publish([], {})
        merges = [
            partial(apply_corrections, *args, output_dir)
            for args in zip(base_lookups, corrections, LOOKUPS)
        ]
        run_concurrently(
            spark, partial(merge_feed, data_dir, responses, output_dir), *merges
        )
        marker.publish([], input_metadata)

    run = Run(
        spark,
        output_dir,
        "refreshed_reports",
        {"tables": marker.edition, "home_country": home_country},
    )
    merged_lookups = {
        name: run.read(name).select(*lookup.columns)
        for name, lookup in zip(LOOKUPS, base_lookups)
    }
    steps = _build_report_steps(
        run,
        run.read("current_registrations"),
        list(merged_lookups.values()),
        home_country,
    )
    publish_county_report = steps.pop(("counties", "counties_workbook"))

    def publish_county_report_and_map() -> None:
        if run.lacks("counties", "counties_workbook"):
            publish_county_report()
        choropleth = build_county_choropleth(
            run.read("counties"),
            merged_lookups["county_shapes"],
            merged_lookups["region_codes"],
        )
        publish_table(choropleth, output_dir, "county_map", run.facts)

    run.complete(
        steps
        | {
            (
                "counties",
                "counties_workbook",
                "county_map",
            ): publish_county_report_and_map
        }
    )
    county_map = run.read("county_map").select(
        F.lit("map"), county_id(), "county", "state", "n"
    )
    map_rows = county_map.toDF("report", "id", "place", "state", "households")
    return _read_reports(run).unionByName(map_rows, allowMissingColumns=True)


def dashboard_tables_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = PROGRAMME_START,
    total_limits: Limits = DONATION_TOTAL_LIMITS,
    spread_limits: Limits = DONATION_SPREAD_LIMITS,
    metrics_folder: str | None = None,
    donations_folder: str | None = None,
) -> DataFrame:
    """Build the participation, donation total and donation spread tables from uploaded workbooks."""
    folders = {"metrics": metrics_folder, "donations": donations_folder}
    uploads = {
        kind: read_uploads(spark, data_dir, folder, kind)
        for kind, folder in folders.items()
    }
    metadata = {
        "inputs": [
            fingerprint(spark, data_dir, ["workbooks"], workbooks=folder)
            for folder in folders.values()
        ],
        "start": str(start),
        "limits": [*total_limits, *spread_limits],
    }
    run = Run(spark, output_dir, "dashboard_tables", metadata)
    all_metrics, donations = run_concurrently(
        spark,
        lambda: run.land(
            parse_metrics_workbooks(uploads["metrics"]), "uploaded_metrics"
        ),
        lambda: run.land(
            parse_donation_workbooks(uploads["donations"]), "uploaded_donations"
        ),
    )
    metrics = since(all_metrics, start)
    charts = {
        "participation": build_participation_chart(metrics),
        "donation_totals": totals_chart(metrics, donations, total_limits),
        "donation_spread": spread_chart(metrics, donations, spread_limits),
    }
    run.complete(
        {
            (name,): partial(
                publish_table, charts[name], run.output_dir, name, metadata
            )
            for name in charts
        }
    )

    event_keys = ["event_date", "name"]
    views = (
        run.read("participation")
        .groupBy(*event_keys)
        .agg(F.sum("views").alias("views"))
    )
    totals = run.read("donation_totals").select(*event_keys, "donations")
    spread = run.read("donation_spread").select(
        *event_keys, "min_amount", "median_amount", "max_amount"
    )
    return null_safe_join(null_safe_join(views, totals), spread)
