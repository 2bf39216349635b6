"""Sessionize each household's sign-ups into visits separated by an inactivity gap.

Spark's session windows either drop late rows or rewrite all sessions in every batch. This module stores the
sign-ups instead, and each micro-batch recomputes only the visits it may extend or merge. Both tables are
partitioned by day, and a visit is stored under every day it spans, so a batch reads only the affected days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators.addresses import HOUSEHOLD_COLUMNS, traceable_rows
from turnout.operators.groups import OrderedGroups, distinct_values, apply_group_windows
from turnout.operators.joins import null_safe_join
from turnout.settings import HOME_COUNTRY
from turnout.sinks.editions import Metadata
from turnout.sinks.tables import DailyKeyedTable, DailyTable
from turnout.sources.tables import stream_table
from turnout.streaming.live_table import StreamingTable
from turnout.workspace import materialize, resolve_output_path

SESSION_GAP = "INTERVAL 30 MINUTES"

_HOUSEHOLD_DAY_SCHEMA = "street string, city string, state string, zip string, day date"
_SIGNUPS_SCHEMA = f"{_HOUSEHOLD_DAY_SCHEMA}, changed_at timestamp_ntz, registration_id bigint, event string"
_VISITS_SCHEMA = f"{_HOUSEHOLD_DAY_SCHEMA}, started_at timestamp_ntz, ended_at timestamp_ntz, registrations bigint, events bigint"
_VISIT_KEY = (*HOUSEHOLD_COLUMNS, "started_at", "day")


def sessionize_signups(signups_df: DataFrame) -> DataFrame:
    """Return one row per visit and day, with start and end times and distinct registration and event counts."""

    def aggregate_visits(group_df: DataFrame, groups: OrderedGroups) -> DataFrame:
        df = groups.with_previous(groups.arrange(group_df), "changed_at", "before")
        df = groups.with_running_total(
            df, f"IF(changed_at > before + {SESSION_GAP}, 1, 0)", "visit"
        )
        distinct_df = distinct_values(
            df,
            [*HOUSEHOLD_COLUMNS, "visit"],
            ["changed_at", "registration_id", "event"],
        )
        return distinct_df.groupBy(*HOUSEHOLD_COLUMNS, "visit").agg(
            F.min("changed_at").alias("started_at"),
            F.max("changed_at").alias("ended_at"),
            F.count("registration_id").alias("registrations"),
            F.count("event").alias("events"),
        )

    visits_df = apply_group_windows(
        signups_df, HOUSEHOLD_COLUMNS, ["changed_at"], aggregate_visits
    )
    return _explode_by_day(visits_df.drop("visit"), "started_at", "ended_at")


def _explode_by_day(df: DataFrame, start_expr: str, end_expr: str) -> DataFrame:
    return df.withColumn(
        "day", F.expr(f"explode(sequence(date({start_expr}), date({end_expr})))")
    )


def _aggregate_daily_spans(df: DataFrame, start_expr: str, end_expr: str) -> DataFrame:
    """Return the intervals' earliest start (``since``) and latest end (``until``) per household and day spanned."""
    grouped_by_day = _explode_by_day(df, start_expr, end_expr).groupBy(
        *HOUSEHOLD_COLUMNS, "day"
    )
    return materialize(
        grouped_by_day.agg(
            F.expr(f"min({start_expr}) AS since"), F.expr(f"max({end_expr}) AS until")
        )
    )


def compute_visit_updates(
    visits_table: DailyKeyedTable, signups_table: DailyTable, new_signups_df: DataFrame
) -> DataFrame:
    """Return the visits created or possibly changed by ``new_signups_df``, the last part of ``signups_table``.

    A visit that was merged into another is returned as a tombstone with 0 registrations.
    """
    search_ranges_df = _aggregate_daily_spans(
        new_signups_df, f"changed_at - {SESSION_GAP}", f"changed_at + {SESSION_GAP}"
    )
    candidate_visits_df = null_safe_join(
        visits_table.on_days_of(search_ranges_df).read(), search_ranges_df, how="inner"
    )
    overlapping_df = candidate_visits_df.filter(
        "registrations > 0 AND ended_at >= since AND started_at <= until"
    )
    affected_visits_df = materialize(
        overlapping_df.drop("day", "since", "until").distinct()
    )

    spans_df = _aggregate_daily_spans(affected_visits_df, "started_at", "ended_at")
    candidate_signups_df = null_safe_join(
        signups_table.on_days_of(spans_df).rows_of(signups_table.parts[:-1]),
        spans_df,
        how="inner",
    )
    existing_signups_df = candidate_signups_df.filter(
        "changed_at BETWEEN since AND until"
    ).drop("since", "until")

    recomputed_df = materialize(
        sessionize_signups(materialize(existing_signups_df.unionByName(new_signups_df)))
    )
    superseded_df = null_safe_join(
        _explode_by_day(affected_visits_df, "started_at", "ended_at"),
        recomputed_df,
        _VISIT_KEY,
        "anti",
    )
    return recomputed_df.unionByName(
        superseded_df.withColumn("registrations", F.lit(0))
    )


class StreamingVisits(StreamingTable):
    """Streaming table of visits per household. A late row may extend a visit or merge two visits."""

    def __init__(
        self, spark: SparkSession, path: str, home_country: str = HOME_COUNTRY
    ):
        super().__init__(spark, path)
        self.home_country = home_country

    def changes(self, stream_df: DataFrame) -> DataFrame:
        df = traceable_rows(stream_df, self.home_country)
        return df.selectExpr(
            *HOUSEHOLD_COLUMNS,
            "date(changed_at) AS day",
            "changed_at",
            "registration_id",
            "event",
        )

    def table(self) -> DailyKeyedTable:
        return DailyKeyedTable(
            self.spark, f"{self.path}/visits", _VISITS_SCHEMA, _VISIT_KEY
        )

    def apply(self, batch_df: DataFrame, metadata: Metadata) -> None:
        visits_table = self.table()
        signups_table = DailyTable(self.spark, f"{self.path}/signups", _SIGNUPS_SCHEMA)
        new_signups_df = materialize(batch_df)
        if not signups_table.states(metadata):
            signups_table.append(new_signups_df, metadata)
        updates_df = (
            compute_visit_updates(visits_table, signups_table, new_signups_df)
            if visits_table.parts
            else materialize(sessionize_signups(new_signups_df))
        )
        visits_table.upsert(updates_df, metadata)

    def read(self) -> DataFrame:
        return (
            self.table()
            .read()
            .filter("registrations > 0 AND day = date(started_at)")
            .drop("day")
        )


def stream_signup_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Group each household's sign-ups into visits to measure how many events are booked per session."""
    streaming_table = StreamingVisits(
        spark, resolve_output_path(spark, output_dir, "live_visits"), home_country
    )
    return streaming_table.catch_up(stream_table(spark, data_dir, "registrations"))
