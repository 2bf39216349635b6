"""Per-event and daily summaries of registrations, views and donations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.operators.addresses import EVENT_COLUMNS, clean
from turnout.plans.donations import totals_per_date
from turnout.plans.viewing import read_metrics, views_per_event
from turnout.settings import HOME_COUNTRY, PROGRAMME_START
from turnout.sources.tables import read_table, read_tables

TRAILING_DAYS = 28


def _join_daily_totals(
    df: DataFrame, metrics: DataFrame, donations: DataFrame
) -> DataFrame:
    by_date = views_per_event(metrics).groupBy("event_date")
    daily_views = by_date.agg(
        F.count("*").alias("events"), F.sum("views").alias("day_views")
    )
    return df.join(daily_views, "event_date", "left").join(
        totals_per_date(donations), "event_date", "left"
    )


def build_event_scorecard(
    metrics: DataFrame,
    registrations: DataFrame,
    donations: DataFrame,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return views, distinct registration counts (total and international) and donations for each event.

    Registrations are joined to events on exact name and date. Each day's donations are allocated to its events in
    proportion to views, or equally if the day has no views, so attributed_donations sums to the daily total.
    """
    registration_counts = (
        clean(registrations)
        .groupBy(*EVENT_COLUMNS, "registration_id")
        .agg(F.bool_or(F.col("country") != home_country).alias("from_abroad"))
        .groupBy("event_date", F.col("event").alias("name"))
        .agg(
            F.count("*").alias("registrations"),
            F.count_if("from_abroad").alias("international"),
        )
    )
    events = views_per_event(metrics).join(
        registration_counts, ["event_date", "name"], "left"
    )
    return _join_daily_totals(events, metrics, donations).selectExpr(
        "event_date",
        "name",
        "views",
        "coalesce(registrations, 0) AS registrations",
        "coalesce(international, 0) AS international",
        "donations AS day_donations",
        "donations * coalesce(try_divide(views, day_views), 1 / events) AS attributed_donations",
    )


def event_scorecard(
    spark: SparkSession,
    data_dir: str,
    start: date = PROGRAMME_START,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Combine registrations, views and donations into one row per event."""
    registrations, donations = read_tables(
        spark, data_dir, "registrations", "donations"
    )
    return build_event_scorecard(
        read_metrics(spark, data_dir, start), registrations, donations, home_country
    )


def build_daily_series(
    metrics: DataFrame, donations: DataFrame, start: date = PROGRAMME_START
) -> DataFrame:
    """Return daily events, views and donations from ``start`` through the last event, filling gaps with 0.

    Both inputs are aggregated by day first, so the unpartitioned windows process only one row per day.
    """
    max_date = metrics.agg(F.max("event_date").alias("last"))
    date_spine = max_date.select(
        F.explode(F.sequence(F.lit(start), "last")).alias("event_date")
    )
    series = _join_daily_totals(date_spine, metrics, donations).selectExpr(
        "event_date AS day",
        "coalesce(events, 0) AS events",
        "coalesce(day_views, 0) AS views",
        "coalesce(donations, 0) AS donations",
    )
    cumulative_window = Window.orderBy("day")
    trailing_window = cumulative_window.rowsBetween(1 - TRAILING_DAYS, 0)
    return series.withColumns(
        {
            f"views_{TRAILING_DAYS}d": F.sum("views").over(trailing_window),
            f"donations_{TRAILING_DAYS}d": F.sum("donations").over(trailing_window),
            "donations_to_date": F.sum("donations").over(cumulative_window),
        }
    )


def daily_trend(
    spark: SparkSession, data_dir: str, start: date = PROGRAMME_START
) -> DataFrame:
    """Resample irregular event dates into a gap-free daily series, with trailing and running totals."""
    return build_daily_series(
        read_metrics(spark, data_dir, start),
        read_table(spark, data_dir, "donations"),
        start,
    )
