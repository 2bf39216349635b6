"""Donation reports. Donations join to events on date alone, so events sharing a date each show that day's figures."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.charts import (
    format_tooltip_line,
    dollar_label,
    month_label,
    tooltip,
    null_if_out_of_range,
)
from turnout.functions.dates import month_start
from turnout.functions.numbers import sum_or_zero
from turnout.operators.medians import exact_min_median_max
from turnout.plans.viewing import get_distinct_events, read_metrics, since
from turnout.settings import (
    DONATION_SPREAD_LIMITS,
    DONATION_TOTAL_LIMITS,
    PROGRAMME_START,
    Limits,
)
from turnout.sinks.tables import publish_table
from turnout.sources.tables import read_table, read_tables

# Inclusive lower bound of each donation level, in dollars.
GIFT_LEVELS = (0, 10, 25, 50, 100, 250, 1000)


def gifts_per_date(donations_df: DataFrame) -> DataFrame:
    """Return the donation count, total, minimum and maximum per date. The total is 0 if all amounts are null."""
    return donations_df.groupBy("event_date").agg(
        F.count("*").alias("gifts"),
        sum_or_zero("amount").alias("donations"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def totals_per_date(donations_df: DataFrame) -> DataFrame:
    return gifts_per_date(donations_df).select("event_date", "donations")


def totals_chart(
    metrics_df: DataFrame,
    donations_df: DataFrame,
    limits: Limits = DONATION_TOTAL_LIMITS,
) -> DataFrame:
    """Return each event with its date's donation total, plotted value and labels, ordered by date.

    An event without donations has a null total, and a total outside ``limits`` is not plotted. Both cases
    leave a gap in the line.
    """
    plotted_total = null_if_out_of_range("donations", limits)
    chart_columns = {
        "plotted": plotted_total,
        "plotted_label": dollar_label(plotted_total),
        "label": tooltip(
            "name", "event_date", format_tooltip_line("Amount", "donations")
        ),
        "month_label": month_label("event_date"),
    }
    return _join_to_events(metrics_df, totals_per_date(donations_df)).withColumns(
        chart_columns
    )


def donation_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = PROGRAMME_START,
    limits: Limits = DONATION_TOTAL_LIMITS,
) -> DataFrame:
    """Publish the donation line chart: every event with the total donated on its date."""
    chart_df = totals_chart(*_read_since(spark, data_dir, start), limits)
    return publish_table(chart_df, output_dir, "donation_totals")


def spread_chart(
    metrics_df: DataFrame,
    donations_df: DataFrame,
    limits: Limits = DONATION_SPREAD_LIMITS,
) -> DataFrame:
    """Return each event with its date's minimum, median and maximum donation and labels, ordered by date.

    Values outside ``limits`` are not plotted. The label uses the decimal median to avoid floating-point
    rounding artifacts.
    """
    tooltip_lines = [
        format_tooltip_line(caption, f"{caption.lower()}_amount")
        for caption in ("Median", "Min", "Max")
    ]
    median = F.col("median_amount").cast("double")
    chart_columns = {
        "median_amount": median,
        "plotted_min": null_if_out_of_range("min_amount", limits),
        "plotted_median": null_if_out_of_range(median, limits),
        "plotted_max": null_if_out_of_range("max_amount", limits),
        "label": tooltip("name", "event_date", *tooltip_lines),
        "month_label": month_label("event_date"),
    }
    return _join_to_events(
        metrics_df, exact_min_median_max(donations_df, ["event_date"], "amount")
    ).withColumns(chart_columns)


def donation_spread(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = PROGRAMME_START,
    limits: Limits = DONATION_SPREAD_LIMITS,
) -> DataFrame:
    """Publish the donation ribbon chart: every event with its date's minimum, median and maximum donation."""
    chart_df = spread_chart(*_read_since(spark, data_dir, start), limits)
    return publish_table(chart_df, output_dir, "donation_spread")


def _join_to_events(metrics_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    return (
        get_distinct_events(metrics_df)
        .join(daily_df, "event_date", "left")
        .orderBy("event_date", F.asc_nulls_last("name"))
    )


def _read_since(spark: SparkSession, data_dir: str, start: date) -> list[DataFrame]:
    return [
        since(df, start)
        for df in read_tables(spark, data_dir, "event_metrics", "donations")
    ]


def gifts_by_level(
    donations_df: DataFrame, levels: Sequence[int] = GIFT_LEVELS
) -> DataFrame:
    """Return the donation count, total, ``money_share`` and ``gifts_at_or_above`` per month and level.

    ``levels`` are lower bounds starting at 0, and every month includes all levels. Refunds, zero amounts and
    rows with no date are excluded.
    """
    level = F.expr(
        f"CASE {' '.join(f'WHEN amount >= {bound} THEN {bound}' for bound in sorted(levels)[::-1])} END"
    )
    monthly_df = (
        donations_df.filter("event_date IS NOT NULL AND amount > 0")
        .groupBy(month_start("event_date").alias("month"), level.alias("level"))
        .agg(F.expr("struct(count(*) AS gifts, sum(amount) AS donations) AS figures"))
        .groupBy("month")
        .agg(
            F.expr("map_from_entries(collect_list(struct(level, figures))) AS by_level")
        )
    )
    month_window = Window.partitionBy("month")
    return (
        monthly_df.withColumn("level", F.explode(F.lit(list(levels))))
        .selectExpr(
            "month",
            "level",
            "coalesce(by_level[level].gifts, 0) AS gifts",
            "coalesce(by_level[level].donations, 0) AS donations",
        )
        .withColumn(
            "money_share",
            F.col("donations").cast("double") / F.sum("donations").over(month_window),
        )
        .withColumn(
            "gifts_at_or_above",
            F.sum("gifts").over(month_window.orderBy(F.desc("level"))),
        )
    )


def donation_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly donation count for each level, and each level's share of the amount donated."""
    return gifts_by_level(read_table(spark, data_dir, "donations"))


def find_uncharted_gifts(
    metrics_df: DataFrame, donations_df: DataFrame, start: date = PROGRAMME_START
) -> DataFrame:
    """Summarize donations on dates with no event in ``metrics_df``, with a reason and the previous event date.

    The reason is no_date, before_cutoff or no_event. Donation dates and event dates are unioned into one
    timeline, which has at most two rows per calendar day.
    """
    event_dates_df = (
        metrics_df.select("event_date")
        .distinct()
        .withColumn("charted_date", F.col("event_date"))
    )
    timeline_df = gifts_per_date(donations_df).unionByName(
        event_dates_df, allowMissingColumns=True
    )
    reason = (
        F.when(F.isnull("event_date"), "no_date")
        .when(F.col("event_date") < F.lit(start), "before_cutoff")
        .otherwise("no_event")
    )
    return (
        timeline_df.withColumn(
            "previous_event_date",
            F.max("charted_date").over(Window.orderBy("event_date")),
        )
        .filter("previous_event_date IS NULL OR previous_event_date < event_date")
        .select(
            "event_date",
            reason.alias("reason"),
            "gifts",
            "donations",
            "previous_event_date",
        )
        .withColumn("days_after", F.datediff("event_date", "previous_event_date"))
    )


def orphan_donations(
    spark: SparkSession, data_dir: str, start: date = PROGRAMME_START
) -> DataFrame:
    """Find donations excluded from the charts, and the previous event date they may belong to."""
    return find_uncharted_gifts(
        read_metrics(spark, data_dir, start),
        read_table(spark, data_dir, "donations"),
        start,
    )
