"""Individual steps that transform viewing metrics and donations into chart data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.charts import (
    format_tooltip_line,
    category_label,
    category_rank,
    dollar_label,
    month_label,
    scale_position,
    tooltip,
    null_if_out_of_range,
)
from turnout.functions.numbers import zero_if_null
from turnout.operators.addresses import households_per_zip
from turnout.operators.medians import exact_min_median_max
from turnout.plans.donations import gifts_per_date, totals_per_date
from turnout.plans.viewing import (
    PLATFORMS,
    get_distinct_events,
    unpivot_platform_views,
    since,
    stack_views,
)
from turnout.settings import DONATION_SPREAD_LIMITS, MAP_FILL_LIMITS
from turnout.sources.tables import read_table


def _read_event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_metrics")


def _read_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "donations")


def programme_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event metrics used in the charts: those on or after the programme start date."""
    return since(_read_event_metrics(spark, data_dir))


def long_viewing_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all event metrics to one row per platform view count, keeping nulls."""
    return _read_event_metrics(spark, data_dir).unpivot(
        ["event_date", "name"], list(PLATFORMS), "source", "views"
    )


def labelled_viewing_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view count with its platform's display name and legend order."""
    return long_viewing_figures(spark, data_dir).withColumns(
        {
            "platform": category_label("source", PLATFORMS),
            "platform_rank": category_rank("source", PLATFORMS),
        }
    )


def filled_viewing_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event metrics with null view counts filled with 0. Null registrant counts stay null."""
    return _read_event_metrics(spark, data_dir).withColumns(
        {platform: zero_if_null(platform) for platform in PLATFORMS}
    )


def stacked_viewing_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view count's lower and upper bounds when stacked per date, for all event metrics."""
    return stack_views(unpivot_platform_views(_read_event_metrics(spark, data_dir)))


def registrant_tooltips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tooltip for each point in the registrants line chart."""
    label = tooltip(
        "name", "event_date", format_tooltip_line("Registrants", "registered")
    )
    return _read_event_metrics(spark, data_dir).select(
        "event_date", "name", label.alias("label")
    )


def event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct events sorted by date and name, nulls last."""
    return get_distinct_events(_read_event_metrics(spark, data_dir)).orderBy(
        F.asc_nulls_last("event_date"), F.asc_nulls_last("name")
    )


def gift_counts_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the donation count for its date, or null if that date has no donations."""
    daily_counts = gifts_per_date(_read_donations(spark, data_dir)).select(
        "event_date", "gifts"
    )
    return get_distinct_events(_read_event_metrics(spark, data_dir)).join(
        daily_counts, "event_date", "left"
    )


def daily_gift_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum donations per date, including dates with no event."""
    return totals_per_date(_read_donations(spark, data_dir))


def daily_median_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median donation for each date with at least one non-null amount."""
    daily_stats = exact_min_median_max(
        _read_donations(spark, data_dir), ["event_date"], "amount"
    )
    return daily_stats.selectExpr(
        "event_date", "double(median_amount) AS median_amount"
    )


def daily_gift_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum donation per date."""
    return gifts_per_date(_read_donations(spark, data_dir)).select(
        "event_date", "min_amount", "max_amount"
    )


def plottable_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each donation with its plotted amount, which is null outside the ribbon chart's axis limits."""
    plotted_amount = null_if_out_of_range("amount", DONATION_SPREAD_LIMITS).alias(
        "plotted"
    )
    return _read_donations(spark, data_dir).select(
        "donation_id", "amount", plotted_amount
    )


def gift_axis_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily donation totals with their month and dollar axis labels."""
    labels = {
        "month_label": month_label("event_date"),
        "dollar_label": dollar_label("donations"),
    }
    return daily_gift_totals(spark, data_dir).withColumns(labels)


def zip_shades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ZIP's household count with its normalized position on the map's colour scale."""
    zip_counts = households_per_zip(read_table(spark, data_dir, "registrations"))
    return zip_counts.withColumn("fill", scale_position("households", MAP_FILL_LIMITS))
