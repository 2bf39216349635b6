"""Viewership reports: the participation chart and platform trends.

The transformations expect ``metrics`` filtered by ``since``, so they all cover the same date range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.charts import (
    format_tooltip_line,
    category_label,
    category_rank,
    month_label,
    tooltip,
)
from turnout.functions.dates import month_start
from turnout.functions.numbers import zero_if_null
from turnout.functions.text import join_text
from turnout.operators.groups import OrderedGroups, apply_group_windows
from turnout.settings import PROGRAMME_START
from turnout.sinks.tables import publish_table
from turnout.sources.tables import read_table
from turnout.sources.workbook_source import read_workbook_rows
from turnout.sources.workbooks import METRICS_SHEET

# Maps each platform's column name to its display name, in chart legend order.
PLATFORMS = {"facebook": "Facebook", "youtube": "Youtube", "zoom": "Zoom"}


def since(metrics: DataFrame, start: date = PROGRAMME_START) -> DataFrame:
    """Filter to rows dated on or after ``start``. Rows with a null date cannot be charted and are dropped."""
    return metrics.filter(F.col("event_date") >= F.lit(start))


def read_metrics(spark: SparkSession, data_dir: str, start: date) -> DataFrame:
    return since(read_table(spark, data_dir, "event_metrics"), start)


def get_distinct_events(metrics: DataFrame) -> DataFrame:
    return metrics.select("event_date", "name").distinct()


def total_views() -> Column:
    """Return an aggregate expression that sums views across all platforms, treating nulls as 0."""
    return F.expr(
        f"sum({' + '.join(f'coalesce({column}, 0)' for column in PLATFORMS)})"
    )


def views_per_event(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("event_date", "name").agg(total_views().alias("views"))


def unpivot_platform_views(metrics: DataFrame) -> DataFrame:
    """Unpivot each input row into one row per platform. ``registered`` is repeated, so it must not be summed."""
    id_columns = ["event_date", "name", "registered"]
    return metrics.unpivot(id_columns, list(PLATFORMS), "source", "views").select(
        *id_columns,
        category_label("source", PLATFORMS).alias("platform"),
        category_rank("source", PLATFORMS).alias("platform_rank"),
        zero_if_null("views").alias("views"),
    )


def views_by_platform(
    spark: SparkSession, data_dir: str, start: date = PROGRAMME_START
) -> DataFrame:
    """Unpivot each event's view counts into one row per platform."""
    return unpivot_platform_views(read_metrics(spark, data_dir, start))


def views_from_workbook_folder(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    start: date = PROGRAMME_START,
) -> DataFrame:
    """Read views per platform directly from a folder of workbooks, pushing the date filter down to the reader.

    ``folder`` defaults to ``<data_dir>/metrics_workbooks``. Invalid workbooks produce no rows.
    """
    date_filter = F.col("event_date") >= F.lit(start)
    return unpivot_platform_views(
        read_workbook_rows(
            spark, folder or f"{data_dir}/metrics_workbooks", METRICS_SHEET, date_filter
        )
    )


def stack_views(views: DataFrame) -> DataFrame:
    """Add ymin and ymax to the output of ``unpivot_platform_views``.

    Events on the same date are stacked in name order, each with Zoom at the bottom.
    """

    def add_stack_bounds(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        stacked_df = groups.with_running_total(groups.arrange(df), "views", "ymax")
        return stacked_df.selectExpr(*views.columns, "ymax - views AS ymin", "ymax")

    order_by = [
        F.asc_nulls_last("name"),
        F.desc("platform_rank"),
        "views",
        F.asc_nulls_last("registered"),
    ]
    return apply_group_windows(views, ["event_date"], order_by, add_stack_bounds)


def build_participation_chart(metrics: DataFrame) -> DataFrame:
    """Return stacked platform views with tooltips for the view areas and the registrants line."""
    labels = {
        "views_label": tooltip(
            "name",
            "event_date",
            join_text(" ", "platform", format_tooltip_line("Views", "views")),
        ),
        "registered_label": tooltip(
            "name", "event_date", format_tooltip_line("Registrants", "registered")
        ),
        "month_label": month_label("event_date"),
    }
    return (
        stack_views(unpivot_platform_views(metrics))
        .drop("platform_rank")
        .withColumns(labels)
    )


def participation_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = PROGRAMME_START,
) -> DataFrame:
    """Publish the stacked participation chart: bounds and tooltips per date, event and platform."""
    return publish_table(
        build_participation_chart(read_metrics(spark, data_dir, start)),
        output_dir,
        "participation",
    )


def monthly_platform_shares(metrics: DataFrame) -> DataFrame:
    """Compute each platform's monthly views, share of the month, month-over-month growth and running total."""
    platform_window = Window.partitionBy("platform").orderBy("month")
    prev_month_views = F.when(
        F.lag("month").over(platform_window) == F.add_months("month", -1),
        F.lag("views").over(platform_window),
    )
    monthly_groups = unpivot_platform_views(metrics).groupBy(
        month_start("event_date").alias("month"), "platform"
    )
    return monthly_groups.agg(F.sum("views").alias("views")).withColumns(
        {
            "share": F.try_divide(
                "views", F.sum("views").over(Window.partitionBy("month"))
            ),
            "growth": F.try_divide("views", prev_month_views) - 1,
            "views_to_date": F.sum("views").over(platform_window),
        }
    )


def platform_share_monthly(
    spark: SparkSession, data_dir: str, start: date = PROGRAMME_START
) -> DataFrame:
    """Report each platform's share of views by month."""
    return monthly_platform_shares(read_metrics(spark, data_dir, start))
