"""Attendance reports by county, using the ZIP-to-county crosswalk.

In this module, a "household" is one registration row. The transformations take ``attendance_df`` from
``attendance_rows``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.dates import month_start
from turnout.functions.numbers import parse_count, to_int32
from turnout.functions.text import county_id
from turnout.operators.addresses import COUNTY, EVENT_COLUMNS, attendance_rows
from turnout.operators.groups import OrderedGroups, apply_group_windows, top_per_key
from turnout.operators.joins import join_lookup
from turnout.operators.places import join_crosswalk_counties, with_county_names
from turnout.settings import HOME_COUNTRY
from turnout.sinks.editions import Metadata, Output
from turnout.sinks.tables import open_table, publish_table
from turnout.sinks.text_files import write_csv
from turnout.sources.tables import read_table, read_tables
from turnout.workspace import materialize, resolve_output_path

TALLY_COLUMNS = "households bigint, known_guests bigint, unknown_guests bigint"

# Sort keys for a ZIP's nested events: date, name and participant count, each with nulls last.
_EVENT_ORDER = (
    "event_date IS NULL",
    "event_date",
    "event IS NULL",
    "event",
    "participants IS NULL",
    "participants",
)

# Spark limits a single value to 2 GB. Each array entry takes up to _ENTRY_BYTES, excluding the event name.
MAX_LIST_BYTES = 2 * 1000**3
_ENTRY_BYTES = 48


def aggregate_attendance(
    attendance_df: DataFrame, *keys: str, sign: str = "1"
) -> DataFrame:
    """Aggregate households, known_guests and unknown_guests by key. All three can be added and subtracted."""
    return attendance_df.groupBy(*keys).agg(
        F.expr(f"sum({sign}) AS households"),
        F.expr(f"sum({sign} * coalesce(participants, 0)) AS known_guests"),
        F.expr(f"sum(IF(participants IS NULL, {sign}, 0)) AS unknown_guests"),
    )


def with_participants(totals_df: DataFrame) -> DataFrame:
    """Add ``participants``, which is null if any guest count is unknown or the sum overflows a 32-bit integer."""
    return totals_df.withColumn(
        "participants", F.when(F.expr("unknown_guests = 0"), to_int32("known_guests"))
    )


def aggregate_county_attendance(
    attendance_df: DataFrame, zip_county_df: DataFrame
) -> DataFrame:
    """Aggregate attendance by county and event. Each row counts in full toward every county of its ZIP."""
    return aggregate_attendance(
        join_crosswalk_counties(attendance_df, zip_county_df), *COUNTY, *EVENT_COLUMNS
    )


def format_county_attendance(
    totals_df: DataFrame, region_codes_df: DataFrame
) -> DataFrame:
    """Convert the output of ``aggregate_county_attendance`` to the report schema."""
    return with_county_names(
        with_participants(totals_df), region_codes_df, "state_abbr"
    ).select(
        county_id().alias("id"),
        "county",
        "state",
        *EVENT_COLUMNS,
        "households",
        "participants",
    )


def build_attendance_report(
    attendance_df: DataFrame, zip_county_df: DataFrame, region_codes_df: DataFrame
) -> DataFrame:
    """Return household and participant totals by county id, event and date.

    Rows whose ZIP is missing or not in the crosswalk are grouped under the id NANA. Rows whose ZIP spans
    several counties count in each, so the totals can exceed the input.
    """
    return format_county_attendance(
        aggregate_county_attendance(attendance_df, zip_county_df), region_codes_df
    )


def publish_attendance(
    report_df: DataFrame, output_dir: str | None, metadata: Metadata | None = None
) -> DataFrame:
    """Publish the report as the ``attendance`` table, then export that table as ``attendance_csv``."""
    spark = report_df.sparkSession
    published_df = publish_table(report_df, output_dir, "attendance", metadata)
    sorted_df = published_df.orderBy(
        *map(F.asc_nulls_last, ["county", "state", "event_date", "id", "event"])
    )
    write_csv(
        sorted_df,
        Output(spark, resolve_output_path(spark, output_dir, "attendance_csv")),
        metadata,
    )
    return published_df


def attendance_by_county_event(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Report domestic households and participants for each county and event, and publish the CSV."""
    registrations_df, *lookup_dfs = read_tables(
        spark, data_dir, "registrations", "zip_county", "region_codes"
    )
    return publish_attendance(
        build_attendance_report(
            attendance_rows(registrations_df, home_country), *lookup_dfs
        ),
        output_dir,
    )


def nest_events(
    attendance_df: DataFrame, max_list_bytes: int = MAX_LIST_BYTES
) -> DataFrame:
    """Collect a sorted ``events`` array per ZIP, with its length as ``entries``, ordered by ZIP.

    For a skewed ZIP, pages are sorted in parallel and the final task only concatenates them. Raises
    ``ValueError`` up front if an array's estimated size exceeds ``max_list_bytes``.
    """
    estimated_bytes = F.sum(
        _ENTRY_BYTES + F.coalesce(F.octet_length("event"), F.lit(0))
    ).alias("bytes")
    if (
        oversized := attendance_df.groupBy("zip")
        .agg(estimated_bytes)
        .filter(F.col("bytes") > max_list_bytes)
        .first()
    ):
        raise ValueError(
            f"The events of ZIP {oversized.zip} do not fit one list. Use event_pages_by_zip instead."
        )
    return (
        _build_pages(attendance_df, 10_000)
        .repartitionByRange(F.asc_nulls_last("zip"))
        .groupBy("zip")
        .agg(
            F.sum("entries").alias("entries"),
            F.expr(
                "flatten(sort_array(collect_list(struct(page, events))).events) AS events"
            ),
        )
        .sortWithinPartitions(F.asc_nulls_last("zip"))
    )


def events_nested_by_zip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Publish each ZIP's domestic registrations as one nested array of events.

    Spark limits a single value to 2 GB, or roughly twenty million array entries. If a ZIP may exceed that,
    use ``event_pages_by_zip``, which returns the same entries in the same order.
    """
    attendance_df = attendance_rows(
        read_table(spark, data_dir, "registrations"), home_country
    )
    return publish_table(nest_events(attendance_df), output_dir, "events_by_zip")


def page_events(attendance_df: DataFrame, page_size: int) -> DataFrame:
    """Split each ZIP's sorted events into pages of ``page_size``, numbered from 1 and ordered by ZIP and page."""
    return _build_pages(attendance_df, page_size).orderBy(
        F.asc_nulls_last("zip"), "page"
    )


def _build_pages(attendance_df: DataFrame, page_size: int) -> DataFrame:
    def assign_pages(group_df: DataFrame, groups: OrderedGroups) -> DataFrame:
        numbered_df = groups.with_running_total(
            groups.arrange(group_df), "1", "entry_no"
        )
        return numbered_df.selectExpr(
            *attendance_df.columns, f"(entry_no - 1) div {page_size} + 1 AS page"
        )

    sorted_entries_sql = f"sort_array(collect_list(struct({', '.join(_EVENT_ORDER)})))"
    entry_sql = "struct(one.event AS event, one.event_date AS event_date, one.participants AS participants)"
    page_groups = apply_group_windows(
        attendance_df, ["zip"], [*map(F.expr, _EVENT_ORDER)], assign_pages
    ).groupBy("zip", "page")
    events = F.expr(f"transform({sorted_entries_sql}, one -> {entry_sql}) AS events")
    return materialize(page_groups.agg(F.count("*").alias("entries"), events))


def event_pages_by_zip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_country: str = HOME_COUNTRY,
    page_size: int = 1000,
) -> DataFrame:
    """Publish each ZIP's domestic registrations as numbered pages of events, with no per-ZIP size limit."""
    attendance_df = attendance_rows(
        read_table(spark, data_dir, "registrations"), home_country
    )
    return publish_table(
        page_events(attendance_df, page_size), output_dir, "event_pages_by_zip"
    )


def unnest_events(nested_df: DataFrame) -> DataFrame:
    """Explode nested or paginated event arrays into attendance rows."""
    return nested_df.selectExpr("zip", "inline(events)")


def rows_by_county(
    attendance_df: DataFrame, zip_county_df: DataFrame, region_codes_df: DataFrame
) -> DataFrame:
    """Return each row once per county of its ZIP, replacing the ZIP with the county's id, name and state."""
    return with_county_names(
        join_crosswalk_counties(attendance_df, zip_county_df),
        region_codes_df,
        "state_abbr",
    ).select(county_id().alias("id"), "county", "state", *EVENT_COLUMNS, "participants")


def county_registrations_unnested(
    spark: SparkSession,
    data_dir: str,
    nested_table: str | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return the attendance report's detail rows: one per registration and county of its ZIP.

    Reads the published arrays or pages at ``nested_table`` if given. Otherwise reads the registrations
    directly, since nesting and then unnesting would be a no-op.
    """
    if nested_table:
        attendance_df = unnest_events(open_table(spark, nested_table))
    else:
        attendance_df = attendance_rows(
            read_table(spark, data_dir, "registrations"), home_country
        )
    return rows_by_county(
        attendance_df, *read_tables(spark, data_dir, "zip_county", "region_codes")
    )


def apportion(attendance_df: DataFrame, zip_county_df: DataFrame) -> DataFrame:
    """Allocate fractional households and participants by county id and month, preserving the input totals.

    Each row is split across its ZIP's counties by population, or equally if no population is known. Null
    guest counts contribute zero.
    """
    zip_window = Window.partitionBy("zip")
    share = F.coalesce(
        F.try_divide("residents", F.sum("residents").over(zip_window)),
        1 / F.count("*").over(zip_window),
    )
    shares_df = zip_county_df.withColumn("residents", parse_count("population")).select(
        "zip", *COUNTY, share.alias("share")
    )
    return (
        join_lookup(
            aggregate_attendance(
                attendance_df.withColumn("month", month_start("event_date")),
                "zip",
                "month",
            ),
            shares_df,
            ["zip"],
        )
        .fillna({"share": 1.0})
        .filter("share > 0")
        .groupBy(county_id().alias("id"), "month")
        .agg(
            F.expr("sum(share * households) AS households"),
            F.expr("sum(share * known_guests) AS participants"),
        )
    )


def attendance_apportioned(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Split each registration across its ZIP's counties by population, preserving monthly totals."""
    registrations_df, zip_county_df = read_tables(
        spark, data_dir, "registrations", "zip_county"
    )
    return apportion(attendance_rows(registrations_df, home_country), zip_county_df)


def roll_up(attendance_df: DataFrame, zip_county_df: DataFrame) -> DataFrame:
    """Roll up households, participants and unknown_guests by region and month. A null month means all months.

    ``level`` is county, state or nation. ZIP-to-region pairs are deduplicated, so a ZIP spanning two counties
    counts once for their state. Rows with no date or no matching ZIP in the crosswalk are excluded.
    """
    regions_df = zip_county_df.selectExpr(
        "zip",
        """stack(3,
            'county', state_code, county_code,
            'state', state_code, NULL,
            'nation', NULL, NULL
        ) AS (level, state_code, county_code)""",
    ).distinct()
    monthly_df = aggregate_attendance(
        attendance_df.withColumn("month", month_start("event_date")), "zip", "month"
    ).filter("month IS NOT NULL")
    region_keys = ["level", *COUNTY]
    return (
        join_lookup(monthly_df, regions_df, ["zip"], "inner")
        .groupingSets([[*region_keys, "month"], region_keys], *region_keys, "month")
        .agg(
            F.sum("households").alias("households"),
            F.sum("known_guests").alias("participants"),
            F.sum("unknown_guests").alias("unknown_guests"),
        )
    )


def attendance_rollup(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Roll up attendance to county, state and national level, monthly and overall, without double counting."""
    registrations_df, zip_county_df = read_tables(
        spark, data_dir, "registrations", "zip_county"
    )
    return roll_up(attendance_rows(registrations_df, home_country), zip_county_df)


def rank_counties(
    attendance_df: DataFrame,
    zip_county_df: DataFrame,
    region_codes_df: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return each event's ``top_n`` counties and their ``share`` of its audience, breaking ties by lowest id.

    The audience is the number of the event's rows whose ZIP is in the crosswalk. It is counted using only
    each ZIP's first county to avoid double counting.
    """
    is_first = F.row_number().over(Window.partitionBy("zip").orderBy(*COUNTY)) == 1
    counts_df = (
        join_lookup(
            attendance_df,
            zip_county_df.select("zip", *COUNTY, is_first.alias("is_first")),
            ["zip"],
            "inner",
        )
        .groupBy(*EVENT_COLUMNS, *COUNTY)
        .agg(F.count("*").alias("households"), F.count_if("is_first").alias("own_rows"))
        .withColumns(
            {
                "id": county_id(),
                "audience": F.sum("own_rows").over(Window.partitionBy(*EVENT_COLUMNS)),
            }
        )
    )
    top_counties_df = top_per_key(
        counts_df, EVENT_COLUMNS, [F.desc("households"), "id"], top_n, "place"
    )
    return with_county_names(top_counties_df, region_codes_df, "state_abbr").selectExpr(
        *EVENT_COLUMNS,
        "place",
        "id",
        "county",
        "state",
        "households",
        "households / audience AS share",
    )


def top_counties_per_event(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY, top_n: int = 5
) -> DataFrame:
    """Rank the top counties for each event by household count."""
    registrations_df, *lookup_dfs = read_tables(
        spark, data_dir, "registrations", "zip_county", "region_codes"
    )
    return rank_counties(
        attendance_rows(registrations_df, home_country), *lookup_dfs, top_n
    )
