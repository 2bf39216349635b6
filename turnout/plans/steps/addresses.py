"""Individual steps that clean raw addresses and deduplicate them into households."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.dates import parse_date
from turnout.functions.numbers import at_least_one, sum_if_complete, to_int32
from turnout.functions.text import (
    address_line,
    join_text,
    null_if_empty,
    trim_space,
    zip5,
)
from turnout.operators.addresses import (
    ADDRESS_COLUMNS,
    EVENT_COLUMNS,
    HOUSEHOLD_COLUMNS,
    filter_foreign,
    attendance_rows,
    clean,
    has_city_or_zip,
    households,
    filter_by_country,
)
from turnout.plans.attendance import page_events, aggregate_attendance, unnest_events
from turnout.plans.households import count_desc_order
from turnout.sources.tables import read_table


def _read_raw_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registrations")


def typed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration's raw address columns, prefixed to distinguish them from the ZIP lookup's city and state."""
    return _read_raw_registrations(spark, data_dir).selectExpr(
        "registration_id", *[f"{field} AS typed_{field}" for field in ADDRESS_COLUMNS]
    )


def registrations_without_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations with the columns ``street`` through ``state`` and ``country`` dropped."""
    registrations = _read_raw_registrations(spark, data_dir)
    return registrations.drop(
        *registrations.columns[
            registrations.columns.index("street") : registrations.columns.index("state")
            + 1
        ],
        "country",
    )


def typed_home_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations the household reports treat as domestic, by exact match on the raw country value."""
    return filter_by_country(_read_raw_registrations(spark, data_dir))


def typed_other_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations whose non-null country differs from the home country, even if only by whitespace."""
    return filter_foreign(_read_raw_registrations(spark, data_dir))


def registrations_with_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations with a non-null city or ZIP."""
    return _read_raw_registrations(spark, data_dir).filter(has_city_or_zip())


def trimmed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses with leading and trailing whitespace trimmed from each field."""
    return _read_raw_registrations(spark, data_dir).select(
        "registration_id",
        *[trim_space(field).alias(field) for field in ADDRESS_COLUMNS],
    )


def empty_fields_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses with empty strings converted to null."""
    return _read_raw_registrations(spark, data_dir).select(
        "registration_id",
        *[null_if_empty(field).alias(field) for field in ADDRESS_COLUMNS],
    )


def shortened_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ZIP with the five-character prefix used as its lookup key."""
    return _read_raw_registrations(spark, data_dir).select(
        "registration_id", "zip", zip5("zip").alias("short_zip")
    )


def parsed_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event start string from the feed with its parsed date."""
    return _read_raw_registrations(spark, data_dir).select(
        "registration_id", "event_date", parse_date("event_date").alias("day")
    )


def raised_guest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw guest count with the reported count, which is clamped to a minimum of 1."""
    clamped_count = at_least_one("participants").alias("counted")
    return _read_raw_registrations(spark, data_dir).select(
        "registration_id", "participants", clamped_count
    )


def one_line_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each address as a single line, with NA for null fields."""
    return _read_raw_registrations(spark, data_dir).select(
        "registration_id", join_text(", ", *HOUSEHOLD_COLUMNS).alias("line")
    )


def geocoder_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's geocoder lookup key: the single-line address with the first # removed."""
    return _read_raw_registrations(spark, data_dir).select(
        "registration_id", address_line().alias("address")
    )


def derived_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning rules to the registrations, preserving their timestamps."""
    return clean(_read_raw_registrations(spark, data_dir))


def unpacked_event_pages(
    spark: SparkSession, data_dir: str, page_size: int = 1000
) -> DataFrame:
    """Nest the attendance rows into pages per ZIP, then flatten them back into rows."""
    return unnest_events(
        page_events(
            attendance_rows(_read_raw_registrations(spark, data_dir)), page_size
        )
    )


def distinct_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct domestic households."""
    return households(_read_raw_registrations(spark, data_dir))


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations per raw country value, most frequent first."""
    return (
        _read_raw_registrations(spark, data_dir)
        .groupBy("country")
        .agg(F.count("*").alias("n"))
        .orderBy(*count_desc_order("country"))
    )


def event_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate domestic rows, known guests and null guest counts per event, before the county join fans out rows."""
    return aggregate_attendance(
        attendance_rows(_read_raw_registrations(spark, data_dir)), *EVENT_COLUMNS
    )


def rows_per_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per feed fetch."""
    return (
        _read_raw_registrations(spark, data_dir)
        .groupBy("fetched_at")
        .agg(F.count("*").alias("n"))
    )


def guests_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum guests per ZIP. The total is null if any of the ZIP's guest counts is null."""
    return (
        attendance_rows(_read_raw_registrations(spark, data_dir))
        .groupBy("zip")
        .agg(sum_if_complete("participants").alias("guests"))
    )


def reportable_guest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's known guest total with the int32 value used in reports, which is null on overflow."""
    return event_tallies(spark, data_dir).select(
        *EVENT_COLUMNS, "known_guests", to_int32("known_guests").alias("reportable")
    )
