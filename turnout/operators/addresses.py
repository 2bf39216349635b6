"""Business rules for filtering registrations and identifying households.

The reports deliberately differ. Attendance reports count cleaned registration rows. Household reports
count distinct raw addresses, so they treat empty strings as values and whitespace as significant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.dates import parse_date
from turnout.functions.numbers import at_least_one
from turnout.functions.text import address_line, tidy, trim_space, zip5
from turnout.settings import HOME_COUNTRY

HOUSEHOLD_COLUMNS = ("street", "city", "state", "zip")
ADDRESS_COLUMNS = (*HOUSEHOLD_COLUMNS, "country")
EVENT_COLUMNS = ("event", "event_date")
COUNTY = ("state_code", "county_code")


def event_key_or_null() -> Column:
    """Return the composite event key (event_date, event), or null if either field is null."""
    return F.expr(
        "IF(event IS NULL OR event_date IS NULL, NULL, struct(event_date, event))"
    )


def household_hash() -> Column:
    """Return a 64-bit household hash for uses that tolerate rare collisions, such as sketches."""
    # xxhash64 skips nulls, so null flags distinguish a missing street from a missing city.
    return F.expr(
        f"xxhash64({', '.join(f'{field}, {field} IS NULL' for field in HOUSEHOLD_COLUMNS)})"
    )


def clean(registrations_df: DataFrame) -> DataFrame:
    """Parse the event date, set participants to at least one, and trim address fields, converting blanks to null."""
    return registrations_df.withColumns(
        {
            "event_date": parse_date("event_date"),
            "participants": at_least_one("participants"),
            **{field: tidy(field) for field in ADDRESS_COLUMNS},
        }
    )


def filter_by_country(df: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    return df.filter(F.col("country") == country)


def filter_foreign(df: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Return rows from outside the home country. Rows with a null country are neither domestic nor foreign."""
    return df.filter(F.col("country") != home_country)


def has_city_or_zip() -> Column:
    """Check whether the address has a city or a ZIP. A state alone is too coarse to report on."""
    return F.expr("city IS NOT NULL OR zip IS NOT NULL")


def is_domestic(home_country: str = HOME_COUNTRY) -> Column:
    return (F.col("country") == home_country) & has_city_or_zip()


def filter_domestic(df: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Return home-country rows that have a city or a ZIP, with the ZIP truncated to five characters."""
    return df.filter(is_domestic(home_country)).withColumn("zip", zip5("zip"))


def attendance_rows(
    registrations_df: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Return zip, event, event_date and participants of each cleaned domestic row, for attendance reports."""
    return filter_domestic(clean(registrations_df), home_country).select(
        "zip", *EVENT_COLUMNS, "participants"
    )


def household_rows(
    registrations_df: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Return domestic registrations with the raw address and the parsed event date."""
    return filter_domestic(registrations_df, home_country).withColumn(
        "event_date", parse_date("event_date")
    )


def traceable_rows(
    registrations_df: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Return household rows with a non-blank street. A town's rows without one would collapse into one household."""
    return household_rows(registrations_df, home_country).filter(
        trim_space("street") != ""
    )


def household_events(
    registrations_df: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Return the household and event columns of domestic rows with a street and a known event, keeping duplicates."""
    return (
        traceable_rows(registrations_df, home_country)
        .select(*HOUSEHOLD_COLUMNS, *EVENT_COLUMNS)
        .dropna(subset=EVENT_COLUMNS)
    )


def households(
    registrations_df: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    return (
        filter_domestic(registrations_df, home_country)
        .select(*HOUSEHOLD_COLUMNS)
        .distinct()
    )


def households_per_zip(
    registrations_df: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Count ``households`` per ``zip``. Aggregating first means that geography is looked up once per ZIP."""
    return (
        households(registrations_df, home_country)
        .groupBy("zip")
        .agg(F.count("*").alias("households"))
    )


def located(df: DataFrame) -> DataFrame:
    """Return rows where both lon and lat are non-null."""
    return df.filter("lon IS NOT NULL AND lat IS NOT NULL")


def geocode(
    addresses_df: DataFrame, address_points_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add address, lon and lat by joining to cached geocoder results. Input addresses must be deduplicated."""
    return addresses_df.withColumn("address", address_line()).join(
        located(address_points_df), "address", how
    )
