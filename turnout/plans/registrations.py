"""Registration cleaning, CSV export and international audience reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.numbers import sum_or_zero
from turnout.operators.addresses import (
    ADDRESS_COLUMNS,
    EVENT_COLUMNS,
    HOUSEHOLD_COLUMNS,
    filter_foreign,
    clean,
    event_key_or_null,
)
from turnout.settings import HOME_COUNTRY
from turnout.sinks.editions import Output
from turnout.sinks.tables import publish_table
from turnout.sinks.text_files import read_csv, write_csv
from turnout.sources.tables import read_table
from turnout.workspace import materialize, resolve_output_path, spread

CLEAN_COLUMNS = ("registration_id", *EVENT_COLUMNS, "participants", *ADDRESS_COLUMNS)


def _read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registrations").select(*CLEAN_COLUMNS)


def clean_registrations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every registration with a parsed date, at least one participant and a trimmed address.

    The published table also keeps the timestamps, so downstream jobs can use it as their registrations input.
    """
    cleaned = clean(
        spread(read_table(spark, data_dir, "registrations"), megabytes_per_core=2)
    )
    return publish_table(cleaned, output_dir, "clean_registrations").select(
        *CLEAN_COLUMNS
    )


def international_registrations(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Return the cleaned registrations whose country is non-null and does not exactly match the home country."""
    return filter_foreign(clean(_read_registrations(spark, data_dir)), home_country)


def registrations_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned registrations as CSV and return the rows read back from those files."""
    cleaned = clean(spread(_read_registrations(spark, data_dir), megabytes_per_core=2))
    output = Output(spark, resolve_output_path(spark, output_dir, "registrations_csv"))
    write_csv(cleaned, output)
    return read_csv(output, cleaned.schema)


def summarise_countries(foreign_registrations: DataFrame) -> DataFrame:
    """Aggregate by country: row count, distinct addresses and events, participants, first date and share of rows."""
    countries = materialize(
        foreign_registrations.groupBy("country").agg(
            F.count("*").alias("registrations"),
            F.count_distinct(F.struct(*HOUSEHOLD_COLUMNS)).alias("addresses"),
            F.count_distinct(event_key_or_null()).alias("events"),
            sum_or_zero("participants").alias("participants"),
            F.min("event_date").alias("first_date"),
        )
    )
    return countries.withColumn(
        "share",
        F.col("registrations") / countries.select(F.sum("registrations")).scalar(),
    )


def international_by_country(
    spark: SparkSession, data_dir: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Summarise international registrations by country as entered, which also exposes home country misspellings."""
    return summarise_countries(
        international_registrations(spark, data_dir, home_country)
    )
