"""Streaming versions of the two county reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators.addresses import (
    COUNTY,
    EVENT_COLUMNS,
    HOUSEHOLD_COLUMNS,
    attendance_rows,
    filter_domestic,
)
from turnout.operators.joins import join_lookup
from turnout.operators.places import build_zip_centre_crosswalk, with_county_names
from turnout.plans.attendance import (
    TALLY_COLUMNS,
    aggregate_county_attendance,
    format_county_attendance,
)
from turnout.settings import HOME_COUNTRY
from turnout.sinks.editions import Metadata
from turnout.sinks.tables import Table, TallyTable
from turnout.sources.tables import read_tables, stream_table
from turnout.streaming.live_table import StreamingTable, aggregate_with_new_key_flag
from turnout.workspace import materialize, resolve_output_path


class StreamingCountyHouseholds(StreamingTable):
    """Household counts per county, assigned by ZIP centroid. Each household is counted when first seen."""

    def __init__(
        self,
        path: str,
        zip_lookup: DataFrame,
        county_shapes: DataFrame,
        region_codes: DataFrame,
        home_country: str = HOME_COUNTRY,
    ):
        super().__init__(zip_lookup.sparkSession, path)
        self.home_country = home_country
        self.region_codes = region_codes
        self.zip_counties = materialize(
            build_zip_centre_crosswalk(zip_lookup, county_shapes)
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return aggregate_with_new_key_flag(
            filter_domestic(stream, self.home_country),
            HOUSEHOLD_COLUMNS,
            F.min("fetched_at").alias("first_fetched_at"),
        )

    def table(self) -> Table:
        county_fields = (
            "state_code string, county_code string, county string, state string"
        )
        return Table(
            self.spark,
            f"{self.path}/counts",
            f"{county_fields}, n bigint, first_fetched_at timestamp_ntz",
        )

    def apply(self, batch: DataFrame, metadata: Metadata) -> None:
        table = self.table()
        increments = join_lookup(batch, self.zip_counties, ["zip"], "inner").selectExpr(
            *COUNTY, "bigint(is_new) AS n", "first_fetched_at"
        )
        counts = (
            increments.union(table.read().select(*increments.columns))
            .groupBy(*COUNTY)
            .agg(
                F.sum("n").alias("n"),
                F.min("first_fetched_at").alias("first_fetched_at"),
            )
        )
        table.supersede(
            with_county_names(counts, self.region_codes, "state_name"), metadata
        )


def stream_households_by_county(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Incrementally update the county map's household counts as registrations arrive."""
    lookups = read_tables(
        spark, data_dir, "zip_lookup", "county_shapes", "region_codes"
    )
    table = StreamingCountyHouseholds(
        resolve_output_path(spark, output_dir, "live_county_households"),
        *lookups,
        home_country,
    )
    return table.catch_up(stream_table(spark, data_dir, "registrations"))


class StreamingAttendance(StreamingTable):
    """Streaming attendance report. Its metrics are additive, so each batch writes only its own groups and is stateless."""

    def __init__(
        self,
        path: str,
        zip_county: DataFrame,
        region_codes: DataFrame,
        home_country: str = HOME_COUNTRY,
    ):
        super().__init__(zip_county.sparkSession, path)
        self.zip_county = zip_county
        self.region_codes = region_codes
        self.home_country = home_country

    def changes(self, stream: DataFrame) -> DataFrame:
        return attendance_rows(stream, self.home_country)

    def table(self) -> TallyTable:
        schema = f"state_code string, county_code string, event string, event_date date, {TALLY_COLUMNS}"
        return TallyTable(
            self.spark, f"{self.path}/attendance", schema, [*COUNTY, *EVENT_COLUMNS]
        )

    def apply(self, batch: DataFrame, metadata: Metadata) -> None:
        self.table().upsert(
            aggregate_county_attendance(batch, self.zip_county), metadata
        )

    def read(self) -> DataFrame:
        return format_county_attendance(self.table().read(), self.region_codes)


def stream_attendance_by_county_event(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Incrementally update household and participant counts per county and event as registrations arrive."""
    lookups = read_tables(spark, data_dir, "zip_county", "region_codes")
    table = StreamingAttendance(
        resolve_output_path(spark, output_dir, "live_attendance"),
        *lookups,
        home_country,
    )
    return table.catch_up(stream_table(spark, data_dir, "registrations"))
