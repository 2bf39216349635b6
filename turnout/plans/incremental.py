"""Incremental refresh of the attendance table from monthly loads.

Each load adds the latest registration versions and retracts the ones they supersede, so earlier months
do not need to be reprocessed.
"""

import logging
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.dates import month_start
from turnout.functions.text import county_id, zip5
from turnout.operators.addresses import COUNTY, EVENT_COLUMNS, clean, is_domestic
from turnout.operators.groups import aggregate_groups
from turnout.operators.places import join_crosswalk_counties
from turnout.plans.attendance import (
    TALLY_COLUMNS,
    aggregate_attendance,
    with_participants,
)
from turnout.settings import HOME_COUNTRY
from turnout.sinks.tables import TallyTable
from turnout.sources.tables import InputError, read_tables
from turnout.workspace import resolve_output_path

log = logging.getLogger(__name__)

_VERSIONS_SCHEMA = """registration_id bigint, load date, version struct<
    changed_at: timestamp_ntz,
    fetched_at: timestamp_ntz,
    counted: struct<zip: string, event: string, event_date: date, participants: int>
>"""


class IncrementalAttendanceTable:
    """Incrementally maintained attendance table. Each snapshot stores three metadata entries:

    - ``loads``: the completed months, each with a digest of its most recently delivered rows;
    - ``versions``: the parts holding the underlying registration versions, each with its last committed load;
    - ``rules``: the home country and crosswalk digest. Rows must be retracted under the rules that added them, so
      a new crosswalk triggers a full recompute from the stored versions, and a different home country is rejected.
    """

    def __init__(
        self, spark: SparkSession, path: str, home_country: str = HOME_COUNTRY
    ):
        schema = f"id string, event string, event_date date, {TALLY_COLUMNS}"
        self.table = TallyTable(spark, path, schema, ["id", *EVENT_COLUMNS])
        self.spark = spark
        self.home_country = home_country

    def report(self) -> DataFrame:
        return with_participants(self.table.read()).select(
            "id", *EVENT_COLUMNS, "households", "participants"
        )

    def load_months(
        self, registrations: DataFrame, zip_county: DataFrame
    ) -> Iterator[str]:
        """Load each new or changed ``fetched_at`` month, and yield the month once it is published.

        Deltas for all pending months are computed in a single pass and then committed month by month.
        ``registrations`` does not need to include months that are already loaded.
        """
        table = self.table
        rules = [self.home_country, *zip_county.agg(_digest("zip", *COUNTY)).first()]
        if table.edition and not table.states({"rules": rules}):
            self._recount(zip_county, rules)
        parts, loads, versions = list(table.parts), *(
            dict(table.facts.get(key, {})) for key in ("loads", "versions")
        )

        records = registrations.withColumn("load", month_start("fetched_at"))
        digests_df = records.groupBy("load").agg(
            _digest("registration_id", "changed_at", "fetched_at")
        )
        digests = {str(month): digest for month, digest in digests_df.collect()}
        pending_months = sorted(
            month for month in digests if loads.get(month) != digests[month]
        )
        if not pending_months:
            return

        part = table.new_part()
        upserts = self._takeovers(
            records.filter(F.col("load").isin(pending_months)), versions
        )
        upserts.write.parquet(self._versions_path(part))
        deltas = _compute_deltas(
            self.spark.read.schema(upserts.schema).parquet(self._versions_path(part)),
            zip_county,
        )
        deltas.hint("rebalance", "load").write.partitionBy("load").parquet(
            table.path_of(part)
        )

        for month in pending_months:
            loads[month], versions[part] = digests[month], month
            if table.folder.has(f"{part}/load={month}"):
                parts.append(f"{part}/load={month}")
            table.publish(parts, {"loads": loads, "versions": versions, "rules": rules})
            yield month
        table.merge_newer_parts()

    def _recount(self, zip_county: DataFrame, rules: list) -> None:
        stored_country = self.table.facts["rules"][0]
        if stored_country != self.home_country:
            raise InputError(
                f"{self.table.folder.path} counts the rows from {stored_country}. Choose another output."
            )
        stored_versions = reduce(
            DataFrame.union, self._stored_versions(self.table.facts["versions"])
        )
        latest = stored_versions.groupBy("registration_id").agg(
            F.max("version")["counted"].alias("counted")
        )
        with_counties = join_crosswalk_counties(
            latest.filter("counted IS NOT NULL").select("counted.*"), zip_county
        )
        recomputed = aggregate_attendance(
            with_counties.withColumn("id", county_id()), "id", *EVENT_COLUMNS
        )
        self.table.supersede(recomputed, {**self.table.facts, "rules": rules})

    def _versions_path(self, part: str) -> str:
        return self.table.path_of(f"_versions/{part}")

    def _stored_versions(self, versions: Mapping[str, str]) -> Iterator[DataFrame]:
        for part, last_load in versions.items():
            yield self.spark.read.schema(_VERSIONS_SCHEMA).parquet(
                self._versions_path(part)
            ).filter(f"load <= '{last_load}'")

    def _takeovers(self, backlog: DataFrame, versions: Mapping[str, str]) -> DataFrame:
        """Return each load's latest ``version`` per registration if newer than all prior ones, and the one it ``replaced``."""
        payload = F.when(
            is_domestic(self.home_country),
            F.struct(zip5("zip").alias("zip"), *EVENT_COLUMNS, "participants"),
        )
        version = F.struct("changed_at", "fetched_at", payload.alias("counted"))
        history = clean(backlog).select(
            "registration_id", "load", version.alias("version")
        )
        affected_ids = backlog.select("registration_id").distinct()
        for stored_versions in self._stored_versions(versions):
            # Dropping load leaves it null after the union, so stored versions sort before the entire backlog.
            affected_versions = stored_versions.join(
                affected_ids, "registration_id", "semi"
            ).drop("load")
            history = history.unionByName(affected_versions, allowMissingColumns=True)
        prior_window = (
            Window.partitionBy("registration_id")
            .orderBy("load")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

        def with_previous_version(group: DataFrame) -> DataFrame:
            latest = group.groupBy("registration_id", "load").agg(
                F.max("version").alias("version")
            )
            return latest.withColumn("replaced", F.max("version").over(prior_window))

        candidates = aggregate_groups(
            history, ["registration_id"], with_previous_version
        )
        return candidates.filter(
            "load IS NOT NULL AND (replaced IS NULL OR version > replaced)"
        )


def _digest(*columns: str) -> Column:
    """Return an aggregate expression for an order-independent checksum of the rows, as a string."""
    return F.sum(F.xxhash64(*columns).cast("decimal(28, 0)")).cast("string")


def _compute_deltas(upserts: DataFrame, zip_county: DataFrame) -> DataFrame:
    """Compute signed attendance deltas per load, county and event."""
    signed_records = (
        upserts.selectExpr(
            "load",
            "stack(2, 1, version.counted, -1, replaced.counted) AS (sign, counted)",
        )
        .filter("counted IS NOT NULL")
        .select("load", "sign", "counted.*")
    )
    with_counties = join_crosswalk_counties(signed_records, zip_county).withColumn(
        "id", county_id()
    )
    return aggregate_attendance(
        with_counties, "load", "id", *EVENT_COLUMNS, sign="sign"
    )


def attendance_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Incrementally refresh stored county attendance, reassigning updated registrations to their new county and event."""
    table = IncrementalAttendanceTable(
        spark,
        resolve_output_path(spark, output_dir, "current_attendance"),
        home_country,
    )
    for month in table.load_months(
        *read_tables(spark, data_dir, "registrations", "zip_county")
    ):
        log.info("Attendance is current through the load of %s.", month)
    return table.report()
