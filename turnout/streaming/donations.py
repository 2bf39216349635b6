"""Streaming donation aggregates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from turnout.plans.donations import gifts_per_date
from turnout.plans.viewing import get_distinct_events, read_metrics
from turnout.settings import PROGRAMME_START
from turnout.sinks.editions import Metadata
from turnout.sinks.tables import KeyedTable
from turnout.sources.tables import stream_table
from turnout.streaming.live_table import StreamingTable
from turnout.workspace import resolve_output_path

_TOTALS_SCHEMA = "event_date date, gifts bigint, donations decimal(28,2), min_amount decimal(18,2), max_amount decimal(18,2)"


class StreamingDonations(StreamingTable):
    """Donation totals stored by date and joined to events at read time, so late-arriving events still match."""

    def __init__(self, path: str, metrics: DataFrame):
        super().__init__(metrics.sparkSession, path)
        self.metrics = metrics

    def changes(self, stream: DataFrame) -> DataFrame:
        return gifts_per_date(stream)

    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/totals", _TOTALS_SCHEMA, ["event_date"]
        )

    def apply(self, batch: DataFrame, metadata: Metadata) -> None:
        self.table().upsert(batch, metadata)

    def read(self) -> DataFrame:
        return (
            get_distinct_events(self.metrics)
            .join(self.table().read(), "event_date", "left")
            .fillna({"gifts": 0})
        )


def stream_donation_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = PROGRAMME_START,
) -> DataFrame:
    """Incrementally update each event's donation total, count, minimum and maximum as donations arrive."""
    table = StreamingDonations(
        resolve_output_path(spark, output_dir, "live_donations"),
        read_metrics(spark, data_dir, start),
    )
    return table.catch_up(stream_table(spark, data_dir, "donations"))
