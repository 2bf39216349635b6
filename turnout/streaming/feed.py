"""Streaming ingestion of the registration feed.

The query is stateless. For deduplication, SHA-256 digests of previously seen records are stored by record date,
and each micro-batch reads only the dates that its own records cover.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.sinks.editions import Metadata
from turnout.sinks.tables import DailyTable, ScreenedTable
from turnout.sources.feed import (
    RECORD_COLUMNS,
    VALIDATED_RECORDS_SCHEMA,
    screen_responses,
)
from turnout.sources.tables import stream_table
from turnout.streaming.live_table import StreamingTable
from turnout.workspace import materialize, resolve_output_path

_COLUMNS = (*RECORD_COLUMNS, "rejection")


def deduplicate_records(responses: DataFrame) -> DataFrame:
    """Return distinct records and rejections, each with its ``digest`` and the ``day`` that digest is stored under."""
    record_json = F.to_json(
        F.struct(*_COLUMNS), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    day = F.expr(
        "coalesce(date(changed_at), date(rejection.fetched_at), DATE '1970-01-01')"
    )
    records = screen_responses(responses).select(*_COLUMNS).distinct()
    return records.withColumns(
        {"digest": F.unhex(F.sha2(record_json, 256)), "day": day}
    )


class StreamingFeedRecords(StreamingTable):
    """Deduplicated feed records. Each is stored once, regardless of how often or how late it is redelivered."""

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream

    def table(self) -> ScreenedTable:
        schema = StructType.fromDDL(VALIDATED_RECORDS_SCHEMA)
        return ScreenedTable(
            self.spark,
            f"{self.path}/records",
            StructType([schema[name] for name in _COLUMNS]),
        )

    def apply(self, batch: DataFrame, metadata: Metadata) -> None:
        digest_table = DailyTable(
            self.spark, f"{self.path}/digests", "digest binary, day date"
        )
        records = materialize(deduplicate_records(batch))
        if prior_parts := (
            digest_table.parts[:-1]
            if digest_table.states(metadata)
            else digest_table.parts
        ):
            records = materialize(
                records.join(
                    digest_table.on_days_of(records).rows_of(prior_parts),
                    "digest",
                    "anti",
                )
            )
        if not digest_table.states(metadata):
            digest_table.append(records, metadata)
        self.table().append(records, metadata)


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest feed responses as they arrive, deduplicating records and quarantining invalid responses."""
    table = StreamingFeedRecords(
        spark, resolve_output_path(spark, output_dir, "live_feed_records")
    )
    return table.catch_up(stream_table(spark, data_dir, "feed_responses"))
