"""Streaming counts of registration changes by event and change date.

Redeliveries must be deduplicated no matter how late they arrive, and there are nearly as many distinct
changes as rows. Previously seen changes are therefore stored in a table instead of the state store. The
table is partitioned by change date, and each micro-batch reads only the partitions for its own dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators.joins import null_safe_join
from turnout.sinks.editions import Metadata
from turnout.sinks.tables import DailyTable, KeyedTable, TallyTable
from turnout.sources.tables import stream_table
from turnout.streaming.live_table import StreamingTable
from turnout.workspace import materialize, resolve_output_path

CHANGE_KEY = ("registration_id", "changed_at", "event")
ON_TIME_CONDITION = "fetched_at <= changed_at + INTERVAL 72 HOURS"

_DELIVERY_SCHEMA = "registration_id bigint, changed_at timestamp_ntz, event string, fetched_at timestamp_ntz"


def get_earliest_deliveries(df: DataFrame) -> DataFrame:
    """Return one row per change with its earliest fetched_at, its day, and 0/1 on_time and late flags."""
    earliest_df = df.groupBy(*CHANGE_KEY).agg(F.min("fetched_at").alias("fetched_at"))
    flag_exprs = [
        f"int({ON_TIME_CONDITION}) AS on_time",
        f"int(NOT ({ON_TIME_CONDITION})) AS late",
    ]
    return earliest_df.selectExpr("*", "date(changed_at) AS day", *flag_exprs)


def compute_delivery_deltas(
    deliveries_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return deliveries that are the earliest seen for their change, with on_time and late count deltas."""
    previous_df = get_earliest_deliveries(
        null_safe_join(history_df, deliveries_df, CHANGE_KEY, "semi")
    )
    previous_df = previous_df.selectExpr(
        *CHANGE_KEY,
        "fetched_at AS seen_at",
        "on_time AS was_on_time",
        "late AS was_late",
    )
    return (
        null_safe_join(deliveries_df, previous_df, CHANGE_KEY)
        .filter("seen_at IS NULL OR fetched_at < seen_at")
        .selectExpr(
            *CHANGE_KEY,
            "fetched_at",
            "day",
            "on_time - coalesce(was_on_time, 0) AS on_time",
            "late - coalesce(was_late, 0) AS late",
        )
    )


class StreamingDailySignups(StreamingTable):
    """Daily counts of deduplicated changes. A change counts as late until an on-time delivery is seen."""

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*CHANGE_KEY, "fetched_at")

    def table(self) -> TallyTable:
        schema = "day date, event string, on_time bigint, late bigint"
        return TallyTable(
            self.spark, f"{self.path}/daily_counts", schema, ["day", "event"]
        )

    def late_changes(self) -> DataFrame:
        """Return the earliest delivery of each change currently counted as late."""
        return self._late_table().read().filter(f"NOT ({ON_TIME_CONDITION})")

    def apply(self, batch_df: DataFrame, metadata: Metadata) -> None:
        history_table = DailyTable(
            self.spark,
            f"{self.path}/changes",
            f"{_DELIVERY_SCHEMA}, day date, on_time int, late int",
        )
        if not history_table.states(metadata):
            deliveries_df = materialize(get_earliest_deliveries(batch_df))
            deltas_df = (
                materialize(
                    compute_delivery_deltas(
                        deliveries_df, history_table.on_days_of(deliveries_df).read()
                    )
                )
                if history_table.parts
                else deliveries_df
            )
            history_table.append(deltas_df, metadata)
        else:
            deltas_df = history_table.rows_of(history_table.parts[-1:])
        if not (late_table := self._late_table()).states(metadata):
            late_table.upsert(
                deltas_df.filter(f"late != 0 OR NOT ({ON_TIME_CONDITION})"), metadata
            )
        grouped_deltas = deltas_df.groupBy("day", "event")
        self.table().upsert(
            grouped_deltas.agg(
                F.sum("on_time").alias("on_time"), F.sum("late").alias("late")
            ),
            metadata,
        )

    def _late_table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/late_changes", _DELIVERY_SCHEMA, CHANGE_KEY
        )


def stream_daily_signups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count deduplicated changes by event and change date, tracking late changes separately."""
    streaming_table = StreamingDailySignups(
        spark, resolve_output_path(spark, output_dir, "live_daily_signups")
    )
    return streaming_table.catch_up(stream_table(spark, data_dir, "registrations"))
