"""Shared streaming utilities: checkpointing, exactly-once batch writes, and new key detection."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnout.files import Folder
from turnout.sinks.editions import Metadata, StreamPartTracker
from turnout.sinks.tables import Table
from turnout.workspace import temporary_stages

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = Lock()


class StreamingTable(ABC):
    """Base class for a streaming query whose checkpoint and output tables share one directory.

    Spark may replay the last micro-batch after a restart. To keep writes idempotent, each table stores the
    batch ID in the metadata of the version it commits, and batches that are already committed are skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._own_parts = StreamPartTracker(spark)

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches contain new or updated rows."""

    @abstractmethod
    def table(self) -> Table:
        """Return the current version of the main table, which is written last in each micro-batch."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, metadata: Metadata) -> None:
        """Write one micro-batch and commit it with ``metadata``."""

    def read(self) -> DataFrame:
        return self.table().read()

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the streaming query. ``trigger_options`` are passed to ``DataStreamWriter.trigger``."""
        if self.table().edition and not Folder(self.spark, self.path).has("checkpoint"):
            raise ValueError(
                f"{self.path} has lost its checkpoint, so its rows would be counted again."
            )
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**(trigger_options or {"processingTime": "1 minute"}))
            .foreachBatch(self._on_batch)
        )
        with _stream_start_lock, _default_session_conf(
            self.spark, _ROCKSDB_STATE_STORE_CONF
        ):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the table's contents."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = self.table().facts.get("batch", -1)
        if batch_id == last_batch_id + 1:
            with temporary_stages(), self._own_parts.batch():
                self.apply(batch_df, {"batch": batch_id})
        elif batch_id == last_batch_id:
            # A replayed batch must still be evaluated so that Spark commits the state store.
            batch_df.write.save(format="noop", mode="append")
        else:
            raise ValueError(
                f"{self.path} holds batch {last_batch_id}, but its checkpoint is at batch {batch_id}."
            )


def aggregate_with_new_key_flag(
    stream_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute running aggregates for each key in a micro-batch, and flag first-seen keys with ``is_new``.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a hot key does not
    overload a single task. A key is new as long as all its rows have the same batch timestamp. Spark logs
    that timestamp, so the result is deterministic when a batch is replayed.
    """
    is_new = F.expr("min(batch_time) = max(batch_time) AS is_new")
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(is_new, *agg_exprs)
    )


@contextmanager
def _default_session_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies the config at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
