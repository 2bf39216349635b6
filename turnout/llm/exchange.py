"""Group large numbers of small records by shuffling them in compressed blocks.

The overhead of one Spark row per n-gram or text segment exceeds the cost of processing it. Instead, each task
packs records for the same bucket into a single row, and Spark groups those rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from turnout.llm.arrays import changes, mix64
from turnout.operators.skew import shuffle_partitions
from turnout.settings import Setting

BLOCK_SCHEMA = "bucket int, block binary"

# Maximum number of blocks a task emits per batch. More buckets than this require multiple shuffle stages.
FAN_OUT = Setting("spark.turnout.llm.fanOut", 4096)

_RELAY_BYTES = 32 * 1024**2

KeyFunction = Callable[[np.ndarray], np.ndarray]
Reducer = Callable[[int, Iterator[np.ndarray]], Iterable[pa.RecordBatch]]


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((mix64(keys) >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64)


def concat_records(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes, which NumPy copies much faster than structured fields."""
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )


def rebatch_records(
    chunks: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Combine chunks into batches of at least ``batch_size`` records. The last may be smaller, but is never empty."""
    buffer, num_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += len(chunk)
        if num_buffered >= batch_size:
            buffer, num_buffered = [concat_records(buffer)], 0
            yield buffer.pop()
    if num_buffered:
        buffer = [concat_records(buffer)]
        yield buffer.pop()


class Exchange:
    """Shuffles NumPy records into buckets by ``key``, which maps each record to an unsigned 64-bit integer."""

    def __init__(
        self,
        spark: SparkSession,
        record_dtype: np.dtype,
        key: KeyFunction,
        num_buckets: int,
    ):
        self.record = record_dtype
        self.key = key
        self.buckets = num_buckets
        fan_out, self._strides = FAN_OUT.value(spark), [1]
        while self._strides[-1] * fan_out < num_buckets:
            self._strides.append(self._strides[-1] * fan_out)

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack records into ``BLOCK_SCHEMA`` rows. Must be called inside a Spark task."""
        return self._pack(records, self._strides[-1], TaskContext.get().partitionId())

    def reduce(self, blocks: DataFrame, reducer: Reducer, schema: str) -> DataFrame:
        """Call ``reducer`` once per bucket with the bucket id and an iterator of its records in arrival order."""
        for stride in reversed(self._strides[:-1]):
            blocks = self._per_bucket(blocks, self._relay(stride), BLOCK_SCHEMA)
        return self._per_bucket(blocks, reducer, schema)

    def _pack(self, records: np.ndarray, stride: int, sender_id: int) -> pa.RecordBatch:
        """Pack records for one shuffle stage, routing each to within ``stride`` of its final bucket.

        Senders are assigned round-robin within each bucket range to keep the stage balanced.
        """
        target = assign_buckets(self.key(records), self.buckets) // stride
        order = np.argsort(
            (target - target.min(initial=self.buckets)).astype(np.uint16), kind="stable"
        )
        starts = np.flatnonzero(changes(target[order]))
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = [
            compress(records.take(indices).view(np.uint8))
            for indices in np.split(order, starts)[1:]
        ]
        buckets = target[order[starts]] * stride + sender_id % stride
        return pa.record_batch(
            {"bucket": buckets.astype(np.int32), "block": pa.array(blocks, pa.binary())}
        )

    def _relay(self, stride: int) -> Reducer:
        batch_size = _RELAY_BYTES // self.record.itemsize
        return lambda bucket, chunks: (
            self._pack(batch, stride, bucket)
            for batch in rebatch_records(chunks, batch_size)
        )

    def _per_bucket(
        self, blocks: DataFrame, reducer: Reducer, schema: str
    ) -> DataFrame:
        def reduce_bucket(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            decompress = zstandard.ZstdDecompressor().decompress
            compressed = (
                block.as_buffer() for batch in batches for block in batch["block"]
            )
            yield from reducer(
                key[0].as_py(),
                (np.frombuffer(decompress(block), self.record) for block in compressed),
            )

        # Buckets are evenly sized, so round-robin assignment balances partitions better than hash partitioning.
        return (
            blocks.repartitionById(shuffle_partitions(blocks), "bucket")
            .groupBy("bucket")
            .applyInArrow(reduce_bucket, schema)
        )
