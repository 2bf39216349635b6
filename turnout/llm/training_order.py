"""Write token sequences in training order so that a trainer only needs sequential reads.

Documents are tokenised in doc_id order and packed into fixed-length sequences. A keyed permutation computes each
sequence's global position (its *slot*) without a sort or a lookup table. Each slot range is written as a
fixed-stride shard, so a trainer only needs to checkpoint the slot number to resume.
"""

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.files import resolve_path, write_atomically
from turnout.llm import arrays
from turnout.llm.byte_pairs import Encoder, Vocabulary
from turnout.llm.rows import lean_writes, materialize_to_storage, text_or_empty
from turnout.operators.skew import shuffle_partitions
from turnout.sinks.editions import Metadata, Output
from turnout.workspace import get_default_parallelism, temporary_stages

END_OF_TEXT = "<|endoftext|>"

INDEX_SCHEMA = "slot long, sequence long, shard long, file string, byte_offset long, n_tokens long, crc32 long"


class FeistelPermutation:
    """A keyed, invertible permutation of ``range(size)``.

    A Feistel network permutes integers of an even bit width. Cycle walking reapplies it to out-of-range results
    until they are below ``size`` (Black and Rogaway, Ciphers with arbitrary finite domains, 2002).
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = max(2, ((size - 1).bit_length() + 1) // 2)
        self._round_keys = np.frombuffer(blake2b(key.encode()).digest(), "<u8")

    def apply(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys)

    def invert(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        indices = indices.astype(np.uint64)
        mask = 2**self._half_bits - 1
        if (indices >= self._size).any():
            raise ValueError(
                f"Only numbers from 0 to {self._size - 1} can be permuted."
            )
        pending = np.arange(len(indices))
        while len(pending):
            left = indices[pending] >> self._half_bits
            right = indices[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (arrays.mix64(right ^ round_key) & mask)
            indices[pending] = right << self._half_bits | left
            pending = pending[indices[pending] >= self._size]
        return indices.astype(np.int64)


def write_training_order(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    waves: int = 4,
    separator: str = END_OF_TEXT,
) -> DataFrame:
    """Publish the shards to ``path`` and return their index, with one ``INDEX_SCHEMA`` row per slot.

    Tokens are little-endian uint16 if the vocabulary fits, otherwise uint32. The special token ``separator`` ends
    every document and pads the last sequence; its literal string inside a document is encoded as ordinary text.
    The output bytes depend on the rows and the key, not on partitioning. Shards are written in up to ``waves``
    passes to reduce peak shuffle storage.

    Null or empty text produces only the separator, and long text spans multiple sequences. Null ids sort first,
    rows with the same id are ordered by text hash, and duplicate rows are kept. Other columns are ignored.
    Empty input produces no shards.
    """
    spark = docs.sparkSession
    separator_id = vocabulary.special[separator.encode()]
    token_dtype = np.dtype("<u2" if vocabulary.size <= 2**16 else "<u4")
    output = Output(spark, path)
    part = output.new_part()
    with temporary_stages():
        tokens_df = materialize_to_storage(
            _tokenise_documents(docs, vocabulary, separator_id, token_dtype),
            compression="zstd",
        )
        block_token_counts = dict(
            tokens_df.groupBy("block").agg(F.max("end")).collect()
        )
        block_offsets = arrays.lengths_to_offsets(
            [
                block_token_counts.get(block, 0)
                for block in range(shuffle_partitions(docs))
            ]
        )
        total_tokens = int(block_offsets[-1])
        layout = {
            "sequences": -(-total_tokens // sequence_length),
            "tokens": total_tokens,
            "sequence_length": sequence_length,
            "shard_sequences": shard_sequences,
            "token_type": token_dtype.str,
            "separator_id": separator_id,
            "key": key,
        }
        num_shards = -(-layout["sequences"] // shard_sequences)
        shards_per_wave = max(get_default_parallelism(docs), -(-num_shards // waves))
        for first_shard in range(0, max(num_shards, 1), shards_per_wave):
            shard_range = range(
                first_shard, min(first_shard + shards_per_wave, num_shards)
            )
            with lean_writes(spark):
                index_df = _write_shards(
                    tokens_df,
                    block_offsets,
                    shard_range,
                    layout,
                    f"{output.path_of(part)}/shards",
                )
                index_df.write.mode("append").parquet(f"{output.path_of(part)}/index")
    output.publish([part], layout)
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{output.paths()[0]}/index")


def open_training_order(spark: SparkSession, path: str) -> dict:
    """Return the layout of the shards published at ``path`` as a plain dict that can be passed to a trainer."""
    output = Output(spark, path)
    if not output.edition:
        raise FileNotFoundError(f"No shards have been published at {path}.")
    return {**output.facts, "folder": f"{output.paths()[0]}/shards"}


def read_sequences(layout: Metadata, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Seek to ``first_slot`` and yield the sequences from there in order, without using Spark."""
    token_dtype = np.dtype(layout["token_type"])
    slot = first_slot
    stride = layout["sequence_length"] * token_dtype.itemsize
    while slot < layout["sequences"]:
        shard, start_row = divmod(slot, layout["shard_sequences"])
        num_rows = min(
            layout["shard_sequences"] - start_row, layout["sequences"] - slot
        )
        filesystem, shard_path = resolve_path(
            f"{layout['folder']}/{_shard_name(shard)}"
        )
        with filesystem.open_input_file(shard_path) as file:
            file.seek(start_row * stride)
            for _ in range(num_rows):
                yield np.frombuffer(
                    file.read(stride), token_dtype, layout["sequence_length"]
                )
        slot += num_rows


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _tokenise_documents(
    docs: DataFrame, vocabulary: Vocabulary, separator_id: int, token_dtype: np.dtype
) -> DataFrame:
    """Return each document's token bytes, its block (a doc_id range partition) and its end offset in that block."""

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, match_special=False)
        tokens_written = 0
        for batch in arrays.split_batches(batches, 2 * arrays.BATCH_BYTES):
            encoded = encoder.encode(batch["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded.values.to_numpy().astype(token_dtype), offsets[1:], separator_id
            )
            offsets += np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "block": np.full(len(batch), TaskContext.get().partitionId()),
                    "end": tokens_written + offsets[1:],
                    "tokens": arrays.binary_array(
                        token_ids.view(np.uint8), offsets * token_dtype.itemsize
                    ),
                }
            )
            tokens_written += len(token_ids)

    text = F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    # Duplicate rows are interchangeable, so the input partition id is a safe tiebreaker that avoids skew from them.
    keyed_df = docs.select("doc_id", text).withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    partitioned_df = keyed_df.repartitionByRange(
        shuffle_partitions(docs), "doc_id", "tie", "origin"
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "tie").select("text")
    return sorted_df.mapInArrow(
        tokenise_partition, "block long, end long, tokens binary"
    )


def _write_shards(
    tokens_df: DataFrame,
    block_offsets: np.ndarray,
    shard_range: range,
    layout: Metadata,
    folder: str,
) -> DataFrame:
    """Shuffle token chunks to the shards in ``shard_range``. Files are written when the returned index is evaluated."""
    seq_len = layout["sequence_length"]
    seqs_per_shard = layout["shard_sequences"]
    token_dtype = np.dtype(layout["token_type"])
    permutation = FeistelPermutation(layout["sequences"], layout["key"])

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.flatten_bytes(batch["tokens"])
            doc_ends = (
                block_offsets[batch["block"].to_numpy()] + batch["end"].to_numpy()
            )
            doc_starts = doc_ends - np.diff(offsets) // token_dtype.itemsize
            doc_idx, chunk_idx = arrays.expand_counts(
                (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
            )
            chunk_starts = np.maximum(
                doc_starts[doc_idx],
                (doc_starts[doc_idx] // seq_len + chunk_idx) * seq_len,
            )
            byte_offsets = (
                offsets[doc_idx]
                + (chunk_starts - doc_starts[doc_idx]) * token_dtype.itemsize
            )
            chunks = arrays.binary_array(data, np.append(byte_offsets, len(data)))
            shard, row = np.divmod(
                permutation.apply(chunk_starts // seq_len), seqs_per_shard
            )
            chunk_batch = pa.record_batch(
                {
                    "shard": shard,
                    "place": row * seq_len + chunk_starts % seq_len,
                    "tokens": chunks,
                }
            )
            yield chunk_batch.filter(
                (shard >= shard_range.start) & (shard < shard_range.stop)
            )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = shard_range.start + TaskContext.get().partitionId()
        slots = np.arange(
            shard * seqs_per_shard,
            min((shard + 1) * seqs_per_shard, layout["sequences"]),
        )
        if not len(slots):
            return
        token_ids = np.full((len(slots), seq_len), layout["separator_id"], token_dtype)
        buffer = memoryview(token_ids).cast("B")
        for batch in batches:
            for offset, chunk in zip(
                batch["place"].to_numpy() * token_dtype.itemsize,
                batch["tokens"].to_pylist(),
            ):
                buffer[offset : offset + len(chunk)] = chunk
        write_atomically(f"{folder}/{_shard_name(shard)}", buffer)
        sequence_ids = permutation.invert(slots)
        yield pa.record_batch(
            {
                "slot": slots,
                "sequence": sequence_ids,
                "shard": slots // seqs_per_shard,
                "file": [_shard_name(shard)] * len(slots),
                "byte_offset": slots % seqs_per_shard * seq_len * token_dtype.itemsize,
                "n_tokens": np.minimum(
                    seq_len, layout["tokens"] - sequence_ids * seq_len
                ),
                "crc32": [zlib.crc32(sequence) for sequence in token_ids],
            }
        )

    chunks_df = tokens_df.mapInArrow(
        split_into_chunks, "shard long, place long, tokens binary"
    )
    partitioned_df = chunks_df.repartitionById(
        max(len(shard_range), 1), (F.col("shard") - shard_range.start).cast("int")
    )
    return partitioned_df.mapInArrow(write_shard, INDEX_SCHEMA)
