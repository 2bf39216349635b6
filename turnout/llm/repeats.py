"""Exact substring deduplication: remove passages found in earlier documents using a distributed suffix array.

A *window* is a substring of the minimum match length, and its *anchor* is its minimizer: the 20-byte substring
with the smallest hash. Identical windows have identical anchors, so the suffix array can be partitioned by anchor
without missing a match. Adjacent windows usually share an anchor and are shuffled together as one *segment*.

Each task first sorts whole segments to resolve exact duplicates in bulk, then sorts the suffixes at every window
of the remaining segments. The first step also runs map-side, so a passage shared by many documents is shuffled
only once per batch.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.llm import arrays
from turnout.llm.exchange import BLOCK_SCHEMA, Exchange, concat_records, rebatch_records
from turnout.llm.rows import (
    WORD_PATTERN,
    pack_passthrough_columns,
    with_content_row_id,
    repartition_small_input,
    materialize_to_storage,
    unpack_passthrough_columns,
)
from turnout.llm.suffix_sort import sliding_uint64_view, compute_suffix_ranks
from turnout.operators.joins import salted_join
from turnout.operators.skew import shuffle_partitions
from turnout.settings import Setting
from turnout.workspace import requires_shuffle

MATCH_BYTES = 50
ANCHOR_BYTES = 20

# Approximate number of segments a task sorts at once.
BUCKET_SEGMENTS = Setting("spark.turnout.llm.bucketSegments", 200_000)

# Sentinel anchor offsets: a single window keyed by its full content, and a span already marked for removal.
_LONE, _SETTLED = 254, 255

_SCAN_BYTES = 64 * 1024
_SORTED_WINDOWS = 100_000
_MAX_HOT_ANCHORS = 1_000_000
_SPANS_SCHEMA = "row_id long, start int, end int"


def remove_repeats(
    docs: DataFrame,
    match_bytes: int = MATCH_BYTES,
    keep: Sequence[str] = ("doc_id",),
    passes: int = 2,
    valid_utf8: bool = False,
) -> DataFrame:
    """Remove every substring of length ``match_bytes`` that also occurs in a document with a smaller doc_id.

    Returns one row per input row: ``keep``, n_bytes, spans (the maximal removed ranges, as start and end byte
    offsets) and remainder (binary). Matching uses the original UTF-8 bytes, so a span can split a multi-byte
    character; ``valid_utf8`` drops the resulting invalid bytes. Anchors are split across ``passes`` passes,
    which reduces the shuffle space required without affecting the result.

    Null text is treated as empty. Repeats within a document or between rows with the same doc_id are retained.
    Duplicate rows are searched once and share the result. Rows with a null doc_id are left unchanged and do not
    affect other rows. Long texts are scanned in chunks. Empty input returns no rows. Result columns overwrite
    ``keep`` columns with the same name.
    """
    if not ANCHOR_BYTES <= match_bytes <= 256:
        raise ValueError(f"match_bytes must be from {ANCHOR_BYTES} to 256.")
    spark = docs.sparkSession
    rows = with_content_row_id(docs, keep)
    rows = rows.withColumn("text", F.col("text").cast("binary"))
    texts = rows.filter("is_first AND doc_id IS NOT NULL").select(
        "doc_id", "row_id", "text"
    )
    finder = _RepeatFinder(match_bytes, BUCKET_SEGMENTS.value(spark))
    finder.crowded = _find_hot_anchors(texts, finder)

    segments_per_pass = (
        2
        * (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        // (finder.reach + 1)
        // passes
    )
    num_buckets = max(
        shuffle_partitions(docs), segments_per_pass // finder.pile_size + 1
    )
    exchange = Exchange(spark, finder.record, finder.keys, num_buckets)

    # Map-side deduplication depends on batch contents, so a retried task must see its rows in the same order.
    texts = repartition_small_input(texts)
    if requires_shuffle(texts):
        texts = texts.sortWithinPartitions("row_id")

    def find_spans(pass_idx: int) -> DataFrame:
        def emit_shuffle_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment_batch in rebatch_records(
                finder.segments(batches, pass_idx, passes), finder.pile_size
            ):
                yield exchange.pack(
                    concat_records(list(finder.settle_copies(segment_batch)))
                )

        return materialize_to_storage(
            exchange.reduce(
                texts.mapInArrow(emit_shuffle_blocks, BLOCK_SCHEMA),
                finder.spans,
                _SPANS_SCHEMA,
            )
        )

    duplicate_spans = reduce(DataFrame.unionByName, map(find_spans, range(passes)))
    spans_by_row = (
        duplicate_spans.repartition("row_id")
        .groupBy("row_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    annotated = salted_join(rows, spans_by_row, ["row_id"]).select(
        "row", "text", "spans"
    )
    result_schema = StructType.fromDDL(
        "n_bytes long, spans array<struct<start: long, end: long>>, remainder binary"
    )
    return unpack_passthrough_columns(
        annotated.mapInArrow(
            partial(_remove_spans, valid_utf8),
            StructType([annotated.schema["row"], *result_schema]),
        )
    )


def without_repeats(
    docs: DataFrame, match_bytes: int = MATCH_BYTES, min_words: int = 0
) -> DataFrame:
    """Remove duplicate passages from ``text`` and update ``n_chars`` if present.

    A modified document is dropped if it ends up empty or with fewer than ``min_words`` words. Documents with
    nothing to remove are returned unchanged.
    """
    passthrough_columns = [name for name in docs.columns if name != "text"]
    packed = docs.select(
        "doc_id",
        "text",
        F.isnull("text").alias("blank"),
        pack_passthrough_columns(passthrough_columns).alias("own"),
    )
    deduplicated = remove_repeats(
        packed, match_bytes, keep=["blank", "own"], valid_utf8=True
    )
    text = F.when(~F.col("blank"), F.col("remainder").cast("string"))
    is_modified = F.size("spans") > 0
    columns = {name: F.col("own").getField(name) for name in passthrough_columns} | {
        "text": text
    }
    if "n_chars" in columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_modified, length).otherwise(columns["n_chars"])
    meets_min_length = (F.octet_length("remainder") > 0) & text.rlike(
        rf"\A(?:\s*+{WORD_PATTERN}+){{{min_words}}}"
    )
    filtered = deduplicated.filter(~is_modified | meets_min_length)
    return filtered.select(*[columns[name].alias(name) for name in docs.columns])


class _RepeatFinder:
    """Executor-side deduplication steps. A segment's ``row_shift`` is row_id minus doc_id, which is usually zero."""

    def __init__(self, match_bytes: int, batch_size: int):
        self.window = match_bytes
        self.pile_size = batch_size
        self.reach = match_bytes - ANCHOR_BYTES + 1
        self.width = -(-(match_bytes + self.reach - 1) // 8) * 8
        position_fields = [
            ("row_shift", "<i8"),
            ("doc_id", "<i8"),
            ("start", "<i4"),
            ("size", "<i4"),
            ("anchor", "u1"),
        ]
        self.record = np.dtype([("bytes", "u1", self.width), *position_fields])
        self.crowded = np.empty(0, np.uint64)

    def segments(
        self, batches: Iterable[pa.RecordBatch], pass_idx: int = 0, passes: int = 1
    ) -> Iterator[np.ndarray]:
        """Yield the segments whose anchors are assigned to this pass."""
        for batch in batches:
            data, offsets = arrays.flatten_bytes(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            row_ids = batch["row_id"].to_numpy()
            for chunk_start in range(0, len(data) - self.window + 1, _SCAN_BYTES):
                chunk = data[chunk_start : chunk_start + _SCAN_BYTES + self.window - 1]
                doc_idx, start, window_counts, anchor_offset = self._runs(
                    chunk, offsets - chunk_start, pass_idx, passes
                )
                records = np.empty(len(doc_idx), self.record)
                records["doc_id"], records["row_shift"] = (
                    doc_ids[doc_idx],
                    row_ids[doc_idx] - doc_ids[doc_idx],
                )
                records["start"], records["anchor"] = (
                    chunk_start + start - offsets[doc_idx],
                    anchor_offset,
                )
                records["size"] = window_counts + self.window - 1
                segment_mask = np.tri(self.width + 1, self.width, -1, np.uint8).take(
                    records["size"], axis=0
                )
                records["bytes"] = (
                    sliding_window_view(np.pad(chunk, (0, self.width)), self.width)[
                        start
                    ]
                    * segment_mask
                )
                yield records

    def _runs(
        self, chunk: np.ndarray, offsets: np.ndarray, pass_idx: int, passes: int
    ) -> tuple[np.ndarray, ...]:
        """Return document index, start, window count and anchor offset for each run of windows sharing an anchor."""
        uint64_values = sliding_uint64_view(chunk).copy()
        num_positions = len(chunk) - ANCHOR_BYTES + 1
        # Store the position's low byte in the hash's low byte, so the minimum also identifies its position.
        min_hashes = _anchor_hash(
            uint64_values[:num_positions],
            uint64_values[8 : 8 + num_positions],
            uint64_values[ANCHOR_BYTES - 8 :],
        )
        min_hashes |= np.arange(num_positions, dtype=np.uint64) & 0xFF
        covered = 1
        while covered < self.reach:
            step = min(covered, self.reach - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step

        is_run_start = arrays.changes(min_hashes >> 8)
        is_run_start[offsets[(offsets >= 0) & (offsets < len(is_run_start))]] = True
        start = np.flatnonzero(is_run_start)
        end = np.append(start[1:], len(is_run_start))
        in_pass = (min_hashes[start] >> 8) % passes == pass_idx
        start, end = start[in_pass], end[in_pass]
        doc_idx = np.searchsorted(offsets, start, side="right") - 1
        end = np.clip(offsets[doc_idx + 1] - self.window + 1, start, end)

        is_hot = _isin_sorted(min_hashes[start] >> 8 << 8, self.crowded)
        stride = np.where(is_hot, 1, self.reach)
        run_idx, split_idx = arrays.expand_counts(-(-(end - start) // stride))
        start = start[run_idx] + split_idx * stride[run_idx]
        anchor_offset = np.where(
            is_hot[run_idx], _LONE, (min_hashes[start].view(np.int64) - start) & 0xFF
        )
        return (
            doc_idx[run_idx],
            start,
            np.minimum(end[run_idx] - start, stride[run_idx]),
            anchor_offset,
        )

    def keys(self, records: np.ndarray) -> np.ndarray:
        """Return each segment's partition key: its anchor hash, or a content-based hash if it has no anchor."""
        uint64_values = sliding_uint64_view(records.view(np.uint8))
        is_unanchored = records["anchor"] >= _LONE
        offsets = np.arange(len(records)) * records.itemsize + np.where(
            is_unanchored, 0, records["anchor"]
        )
        keys = _anchor_hash(
            uint64_values[offsets],
            uint64_values[offsets + 8],
            uint64_values[offsets + ANCHOR_BYTES - 8],
        )
        unanchored = records.compress(is_unanchored)
        salt = np.where(
            unanchored["anchor"] == _SETTLED,
            unanchored["doc_id"] + unanchored["start"],
            0,
        )
        keys[is_unanchored] = _content_hash(unanchored) + salt.view(np.uint64)
        return keys

    def settle_copies(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unresolved segments, and removal spans for segments found in full in an earlier document."""
        is_duplicate = records["anchor"] == _SETTLED
        candidate_idx, group_ids = self._contested(records)
        starts = candidate_idx * records.itemsize
        ranks = compute_suffix_ranks(
            records.view(np.uint8),
            starts,
            starts + records["size"][candidate_idx],
            group_ids,
        )
        is_duplicate[
            candidate_idx[
                _has_earlier_duplicate(ranks, records["doc_id"][candidate_idx])
            ]
        ] = True
        duplicate_idx = np.flatnonzero(is_duplicate)
        return records.compress(~is_duplicate), self._settled(
            records, duplicate_idx, 0, records["size"][duplicate_idx]
        )

    def spans(
        self, _bucket: int, batches: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one bucket's removal spans, deduplicating incrementally so only distinct segments are buffered."""
        records = np.empty(0, self.record)
        for segment_batch in rebatch_records(batches, 3 * self.pile_size // 2):
            records, duplicate_spans = self.settle_copies(
                concat_records([records, segment_batch])
                if len(records)
                else segment_batch
            )
            yield _spans_to_batch(duplicate_spans)

        candidate_idx, group_ids = self._contested(records)
        window_counts = records["size"][candidate_idx] - self.window + 1
        group_offsets = arrays.lengths_to_offsets(np.bincount(group_ids))
        for group_slice in arrays.slice_by_weight(
            np.diff(arrays.lengths_to_offsets(window_counts)[group_offsets]),
            _SORTED_WINDOWS,
        ):
            candidate_slice = slice(
                group_offsets[group_slice.start], group_offsets[group_slice.stop]
            )
            local_idx, window_offset = arrays.expand_counts(
                window_counts[candidate_slice]
            )
            segment_idx = candidate_idx[candidate_slice][local_idx]
            starts = segment_idx * records.itemsize + window_offset
            local_group_ids = group_ids[candidate_slice][local_idx] - group_slice.start
            ranks = compute_suffix_ranks(
                records.view(np.uint8), starts, starts + self.window, local_group_ids
            )
            is_duplicate = _has_earlier_duplicate(ranks, records["doc_id"][segment_idx])
            yield _spans_to_batch(
                self._settled(
                    records,
                    segment_idx[is_duplicate],
                    window_offset[is_duplicate],
                    self.window,
                )
            )

    def _contested(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and group ids of unresolved segments whose key occurs in multiple documents, in key order."""
        segment_idx = np.flatnonzero(records["anchor"] != _SETTLED)
        keys = self.keys(records)
        segment_idx = segment_idx[np.argsort(keys[segment_idx])]
        is_group_start = arrays.changes(keys[segment_idx])
        group_ids = np.cumsum(is_group_start)
        is_shared = np.zeros(len(segment_idx) + 1, bool)
        is_shared[
            group_ids[arrays.changes(records["doc_id"][segment_idx]) & ~is_group_start]
        ] = True
        return (
            segment_idx[is_shared[group_ids]],
            np.cumsum(is_group_start[is_shared[group_ids]]) - 1,
        )

    def _settled(
        self,
        records: np.ndarray,
        segment_idx: np.ndarray,
        offset: np.ndarray | int,
        size: np.ndarray | int,
    ) -> np.ndarray:
        """Build records for the merged removal spans of ``size`` bytes starting at ``offset`` in the given segments."""
        row_ids, row_idx = arrays.dictionary_encode(
            records["doc_id"][segment_idx] + records["row_shift"][segment_idx]
        )
        start = records["start"][segment_idx] + offset
        row_idx, start, end = arrays.merge_spans(row_idx, start, start + size)
        spans = np.zeros(len(row_idx), self.record)
        spans["doc_id"], spans["start"], spans["size"], spans["anchor"] = (
            row_ids[row_idx],
            start,
            end - start,
            _SETTLED,
        )
        return spans


def _find_hot_anchors(texts: DataFrame, finder: _RepeatFinder) -> np.ndarray:
    """Return the sorted hashes of anchors that occur in enough distinct contexts to cause bucket skew.

    Their windows are shuffled individually. Sampling is sufficient because hot anchors only affect partitioning.
    """

    def hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in finder.segments(batches):
            hashes = {"anchor": finder.keys(records), "content": _content_hash(records)}
            yield pa.record_batch(
                {name: values.view(np.int64) for name, values in hashes.items()}
            )

    fraction = min(1.0, 200 / finder.pile_size)
    sampled_hashes = (
        texts.sample(fraction, seed=0)
        .mapInArrow(hash_segments, "anchor long, content long")
        .distinct()
    )
    hot_anchors = (
        sampled_hashes.groupBy("anchor")
        .count()
        .filter(F.col("count") > fraction * finder.pile_size / 4)
    )
    top_anchors = hot_anchors.orderBy(F.desc("count")).limit(_MAX_HOT_ANCHORS).toArrow()
    return np.sort(top_anchors["anchor"].to_numpy().view(np.uint64))


def _anchor_hash(head: np.ndarray, middle: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Hash an anchor's three 64-bit words and clear the low byte of the result."""
    hashes = head * arrays.GOLDEN_GAMMA
    for word in (middle, tail):
        hashes ^= hashes >> 32
        hashes += word
        hashes *= arrays.GOLDEN_GAMMA
    return (hashes ^ (hashes >> 32)) & ~np.uint64(0xFF)


def _content_hash(records: np.ndarray) -> np.ndarray:
    uint64_values = np.ascontiguousarray(records["bytes"]).view(np.uint64).T
    return reduce(
        lambda acc, word: arrays.mix64(acc + word),
        uint64_values,
        np.zeros(len(records), np.uint64),
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, side="right") > np.searchsorted(
        sorted_values, values
    )


def _has_earlier_duplicate(ranks: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    return doc_ids > min_doc_ids[ranks]


def _spans_to_batch(spans: np.ndarray) -> pa.RecordBatch:
    row_id = spans["doc_id"] + spans["row_shift"]
    start = spans["start"].copy()
    return pa.record_batch(
        {"row_id": row_id, "start": start, "end": start + spans["size"]}
    )


def _remove_spans(
    valid_utf8: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        doc_idx, _ = arrays.expand_counts(
            batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        doc_idx, start, end = arrays.merge_spans(
            doc_idx, *(field.to_numpy() for field in batch["spans"].flatten().flatten())
        )
        span_offsets = np.searchsorted(doc_idx, np.arange(len(batch) + 1))

        boundaries = np.column_stack(
            [offsets[doc_idx] + start, offsets[doc_idx] + end]
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(data)),
        )
        remainder = arrays.binary_array(
            data[keep_mask],
            offsets - arrays.lengths_to_offsets(end - start)[span_offsets],
        )
        if valid_utf8:
            remainder = pa.array(
                [text.decode(errors="ignore") for text in remainder.to_pylist()],
                pa.binary(),
            )
        spans = arrays.list_array(
            pa.StructArray.from_arrays([start, end], ["start", "end"]), span_offsets
        )
        result_columns = {
            "n_bytes": np.diff(offsets),
            "spans": spans,
            "remainder": remainder,
        }
        yield pa.record_batch({"row": batch["row"]} | result_columns)
