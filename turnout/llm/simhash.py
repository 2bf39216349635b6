"""Near-duplicate detection using SimHash fingerprints and an inverted index on their bytes.

Fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their eight bytes. The index has one
posting list per byte position and value. Candidate pairs from a posting list are filtered by their number of
shared bytes, and those that reach this minimum are verified by exact Hamming distance.

Long posting lists are not expanded into pairs. They are first intersected with the lists of each later position,
which increases the shared byte count of the remaining candidates and prunes those that can no longer reach the
minimum. Each task emits at most one edge per fingerprint, regardless of how many matches it finds.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm import arrays
from turnout.llm.rows import (
    with_row_id,
    compute_text_metrics,
    repartition_small_input,
    materialize_to_storage,
    unpack_passthrough_columns,
)
from turnout.operators.components import connected_components, union_trees
from turnout.operators.joins import join_lookup
from turnout.operators.skew import shuffle_partitions
from turnout.settings import Setting

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Approximate number of postings a task processes at once. Longer posting lists are split into tiles.
TASK_POSTINGS = Setting("spark.turnout.llm.taskPostings", 250_000)

_SHORT_POSTING_LIST_SIZE = 24
_PAIR_BATCH_SIZE = 1_000_000
_SHINGLE_BATCH_SIZE = 65_535

Links = Iterator[tuple[np.ndarray, np.ndarray]]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per input row: ``keep``, fingerprint (16 hex digits), component_id and is_first.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. component_id is the smallest
    doc_id in the connected component, and is_first flags exactly one row per component, which has that ID.

    The full text is fingerprinted after ASCII lowercasing. A text with too few words is a single shingle. A text
    that is null or has no words gets fingerprint zero and is matched as usual. Duplicate rows share a component.
    Rows with a null doc_id sort last in their component, and a component of only such rows has a null component_id.
    Empty input returns no rows, and an output column replaces a passthrough column of the same name.
    """
    components_df = _assign_components(
        with_row_id(docs, keep), shingle_words, max_distance
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return unpack_passthrough_columns(
        components_df.select(
            "row", fingerprint_hex.alias("fingerprint"), "component_id", "is_first"
        )
    )


def without_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the first document of each near-duplicate group, with all its columns."""
    df = with_row_id(docs, docs.columns)
    duplicate_ids = materialize_to_storage(
        _assign_components(df.drop("row"), shingle_words, max_distance)
        .filter("NOT is_first")
        .select("row_id")
    )
    return join_lookup(df, duplicate_ids, ["row_id"], "left_anti").select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of ``text``. A bit is set if more than half of the shingle hashes set it."""
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    boundaries = np.concatenate(
        [
            [-1],
            np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")),
            [len(normalized)],
        ]
    )
    shingle_size = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-shingle_size] + 1
    ends = boundaries[shingle_size:]
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        spans = zip(
            starts[offset : offset + _SHINGLE_BATCH_SIZE].tolist(),
            ends[offset : offset + _SHINGLE_BATCH_SIZE].tolist(),
        )
        hashes = arrays.hash_texts([normalized[start:end] for start, end in spans])
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(starts)).view(np.int64)[0])


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (a, b) that give the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and have distinct values in its ``fingerprint`` column.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(
            "max_distance must be from 0 to 7, or close fingerprints need not share a byte."
        )
    max_postings = TASK_POSTINGS.value(fingerprints.sparkSession)
    num_fingerprints = fingerprints.count()
    # The shuffle performs the first intersections: its key has enough bytes for a typical posting list to fit in a task.
    key_bytes = next(
        (
            depth
            for depth in range(1, 8 - max_distance)
            if 4 * num_fingerprints <= max_postings * 256**depth
        ),
        8 - max_distance,
    )
    position_sets = list(combinations(range(max_distance + key_bytes), key_bytes))
    masks = [
        sum(0xFF << 8 * position for position in positions)
        for positions in position_sets
    ]
    mask_structs = [
        F.struct(
            F.lit(int(np.uint64(mask).view(np.int64))).cast("long").alias("mask"),
            F.lit(positions[-1]).alias("last"),
        )
        for mask, positions in zip(masks, position_sets)
    ]
    postings = fingerprints.select("fingerprint", F.inline(F.array(*mask_structs)))
    postings = postings.withColumn("bytes", F.expr("fingerprint & mask"))

    # Near-duplicates skew a few posting lists. Split those into chunks and compare each pair of chunks in one tile.
    hot_keys = materialize_to_storage(
        postings.groupBy("mask", "bytes").count().filter(F.col("count") > max_postings)
    )
    tiled_postings = (
        join_lookup(postings, hot_keys, ["mask", "bytes"])
        .withColumn("chunks", F.expr(f"coalesce(count div {max_postings}, 0) + 1"))
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), chunks) AS own",
            "explode(sequence(0, chunks - 1)) AS other",
        )
        .filter("own != other OR chunks = 1")
        .selectExpr(
            "fingerprint",
            "last",
            "xxhash64(mask, bytes, least(own, other), greatest(own, other)) AS list",
        )
    )

    def build_spanning_forest(bucket_postings: pa.Table) -> pa.Table:
        values, members = np.unique(
            bucket_postings["fingerprint"].to_numpy(), return_inverse=True
        )
        index = _ByteIndex(values.view(np.uint64), max_distance)
        roots = np.arange(len(values))
        for a, b in index.links(
            members,
            bucket_postings["list"].to_numpy(),
            bucket_postings["last"].to_numpy(),
            key_bytes,
        ):
            roots = union_trees(roots, a, b)
        is_non_root = values != values[roots]
        return pa.table({"a": values[is_non_root], "b": values[roots[is_non_root]]})

    num_buckets = max(
        2 * shuffle_partitions(fingerprints),
        num_fingerprints * len(position_sets) // max_postings,
    )
    if not hot_keys.isEmpty():
        num_buckets += int(
            hot_keys.agg(F.sum(F.pow(F.col("count") / max_postings, 2))).first()[0]
        )
    by_bucket = tiled_postings.withColumn(
        "bucket", F.pmod("list", F.lit(num_buckets))
    ).groupBy("bucket")
    return by_bucket.applyInArrow(build_spanning_forest, "a long, b long").distinct()


def _assign_components(
    df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> dict:
        return {
            "fingerprint": pa.array(
                [fingerprint(text, shingle_words) for text in texts.to_pylist()],
                pa.int64(),
            )
        }

    fingerprints = materialize_to_storage(
        compute_text_metrics(
            repartition_small_input(df), compute_fingerprints, "fingerprint long"
        )
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint", "row_id"
    )
    distinct_df = materialize_to_storage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    edges = link_fingerprints(
        distinct_df.select("fingerprint"), max_distance
    ).withColumn("block", F.lit(0))
    component_members = materialize_to_storage(
        distinct_df.join(
            connected_components(edges).toDF("fingerprint", "component"),
            "fingerprint",
            "left",
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives = materialize_to_storage(
        component_members.groupBy("component").agg(F.min("first").alias("leader"))
    )
    representative_lookup = materialize_to_storage(
        join_lookup(component_members, representatives, ["component"]).select(
            "fingerprint", "leader"
        )
    )
    representative = F.coalesce("leader", sort_key)
    output_cols = {
        "component_id": representative["doc_id"],
        "is_first": representative["row_id"] == F.col("row_id"),
    }
    return join_lookup(
        fingerprints, representative_lookup, ["fingerprint"]
    ).withColumns(output_cols)


class _ByteIndex:
    """Task-local near-duplicate search. Fingerprints are identified by their index in ``values``."""

    def __init__(self, values: np.ndarray, max_distance: int):
        self._values = values
        self._max_distance = max_distance
        self._min_shared = 8 - max_distance

    def links(
        self,
        members: np.ndarray,
        list_ids: np.ndarray,
        last_positions: np.ndarray,
        shared_bytes: int,
    ) -> Links:
        """Yield edges within posting lists known to match on ``shared_bytes`` bytes, the last at ``last_positions``."""
        order = np.argsort(list_ids)
        members = members[order]
        last_positions = last_positions[order]
        list_ids = np.cumsum(arrays.changes(list_ids[order]))
        is_long = np.bincount(list_ids)[list_ids] > _SHORT_POSTING_LIST_SIZE
        yield from self._within_short_lists(members[~is_long], list_ids[~is_long])
        members = members[is_long]
        last_positions = last_positions[is_long]
        list_ids = list_ids[is_long]
        if shared_bytes >= self._min_shared:
            for posting_list in np.split(
                members, np.flatnonzero(arrays.changes(list_ids))
            ):
                yield from self._within_crowd(posting_list)
        elif len(members):
            for position in range(shared_bytes, shared_bytes + self._max_distance + 1):
                is_eligible = last_positions < position
                byte_values = (
                    self._values[members[is_eligible]] >> 8 * position & 0xFF
                ).astype(np.int64)
                yield from self.links(
                    members[is_eligible],
                    list_ids[is_eligible] * 256 + byte_values,
                    np.full(len(byte_values), position),
                    shared_bytes + 1,
                )

    def _within_short_lists(self, members: np.ndarray, list_ids: np.ndarray) -> Links:
        pair_counts = (
            np.searchsorted(list_ids, list_ids, side="right")
            - np.arange(len(list_ids))
            - 1
        )
        for batch in arrays.slice_by_weight(pair_counts, _PAIR_BATCH_SIZE):
            indices, offsets = arrays.expand_counts(pair_counts[batch])
            a = members[batch.start + indices]
            b = members[batch.start + indices + offsets + 1]
            matches = self._verified(self._values[a] ^ self._values[b])
            yield a[matches], b[matches]

    def _within_crowd(self, unvisited: np.ndarray) -> Links:
        """Connect a long posting list's components by breadth-first search, skipping members already visited."""
        sources, targets = [], []
        while len(unvisited) > 1:
            root = unvisited[0]
            frontier = unvisited[:1]
            unvisited = unvisited[1:]
            while len(frontier) and len(unvisited):
                batch, frontier = np.split(
                    frontier, [_PAIR_BATCH_SIZE // len(unvisited) + 1]
                )
                differences = self._values[batch][:, None] ^ self._values[unvisited]
                matches = np.unique(
                    self._verified(differences.ravel()) % len(unvisited)
                )
                sources.append(np.full(len(matches), root))
                targets.append(unvisited[matches])
                frontier = np.append(frontier, unvisited[matches])
                unvisited = np.delete(unvisited, matches)
        if sources:
            yield np.concatenate(sources), np.concatenate(targets)

    def _verified(self, differences: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that share enough bytes and are within the maximum Hamming distance."""
        shared_bytes = np.bitwise_count(
            (differences.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(shared_bytes >= self._min_shared)
        return candidates[
            np.bitwise_count(differences[candidates]) <= self._max_distance
        ]
