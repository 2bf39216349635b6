"""Exact inner-product search using an inverted multi-index (Babenko and Lempitsky, 2012).

Vectors are split into two halves, each with its own codebook, and the pair of nearest centroids identifies a
vector's *cell*. A centroid's radius is the distance to its farthest subvector, so a query's score with any of its
subvectors is within the query subvector's norm times the radius of the query's score with the centroid. A cell's
bounds are the sums of its two centroids' bounds.

A query requests the top-k rows in one or more score ranges, called *windows*. Cells are scanned in descending order
of upper bound, and the search stops early once no remaining cell can contribute to any window.

Rows are partitioned into shards of consecutive cells. Each query is routed first to the shard with the highest upper
bound, then to progressively more shards per wave, skipping any that its current window bounds rule out.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm import arrays
from turnout.llm.rows import materialize_to_storage
from turnout.llm.vector_codes import nearest_entries
from turnout.llm.vectors import as_matrix, measure_quantized_vectors
from turnout.operators.groups import top_per_key
from turnout.settings import Setting
from turnout.workspace import get_default_parallelism

# Approximate maximum number of indexed rows, and of queries, per task.
SHARD_VECTORS = Setting("spark.turnout.llm.shardVectors", 50_000)
QUERY_BLOCK = Setting("spark.turnout.llm.queryBlock", 50_000)

# Codebooks grow with the table up to a million cells, which caps the directory at 24 MB.
_CELL_ROWS, _MAX_ENTRIES = 64, 1024
_FITTING_ROUNDS = 8
_MIN_SHARD_ROWS = 2_000
_WAVE_GROWTH = 16

# Candidate rows are scored in batches that double in size, up to a limit that fits in the CPU cache.
_FIRST_VISIT_ROWS, _LAST_VISIT_ROWS = 256, 4096

_HITS_SCHEMA = "query long, window int, id long, score long"


@dataclass(frozen=True)
class CellDirectory:
    """Index metadata: codebooks and radii by half and centroid, sorted non-empty cells, and their row offsets."""

    books: np.ndarray
    radii: np.ndarray | None = None
    cells: np.ndarray | None = None
    starts: np.ndarray | None = None
    shard_rows: int = 1

    @property
    def length(self) -> int:
        return 2 * self.books.shape[2]

    @property
    def entries(self) -> int:
        return self.books.shape[1]

    @property
    def shards(self) -> int:
        return -(-int(self.starts[-1]) // self.shard_rows)

    def half_bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds by half and centroid, padded to cover rounding error."""
        subvectors = query.reshape(2, -1).astype(float)
        norms = np.linalg.norm(subvectors, axis=1, keepdims=True)
        centroid_scores = np.einsum("hed,hd->he", self.books, subvectors)
        margins = norms * self._safe_radii
        return centroid_scores - margins, centroid_scores + margins

    def shard_of(self, cells: np.ndarray, row_numbers: np.ndarray) -> np.ndarray:
        """Return each row's shard. Rows are hashed to an offset in their cell, so a large cell can span shards."""
        cell_indices = np.searchsorted(self.cells, cells)
        offsets = arrays.mix64(row_numbers.view(np.uint64)) % np.diff(self.starts)[
            cell_indices
        ].astype(np.uint64)
        return (
            (self.starts[cell_indices] + offsets.astype(np.int64)) // self.shard_rows
        ).astype(np.int32)

    def shard_bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds for the rows in each shard."""
        first_codes, second_codes, first_cells, last_cells = self._shard_cells
        lower, upper = (
            bounds[0][first_codes] + bounds[1][second_codes]
            for bounds in self.half_bounds(query)
        )
        return (
            np.minimum(np.minimum.reduceat(lower, first_cells), lower[last_cells]),
            np.maximum(np.maximum.reduceat(upper, first_cells), upper[last_cells]),
        )

    @cached_property
    def _safe_radii(self) -> np.ndarray:
        return self.radii + 1e-9 * (self.radii + np.linalg.norm(self.books, axis=2))

    @cached_property
    def _shard_cells(self) -> tuple[np.ndarray, ...]:
        """Each cell's two centroid codes, and the indices of each shard's first and last cell."""
        start_rows = np.arange(self.shards) * self.shard_rows
        row_bounds = (
            start_rows,
            np.minimum(start_rows + self.shard_rows, self.starts[-1]) - 1,
        )
        return *np.divmod(self.cells, self.entries), *(
            np.searchsorted(self.starts, bound, "right") - 1 for bound in row_bounds
        )


@dataclass(frozen=True)
class MultiIndex:
    """A built index. ``rows`` is a materialized table of id, label, vector, cell, shard and a unique ``number``."""

    rows: DataFrame
    directory: CellDirectory


def build_index(df: DataFrame, sample_size: int = 20_000) -> MultiIndex:
    """Index every row of a materialized table with non-null, integer-valued columns number, id, label and vector.

    The codebooks are fitted on a hash-based sample of up to ``sample_size`` rows. The radii cover every row.
    """
    num_rows, dim = measure_quantized_vectors(df)
    dim += dim % 2
    sample_bucket = F.pmod(F.xxhash64("number"), F.lit(max(num_rows, 1)))
    sample = (
        df.filter(sample_bucket < sample_size)
        .select("vector")
        .limit(sample_size)
        .toArrow()["vector"]
    )
    num_centroids = min(math.isqrt(num_rows // _CELL_ROWS) + 1, _MAX_ENTRIES)
    halves = np.hsplit(as_matrix(sample, dim, float), 2)
    directory = CellDirectory(
        np.stack([_fit_codebook(half, num_centroids) for half in halves])
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, distances = 0, []
            for half, codebook in zip(
                np.hsplit(as_matrix(batch["vector"], dim, float), 2), directory.books
            ):
                codes, _ = nearest_entries(half, codebook)
                cell = cell * num_centroids + codes
                distances = [*distances, np.linalg.norm(half - codebook[codes], axis=1)]
            yield pa.record_batch(
                [*batch.columns, cell, *distances],
                [*batch.schema.names, "cell", "gap0", "gap1"],
            )

    base_schema = "number long, id long, label long, vector array<long>, cell long"
    input_df = df.select("number", "id", "label", "vector")
    assigned_df = materialize_to_storage(
        input_df.mapInArrow(assign_cells, f"{base_schema}, gap0 double, gap1 double")
    )
    cell_stats = (
        assigned_df.groupBy("cell")
        .agg(F.count("*"), F.max("gap0"), F.max("gap1"))
        .toArrow()
        .sort_by("cell")
    )
    cells, sizes, *max_distances = (column.to_numpy() for column in cell_stats.columns)
    radii = np.zeros((2, num_centroids))
    for half, codes in enumerate(np.divmod(cells, num_centroids)):
        np.maximum.at(radii[half], codes, max_distances[half])
    shard_rows = min(
        SHARD_VECTORS.value(df.sparkSession),
        max(_MIN_SHARD_ROWS, -(-num_rows // get_default_parallelism(df))),
    )
    directory = replace(
        directory,
        radii=radii,
        cells=cells,
        starts=arrays.lengths_to_offsets(sizes),
        shard_rows=shard_rows,
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = directory.shard_of(
                batch["cell"].to_numpy(), batch["number"].to_numpy()
            )
            yield batch.append_column("shard", pa.array(shard_ids))

    return MultiIndex(
        materialize_to_storage(
            assigned_df.drop("gap0", "gap1").mapInArrow(
                assign_shards, f"{base_schema}, shard int"
            )
        ),
        directory,
    )


def search(
    index: MultiIndex, queries_df: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` rows per window as query, window (0-based), id, score and rank (1-based; ties by id).

    ``queries_df`` is a materialized table with a unique numeric key ``query``, plus id, label, vector, lows and highs.
    The last two list the inclusive bounds of each window. With ``same_label``, a row matches if it has the query's
    label but a different id. Otherwise, it matches if its label differs.
    """
    spark = queries_df.sparkSession
    num_shards = index.directory.shards
    num_blocks = queries_df.count() // QUERY_BLOCK.value(spark) + 1
    # Broadcast a plain dict: broadcasts do not ship class definitions, and executors may not have this package.
    directory_bc = spark.sparkContext.broadcast(asdict(index.directory))

    def search_shard(rows: pa.Table, queries: pa.Table) -> pa.Table:
        return _ShardSearcher(rows, CellDirectory(**directory_bc.value)).answer(
            queries, k, same_label
        )

    def group_by_shard(df: DataFrame):
        return df.repartitionById(max(num_shards, 1), "shard").groupBy("shard")

    def search_block(block: int) -> DataFrame:
        block_df = queries_df.filter(
            F.pmod(F.xxhash64("query"), F.lit(num_blocks)) == block
        )
        top_k_df = None
        wave = range(1)
        while top_k_df is None or wave.start < num_shards:
            routed_df = _route_queries(
                (
                    block_df
                    if top_k_df is None
                    else _tighten_score_bounds(block_df, top_k_df, k)
                ),
                directory_bc,
                wave,
            )
            hits_df = (
                group_by_shard(index.rows)
                .cogroup(group_by_shard(routed_df))
                .applyInArrow(search_shard, _HITS_SCHEMA)
            )
            candidates_df = (
                hits_df
                if top_k_df is None
                else hits_df.unionByName(top_k_df.drop("rank"))
            )
            top_k_df = materialize_to_storage(
                top_per_key(
                    candidates_df,
                    ["query", "window"],
                    [F.desc("score"), "id"],
                    k,
                    "rank",
                )
            )
            wave = range(wave.stop, wave.stop * _WAVE_GROWTH)
        return top_k_df

    try:
        return reduce(DataFrame.unionByName, map(search_block, range(num_blocks)))
    finally:
        directory_bc.destroy()


def multi_sequence(
    first: list[float], second: list[float]
) -> Iterator[tuple[float, int, int]]:
    """Yield ``(first[i] + second[j], i, j)`` in descending order of sum. Both lists must be sorted descending."""
    heap = [(-first[0] - second[0], 0, 0)]
    while heap:
        negated_sum, i, j = heap[0]
        yield -negated_sum, i, j
        if j + 1 < len(second):
            heapq.heapreplace(heap, (-first[i] - second[j + 1], i, j + 1))
        else:
            heapq.heappop(heap)
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


def _fit_codebook(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit a codebook with k-means (Lloyd's algorithm), using farthest-point initialization to keep the radii small."""
    codebook, min_distances = np.zeros((num_centroids, points.shape[1])), np.full(
        len(points), np.inf
    )
    for code in range(num_centroids if len(points) else 0):
        codebook[code] = points[min_distances.argmax()]
        min_distances = np.minimum(
            min_distances, ((points - codebook[code]) ** 2).sum(axis=1)
        )
    for _ in range(_FITTING_ROUNDS):
        assignments = np.concatenate(
            [
                nearest_entries(chunk, codebook)[0]
                for chunk in np.array_split(points, 16)
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(assignments, minlength=num_centroids)[:, None]
        np.add.at(sums, assignments, points)
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook


def _tighten_score_bounds(
    queries_df: DataFrame, top_k_df: DataFrame, k: int
) -> DataFrame:
    """Raise each full window's lower bound to its k-th score, inclusive because a smaller id can still win a tie."""
    kth_scores = F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias(
        "floors"
    )
    tightened_lows = F.expr(
        "transform(lows, (low, window) -> coalesce(try_element_at(floors, window), low))"
    )
    thresholds_df = top_k_df.filter(F.col("rank") == k).groupBy("query").agg(kth_scores)
    return (
        queries_df.join(thresholds_df, "query", "left")
        .withColumn("lows", tightened_lows)
        .drop("floors")
    )


def _route_queries(
    queries_df: DataFrame, directory_bc: Broadcast, wave: range
) -> DataFrame:
    """Replicate each query to the shards whose rank by upper bound is in ``wave`` and whose bounds overlap a window."""

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directory = CellDirectory(**directory_bc.value)
        chunk_size = 100_000 // min(len(wave), directory.shards + 1) + 1
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            target_shards = []
            vectors = as_matrix(chunk["vector"], directory.length)
            for vector, lows, highs in zip(
                vectors, chunk["lows"].to_pylist(), chunk["highs"].to_pylist()
            ):
                lower, upper = directory.shard_bounds(vector)
                shard_ids = np.argsort(-upper, kind="stable")[wave.start : wave.stop]
                overlaps = (
                    (upper[shard_ids, None] >= lows)
                    & (lower[shard_ids, None] <= highs)
                    & np.less_equal(lows, highs)
                )
                target_shards.append(shard_ids[overlaps.any(axis=1)].astype(np.int32))
            replicated = chunk.take(
                np.repeat(np.arange(len(chunk)), list(map(len, target_shards)))
            )
            yield replicated.append_column(
                "shard", pa.array(np.concatenate(target_shards))
            )

    return queries_df.mapInArrow(
        route_partition, queries_df.withColumn("shard", F.lit(0)).schema
    )


def _select_exact_dtype(vectors: np.ndarray, queries: np.ndarray) -> type:
    """Return the fastest dtype that exactly represents every partial sum of these integer vectors' inner products."""
    max_abs_sum = int(np.abs(vectors).max(initial=0)) * int(
        np.abs(queries).sum(axis=1).max(initial=0)
    )
    return (
        np.float32
        if max_abs_sum <= 2**24
        else np.float64 if max_abs_sum <= 2**53 else np.int64
    )


class _ShardSearcher:
    """Searches a single shard within one task. Rows are sorted by cell."""

    def __init__(self, rows: pa.Table, directory: CellDirectory):
        rows = rows.sort_by("cell")
        self._directory = directory
        self._vectors = as_matrix(rows["vector"], directory.length)
        self._ids = rows["id"].to_numpy()
        self._labels = rows["label"].to_numpy()
        cells, starts, sizes = np.unique(
            rows["cell"].to_numpy(), return_index=True, return_counts=True
        )
        self._members = {
            cell: np.arange(start, start + size)
            for cell, start, size in zip(cells.tolist(), starts, sizes)
        }
        self._entries = [
            np.unique(codes) for codes in np.divmod(cells, directory.entries)
        ]

    def answer(self, queries: pa.Table, k: int, same_label: bool) -> pa.Table:
        hits = [np.empty((4, 0), np.int64)]
        vectors = as_matrix(queries["vector"], self._directory.length)
        matrix = self._vectors.astype(
            _select_exact_dtype(self._vectors, vectors), copy=False
        )
        for vector, query in zip(
            vectors, queries.drop_columns("vector").to_pylist() if self._members else []
        ):
            for window, top_k in enumerate(
                self._best(matrix, vector, query, k, same_label)
            ):
                hits.append(
                    np.vstack(
                        [np.tile([[query["query"]], [window]], top_k.shape[1]), top_k]
                    )
                )
        query, window, ids, scores = np.hstack(hits)
        return pa.table(
            {
                "query": query,
                "window": window.astype(np.int32),
                "id": ids,
                "score": scores,
            }
        )

    def _best(
        self,
        matrix: np.ndarray,
        vector: np.ndarray,
        query: dict,
        k: int,
        same_label: bool,
    ) -> list[np.ndarray]:
        """Return each window's top ``k`` hits as an array with ids in row 0 and scores in row 1."""
        lows, highs = query["lows"], query["highs"]
        top_k = [np.empty((2, 0), np.int64)] * len(lows)
        for rows in self._visit(vector, lows, highs):
            label_matches = self._labels[rows] == query["label"]
            rows = rows[
                (
                    label_matches & (self._ids[rows] != query["id"])
                    if same_label
                    else ~label_matches
                )
            ]
            scores = np.einsum(
                "rd,d->r", matrix.take(rows, axis=0), vector.astype(matrix.dtype)
            ).astype(np.int64)
            for window, high in enumerate(highs):
                if len(
                    hit_indices := np.flatnonzero(
                        (scores >= lows[window]) & (scores <= high)
                    )
                ):
                    candidates = np.hstack(
                        [
                            top_k[window],
                            [self._ids[rows[hit_indices]], scores[hit_indices]],
                        ]
                    )
                    top_k[window] = candidates[
                        :, np.lexsort((candidates[0], -candidates[1]))[:k]
                    ]
                    if top_k[window].shape[1] == k:
                        lows[window] = int(top_k[window][1, -1])
        return top_k

    def _visit(
        self, vector: np.ndarray, lows: list[int], highs: list[int]
    ) -> Iterator[np.ndarray]:
        """Yield growing batches of row indices from cells that overlap a window. The caller tightens ``lows``."""
        lower, upper = self._directory.half_bounds(vector)
        first_codes, second_codes = (
            codes[np.argsort(-bounds[codes])]
            for codes, bounds in zip(self._entries, upper)
        )
        first_lower = lower[0][first_codes].tolist()
        second_lower = lower[1][second_codes].tolist()
        cell_bases = (first_codes * self._directory.entries).tolist()
        cell_offsets = second_codes.tolist()
        buffer = []
        num_buffered = 0
        batch_size = _FIRST_VISIT_ROWS
        next_low = math.inf
        for upper_bound, i, j in multi_sequence(
            upper[0][first_codes].tolist(), upper[1][second_codes].tolist()
        ):
            # Only recheck the windows when the upper bound drops below a window's low, or ``lows`` may have increased.
            if upper_bound < next_low:
                active_windows = [
                    (low, high)
                    for low, high in zip(lows, highs)
                    if low <= min(upper_bound, high)
                ]
                if not active_windows:
                    break
                next_low, max_high = map(max, zip(*active_windows))
            rows = self._members.get(cell_bases[i] + cell_offsets[j])
            if rows is not None and first_lower[i] + second_lower[j] <= max_high:
                buffer.append(rows)
                if (num_buffered := num_buffered + len(rows)) >= batch_size:
                    yield np.concatenate(buffer)
                    buffer = []
                    num_buffered = 0
                    batch_size = min(2 * batch_size, _LAST_VISIT_ROWS)
                    next_low = math.inf
        if buffer:
            yield np.concatenate(buffer)
