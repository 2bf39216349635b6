"""Near-duplicate embedding detection: p-stable LSH bucketing, then exact cosine similarity within each bucket.

Identical vectors are counted and deduplicated into a single *node* before the search. Buckets hold only ids, and
vectors are joined back for buckets with multiple members. A pair is counted in the first hash table where it
collides. Each task emits one neighbour count and one edge per node instead of the pairs themselves.

A hot bucket is split into chunks, and each pair of chunks is compared in one *tile*. Its *core* is identified
first: the vectors within half the threshold angle of its centroid. Any two core vectors are guaranteed to match,
so they are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm import arrays
from turnout.llm.rows import (
    pack_passthrough_columns,
    column,
    repartition_small_input,
    materialize_to_storage,
    unpack_passthrough_columns,
)
from turnout.llm.stable_hashing import Hashing, normalize_vectors
from turnout.llm.vectors import as_matrix, is_finite_vector
from turnout.operators.components import connected_components, union_trees
from turnout.operators.joins import join_lookup
from turnout.operators.skew import shuffle_partitions
from turnout.settings import Setting
from turnout.workspace import get_default_parallelism, create_small_dataframe

MIN_COSINE = 0.98

# Buckets with more vectors than this are treated as hot. A task processes a few times this many at once.
CHUNK_VECTORS = Setting("spark.turnout.llm.chunkVectors", 4096)

# Cores are only an optimization, so sampling a few members of the largest buckets is enough to find them.
_CORE_BUCKETS, _CORE_SAMPLE = 256, 64

_SMALL_TILE = 16
_MAX_BATCH_ELEMENTS = 2_000_000

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = "label",
    recall: float = 0.995,
    seed: int = 0,
    keep: Sequence[str] = ("vec_id",),
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``keep``, n_links, component_id and kept for each input row.

    Two rows match only if they have the same ``within`` value and their double-precision cosine similarity is at
    least ``min_cosine``. Regardless of table size, a pair exactly at the threshold is found with probability
    ``recall``, more similar pairs with higher probability, and identical vectors always. n_links is the number of
    direct matches, component_id is the smallest vec_id in the connected component, and rows with that id are kept.

    A row has no matches if ``within`` or its vector is null, or if the vector is empty, all zeros, or contains a
    null or non-finite element. Short vectors are zero-padded. Duplicate rows match each other. A component whose
    vec_ids are all null gets a null component_id and is kept. Empty input returns no rows. Result columns
    overwrite ``keep`` columns with the same name.
    """
    blocking_key = column(within) if within else F.lit(0)
    rows = embeddings.select(
        pack_passthrough_columns(keep),
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(blocking_key.isNotNull(), F.xxhash64(blocking_key)).alias("block"),
        F.col("embedding").alias("vector"),
    )
    is_valid = (
        F.isnotnull("block")
        & is_finite_vector("vector")
        & F.expr("exists(vector, x -> x != 0)")
    )
    digest = F.struct(
        F.xxhash64("block", "vector").alias("high"),
        F.xxhash64("vector", "block").alias("low"),
    )
    rows = rows.withColumn("digest", F.when(is_valid, digest))

    by_vector = (
        repartition_small_input(rows.drop("row"))
        .filter("digest IS NOT NULL")
        .groupBy("digest", "block", "vector")
    )
    unique_vectors = by_vector.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize_to_storage(
        unique_vectors.withColumn("node", F.monotonically_increasing_id())
    )
    block_stats = nodes.groupBy("block").agg(
        F.max(F.size("vector")).alias("length"), F.count("*").alias("peers")
    )
    dim, max_block_size = block_stats.agg(F.max("length"), F.max("peers")).first()
    partial_counts = link_nodes(
        nodes,
        Hashing.fitted(dim or 1, max_block_size or 1, min_cosine, recall, seed),
        min_cosine,
    )

    matched_nodes = materialize_to_storage(
        nodes.join(_merge_components(partial_counts), "node", "left")
        .filter("copies > 1 OR partners > 0")
        .selectExpr(
            "digest",
            "first_id",
            "copies - 1 + nvl(partners, 0) AS n_links",
            "nvl(component, node) AS group",
        )
    )
    canonical_ids = materialize_to_storage(
        matched_nodes.groupBy("group").agg(F.min("first_id").alias("leader"))
    )
    component_lookup = materialize_to_storage(
        join_lookup(matched_nodes, canonical_ids, ["group"]).select(
            "digest", "n_links", "leader"
        )
    )
    annotated = join_lookup(
        rows.select("row", "vec_id", "digest"), component_lookup, ["digest"]
    )
    component_id_expr = "coalesce(leader, vec_id)"
    result_exprs = [
        "nvl(n_links, 0) AS n_links",
        f"{component_id_expr} AS component_id",
        f"vec_id <=> {component_id_expr} AS kept",
    ]
    return unpack_passthrough_columns(annotated.selectExpr("row", *result_exprs))


def link_nodes(nodes: DataFrame, hashing: Hashing, min_cosine: float) -> DataFrame:
    """Find matching nodes in a materialized table of node, block, vector and copies.

    Returns block, node, partners and root, possibly in several rows per node. Summing a node's partners gives the
    total copies of its neighbours. The (node, root) edges form the same connected components as the matching pairs.
    """
    chunk_size = CHUNK_VECTORS.value(nodes.sparkSession)

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = hashing.buckets(
                _units(batch, hashing.length), batch["block"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "node": batch["node"].to_numpy().repeat(hashing.tables),
                    "bucket": buckets.ravel(),
                }
            )

    postings = materialize_to_storage(
        repartition_small_input(nodes.select("node", "block", "vector")).mapInArrow(
            build_postings, "node long, bucket long"
        )
    )
    bucket_sizes = materialize_to_storage(
        postings.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    candidates = materialize_to_storage(
        join_lookup(postings, bucket_sizes, ["bucket"], "inner")
    )
    core_members = _assign_cores(
        nodes,
        candidates,
        bucket_sizes.filter(F.col("size") > chunk_size),
        hashing.length,
        min_cosine,
    )
    tiled = materialize_to_storage(
        _assign_tiles(
            candidates.join(core_members.select("node", "core"), "node", "left"),
            chunk_size,
        )
    )

    def verify_pairs(entries: pa.Table) -> pa.Table:
        return _PairVerifier(entries, hashing, min_cosine).tallies()

    num_groups = max(get_default_parallelism(nodes), tiled.count() // (4 * chunk_size))
    entries = tiled.join(nodes.select("node", "block", "vector", "copies"), "node")
    keyed_entries = entries.withColumn(
        "group", F.pmod("tile", F.lit(num_groups)).cast("int")
    )
    by_group = keyed_entries.repartitionById(
        min(num_groups, shuffle_partitions(nodes)), "group"
    ).groupBy("group")
    verified_counts = by_group.applyInArrow(
        verify_pairs, "block long, node long, partners long, root long"
    )

    core_totals = materialize_to_storage(
        core_members.groupBy("core").agg(
            F.sum("copies").alias("total"), F.min("node").alias("root")
        )
    )
    core_counts = join_lookup(core_members, core_totals, ["core"]).selectExpr(
        "block", "node", "total - copies AS partners", "root"
    )
    return materialize_to_storage(verified_counts.unionByName(core_counts))


def _merge_components(partial_counts: DataFrame) -> DataFrame:
    """Return the total partners and the connected component of each matched node.

    Nodes that share a root are already connected, so connected components runs only on the roots, with an edge
    between roots that share a node. This reduces a dense cluster of any size to a few edges.
    """
    node_totals = materialize_to_storage(
        partial_counts.groupBy("node").agg(
            F.sum("partners").alias("partners"), F.min("root").alias("first")
        )
    )
    root_edges = (
        partial_counts.join(node_totals, "node")
        .filter("root != first")
        .selectExpr("block", "root AS a", "first AS b")
    )
    components = materialize_to_storage(
        connected_components(root_edges.distinct()).toDF("first", "component")
    )
    return join_lookup(node_totals, components, ["first"]).selectExpr(
        "node", "partners", "nvl(component, first) AS component"
    )


def _units(rows: pa.RecordBatch | pa.Table, dim: int) -> np.ndarray:
    return normalize_vectors(as_matrix(rows["vector"], dim, float))


def _assign_cores(
    nodes: DataFrame,
    candidates: DataFrame,
    hot_buckets: DataFrame,
    dim: int,
    min_cosine: float,
) -> DataFrame:
    """Return node, block, copies and core for each core member, choosing the eligible core of the largest bucket."""
    schema = "node long, block long, copies long, core int"
    largest_buckets = [
        row.bucket
        for row in hot_buckets.orderBy(F.desc("size"), "bucket").head(_CORE_BUCKETS)
    ]
    if not largest_buckets:
        return create_small_dataframe(nodes.sparkSession, [], schema)
    members = candidates.filter(F.col("bucket").isin(largest_buckets)).join(
        nodes, "node"
    )
    sample = (
        members.filter(f"pmod(digest.low, size) < {_CORE_SAMPLE}")
        .select("bucket", "block", "vector")
        .toArrow()
    )
    unit_vectors = _units(sample, dim)
    buckets = sample["bucket"].to_numpy()
    blocks = sample["block"].to_numpy()

    # The epsilon stops rounding error from putting a pair just below the threshold in the same core.
    min_core_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-12
    cores = []
    for sample_idx in filter(
        len, (np.flatnonzero(buckets == bucket) for bucket in largest_buckets)
    ):
        block, centroid = (
            blocks[sample_idx[0]],
            normalize_vectors(unit_vectors[sample_idx].sum(axis=0, keepdims=True))[0],
        )
        # A dense cluster produces a hot bucket in every hash table but needs only one core.
        if not any(
            block == core_block and centroid @ core_centroid >= min_core_cosine
            for core_block, core_centroid in cores
        ):
            cores.append((block, centroid))
    core_blocks = np.array([block for block, _ in cores])
    centroids = np.reshape([vector for _, vector in cores], (-1, dim))

    def match_to_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_near = _units(batch, dim) @ centroids.T >= min_core_cosine
            node_idx, core_idx = np.nonzero(
                is_near & (batch["block"].to_numpy()[:, None] == core_blocks)
            )
            is_first = arrays.changes(node_idx)
            yield batch.drop_columns("vector").take(node_idx[is_first]).append_column(
                "core", pa.array(core_idx[is_first], pa.int32())
            )

    return materialize_to_storage(
        nodes.select("node", "block", "copies", "vector").mapInArrow(
            match_to_cores, schema
        )
    )


def _assign_tiles(postings: DataFrame, chunk_size: int) -> DataFrame:
    """Assign postings to comparison tiles, returning node, core, bucket, tile and side.

    A tile compares either side 1 against side 2, or all pairs within side 0. A hot bucket's ``loose`` chunks are
    numbered first and paired with every chunk. The chunks of its largest core follow and are not paired together.
    """
    core_sizes = (
        postings.filter(F.col("size") > chunk_size)
        .groupBy("bucket", "size", "core")
        .count()
    )
    largest_core = F.expr("max(if(core IS NULL, NULL, struct(count, core))) AS largest")
    chunk_counts = (
        core_sizes.groupBy("bucket", "size")
        .agg(largest_core)
        .selectExpr(
            "bucket",
            "largest.core AS main",
            f"ceil((size - nvl(largest.count, 0)) / {chunk_size}) AS loose",
            f"ceil(nvl(largest.count, 0) / {chunk_size}) AS tight",
        )
    )
    node_hash = "xxhash64(node)"
    return (
        join_lookup(postings, materialize_to_storage(chunk_counts), ["bucket"])
        .fillna({"loose": 1, "tight": 0})
        .filter("loose > 0")
        .selectExpr(
            "*",
            f"if(core = main, loose + pmod({node_hash}, tight), pmod({node_hash}, loose)) AS own",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, if(own < loose, loose + tight, loose) - 1)) AS other",
        )
        .selectExpr(
            "node",
            "nvl(core, -1) AS core",
            "bucket",
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "tinyint(if(own = other, 0, if(own < other, 1, 2))) AS side",
        )
    )


class _PairVerifier:
    """Verifies one task's candidate pairs by exact cosine similarity. Entries are sorted by tile, bucket and side."""

    def __init__(self, entries: pa.Table, hashing: Hashing, min_cosine: float):
        entries = entries.sort_by(
            [("tile", "ascending"), ("bucket", "ascending"), ("side", "ascending")]
        )
        column_names = ("node", "block", "copies", "core", "side", "bucket", "tile")
        self._node, self._block, self._copies, self._core, self._side, bucket, tile = (
            entries[name].to_numpy() for name in column_names
        )
        self._units = _units(entries, hashing.length)
        self._min_cosine = min_cosine
        self._table, self._buckets = (
            bucket % hashing.tables,
            hashing.buckets(self._units, self._block).T.copy(),
        )
        self._bounds = np.append(
            np.flatnonzero(arrays.changes(tile) | arrays.changes(bucket)), len(tile)
        )

    def tallies(self) -> pa.Table:
        nodes, first_idx, node_idx = np.unique(
            self._node, return_index=True, return_inverse=True
        )
        neighbour_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for matching_pairs in (self._in_small_tiles(), self._in_large_tiles()):
            for a, b in map(self._first_meetings, matching_pairs):
                np.add.at(neighbour_counts, node_idx[a], self._copies[b])
                np.add.at(neighbour_counts, node_idx[b], self._copies[a])
                roots = union_trees(roots, node_idx[a], node_idx[b])
        partial_counts = pa.table(
            {
                "block": self._block[first_idx],
                "node": nodes,
                "partners": neighbour_counts,
                "root": nodes[roots],
            }
        )
        return partial_counts.filter(neighbour_counts > 0)

    def _in_small_tiles(self) -> Pairs:
        """Yield matching pairs from small tiles, vectorized across many tiles at once."""
        tile_sizes = np.diff(self._bounds)
        pair_counts = (
            np.repeat(self._bounds[1:], tile_sizes) - np.arange(self._bounds[-1]) - 1
        )
        pair_counts[np.repeat(tile_sizes > _SMALL_TILE, tile_sizes)] = 0
        for batch_slice in arrays.slice_by_weight(
            pair_counts, _MAX_BATCH_ELEMENTS // self._units.shape[1] + 1
        ):
            entry_idx, offset = arrays.expand_counts(pair_counts[batch_slice])
            a = batch_slice.start + entry_idx
            b = batch_slice.start + entry_idx + offset + 1
            is_similar = (
                np.einsum("pd,pd->p", self._units[a], self._units[b])
                >= self._min_cosine
            )
            is_match = is_similar & (
                (self._side[a] == 0) | (self._side[a] != self._side[b])
            )
            yield a[is_match], b[is_match]

    def _in_large_tiles(self) -> Pairs:
        """Yield matching pairs from each large tile, using one matrix multiplication per batch of rows."""
        for tile_start, tile_end in pairwise(self._bounds.tolist()):
            if tile_end - tile_start > _SMALL_TILE:
                side_boundary = tile_start + np.searchsorted(
                    self._side[tile_start:tile_end], 2
                )
                batch_size = _MAX_BATCH_ELEMENTS // (tile_end - tile_start) + 1
                for row_start in range(tile_start, side_boundary, batch_size):
                    col_start = side_boundary if self._side[tile_start] else row_start
                    cosines = (
                        self._units[
                            row_start : min(row_start + batch_size, side_boundary)
                        ]
                        @ self._units[col_start:tile_end].T
                    )
                    a, b = np.nonzero(
                        np.triu(cosines >= self._min_cosine, row_start - col_start + 1)
                    )
                    yield row_start + a, col_start + b

    def _first_meetings(
        self, pairs: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the same-block pairs not already counted by a core or an earlier hash table."""
        a, b = pairs
        is_new = (self._block[a] == self._block[b]) & (
            (self._core[a] < 0) | (self._core[a] != self._core[b])
        )
        for table_idx, buckets in enumerate(
            self._buckets[: self._table[a].max(initial=0)]
        ):
            a, b = a[is_new], b[is_new]
            is_new = (buckets[a] != buckets[b]) | (self._table[a] <= table_idx)
        return a[is_new], b[is_new]
