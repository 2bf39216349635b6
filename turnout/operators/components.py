"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.workspace import get_default_parallelism, materialize

# Maximum number of edges from one block to process in a single task.
MAX_LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, max_block_edges: int = MAX_LINKS_PER_TASK, depth: int = 0
) -> DataFrame:
    """Return node and component for every node in ``edges``. Each component is labelled with one of its node IDs.

    ``edges`` has columns block, a and b. The block is any partition key that no edge crosses, and may be a
    constant. While a block is too large for one task, the graph is contracted using joins: nodes with the same
    minimum-hash neighbour are merged. Each round shrinks the graph by a constant factor regardless of its
    diameter (Bögeholz, Brand and Todor, In-database connected component analysis, 2020).
    """
    edges = materialize(edges.select("block", "a", "b"))
    blocks, largest, total = (
        edges.groupBy("block")
        .count()
        .agg(F.count("*"), F.max("count"), F.sum("count"))
        .first()
    )
    if (largest or 0) <= max_block_edges:
        schema = edges.selectExpr("a AS node", "a AS component").schema
        num_partitions = max(
            1,
            min(blocks, get_default_parallelism(edges)),
            (total or 0) // max_block_edges,
        )
        return edges.repartition(num_partitions, "block").mapInArrow(
            _label_nodes, schema
        )

    adjacency = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    hash_order = F.struct(F.xxhash64("neighbour", F.lit(depth)), "neighbour")
    leaders = materialize(
        adjacency.groupBy("node").agg(F.min_by("neighbour", hash_order).alias("leader"))
    )
    contracted = (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .filter("leader_a != leader_b")
        .selectExpr(
            "block",
            "least(leader_a, leader_b) AS a",
            "greatest(leader_a, leader_b) AS b",
        )
        .distinct()
    )
    components = connected_components(contracted, max_block_edges, depth + 1).toDF(
        "leader", "component"
    )
    return leaders.join(components, "leader", "left").selectExpr(
        "node", "coalesce(component, leader) AS component"
    )


def union_trees(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's root after adding the edges from ``a`` to ``b`` to a fully compressed union-find forest.

    Attaches each edge's larger root to its smaller root and compresses paths until no edge spans two trees.
    """
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[column] for column in "ab" for batch in batches]
    ).dictionary_encode()
    root = union_trees(
        np.arange(len(endpoints.dictionary)),
        *endpoints.indices.to_numpy().reshape(2, -1),
    )
    yield pa.record_batch(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
    )
