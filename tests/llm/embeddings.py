"""Small synthetic embedding tables for tests."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import add_conflicting_columns
from tests.support import load
from turnout.workspace import create_small_dataframe

Rows = list[tuple[int | None, list | None, int | None]]

INTERNAL_COLUMN_NAMES = [
    "vector",
    "block",
    "digest",
    "id",
    "number",
    "anchor",
    "query",
    "code",
    "error",
    "n_links",
    "copies",
]

EDGE_CASE_VECTORS: Rows = [
    (0, [1.0, 0.5, 0.0, 0.0], 1),
    (1, None, 1),
    (2, [], 1),
    (3, [0.0, -0.0, 0.0, 0.0], 1),
    (4, [1.0, None, 0.0, 0.0], 1),
    (5, [1.0, math.nan, 0.0, 0.0], 1),
    (6, [1.0, 0.5, -math.inf, 0.0], 1),
    (7, [1.0, 0.5, 0.0, 0.0], None),
    (8, [1.0, 0.5, 0.0, 0.0], None),
    (9, [1.0, 0.5], 1),
    (10, [2.0, 1.0, 0.0, -0.0], 1),
    (10, [2.0, 1.0, 0.0, 0.0], 1),
    (11, [0.5, 0.5, 0.0, 0.25], 2),
    (11, [0.5, 0.5, 0.25, 0.0], 2),
    (12, [-1.0, -0.5, 0.0, 0.0], 1),
    (None, [1.0, 0.5, 0.0, 0.0], 1),
    (None, [0.0, 0.0, 3.0, 0.0], 2),
    (None, None, None),
    (-(2**63), [0.5, 0.5, 0.0, 0.25], 3),
    (2**63 - 1, [0.5, 0.5, 0.0, 0.25], 3),
]


def embeddings(spark: SparkSession, rows: Rows, clashing: bool = False) -> DataFrame:
    df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>, label int"
    )
    return (
        add_conflicting_columns(
            df.selectExpr("*", *[f"0 AS {name}" for name in INTERNAL_COLUMN_NAMES])
        )
        if clashing
        else df
    )


def generate_clustered_vectors(
    seed: int,
    num_vectors: int,
    num_clusters: int,
    noise: float,
    length: int = 16,
    labels: int = 3,
) -> Rows:
    """Generate randomly labelled vectors, each roughly ``noise`` away from one of the random unit-length centroids."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(num_clusters, length))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = centroids[rng.integers(num_clusters, size=num_vectors)] + rng.normal(
        0, noise / length**0.5, (num_vectors, length)
    )
    return list(
        zip(
            range(num_vectors),
            vectors.astype(np.float32).tolist(),
            rng.integers(labels, size=num_vectors).tolist(),
        )
    )


def load_sample_vectors(sample_dir: str) -> Rows:
    return [
        (row["vec_id"], row["embedding"], row["label"])
        for row in load(sample_dir, "embeddings")
    ]


def is_finite_vector(vector: list | None) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def padded(vector: list, length: int) -> list:
    return vector + [0] * (length - len(vector))
