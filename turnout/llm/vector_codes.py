"""Compress vectors to one byte per subvector using product quantisation, trained on all rows with Lloyd's algorithm.

Each row carries its centroid assignments and exact distances between iterations. If a subvector's centroid has not
moved, no other unchanged centroid can have become nearer, so only the moved ones are compared against the
stored distance. A subvector whose own centroid has moved is compared against all centroids.

Training and encoding use integer arithmetic, so results do not depend on partitioning. Iterations do not shuffle
vectors: each task emits one set of partial sums, and only the codebooks are collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.llm import arrays
from turnout.llm.rows import (
    pack_passthrough_columns,
    repartition_small_input,
    materialize_to_storage,
    unpack_passthrough_columns,
)
from turnout.llm.vectors import (
    SCALE,
    as_list_array,
    as_matrix,
    is_finite_vector,
    measure_quantized_vectors,
    quantize_vector,
)
from turnout.sources.tables import InputError
from turnout.workspace import create_small_dataframe

_ASSIGNMENT_SCHEMA = (
    "vector array<long>, code binary, distances array<long>, error long"
)


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subvector. ``entries`` holds integer centroids, indexed by (subvector, centroid, component)."""

    entries: np.ndarray
    scale: int = SCALE

    def digest(self) -> str:
        """Return the SHA-256 hex digest of all components, formatted as comma-separated decimal integers."""
        return sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def as_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (*index, self.entries[index].tolist(), self.scale)
            for index in np.ndindex(self.entries.shape[:2])
        ]
        return create_small_dataframe(
            spark, rows, "part int, entry int, components array<long>, scale int"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Codebooks":
        rows = sorted(table.select("part", "entry", "components", "scale").collect())
        if not rows:
            return cls(np.zeros((1, 0, 1), np.int64))
        centroids = np.array([row.components for row in rows], np.int64)
        return cls(
            centroids.reshape(rows[-1].part + 1, rows[-1].entry + 1, -1), rows[0].scale
        )


def compress(
    embeddings: DataFrame,
    parts: int = 16,
    num_centroids: int = 64,
    rounds: int = 2,
    scale: int = SCALE,
    keep: Sequence[str] = ("vec_id",),
) -> tuple[DataFrame, Codebooks]:
    """Return rows of ``keep``, code (one byte per subvector) and error (squared distance), and the trained codebooks.

    Components are multiplied by ``scale`` and floored. Each codebook is initialised from the vectors with the
    smallest vec_ids. Each iteration assigns every subvector to its nearest centroid (lowest index on ties) and moves
    each used centroid to the floored mean of its subvectors. A final assignment produces the codes.

    Rows are dropped if the vector is null or has a null or non-finite component. Vectors are zero-padded to a
    common length divisible by ``parts``. With fewer rows than ``num_centroids``, there is one centroid per row.
    Duplicate rows all count. During initialisation, equal ids are ordered by vector and null ids sort last.
    Empty input returns no rows, and an output column replaces a ``keep`` column of the same name.
    """
    if parts < 1 or rounds < 0 or not 1 <= num_centroids <= 256:
        raise ValueError(
            "There must be at least one part, from 1 to 256 entries, and no negative number of rounds."
        )
    valid_df = repartition_small_input(
        embeddings.select(pack_passthrough_columns(keep), "vec_id", "embedding")
    ).filter(is_finite_vector())
    vectors_df = materialize_to_storage(
        valid_df.select("row", "vec_id", quantize_vector(scale=scale).alias("vector"))
    )
    subvector_dim = -(-measure_quantized_vectors(vectors_df)[1] // parts)
    seed_vectors = (
        vectors_df.orderBy(F.asc_nulls_last("vec_id"), "vector")
        .limit(num_centroids)
        .select("vector")
        .toArrow()
    )
    centroids = (
        as_matrix(seed_vectors["vector"], parts * subvector_dim)
        .reshape(-1, parts, subvector_dim)
        .transpose(1, 0, 2)
    )

    assigned_df = _assign_codes(vectors_df.drop("vec_id"), centroids)
    for _ in range(rounds):
        assigned_df = materialize_to_storage(assigned_df)
        previous_centroids = centroids
        centroids = _update_codebooks(assigned_df, centroids)
        assigned_df = _assign_codes(
            assigned_df, centroids, moved=(centroids != previous_centroids).any(axis=2)
        )
    return unpack_passthrough_columns(
        materialize_to_storage(assigned_df.select("row", "code", "error"))
    ), Codebooks(centroids, scale)


def encode(
    embeddings: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Compute codes and errors with pretrained codebooks, so that new vectors can be appended to a compressed table.

    Rows are handled as in ``compress``. Raises ``InputError`` if a vector exceeds the codebooks' total
    dimension, or if there are vectors but no centroids.
    """
    centroids, (parts, num_centroids, subvector_dim) = (
        codebooks.entries,
        codebooks.entries.shape,
    )
    valid_df = repartition_small_input(
        embeddings.select(pack_passthrough_columns(keep), "embedding")
    ).filter(is_finite_vector())
    vectors_df = materialize_to_storage(
        valid_df.select("row", quantize_vector(scale=codebooks.scale).alias("vector"))
    )
    # Include the centroids' min and max in the overflow check, since distances are measured to them.
    extremes = [
        ([int(bound)] * (parts * subvector_dim),)
        for bound in (centroids.min(initial=0), centroids.max(initial=0))
    ]
    count, max_dim = measure_quantized_vectors(
        vectors_df.drop("row").union(
            create_small_dataframe(vectors_df.sparkSession, extremes, "v array<long>")
        )
    )
    if max_dim > parts * subvector_dim or (count > len(extremes) and not num_centroids):
        raise InputError(
            f"Unusable input: the codebooks have no entries for vectors of {max_dim} components."
        )
    return unpack_passthrough_columns(
        _assign_codes(vectors_df, centroids).select("row", "code", "error")
    )


def decompress(
    codes_df: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Return ``keep`` and each code's reconstructed embedding in the original scale. Rows with a null code are dropped."""
    centroids = codebooks.entries

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = centroids[
                np.arange(len(centroids)), _read_codes(batch, centroids)
            ].reshape(len(batch), -1)
            # Components were floored, so the midpoint of the quantisation bin is the best estimate of the original.
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "embedding": as_list_array((decoded + 0.5) / codebooks.scale),
                }
            )

    valid_df = codes_df.select(pack_passthrough_columns(keep), "code").filter(
        "code IS NOT NULL"
    )
    schema = StructType(
        [valid_df.schema["row"], *StructType.fromDDL("embedding array<double>")]
    )
    return unpack_passthrough_columns(valid_df.mapInArrow(decode_partition, schema))


def nearest_entries(
    points: np.ndarray, book: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid (lowest on ties) and the squared distance to it."""
    partial_distances = (book**2).sum(axis=1) - 2 * (points @ book.T)
    nearest = partial_distances.argmin(axis=1)
    return nearest, partial_distances[np.arange(len(points)), nearest] + (
        points**2
    ).sum(axis=1)


def update_assignments(
    points: np.ndarray,
    book: np.ndarray,
    moved: np.ndarray,
    codes: np.ndarray,
    distances: np.ndarray,
) -> None:
    """Update the points' ``codes`` and ``distances`` in place after the centroids flagged in ``moved`` have changed."""
    moved_idx = np.flatnonzero(moved)
    needs_full_search = moved[codes]
    if len(moved_idx):
        stable_idx = np.flatnonzero(~needs_full_search)
        candidates, new_distances = nearest_entries(points[stable_idx], book[moved_idx])
        is_better = (new_distances < distances[stable_idx]) | (
            (new_distances == distances[stable_idx])
            & (moved_idx[candidates] < codes[stable_idx])
        )
        codes[stable_idx[is_better]], distances[stable_idx[is_better]] = (
            moved_idx[candidates[is_better]],
            new_distances[is_better],
        )
        codes[needs_full_search], distances[needs_full_search] = nearest_entries(
            points[needs_full_search], book
        )


def _read_subvectors(batch: pa.RecordBatch, centroids: np.ndarray) -> np.ndarray:
    parts, _, subvector_dim = centroids.shape
    return as_matrix(batch["vector"], parts * subvector_dim).reshape(
        -1, parts, subvector_dim
    )


def _read_codes(batch: pa.RecordBatch, centroids: np.ndarray) -> np.ndarray:
    return arrays.flatten_bytes(batch["code"])[0].reshape(-1, len(centroids))


def _assign_codes(
    df: DataFrame, centroids: np.ndarray, moved: np.ndarray | None = None
) -> DataFrame:
    """Assign codes and distances to each row. If ``moved`` is given, ``df`` must hold those of the previous iteration."""

    def assign_partition_codes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subvectors = _read_subvectors(batch, centroids)
            if moved is None:
                codes = np.zeros(subvectors.shape[:2], np.uint8)
                distances = np.zeros(subvectors.shape[:2], np.int64)
            else:
                codes = _read_codes(batch, centroids).copy()
                distances = as_matrix(batch["distances"], len(centroids))
            for part, codebook in enumerate(centroids):
                moved_mask = (
                    np.ones(len(codebook), bool) if moved is None else moved[part]
                )
                update_assignments(
                    subvectors[:, part],
                    codebook,
                    moved_mask,
                    codes[:, part],
                    distances[:, part],
                )
            packed_codes = arrays.binary_array(
                codes.ravel(), np.arange(len(batch) + 1) * len(centroids)
            )
            results = {
                "code": packed_codes,
                "distances": as_list_array(distances),
                "error": distances.sum(axis=1),
            }
            yield pa.record_batch(
                {"row": batch["row"], "vector": batch["vector"]} | results
            )

    return df.mapInArrow(
        assign_partition_codes,
        StructType([df.schema["row"], *StructType.fromDDL(_ASSIGNMENT_SCHEMA)]),
    )


def _update_codebooks(assigned_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the codebooks with each used centroid moved to the mean of its assigned subvectors."""
    parts, num_centroids, subvector_dim = centroids.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The last axis holds a centroid's component sums followed by its count.
        totals = np.zeros((parts, num_centroids, subvector_dim + 1), np.int64)
        for batch in batches:
            with_counts = np.pad(
                _read_subvectors(batch, centroids),
                ((0, 0), (0, 0), (0, 1)),
                constant_values=1,
            )
            np.add.at(
                totals, (np.arange(parts), _read_codes(batch, centroids)), with_counts
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    partial_sums_df = assigned_df.select("vector", "code").mapInArrow(
        compute_partial_sums, "place long, total long"
    )
    totals_table = (
        partial_sums_df.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros((parts, num_centroids, subvector_dim + 1), np.int64)
    totals.flat[totals_table["place"].to_numpy()] = totals_table["total"].to_numpy()
    sums = totals[..., :subvector_dim]
    counts = totals[..., subvector_dim:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
