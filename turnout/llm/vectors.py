"""Embedding validation and conversion for the vector operators. Shorter vectors are treated as zero-padded."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm import arrays
from turnout.sources.tables import InputError

# Quantisation multiplies each component by this factor and floors it to an integer.
SCALE = 256


def is_finite_vector(col_name: str = "embedding") -> Column:
    """Check that the vector is non-null and all its components are finite. Spark sorts NaN above infinity."""
    return F.expr(
        f"forall({col_name}, x -> abs(double(x)) < double('Infinity')) IS TRUE"
    )


def quantize_vector(col_name: str = "embedding", scale: int = SCALE) -> Column:
    return F.expr(f"transform({col_name}, x -> floor({scale} * double(x)))")


def measure_quantized_vectors(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum dimension of the integer ``vector`` column.

    Raises ``InputError`` if components are large enough for a distance or an inner product to overflow int64.
    """
    extremes = F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    count, max_dim, min_value, max_value = df.agg(
        F.count("*"), F.max(F.size("vector")), *extremes
    ).first()
    value_range = max(max_value or 0, 0) - min(min_value or 0, 0)
    if value_range**2 * (max_dim or 0) >= 2**63:
        raise InputError(
            f"Unusable input: scaled components from {min_value} to {max_value} overflow; choose a smaller scale."
        )
    return count, max(max_dim or 0, 1)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type = np.int64
) -> np.ndarray:
    """Convert null-free vectors to a matrix with one row per vector, zero-padded to ``dim`` columns."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    if len(values) == len(vectors) * dim:
        return values.reshape(-1, dim)
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[arrays.expand_counts(vectors.value_lengths().to_numpy())] = values
    return matrix


def as_list_array(matrix: np.ndarray) -> pa.Array:
    return arrays.list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
