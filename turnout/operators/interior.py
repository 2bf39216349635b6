"""Find each shape's pole of inaccessibility, since a centroid may fall in a hole, a concavity or between polygons."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnout.workspace import spread

# The point's distance to the nearest edge is at least this fraction of the optimum.
MIN_CLEARANCE_RATIO = 0.95

_DISTANCE_BATCH_SIZE = 500_000


def interior_points(shapes: DataFrame, key: str) -> DataFrame:
    """Return an interior point per shape as ``key``, x and y. Zero-area shapes fall back to their first vertex."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.array(
                [
                    _find_pole_of_inaccessibility(shape.as_py())
                    for shape in batch["geometry"]
                ],
                complex,
            )
            yield pa.record_batch(
                {key: batch[key], "x": points.real.copy(), "y": points.imag.copy()}
            )

    return spread(shapes.select(key, "geometry")).mapInArrow(
        locate, shapes.selectExpr(key, "0D AS x", "0D AS y").schema
    )


def _find_pole_of_inaccessibility(shape: list) -> complex:
    """Search each polygon in its own bounding box so that small, widely separated polygons are not missed."""
    return max(map(_search_polygon, shape), key=lambda result: result[0])[1]


def _search_polygon(polygon: list) -> tuple[float, complex]:
    """Return (clearance, point) from a quadtree search, pruning cells that cannot significantly improve on it."""
    rings = [
        np.array([complex(vertex["x"], vertex["y"]) for vertex in ring])
        for ring in polygon
    ]
    starts = np.concatenate([ring[:-1] for ring in rings])
    ends = np.concatenate([ring[1:] for ring in rings])
    low, high = (
        complex(reducer(starts.real), reducer(starts.imag))
        for reducer in (np.min, np.max)
    )
    cells = np.array([(low + high) / 2])
    half_side = max((high - low).real, (high - low).imag) / 2
    best_point, best_distance = starts[0], 0.0
    areas = [
        abs(((ring[:-1] - low).conj() * (ring[1:] - low)).imag.sum()) for ring in rings
    ]
    has_area = max(areas) > 1e-9 * half_side**2
    while has_area and len(cells):
        batches = np.array_split(
            cells, len(cells) * len(starts) // _DISTANCE_BATCH_SIZE + 1
        )
        distances = np.concatenate(
            [_signed_distances(batch[:, None], starts, ends) for batch in batches]
        )
        if distances.max() > best_distance:
            best_point = cells[distances.argmax()]
            best_distance = distances.max()
        candidates = cells[
            (distances + half_side * np.sqrt(2)) * MIN_CLEARANCE_RATIO > best_distance
        ]
        half_side /= 2
        cells = (
            candidates[:, None]
            + half_side * np.array([-1 - 1j, -1 + 1j, 1 - 1j, 1 + 1j])
        ).ravel()
        # Ensure termination when rings cancel out and leave no interior, such as a hole that fills its shell.
        has_area = best_distance > 0 or half_side > 1e-5 * abs(high - low)
    return best_distance, best_point


def _signed_distances(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each point's distance to the nearest edge, negative outside the shape."""
    offsets = points - starts
    edge_vectors = ends - starts
    rotated = offsets * edge_vectors.conj()
    projection = np.clip(
        rotated.real / np.maximum(np.abs(edge_vectors) ** 2, 1e-300), 0, 1
    )
    crossings = ((starts.imag > points.imag) != (ends.imag > points.imag)) & (
        rotated.imag * edge_vectors.imag > 0
    )
    return np.abs(offsets - projection * edge_vectors).min(axis=1) * np.where(
        crossings.sum(axis=1) % 2, 1, -1
    )
