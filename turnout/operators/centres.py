"""Weighted geometric median on a sphere: the point that minimises the mean great-circle distance to a set of locations."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from turnout.functions.geometry import EARTH_RADIUS_KM

# The mean distance is guaranteed optimal within this relative tolerance plus this absolute angle (half a metre).
_TOLERANCE = 1e-5
_SLACK = 0.0005 / EARTH_RADIUS_KM

_DISTANCE_BATCH_SIZE = 500_000


def geometric_medians(places: DataFrame, key: str) -> DataFrame:
    """Return the total weight and the geometric median's lon, lat and mean_km for each string ``key``.

    All rows (lon, lat, weight) for a key are processed in one task, so they must come from a location lookup
    table, such as ZIP centroids, rather than from per-person records.
    """

    def compute_median(group_pdf: pd.DataFrame) -> pd.DataFrame:
        group_pdf = group_pdf.sort_values(["weight", "lon", "lat"], ascending=False)
        lon, lat = np.radians(group_pdf[["lon", "lat"]].to_numpy().T)
        points = np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )
        mean_angle, (x, y, z) = _spherical_median(
            points, group_pdf.weight.to_numpy() / group_pdf.weight.sum()
        )
        lon_lat = np.degrees([np.arctan2(y, x), np.arctan2(z, np.hypot(x, y))])
        return pd.DataFrame(
            [
                (
                    group_pdf[key].iloc[0],
                    group_pdf.weight.sum(),
                    *lon_lat,
                    mean_angle * EARTH_RADIUS_KM,
                )
            ]
        )

    schema = f"{key} string, weight bigint, lon double, lat double, mean_km double"
    return (
        places.select(key, "lon", "lat", "weight")
        .groupBy(key)
        .applyInPandas(compute_median, schema)
    )


def _spherical_median(
    points: np.ndarray, shares: np.ndarray
) -> tuple[float, np.ndarray]:
    """Search the whole sphere by branch and bound, since widely dispersed points can produce several local minima.

    The initial cells are the six faces of a cube. A cell is split into four while it may contain a better solution.
    """
    best = _mean_angle(points, shares, points[0]), points[0]
    cells, half_side = np.vstack([np.eye(3), -np.eye(3)]), 1.0
    while len(cells):
        centres = cells / np.linalg.norm(cells, axis=1, keepdims=True)
        batches = np.array_split(
            centres, len(cells) * len(points) // _DISTANCE_BATCH_SIZE + 1
        )
        means, lower_bounds = np.hstack(
            [
                _bounds(points, shares, batch, half_side * np.sqrt(2))
                for batch in batches
            ]
        )
        if means.min() < best[0]:
            best = means.min(), centres[means.argmin()]
        cells, half_side = (
            cells[lower_bounds * (1 + _TOLERANCE) + _SLACK < best[0]],
            half_side / 2,
        )
        face_axis = np.abs(cells).argmax(axis=1)
        u_step, v_step = (
            half_side * np.eye(3)[face_axis - 1],
            half_side * np.eye(3)[face_axis - 2],
        )
        cells = np.vstack(
            [cells + i * u_step + j * v_step for i in (-1, 1) for j in (-1, 1)]
        )
    return _mean_angle(points, shares, best[1]), best[1]


def _mean_angle(points: np.ndarray, shares: np.ndarray, centre: np.ndarray) -> float:
    return shares @ np.arctan2(
        np.linalg.norm(np.cross(points, centre), axis=1), points @ centre
    )


def _bounds(
    points: np.ndarray, shares: np.ndarray, centres: np.ndarray, radius: float
) -> np.ndarray:
    """Return the mean angular distance at each centre, and a lower bound on it within ``radius`` of that centre.

    The distance to a point is convex within 90 degrees of that point, so its tangent is a lower bound. Beyond that
    its curvature can be negative, but is bounded by the cotangent of the distance.
    """
    cosines = centres @ points.T
    tangents = points - cosines[..., None] * centres[:, None]
    sines = np.linalg.norm(tangents, axis=2)
    angles = np.arctan2(sines, cosines)
    gradient_norm = np.linalg.norm(
        np.einsum("cp,cpk->ck", shares / np.maximum(sines, 1e-12), tangents), axis=1
    )
    curvature_term = np.minimum(
        2 * radius,
        radius**2 / 2 * np.tan(np.clip(angles + radius - np.pi / 2, 0, np.pi / 2)),
    )
    return np.array(
        [angles @ shares, (angles - curvature_term) @ shares - radius * gradient_norm]
    )
