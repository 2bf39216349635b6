"""Distributed 2D k-means, fitted on the full dataset and deterministic regardless of partitioning."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from turnout.workspace import materialize, create_small_dataframe

Point = tuple[float, float]

MAX_STEPS = 300

_RESULT_SCHEMA = (
    "cluster int, x double, y double, points bigint, squared_distance double"
)

# Caps the convergence tolerance at this fraction of the cluster's RMS radius.
_CONVERGENCE_RATIO = 0.05


def k_means(
    df: DataFrame, k: int, seed: int, tolerance: float, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Fit k-means and return cluster, x, y, points and squared_distance. Clusters are numbered from 1 by x, then y.

    Each Lloyd iteration is one aggregation over the distinct points. While centres are missing, initially or
    after a cluster becomes empty, the highest-cost clusters each supply a new one, sampled as in k-means++.
    The result has fewer than ``k`` clusters only if there are fewer distinct points. Raises ``RuntimeError``
    unless every centre converges to within ``tolerance`` of its cluster's centroid.
    """
    exponential_draw = F.expr(
        f"-log((shiftrightunsigned(xxhash64({seed}, x, y), 11) + 0.5) / pow(2, 53))"
    )
    points = materialize(
        df.groupBy("x", "y").count().withColumn("lot", exponential_draw)
    )
    (initial_centre,) = points.agg(
        F.min_by(F.struct("x", "y"), F.col("lot") / F.col("count"))
    ).first()
    if initial_centre is None:
        return create_small_dataframe(df.sparkSession, [], _RESULT_SCHEMA)

    centres = [tuple(initial_centre)]
    for _ in range(max_steps):
        clusters = _assign_clusters(points, centres)
        splittable = sorted(
            (cluster for cluster in clusters if cluster.distinct > 1),
            key=lambda c: -c.squared,
        )
        new_centres = [
            tuple(cluster.drawn)
            for cluster in splittable[: min(k - len(clusters), len(clusters) // 2 + 1)]
        ]
        if not new_centres and all(
            _has_converged(cluster, centres[cluster.centre], tolerance)
            for cluster in clusters
        ):
            rows = [
                (*centres[cluster.centre], cluster.points, float(cluster.squared))
                for cluster in clusters
            ]
            return create_small_dataframe(
                df.sparkSession,
                [(i, *row) for i, row in enumerate(rows, 1)],
                _RESULT_SCHEMA,
            )
        centres = sorted({*map(_centroid, clusters), *new_centres})
    raise RuntimeError(f"The {k} centres did not settle within {max_steps} steps.")


def _assign_clusters(points: DataFrame, centres: list[Point]) -> list[Row]:
    """Assign points to the nearest centre (the first on ties) and return stats per non-empty cluster, in order."""
    distance_exprs = [
        f"struct(pow(x - {x}D, 2) + pow(y - {y}D, 2) AS squared, {i} AS centre)"
        for i, (x, y) in enumerate(centres)
    ]
    nearest = (
        f"least({', '.join(distance_exprs)})"
        if len(distance_exprs) > 1
        else distance_exprs[0]
    )
    # Sum as decimals so that the result does not depend on summation order.
    sum_inputs = {"sum_x": "x", "sum_y": "y", "squared": "nearest.squared"}
    clusters = (
        points.withColumn("nearest", F.expr(nearest))
        .groupBy("nearest.centre")
        .agg(
            *[
                F.expr(f"sum(CAST(count * {value} AS decimal(38, 9))) AS {name}")
                for name, value in sum_inputs.items()
            ],
            F.sum("count").alias("points"),
            F.count("*").alias("distinct"),
            F.expr("max_by(struct(x, y), count * nearest.squared / lot) AS drawn"),
        )
    )
    return sorted(clusters.collect())


def _centroid(cluster: Row) -> Point:
    if cluster.distinct == 1:
        return tuple(cluster.drawn)
    return float(cluster.sum_x / cluster.points), float(cluster.sum_y / cluster.points)


def _has_converged(cluster: Row, centre: Point, tolerance: float) -> bool:
    radius = math.sqrt(cluster.squared / cluster.points)
    return math.dist(centre, _centroid(cluster)) <= min(
        tolerance, _CONVERGENCE_RATIO * radius
    )
