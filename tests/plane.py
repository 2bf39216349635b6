"""Brute-force planar geometry used as a reference implementation for testing the spatial operators."""

from collections import Counter
from itertools import pairwise

import numpy as np


def cross(origin, a, b):
    return (a[0] - origin[0]) * (b[1] - origin[1]) - (a[1] - origin[1]) * (
        b[0] - origin[0]
    )


def ring_area(ring) -> float:
    return sum(cross(ring[0], a, b) for a, b in pairwise(ring)) / 2


def area(shape) -> float:
    return sum(
        abs(ring_area(shell)) - sum(abs(ring_area(hole)) for hole in holes)
        for shell, *holes in shape
    )


def edges(shape) -> Counter:
    return Counter(
        tuple(sorted(edge))
        for polygon in shape
        for ring in polygon
        for edge in pairwise(ring)
    )


def distance_to_ring(point, ring) -> float:
    starts = np.subtract(ring[:-1], point)
    edge_vectors = np.diff(ring, axis=0)
    fractions = np.clip(
        -(starts * edge_vectors).sum(axis=1) / (edge_vectors**2).sum(axis=1), 0, 1
    )
    return np.hypot(*(starts + fractions[:, None] * edge_vectors).T).min()


def winds_around(ring, point) -> bool:
    offsets = [complex(x - point[0], y - point[1]) for x, y in ring]
    return abs(sum(np.angle(b / a) for a, b in pairwise(offsets))) > 1


def covers(shape, point) -> bool:
    if any(cross(a, b, point) == 0 and a <= point <= b for a, b in edges(shape)):
        return True
    inside = [[winds_around(ring, point) for ring in polygon] for polygon in shape]
    return any(in_shell and not any(in_holes) for in_shell, *in_holes in inside)


def intersection_area(shape_a, shape_b) -> float:
    """Compute the intersection area by fan-triangulating both shapes and clipping every pair of signed triangles."""
    return sum(
        sign_a * sign_b * _clipped_area(a, b)
        for sign_a, a in _triangulate(shape_a)
        for sign_b, b in _triangulate(shape_b)
    )


def _triangulate(shape):
    for polygon in shape:
        for ring_index, ring in enumerate(polygon):
            weight = np.sign(ring_area(ring)) * (-1 if ring_index else 1)
            for a, b in pairwise(ring[1:-1]):
                orientation = np.sign(cross(ring[0], a, b))
                yield weight * orientation, (
                    [ring[0], a, b] if orientation > 0 else [ring[0], b, a]
                )


def _clipped_area(subject, clip) -> float:
    for start, end in pairwise(clip + clip[:1]):
        clipped_vertices = []
        for a, b in pairwise(subject + subject[:1]):
            side_a = cross(start, end, a)
            side_b = cross(start, end, b)
            if side_a >= 0:
                clipped_vertices.append(a)
            if side_a * side_b < 0:
                fraction = side_a / (side_a - side_b)
                clipped_vertices.append(
                    (a[0] + fraction * (b[0] - a[0]), a[1] + fraction * (b[1] - a[1]))
                )
        subject = clipped_vertices
    return ring_area(subject)


def count_crossings(segments) -> int:
    """Count the pairs of segments that cross, excluding those that only touch or overlap."""
    sorted_segments = np.array(sorted(segments))
    crossings = 0
    for i, (a, b) in enumerate(sorted_segments):
        c, d = sorted_segments[
            i + 1 : np.searchsorted(sorted_segments[:, 0, 0], b[0], "right")
        ].transpose(1, 2, 0)
        crossings += np.count_nonzero(
            (cross(a, b, c) * cross(a, b, d) < 0)
            & (cross(c, d, a) * cross(c, d, b) < 0)
        )
    return crossings
