"""Coordinate transforms between longitude/latitude and CONUS Albers equal-area coordinates in metres."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions import ColumnOrName, as_column
from turnout.functions.geometry import map_vertices, point

# EPSG codes of the supported coordinate systems.
NAD83 = 4269
WGS84 = 4326
CONUS_ALBERS = 5070

# The initial spherical estimate of latitude has two correct digits, and each Newton iteration doubles that.
_NEWTON_STEPS = 4


@dataclass(frozen=True)
class Albers:
    """The Albers equal-area conic projection on an ellipsoid. The defaults are EPSG:5070, on GRS 80.

    The formulas are from Snyder, Map Projections: A Working Manual (1987), chapter 14.
    """

    parallels: tuple[float, float] = (29.5, 45.5)
    origin_lat: float = 23.0
    origin_lon: float = -96.0
    semi_major_axis: float = 6378137.0
    inverse_flattening: float = 298.257222101

    @property
    def _eccentricity(self) -> float:
        flattening = 1 / self.inverse_flattening
        return math.sqrt(flattening * (2 - flattening))

    def _zone_area(self, lat, backend=math):
        """Compute Snyder's q for a scalar, or for a column with ``backend=F``."""
        return self._area_below(backend.sin(backend.radians(lat)), backend)

    def _area_below(self, sin_lat, backend):
        e = self._eccentricity
        return (1 - e**2) * (
            sin_lat / (1 - e**2 * sin_lat * sin_lat) + backend.atanh(e * sin_lat) / e
        )

    def _parallel_radius(self, lat: float) -> float:
        """Compute Snyder's m."""
        lat_rad = math.radians(lat)
        return math.cos(lat_rad) / math.sqrt(
            1 - (self._eccentricity * math.sin(lat_rad)) ** 2
        )

    @property
    def _cone(self) -> tuple[float, float]:
        """Snyder's projection constants n and C."""
        m1, m2 = map(self._parallel_radius, self.parallels)
        q1, q2 = map(self._zone_area, self.parallels)
        n = (m1**2 - m2**2) / (q2 - q1)
        return n, m1**2 + n * q1

    def _radius(self, lat, backend=math):
        """Compute Snyder's rho, the distance from the cone's apex to a parallel."""
        n, c = self._cone
        return (
            self.semi_major_axis
            / n
            * backend.sqrt(c - n * self._zone_area(lat, backend))
        )

    def project(self, lon: ColumnOrName, lat: ColumnOrName) -> Column:
        """Project lon/lat to a point in metres. The longitude offset from the origin wraps to [-180, 180)."""
        theta = self._cone[0] * F.radians(
            _wrap_longitude(as_column(lon) - self.origin_lon)
        )
        rho = self._radius(lat, F)
        return point(
            rho * F.sin(theta), self._radius(self.origin_lat) - rho * F.cos(theta)
        )

    def unproject(self, x: ColumnOrName, y: ColumnOrName) -> Column:
        """Convert projected metres to a point in degrees, or null if outside the projection's bounds.

        Latitude has no closed form, so its sine is found by Newton's method.
        """
        (n, c), e = self._cone, self._eccentricity
        sign = math.copysign(1, n)
        dx = sign * as_column(x)
        dy = sign * (self._radius(self.origin_lat) - as_column(y))
        delta_lon = F.degrees(F.atan2(dx, dy)) / n
        target_q = (c - (F.hypot(dx, dy) * n / self.semi_major_axis) ** 2) / n

        def apply_newton_step(sin_lat: Column, _step: Column) -> Column:
            derivative = 2 * (1 - e**2) / (1 - e**2 * sin_lat * sin_lat) ** 2
            return sin_lat + (target_q - self._area_below(sin_lat, F)) / derivative

        sin_lat = F.aggregate(
            F.sequence(F.lit(1), F.lit(_NEWTON_STEPS)), target_q / 2, apply_newton_step
        )
        lat = F.degrees(F.asin(F.least(F.greatest(sin_lat, F.lit(-1.0)), F.lit(1.0))))
        is_in_bounds = (F.abs(target_q) <= self._zone_area(90) + 1e-12) & (
            F.abs(delta_lon) <= 180 + 1e-9
        )
        return F.when(
            is_in_bounds, point(_wrap_longitude(delta_lon + self.origin_lon), lat)
        )


def _wrap_longitude(lon: Column) -> Column:
    return lon - 360 * F.floor((lon + 180) / 360)


def transform_shape(shape: ColumnOrName, source_epsg: int, target_epsg: int) -> Column:
    """Reproject a shape from one EPSG coordinate system to another.

    NAD83 and WGS 84 are treated as equivalent: they differ by a metre or two, far below the shapes' resolution.
    """
    if source_epsg not in (NAD83, WGS84) or target_epsg not in (
        NAD83,
        WGS84,
        CONUS_ALBERS,
    ):
        raise ValueError(
            f"Cannot transform shapes from EPSG:{source_epsg} to EPSG:{target_epsg}."
        )
    if target_epsg == CONUS_ALBERS:
        return map_vertices(
            shape, lambda vertex: Albers().project(vertex["x"], vertex["y"])
        )
    return as_column(shape)
