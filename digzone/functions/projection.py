"""Inverse Lambert conformal conic projection, from planar coordinates to longitude and latitude.

The formulas follow Snyder, "Map Projections: A Working Manual" (1987), chapter 15, expressed in
terms of the isometric latitude.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from digzone.functions.planar import Point, double_literal

# Each iteration adds more than two digits of precision to the latitude.
LATITUDE_ITERATIONS = 6


@dataclass(frozen=True)
class LambertConic:
    """A projection of the northern hemisphere. Angles are in degrees and lengths in metres.

    The default ellipsoid is GRS 80, and ``unit`` is the length of one coordinate unit.
    """

    parallels: tuple[float, float]
    origin_latitude: float
    origin_longitude: float
    false_easting: float
    false_northing: float = 0.0
    unit: float = 1.0
    semi_major_axis: float = 6378137.0
    flattening: float = 1 / 298.257222101

    def to_degrees(self, point: Point) -> Point:
        """Return Spark SQL expressions for a point's longitude, in [-180, 180), and latitude."""
        lat1, lat2 = self.parallels
        cone_constant = math.log(
            self._parallel_radius(lat1) / self._parallel_radius(lat2)
        ) / (self._isometric(lat2) - self._isometric(lat1))
        # Projected radii of the equator and the origin's parallel, measured from the cone's apex.
        equator_radius = (
            self._parallel_radius(lat1)
            / cone_constant
            * math.exp(cone_constant * self._isometric(lat1))
        )
        origin_radius = equator_radius * math.exp(
            -cone_constant * self._isometric(self.origin_latitude)
        )

        east = f"{point.x} * {double_literal(self.unit)} - {double_literal(self.false_easting)}"
        south = f"{double_literal(self.false_northing + origin_radius)} - {point.y} * {double_literal(self.unit)}"
        delta_lon = f"degrees(atan2({east}, {south})) / {double_literal(cone_constant)}"
        longitude = f"pmod({delta_lon} + {double_literal(self.origin_longitude + 180)}, 360D) - 180D"

        radius = f"greatest(hypot({east}, {south}), 1e-30D)"
        e = double_literal(self._eccentricity)
        isometric = f"({double_literal(math.log(equator_radius))} - ln({radius})) / {double_literal(cone_constant)}"
        spherical = isometric
        for _ in range(LATITUDE_ITERATIONS):
            spherical = f"{isometric} + {e} * atanh({e} * tanh({spherical}))"
        return Point(longitude, f"degrees(atan(sinh({spherical})))")

    @property
    def _eccentricity(self) -> float:
        return math.sqrt(self.flattening * (2 - self.flattening))

    def _isometric(self, latitude: float) -> float:
        sin_lat = math.sin(math.radians(latitude))
        e = self._eccentricity
        return math.atanh(sin_lat) - e * math.atanh(e * sin_lat)

    def _parallel_radius(self, latitude: float) -> float:
        lat_rad = math.radians(latitude)
        denominator = math.sqrt(1 - (self._eccentricity * math.sin(lat_rad)) ** 2)
        return self.semi_major_axis * math.cos(lat_rad) / denominator


# Published parameters of the coordinate systems supported for map output, keyed by SRID.
PROJECTIONS = {
    2913: LambertConic(
        parallels=(44 + 20 / 60, 46.0),
        origin_latitude=43 + 40 / 60,
        origin_longitude=-120.5,
        false_easting=2_500_000.0,
        unit=0.3048,
    ),
}
