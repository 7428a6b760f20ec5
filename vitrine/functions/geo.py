"""Geospatial functions for coordinate validation and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.expressions import Expr, require_choice, to_column

# Earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def is_valid_coordinate(latitude: Expr, longitude: Expr) -> Column:
    """Return whether the latitude and longitude, in degrees, are within their valid ranges."""
    return to_column(latitude).between(-90, 90) & to_column(longitude).between(
        -180, 180
    )


def haversine_distance(
    lat1: Expr, lon1: Expr, lat2: Expr, lon2: Expr, unit: str = "mi"
) -> Column:
    """Return the great-circle distance, in ``mi`` or ``km``, between two coordinates given in degrees."""
    require_choice("unit", unit, UNITS_PER_MILE)
    lat1_rad, lon1_rad, lat2_rad, lon2_rad = (
        F.radians(to_column(degrees)) for degrees in (lat1, lon1, lat2, lon2)
    )
    haversine = _haversine(lat2_rad - lat1_rad) + F.cos(lat1_rad) * F.cos(
        lat2_rad
    ) * _haversine(lon2_rad - lon1_rad)
    # Rounding error can push the haversine just above 1 for antipodal points, where asin would return NaN.
    central_angle = 2 * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    return central_angle * EARTH_RADIUS_MILES * UNITS_PER_MILE[unit]


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(angle / 2), 2)
