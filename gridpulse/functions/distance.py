"""Great-circle distance between two points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Kilometres between two points on a sphere.

    Longitudes -180 and 180 are one place, and so is all of a pole: from there, all points of a
    parallel are exactly equally far.
    """
    apart = F.abs(lon1 - lon2)
    apart = F.least(apart, 360 - apart)
    width = lambda lat: F.when(F.abs(lat) == 90, 0.0).otherwise(F.cos(F.radians(lat)))
    half = lambda degrees: F.pow(F.sin(F.radians(degrees) / 2), F.lit(2.0))
    chord = half(F.abs(lat1 - lat2)) + width(lat1) * width(lat2) * half(apart)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
