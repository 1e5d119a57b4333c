"""Web Mercator projection onto the map's viewport.

The scale ``k`` is fixed (``961 / 2 pi``) and does not follow the viewport, so
points may land outside it. The poles have no finite y, so y is NULL there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.config import MERCATOR_SCALE, VIEWPORT_HEIGHT, VIEWPORT_WIDTH


def mercator_x(lon: Column, width=VIEWPORT_WIDTH) -> Column:
    w = width if isinstance(width, Column) else F.lit(float(width))
    return (w / 2 + F.lit(MERCATOR_SCALE) * F.radians(lon)).cast("double")


def mercator_y(lat: Column, height=VIEWPORT_HEIGHT) -> Column:
    h = height if isinstance(height, Column) else F.lit(float(height))
    y = h / 2 - F.lit(MERCATOR_SCALE) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    return F.when(F.abs(lat) != 90.0, y.cast("double"))
