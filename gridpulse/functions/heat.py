"""Column builders for heat-map intensity, stamp kernel and colour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.config import (
    HEAT_BLUR,
    HEAT_GRADIENT,
    HEAT_MIN_INTENSITY,
    HEAT_PEAK_SHARE,
    HEAT_RADIUS,
)


def intensity(activity: Column, peak: Column) -> Column:
    """Activity relative to 75% of the peak, clamped to [0.0005, 1]."""
    scaled = activity.cast("double") / (F.lit(HEAT_PEAK_SHARE) * peak.cast("double"))
    return F.least(F.lit(1.0), F.greatest(F.lit(HEAT_MIN_INTENSITY), scaled)).cast("double")


def stamp_kernel(dist: Column, radius: int = HEAT_RADIUS, blur: int = HEAT_BLUR) -> Column:
    """Opacity of a stamp at ``dist`` pixels: a logistic fall-off around the radius."""
    k = 1.0 / (1.0 + F.exp(F.lit(1.702) * (dist - radius) / (blur / 2.0)))
    return F.when(dist < radius + blur, k).otherwise(F.lit(0.0))


def _channel(t: Column, i: int) -> Column:
    (p0, c0), (p1, c1), (p2, c2) = HEAT_GRADIENT
    low = F.lit(float(c0[i])) + (t - p0) / (p1 - p0) * float(c1[i] - c0[i])
    high = F.lit(float(c1[i])) + (t - p1) / (p2 - p1) * float(c2[i] - c1[i])
    return F.round(F.when(t <= p1, low).otherwise(high), 0).cast("int")


def gradient_color(alpha: Column) -> Column:
    """``#RRGGBB`` of an opacity on the 256-level three-stop gradient; NULL at level 0."""
    level = F.round(alpha * 255.0, 0)
    t = level / 255.0
    hexed = F.format_string("#%02X%02X%02X", _channel(t, 0), _channel(t, 1), _channel(t, 2))
    return F.when(level > 0, hexed)
