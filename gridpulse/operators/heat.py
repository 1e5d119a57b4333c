"""Heat-map tables: points, blurred surface and coloured raster.

The snapshot holds at most one row per grid cell, so every table here is
bounded by the grid and the viewport, not by the post volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.config import HEAT_BLUR, HEAT_RADIUS, VIEWPORT_HEIGHT, VIEWPORT_WIDTH
from gridpulse.functions.heat import gradient_color, intensity, stamp_kernel
from gridpulse.functions.projection import mercator_x, mercator_y


def with_intensity(active: DataFrame) -> DataFrame:
    """Add ``intensity``: activity relative to 75% of the peak over all rows.

    The peak is a scalar subquery, evaluated once and inlined into the plan.
    """
    peak = active.select(F.max("activity")).scalar()
    return active.withColumn("intensity", intensity(F.col("activity"), peak))


def heat_points(active: DataFrame, width: int = VIEWPORT_WIDTH, height: int = VIEWPORT_HEIGHT) -> DataFrame:
    """Active cells projected to pixels with their intensity."""
    pts = with_intensity(active)
    return pts.select(
        "cell_id",
        "center_lat",
        "center_lon",
        "activity",
        mercator_x(F.col("center_lon"), width).alias("x"),
        mercator_y(F.col("center_lat"), height).alias("y"),
        "intensity",
    )


def viewport_of(width_col: str = "width", height_col: str = "height"):
    """(width, height) columns, falling back to the default viewport when unusable."""
    w, h = F.col(width_col), F.col(height_col)
    usable = w.isNotNull() & h.isNotNull() & (w > 0) & (h > 0)
    return (
        F.when(usable, w).otherwise(F.lit(VIEWPORT_WIDTH)).cast("double"),
        F.when(usable, h).otherwise(F.lit(VIEWPORT_HEIGHT)).cast("double"),
    )


def heat_points_per_request(cells: DataFrame, key: str) -> DataFrame:
    """Heat points of many requests at once.

    ``cells`` has ``key, cell_id, center_lat, center_lon, activity, width, height`` and ``peak``, the request's largest activity.
    """
    w, h = viewport_of()
    lat = F.col("center_lat")
    return cells.select(
        key,
        "cell_id",
        "activity",
        mercator_x(F.col("center_lon"), w).alias("x"),
        mercator_y(lat, h).alias("y"),
        intensity(F.col("activity"), F.col("peak")).alias("intensity"),
    )


def stencil_offsets(radius: int = HEAT_RADIUS, blur: int = HEAT_BLUR):
    """Column of ``(dx, dy)`` offsets a stamp reaches (distance below radius + blur)."""
    reach = radius + blur
    span = F.sequence(F.lit(-(reach - 1)), F.lit(reach - 1))
    return span, reach


def heat_surface(
    points: DataFrame,
    width: int = VIEWPORT_WIDTH,
    height: int = VIEWPORT_HEIGHT,
    radius: int = HEAT_RADIUS,
    blur: int = HEAT_BLUR,
) -> DataFrame:
    """Opacity per pixel: ``alpha = 1 - prod(1 - intensity * kernel(d))`` over points.

    Each point is rounded to a whole pixel and stamped over the disc it
    reaches; overlapping stamps saturate instead of adding. The stamp is
    generated per point with ``sequence``/``explode`` (no join), and pixels
    are combined by a hash aggregate keyed by pixel.
    """
    span, reach = stencil_offsets(radius, blur)
    px0 = F.round(F.col("x"), 0).cast("int")
    py0 = F.round(F.col("y"), 0).cast("int")
    pts = points.where(F.col("y").isNotNull() & F.col("x").isNotNull()).select(
        px0.alias("px0"), py0.alias("py0"), "intensity"
    )
    # Points are few (at most one per cell) but each stamps thousands of
    # pixels: spread them over all task slots before stamping.
    pts = pts.repartition(points.sparkSession.sparkContext.defaultParallelism, "px0", "py0")
    stamped = (
        pts.select("px0", "py0", "intensity", F.explode(span).alias("dx"))
        .select("px0", "py0", "intensity", "dx", F.explode(span).alias("dy"))
        .where(F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy") < reach * reach)
        .select(
            (F.col("px0") + F.col("dx")).alias("px"),
            (F.col("py0") + F.col("dy")).alias("py"),
            (
                F.col("intensity")
                * stamp_kernel(F.sqrt(F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy")), radius, blur)
            ).alias("a"),
        )
        .where(F.col("px").between(0, width - 1) & F.col("py").between(0, height - 1))
    )
    surface = stamped.groupBy("px", "py").agg((1.0 - F.product(1.0 - F.col("a"))).alias("alpha"))
    return surface.where(F.col("alpha") > 0).select(
        F.col("px").cast("int"), F.col("py").cast("int"), F.col("alpha").cast("double")
    )


def heat_colors(surface: DataFrame) -> DataFrame:
    """``px, py, alpha, color`` with the gradient colour (NULL at level 0)."""
    return surface.select("px", "py", "alpha", gradient_color(F.col("alpha")).alias("color"))


def render(points: DataFrame, **kw) -> DataFrame:
    """The coloured raster: pixels with alpha above 0 and a colour."""
    return heat_colors(heat_surface(points, **kw)).where(F.col("color").isNotNull())
