"""gridpulse: a PySpark engine for live activity maps of geotagged posts.

Posts are binned into a row-major world grid of square cells; the engine keeps
each cell's trailing-minute activity (batch and Structured Streaming), keeps a
keyed snapshot of the current activity, and turns that snapshot into heat-map
tables (points, blurred surface, coloured raster). Everything is expressed as
DataFrame transformations so Catalyst plans it and the work scales out.
"""

from gridpulse.config import (
    CELL_DEG,
    WINDOW_SECONDS,
    SLIDE_SECONDS,
    LATE_LIMIT_SECONDS,
    VIEWPORT_WIDTH,
    VIEWPORT_HEIGHT,
)

__all__ = [
    "CELL_DEG",
    "WINDOW_SECONDS",
    "SLIDE_SECONDS",
    "LATE_LIMIT_SECONDS",
    "VIEWPORT_WIDTH",
    "VIEWPORT_HEIGHT",
]
