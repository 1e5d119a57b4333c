"""Defaults shared by every job.

These are the live map's settings: a 5 degree grid, a trailing 60 second
activity window refreshed every 3 seconds, and a 960 x 500 pixel viewport.
"""

import math

# Grid cell size in degrees; must be a positive integer dividing 90.
CELL_DEG = 5
# Cell sizes a zoomable map offers (every positive integer dividing 90 up to 90).
ALLOWED_CELL_DEGS = tuple(s for s in range(1, 91) if 90 % s == 0)

# Trailing activity window and its refresh interval.
WINDOW_SECONDS = 60
SLIDE_SECONDS = 3
# Posts received more than this long after creation are too late to count live.
LATE_LIMIT_SECONDS = 600

# Viewport of the map in pixels.
VIEWPORT_WIDTH = 960
VIEWPORT_HEIGHT = 500
# Mercator scale of the map: fixed, independent of the viewport.
MERCATOR_SCALE = 961 / (2 * math.pi)

# Heat-map stamp: radius and blur in pixels, and the lowest point intensity.
HEAT_RADIUS = 20
HEAT_BLUR = 20
HEAT_MIN_INTENSITY = 0.0005
# Intensity is activity relative to this share of the peak activity.
HEAT_PEAK_SHARE = 0.75
# Heat gradient stops: position -> (red, green, blue); #114B5F, #E4FDE1, #F45B69.
HEAT_GRADIENT = ((0.0, (17, 75, 95)), (0.5, (228, 253, 225)), (1.0, (244, 91, 105)))

# Largest table this library broadcasts to every task without a shuffle.
BROADCAST_ROW_LIMIT = 100_000
