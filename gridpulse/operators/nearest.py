"""The places nearest to each post.

For every cell of the grid, the places that can be among the ``k`` nearest to any point of the
cell are worked out once. With r the largest distance of a point from the cell's centre, these are
the places at most 2 r further from the centre than the centre's own k-th nearest place. A post
is then compared with the few candidates of its cell only, and never leaves its row for it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import CELL_DEG
from gridpulse.functions.distance import EARTH_RADIUS_KM, distance_km
from gridpulse.functions.grid import cell_id, center_lat_of, center_lon_of, grid_shape
from gridpulse.operators.places import box_center
from gridpulse.workspace import fits_broadcast

#: Candidates of all cells together that may be broadcast.
BROADCAST_CANDIDATES = 1_000_000


def cell_candidates(places: DataFrame, k: int, cell_deg: int = CELL_DEG) -> DataFrame:
    """``cell_id, place_id, at``: for each cell, every place that may be among the ``k`` nearest to a point in it."""
    n_cols, n_rows = grid_shape(cell_deg)
    cells = F.explode(F.sequence(F.lit(0), F.lit(n_cols * n_rows - 1))).alias("cell_id")
    centers = places.select("place_id", box_center().alias("at")).where("at is not null").select("*", cells)
    cid = F.col("cell_id")
    away = distance_km(center_lat_of(cid, cell_deg), center_lon_of(cid, cell_deg), F.col("at.lat"), F.col("at.lon"))
    centers = centers.withColumn("away", away)
    order = Window.partitionBy("cell_id").orderBy("away", "place_id")
    limit = centers.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).groupBy("cell_id").agg(
        F.max("away").alias("kth")
    )
    spread = 2 * EARTH_RADIUS_KM * math.radians(cell_deg) * math.sqrt(0.5) + 0.001
    return centers.join(F.broadcast(limit), "cell_id").where(F.col("away") <= F.col("kth") + spread).select("cell_id", "place_id", "at")


def nearest_places(posts: DataFrame, places: DataFrame, k: int = 3, cell_deg: int = CELL_DEG) -> DataFrame:
    """``post_id, rank, place_id, distance_km`` for the ``k`` places whose centres are nearest to each post.

    ``posts`` has valid positions ``lat, lon``. Of equally distant places the smaller id comes first. Places
    whose box is not on the globe have no centre and are left out. With many places, smaller cells
    mean fewer candidates for each post.
    """
    found = cell_candidates(places, k, cell_deg)
    small = fits_broadcast(found, BROADCAST_CANDIDATES)
    found = found.groupBy("cell_id").agg(F.collect_list(F.struct("place_id", "at")).alias("candidates"))
    placed = posts.select("post_id", "lat", "lon", cell_id(F.col("lat"), F.col("lon"), cell_deg).alias("cell_id"))
    near = F.transform("candidates", lambda p: F.struct(
        distance_km(F.col("lat"), F.col("lon"), p["at"]["lat"], p["at"]["lon"]).alias("distance_km"), p["place_id"].alias("place_id")
    ))
    joined = placed.join(F.broadcast(found) if small else found, "cell_id")
    ranked = joined.select("post_id", F.posexplode(F.slice(F.array_sort(near), 1, k)).alias("place", "near"))
    return ranked.select("post_id", (F.col("place") + 1).alias("rank"), "near.place_id", "near.distance_km")
