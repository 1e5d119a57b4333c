"""Hot spots followed through time: connected active cells at every refresh of the map, with lasting ids.

A hot spot hands its id on to the one that holds most of its cells a refresh later. So hot spots
form trees in time, and an id is the oldest beginning among all that led to a hot spot. These
trees are followed by doubling: after ``k`` rounds each hot spot knows the oldest beginning of
the last ``2^k`` refreshes, and a day takes 15 rounds instead of a step for every refresh.

A hot spot's key is ``refresh * cells of the grid + its smallest cell``. Keys sort by time, then
by cell, and a new hot spot's key is its id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.config import CELL_DEG, SLIDE_SECONDS
from gridpulse.functions.grid import grid_shape
from gridpulse.functions.time import MICROS
from gridpulse.workspace import cut_lineage


def smallest_connected(cells: np.ndarray, n_cols: int, n_rows: int) -> np.ndarray:
    """For each of the active ``cells`` the smallest cell that edge-adjacent active cells lead to."""
    none = n_cols * n_rows
    grid = np.full((n_rows + 2, n_cols), none)
    inner = grid[1:-1]
    inner.flat[cells] = cells
    active = inner < none
    while True:
        near = np.minimum.reduce([inner, grid[:-2], grid[2:], np.roll(inner, 1, 1), np.roll(inner, -1, 1)])
        near = np.where(active, near, none)
        if (near == inner).all():
            return inner.flat[cells]
        inner[:] = near


def track_hotspots(active: DataFrame, known: DataFrame | None = None, cell_deg: int = CELL_DEG) -> DataFrame:
    """``active`` (``window_end, cell_id, activity``) with the id ``born_at, born_cell`` of each cell's hot spot.

    ``known`` has such ids for the cells of an earlier refresh that is also in ``active``;
    its hot spots keep them.
    """
    n_cols, n_rows = grid_shape(cell_deg)
    n_cells, step = n_cols * n_rows, SLIDE_SECONDS * MICROS
    refresh = lambda end: F.expr(f"unix_micros({end}) div {step}")

    def connect(one: pd.DataFrame) -> pd.DataFrame:  # one refresh: at most a row for each cell of the grid
        one["spot"] = one["refresh"] * n_cells + smallest_connected(one["cell_id"].to_numpy(), n_cols, n_rows)
        return one

    cells = active.select(refresh("window_end").alias("refresh"), "cell_id", "activity")
    cells = cut_lineage(
        cells.groupBy("refresh").applyInPandas(connect, "refresh long, cell_id int, activity long, spot long")
    )
    later = cells.select((F.col("refresh") - 1).alias("refresh"), "cell_id", F.col("spot").alias("next"))
    heirs = (
        cells.join(later, ["refresh", "cell_id"]).groupBy("spot", "next").agg(F.count("*").alias("shared"))
        .groupBy("spot").agg(F.max_by("next", F.struct("shared", -F.col("next"))).alias("next"))
    )
    spots = cells.select("spot").distinct().join(heirs, "spot", "left").withColumn("born", F.col("spot"))
    if known is not None:
        old = known.select(
            (refresh("window_end") * n_cells + F.col("cell_id")).alias("spot"),
            (refresh("born_at") * n_cells + F.col("born_cell")).alias("old"),
        )
        spots = spots.join(old, "spot", "left").select("spot", "next", F.coalesce("old", "born").alias("born"))
    spots = cut_lineage(spots)
    while not spots.where("next is not null").isEmpty():
        handed = spots.groupBy(F.col("next").alias("spot")).agg(F.min("born").alias("handed"))
        further = spots.select(F.col("spot").alias("next"), F.col("next").alias("further"))
        spots = cut_lineage(
            spots.join(handed, "spot", "left").join(further, "next", "left")
            .select("spot", F.col("further").alias("next"), F.least("born", "handed").alias("born"))
        )
    return cells.join(spots, "spot").select(
        F.timestamp_micros(F.col("refresh") * step).alias("window_end"), "cell_id", "activity",
        F.timestamp_micros(F.expr(f"born div {n_cells}") * step).alias("born_at"),
        (F.col("born") % n_cells).cast("int").alias("born_cell"),
    )
