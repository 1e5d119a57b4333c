"""How far the activity in and around each cell stands out from the whole map."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import CELL_DEG
from gridpulse.functions.grid import grid_shape
from gridpulse.operators.clusters import neighbour_ids


def hotspot_scores(cells: DataFrame, cell_deg: int = CELL_DEG) -> DataFrame:
    """``cell_id, activity, z`` with the Getis-Ord Gi* score of every cell of the grid.

    ``cells`` has one row for each cell of the grid, silent ones included (``cell_id, activity``). A cell's surroundings
    are the cell and those that share an edge with it. All scores are null if all cells are equally active.
    """
    n = grid_shape(cell_deg)[0] * grid_shape(cell_deg)[1]
    x = F.col("activity").cast("double")
    world = Window.partitionBy()  # as many rows as the grid has cells
    mean = F.avg(x).over(world)
    spread = F.sqrt(F.avg(x * x).over(world) - mean * mean)
    uneven = F.min(x).over(world) < F.max(x).over(world)
    shares = cells.select(F.explode(F.concat(F.array("cell_id"), neighbour_ids(cell_deg))).alias("cell_id"), "activity")
    around = shares.groupBy("cell_id").agg(F.sum("activity").alias("total"), F.count(F.lit(1)).alias("w"))
    w = F.col("w")
    score = (F.col("total") - F.col("mean") * w) / (F.col("spread") * F.sqrt((n * w - w * w) / (n - 1)))
    stats = cells.select("cell_id", "activity", mean.alias("mean"), spread.alias("spread"), uneven.alias("uneven"))
    return stats.join(around, "cell_id").select("cell_id", "activity", F.when(F.col("uneven"), score).alias("z"))
