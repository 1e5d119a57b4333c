"""Connected hot spots of edge-adjacent active cells.

Two active cells are neighbours when they share an edge: same row and adjacent
columns (column 0 and the last column are adjacent across the antimeridian),
or same column and adjacent rows (nothing wraps over the poles). A cluster is
a connected group; its id is its smallest cell id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.config import CELL_DEG
from gridpulse.functions.grid import grid_shape
from gridpulse.workspace import cut_lineage


def neighbour_ids(cell_deg: int = CELL_DEG):
    """Column: array of the up-to-four edge neighbours of ``cell_id``."""
    n_cols, n_rows = grid_shape(cell_deg)
    cid = F.col("cell_id")
    row = F.floor(cid / n_cols).cast("int")
    col = F.pmod(cid, F.lit(n_cols))
    west = row * n_cols + F.pmod(col - 1, F.lit(n_cols))
    east = row * n_cols + F.pmod(col + 1, F.lit(n_cols))
    north = F.when(row > 0, cid - n_cols)
    south = F.when(row < n_rows - 1, cid + n_cols)
    return F.filter(F.array_distinct(F.array(west, east, north, south)), lambda x: x.isNotNull() & (x != cid))


def connected_cells(active: DataFrame, cell_deg: int = CELL_DEG) -> DataFrame:
    """``cell_id, cluster_id`` for the active cells, by minimum-label propagation.

    Each round every cell takes the smallest label among itself and its active
    neighbours (a join on cell id and a hash aggregate), then jumps to its
    label's label (labels are always cells of the same cluster, so this keeps
    them inside it). Labels only decrease, the jumps shorten chains
    geometrically, and the loop ends when no label changes. The active set is
    bounded by the grid. Each round reads the previous labels twice, so its
    result is checkpointed (reliably, in the shared folder) to keep every
    round's plan the same size.
    """
    cells = cut_lineage(active.select(F.col("cell_id").cast("int").alias("cell_id")).distinct())
    edges = cut_lineage(
        cells.select("cell_id", F.explode(neighbour_ids(cell_deg)).alias("nbr"))
        .join(cells.select(F.col("cell_id").alias("nbr")), "nbr")
    )
    labels = cells.select("cell_id", F.col("cell_id").alias("label"))
    total = labels.agg(F.sum("label")).first()[0]
    while True:
        offers = edges.join(labels.withColumnRenamed("cell_id", "nbr"), "nbr").select("cell_id", "label")
        spread = labels.unionByName(offers).groupBy("cell_id").agg(F.min("label").alias("label"))
        parents = spread.select(F.col("cell_id").alias("label"), F.col("label").alias("parent"))
        updated = spread.join(parents, "label", "left").select(
            "cell_id", F.least(F.col("label"), F.coalesce("parent", F.col("label"))).alias("label")
        )
        updated = cut_lineage(updated)
        # Labels never increase, so an unchanged sum means no label changed.
        new_total = updated.agg(F.sum("label")).first()[0]
        labels = updated
        if new_total == total:
            return labels.select("cell_id", F.col("label").cast("int").alias("cluster_id"))
        total = new_total


def hotspot_clusters(active: DataFrame, cell_deg: int = CELL_DEG) -> DataFrame:
    """``cell_id, activity, cluster_id`` for every active cell.

    The active cells (at most one row per grid cell) are materialised once, so
    the iterations never recompute them from the feed.
    """
    active = cut_lineage(active.select("cell_id", "activity"))
    labels = connected_cells(active, cell_deg)
    return active.select("cell_id", "activity").join(labels, "cell_id").select(
        "cell_id", F.col("activity").cast("long").alias("activity"), "cluster_id"
    )
