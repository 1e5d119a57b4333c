"""Per-cell operators over accepted posts: binning, counting, densifying.

Every count is a hash aggregate on the cell id. The grid is bounded (2,592
cells at 5 degrees), so partial aggregation shrinks each task's output to at
most one row per cell before the shuffle, whatever the volume or skew of posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.config import ALLOWED_CELL_DEGS, CELL_DEG
from gridpulse.functions.grid import (
    cell_id,
    cell_spine,
    center_lat_of,
    center_lon_of,
    check_cell_deg,
    snap_lat,
    snap_lon,
    with_cell,
)
from gridpulse.functions.time import delay_seconds, epoch_micros, floor_to


def bin_points(df: DataFrame, cell_deg: int = CELL_DEG) -> DataFrame:
    """``post_id, lat, lon, cell_id`` for every row (NULL cell for an invalid point)."""
    check_cell_deg(cell_deg)
    return df.select("post_id", "lat", "lon", cell_id(F.col("lat"), F.col("lon"), cell_deg).alias("cell_id"))


def snap_points(df: DataFrame, cell_deg: int = CELL_DEG) -> DataFrame:
    """``post_id, center_lat, center_lon`` of each row's cell (NULL when invalid)."""
    check_cell_deg(cell_deg)
    la, lo = F.col("lat"), F.col("lon")
    return df.select(
        "post_id", snap_lat(la, lo, cell_deg).alias("center_lat"), snap_lon(la, lo, cell_deg).alias("center_lon")
    )


def centers_of_ids(ids: DataFrame, cell_deg: int = CELL_DEG) -> DataFrame:
    """``cell_id, center_lat, center_lon`` for each distinct id (NULL centre off the grid)."""
    check_cell_deg(cell_deg)
    cid = F.col("cell_id")
    return ids.select("cell_id").distinct().select(
        cid, center_lat_of(cid, cell_deg).alias("center_lat"), center_lon_of(cid, cell_deg).alias("center_lon")
    )


def assign_cells(posts: DataFrame, cell_deg: int = CELL_DEG) -> DataFrame:
    """Accepted posts keyed by cell: ``post_id, ts, lat, lon, cell_id, center_lat, center_lon``."""
    check_cell_deg(cell_deg)
    return with_cell(posts, cell_deg=cell_deg).select(
        "post_id", F.col("created_at").alias("ts"), "lat", "lon", "cell_id", "center_lat", "center_lon"
    )


def attach_centers(counts: DataFrame, cell_deg: int = CELL_DEG) -> DataFrame:
    cid = F.col("cell_id")
    return counts.withColumns(
        {"center_lat": center_lat_of(cid, cell_deg), "center_lon": center_lon_of(cid, cell_deg)}
    )


def cell_counts(posts: DataFrame, cell_deg: int = CELL_DEG) -> DataFrame:
    """Accepted posts per cell: ``cell_id, center_lat, center_lon, activity``."""
    check_cell_deg(cell_deg)
    counts = posts.groupBy(cell_id(F.col("lat"), F.col("lon"), cell_deg).alias("cell_id")).agg(
        F.count(F.lit(1)).alias("activity")
    )
    return attach_centers(counts, cell_deg).select("cell_id", "center_lat", "center_lon", "activity")


def zero_fill(counts: DataFrame, spark, cell_deg: int = CELL_DEG) -> DataFrame:
    """Every cell of the grid with its count, 0 for a silent cell.

    The counts hold at most one row per cell, so their size is bounded by the
    grid and joining them to the generated grid is cheap.
    """
    spine = cell_spine(spark, cell_deg)
    joined = spine.join(F.broadcast(counts.select("cell_id", "activity")), "cell_id", "left")
    return joined.select(
        "cell_id", "center_lat", "center_lon", F.coalesce("activity", F.lit(0)).cast("long").alias("activity")
    )


def densify(posts: DataFrame, spark, cell_deg: int = CELL_DEG) -> DataFrame:
    """One weight-1 row per accepted post plus one weight-0 row per silent cell.

    Nothing is summed. Silent cells are the grid minus the cells seen, found
    with an anti join against the (grid-bounded) set of occupied cells.
    """
    keyed = with_cell(posts, cell_deg=cell_deg).select(
        "cell_id", "center_lat", "center_lon", "post_id", F.lit(1).alias("weight")
    )
    occupied = keyed.select("cell_id").distinct()
    silent = cell_spine(spark, cell_deg).join(F.broadcast(occupied), "cell_id", "left_anti")
    silent_rows = silent.select(
        "cell_id", "center_lat", "center_lon", F.lit(None).cast("long").alias("post_id"), F.lit(0).alias("weight")
    )
    return keyed.unionByName(silent_rows)


def counts_by_lang(posts: DataFrame, cell_deg: int = CELL_DEG) -> DataFrame:
    """Accepted posts per cell and normalised language (trimmed, lower-cased, empty as NULL)."""
    lang = F.lower(F.regexp_replace(F.col("lang"), r"^\s+|\s+$", ""))
    lang = F.when(lang != "", lang)
    return posts.groupBy(
        cell_id(F.col("lat"), F.col("lon"), cell_deg).alias("cell_id"), lang.alias("lang")
    ).agg(F.count(F.lit(1)).alias("activity"))


def hourly_counts(posts: DataFrame, cell_deg: int = CELL_DEG) -> DataFrame:
    """Accepted posts per cell and UTC hour of creation."""
    return posts.groupBy(
        cell_id(F.col("lat"), F.col("lon"), cell_deg).alias("cell_id"),
        floor_to(F.col("created_at"), 3600).alias("hour_start"),
    ).agg(F.count(F.lit(1)).alias("activity"))


def multi_resolution_counts(posts: DataFrame, cell_degs=ALLOWED_CELL_DEGS) -> DataFrame:
    """Per-cell counts at several cell sizes from one scan.

    Posts are counted once on the finest grid (1 degree, at most 64,800 cells).
    Every allowed size is an integer number of degrees and edges go away from
    zero at every size, so each coarse cell is a union of 1 degree cells: the
    fine counts are rolled up by binning each fine cell's centre at every size.
    """
    sizes = [check_cell_deg(s) for s in cell_degs]
    fine = posts.groupBy(cell_id(F.col("lat"), F.col("lon"), 1).alias("fine")).agg(
        F.count(F.lit(1)).alias("n")
    )
    centres = fine.select(
        "n",
        center_lat_of(F.col("fine"), 1).alias("flat"),
        center_lon_of(F.col("fine"), 1).alias("flon"),
        F.explode(F.array(*[F.lit(s) for s in sizes])).alias("cell_deg"),
    )
    s = F.col("cell_deg")
    rolled = centres.groupBy("cell_deg", cell_id(F.col("flat"), F.col("flon"), s).alias("cell_id")).agg(
        F.sum("n").cast("long").alias("activity")
    )
    return rolled.select(
        "cell_deg",
        "cell_id",
        center_lat_of(F.col("cell_id"), s).alias("center_lat"),
        center_lon_of(F.col("cell_id"), s).alias("center_lon"),
        "activity",
    )


def late_arrivals(posts: DataFrame, cell_deg: int = CELL_DEG, late_after_seconds: int = 60) -> DataFrame:
    """Per cell: posts received more than ``late_after_seconds`` after creation, and the worst delay."""
    lag = epoch_micros(F.col("received_at")) - epoch_micros(F.col("created_at"))
    late = posts.where(lag > late_after_seconds * 1_000_000)
    return late.groupBy(cell_id(F.col("lat"), F.col("lon"), cell_deg).alias("cell_id")).agg(
        F.count(F.lit(1)).alias("late_posts"),
        F.max(delay_seconds(F.col("created_at"), F.col("received_at"))).alias("max_delay_s"),
    )
