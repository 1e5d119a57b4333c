"""Cells that are small where there are many posts and large where there are few."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _index(degrees: Column, extent: int, level: int) -> Column:
    """Index of the part of ``-extent`` to ``extent`` that a value lies in; values on an edge go away from zero."""
    half, size = 2 ** (level - 1), 2 * extent / 2**level
    raw = F.when(degrees < 0, half - 1 + F.ceil(degrees / size)).otherwise(half + F.floor(degrees / size))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(2 * half - 1)).cast("int")


def adaptive_cells(posts: DataFrame, max_posts: int = 500, max_level: int = 20) -> DataFrame:
    """``level, cell_row, cell_col, center_lat, center_lon, posts`` for the cells that are not split.

    Level 0 is the whole world, and a cell with more than ``max_posts`` posts (valid ``lat, lon``) is split into
    four of the next level, down to ``max_level`` (1 to 30). Posts are counted once, in the smallest cells. Larger
    cells add these counts up, and four cells of one parent tell whether the parent was split.
    """
    last = 2**max_level - 1
    finest = posts.groupBy(
        (last - _index(F.col("lat"), 90, max_level)).alias("y"), _index(F.col("lon"), 180, max_level).alias("x")
    ).agg(F.count(F.lit(1)).alias("n"))
    levels = finest.select("x", "y", "n", F.explode(F.sequence(F.lit(0), F.lit(max_level))).alias("level"))
    up = f"{max_level} - level"
    counts = levels.groupBy(
        "level", F.expr(f"shiftright(y, {up})").alias("cell_row"), F.expr(f"shiftright(x, {up})").alias("cell_col")
    ).agg(F.sum("n").alias("posts"))
    parent = Window.partitionBy("level", F.shiftright("cell_row", 1), F.shiftright("cell_col", 1))
    kept = counts.withColumn("above", F.sum("posts").over(parent)).where(
        ((F.col("level") == 0) | (F.col("above") > max_posts)) & ((F.col("posts") <= max_posts) | (F.col("level") == max_level))
    )
    cells = F.pow(F.lit(2.0), F.col("level"))
    return kept.select(
        "level", "cell_row", "cell_col", (90 - (F.col("cell_row") + 0.5) * 180 / cells).alias("center_lat"),
        (-180 + (F.col("cell_col") + 0.5) * 360 / cells).alias("center_lon"), "posts",
    )
