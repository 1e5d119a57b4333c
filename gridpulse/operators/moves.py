"""Movement over the map: authors' consecutive posts from different cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import CELL_DEG
from gridpulse.functions.grid import cell_id
from gridpulse.functions.time import MICROS, epoch_micros


def cell_to_cell_moves(posts: DataFrame, cell_deg: int = CELL_DEG, bucket_seconds: int = 300) -> DataFrame:
    """``from_cell, to_cell, moves, users`` for every pair of cells with at least one move.

    An author's accepted posts are ordered by creation time, then post id. The order is
    followed inside time buckets, and from the last post of a bucket to the first of the
    author's next one, so that an author with very many posts is spread over tasks.
    """
    placed = posts.select(
        "user_id", "post_id", cell_id(F.col("lat"), F.col("lon"), cell_deg).alias("cell"),
        epoch_micros(F.col("created_at")).alias("us"),
    ).withColumn("bucket", F.floor(F.col("us") / (bucket_seconds * MICROS)))
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("us", "post_id")
    inside = placed.select("user_id", F.lag("cell").over(in_bucket).alias("from_cell"), F.col("cell").alias("to_cell"))
    order = F.struct("us", "post_id")
    ends = placed.groupBy("user_id", "bucket").agg(
        F.min_by("cell", order).alias("to_cell"), F.max_by("cell", order).alias("last")
    )
    between = ends.select(
        "user_id", F.lag("last").over(Window.partitionBy("user_id").orderBy("bucket")).alias("from_cell"), "to_cell"
    )
    steps = inside.unionByName(between).where("from_cell <> to_cell")
    per_user = steps.groupBy("from_cell", "to_cell", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("from_cell", "to_cell").agg(
        F.sum("n").cast("long").alias("moves"), F.count(F.lit(1)).alias("users")
    )
