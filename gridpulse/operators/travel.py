"""Jumps between an author's consecutive posts that nobody could have travelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.distance import distance_km
from gridpulse.functions.time import MICROS, epoch_micros

MAX_KMH = 1000.0
MIN_KM = 50.0


def consecutive_posts(posts: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """``user_id, before, after`` for each two consecutive posts of an author, by creation time, then post id.

    Both are structs ``us, post_id, lat, lon``. The order is followed inside time buckets, and from the last post of
    a bucket to the first of the author's next one, so that an author with very many posts is spread over tasks.
    """
    place = F.struct(epoch_micros(F.col("created_at")).alias("us"), "post_id", "lat", "lon")
    placed = posts.select("user_id", place.alias("after")).withColumn("bucket", F.floor(F.col("after.us") / (bucket_seconds * MICROS)))
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("after")
    inside = placed.select("user_id", F.lag("after").over(in_bucket).alias("before"), "after")
    ends = placed.groupBy("user_id", "bucket").agg(F.min("after").alias("after"), F.max("after").alias("last"))
    between = ends.select("user_id", F.lag("last").over(Window.partitionBy("user_id").orderBy("bucket")).alias("before"), "after")
    return inside.unionByName(between).where("before is not null")


def impossible_travel(posts: DataFrame, max_kmh: float = MAX_KMH, min_km: float = MIN_KM) -> DataFrame:
    """``user_id, from_post, to_post, distance_km, seconds`` where an author was faster than ``max_kmh`` over more than ``min_km``."""
    steps = consecutive_posts(posts).select(
        "user_id", F.col("before.post_id").alias("from_post"), F.col("after.post_id").alias("to_post"),
        distance_km(*map(F.col, ("before.lat", "before.lon", "after.lat", "after.lon"))).alias("distance_km"),
        ((F.col("after.us") - F.col("before.us")) / MICROS).alias("seconds"),
    )
    return steps.where((F.col("distance_km") > min_km) & (F.col("distance_km") * 3600 > max_kmh * F.col("seconds")))
