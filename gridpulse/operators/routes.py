"""Routes over the map, cell after cell, that several authors have taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import CELL_DEG
from gridpulse.functions.grid import cell_id
from gridpulse.functions.time import MICROS
from gridpulse.operators.travel import consecutive_posts
from gridpulse.workspace import new_run_dir

#: Routes of one length that every executor may hold at once.
MOST_BROADCAST = 1_000_000


def _moves(posts: DataFrame, cell_deg: int, bucket_seconds: int) -> DataFrame:
    """``user_id, at, next, route``: each move between two cells, and when the author's next one was.

    Moves are ordered inside time buckets, and from the last of a bucket to the first of the author's next one.
    """
    cell = lambda side: cell_id(F.col(f"{side}.lat"), F.col(f"{side}.lon"), cell_deg)
    steps = consecutive_posts(posts, bucket_seconds).select(
        "user_id", F.struct("after.us", "after.post_id").alias("at"), F.array(cell("before"), cell("after")).alias("route")
    )
    moves = steps.where(F.col("route")[0] != F.col("route")[1])
    moves = moves.withColumn("bucket", F.floor(F.col("at.us") / (bucket_seconds * MICROS)))
    firsts = moves.groupBy("user_id", "bucket").agg(F.min("at").alias("first"))
    following = firsts.select(
        "user_id", "bucket", F.lead("first").over(Window.partitionBy("user_id").orderBy("bucket")).alias("following")
    )
    inside = F.lead("at").over(Window.partitionBy("user_id", "bucket").orderBy("at"))
    linked = moves.withColumn("inside", inside).join(following, ["user_id", "bucket"])
    return linked.select("user_id", "at", F.coalesce("inside", "following").alias("next"), "route")


def frequent_routes(posts: DataFrame, min_authors: int = 3, cell_deg: int = CELL_DEG, bucket_seconds: int = 300) -> DataFrame:
    """``route, authors``: every unbroken stretch of two or more cells in the paths of at least ``min_authors`` authors.

    Routes grow by a cell a round. A longer route can only be frequent if its beginning and its end are, so
    each round joins those places where one frequent route follows on another, and all others are left behind.
    There are as many rounds as the longest route has cells.
    """
    spark, folder = posts.sparkSession, new_run_dir(posts.sparkSession, "frequent_routes")

    def stored(rows, name):
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    places, found = stored(_moves(posts, cell_deg, bucket_seconds), "places/2"), []
    while True:
        length = len(found) + 2
        authors = places.select("route", "user_id").distinct().groupBy("route").agg(F.count(F.lit(1)).alias("authors"))
        frequent = stored(authors.where(F.col("authors") >= min_authors), f"routes/{length}")
        found.append(f"{folder}/routes/{length}")
        known = frequent.count()
        if not known:
            return spark.read.schema(frequent.schema).parquet(*found)
        routes = frequent.select("route")
        kept = places.join(F.broadcast(routes) if known <= MOST_BROADCAST else routes, "route", "left_semi")
        after = kept.select("user_id", F.col("at").alias("next"), F.element_at("route", -1).alias("cell"))
        longer = kept.join(after, ["user_id", "next"]).select(
            "user_id", "at", "next", F.array_append("route", F.col("cell")).alias("route")
        )
        places = stored(longer, f"places/{length + 1}")
