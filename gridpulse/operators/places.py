"""Positions for posts without an exact one: the tagged place, or the author's profile location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.config import CELL_DEG
from gridpulse.functions.grid import cell_id, is_valid_point


def place_key(name: Column) -> Column:
    """A place name without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def box_center() -> Column:
    """Centre ``lat, lon`` of a box ``west, south, east, north``; null for a box that is not on the globe.

    A box with ``west > east`` crosses the antimeridian.
    """
    west, south, east, north = map(F.col, ("west", "south", "east", "north"))
    middle = (west + east) / 2
    across = F.when(middle + 180 > 180, middle - 180).otherwise(middle + 180)
    lon = F.when(west > east, across).otherwise(middle)
    ok = is_valid_point(south, west) & is_valid_point(north, east) & (south <= north)
    return F.when(ok, F.struct(((south + north) / 2).alias("lat"), lon.alias("lon")))


def locate_with_fallback(raw: DataFrame, tags: DataFrame, places: DataFrame, cell_deg: int = CELL_DEG) -> DataFrame:
    """``post_id, lat, lon, cell_id, source`` for each post, ``source`` being exact, place or profile.

    The first position that exists counts: the post's own, the centre of the place it is
    tagged with (``tags``: ``post_id, place_id, profile_location``), or the centre of the one
    place that the author's profile names. A name that two places share names none.
    """
    posts = raw.select("post_id", "geo").dropDuplicates(["post_id"])
    exact = F.when(is_valid_point(F.col("geo.lat"), F.col("geo.lon")), F.col("geo"))
    centers = places.select("place_id", place_key(F.col("name")).alias("profile"), box_center().alias("center"))
    by_id = centers.select("place_id", F.col("center").alias("place_at"))
    by_name = centers.groupBy("profile").agg(F.count(F.lit(1)).alias("n"), F.first("center").alias("profile_at"))
    tagged = (
        tags.dropDuplicates(["post_id"])
        .select("post_id", "place_id", place_key(F.col("profile_location")).alias("profile"))
        .join(by_id, "place_id", "left")
        .join(by_name.where("n = 1").drop("n"), "profile", "left")
        .select("post_id", "place_at", "profile_at")
    )
    found = posts.select("post_id", exact.alias("exact_at")).join(tagged, "post_id", "left")
    at = F.coalesce("exact_at", "place_at", "profile_at")
    source = F.coalesce(*[F.when(F.col(f"{s}_at").isNotNull(), F.lit(s)) for s in ("exact", "place", "profile")])
    return found.select("post_id", at.alias("at"), source.alias("source")).select(
        "post_id", "at.lat", "at.lon", cell_id(F.col("at.lat"), F.col("at.lon"), cell_deg).alias("cell_id"), "source"
    )
