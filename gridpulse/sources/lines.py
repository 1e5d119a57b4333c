"""The text-coordinate feed: ``"lat,lon"`` strings parsed into positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.grid import is_valid_point
from gridpulse.functions.text import is_no_location, parse_lat_lon


def parse_coordinates(lines: DataFrame, location: str = "location") -> DataFrame:
    """Add ``lat`` and ``lon`` parsed from the location text (NULL when malformed)."""
    lat, lon = parse_lat_lon(F.col(location))
    return lines.withColumns({"lat": lat, "lon": lon})


def lines_to_posts(lines: DataFrame) -> DataFrame:
    """Lines in the posts schema; positions kept only when both parse and are on the globe."""
    parsed = parse_coordinates(lines)
    ok = is_valid_point(F.col("lat"), F.col("lon"))
    return parsed.select(
        "post_id",
        F.col("received_at").alias("ts"),
        F.when(ok, F.col("lat")).alias("lat"),
        F.when(ok, F.col("lon")).alias("lon"),
        F.lit(None).cast("string").alias("text"),
    )


def unparseable_lines(lines: DataFrame) -> DataFrame:
    """Lines whose location is neither the no-location sentinel nor ``"lat,lon"`` numbers."""
    parsed = parse_coordinates(lines)
    bad = F.col("lat").isNull() & ~F.coalesce(is_no_location(F.col("location")), F.lit(False))
    return parsed.where(bad).select("post_id", "received_at", "location").dropDuplicates(["post_id"])


def ingest_location_text(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(posts, rejects) of the text feed: one post per distinct post_id."""
    posts = lines_to_posts(lines.dropDuplicates(["post_id"]))
    return posts, unparseable_lines(lines)
