"""Shared pieces of the named jobs: table loading and the feed's current time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import LATE_LIMIT_SECONDS, SLIDE_SECONDS
from gridpulse.functions.time import next_multiple_after
from gridpulse.sources.posts import accepted_posts, within_late_limit
from gridpulse.sources.tables import read_table


def raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "geo_posts")


# Columns most jobs need from accepted posts.
POSITION = ["lat", "lon"]
TIMED = ["created_at", "lat", "lon"]


def accepted(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Accepted posts of the feed, narrowed to ``post_id`` and ``columns`` when given."""
    return accepted_posts(raw_posts(spark, tables_dir), columns)


def feed_now(raw: DataFrame, late_limit_seconds: int = LATE_LIMIT_SECONDS) -> Column:
    """The feed's current time: the first tick after the latest creation time among
    posts received within the late limit (bad clocks excluded).

    It is resolved once (a single aggregate over two columns) and returned as a
    literal, so time filters built on it reach the Parquet scan as pushed filters.
    """
    latest = raw.where(within_late_limit(late_limit_seconds)).select(
        F.unix_micros(next_multiple_after(F.max("created_at"), SLIDE_SECONDS)).alias("us")
    )
    us = latest.first()["us"]
    if us is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(us))


def as_time(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")
