"""Sessions of authors: posts with no more than a given silence between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def author_sessions(events: DataFrame, gap_seconds: int, wait_seconds: int) -> DataFrame:
    """``user_id, started_at, ended_at, posts, cells``, appended once a session can no longer change.

    ``events`` holds ``post_id, et, user_id, cell_id`` and clock ticks, which have no post. A session is one row
    of state, and each task joins its own posts into sessions before the shuffle, so a busy author loads no task.
    """
    posts = events.withWatermark("et", f"{int(wait_seconds)} seconds").dropDuplicates(["post_id", "et"])
    # A window ends before its end, and a post just as long after the last one as the gap still belongs to it.
    session = F.session_window("et", f"{int(gap_seconds)} seconds 1 microsecond")
    found = posts.withColumn("created_at", F.unix_micros("et")).groupBy(session.alias("session"), "user_id").agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"),
        F.count("post_id").alias("posts"), F.size(F.collect_set("cell_id")).cast("long").alias("cells"),
    )
    return found.where("posts > 0").select(
        "user_id", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"), "posts", "cells"
    )
