"""Streaming windowed activity per cell (or per watched box).

Posts are counted into 3 s panes per key first; sliding windows are a second
windowed aggregation over the panes (``window_time`` of a pane is its last
instant), so the 20-fold fan-out of sliding windows applies to pane counts,
not to posts. Windows are appended once, when the watermark passes their end.

State holds one row per key and pane inside the watermark horizon, with the ids
of its posts, so that redelivered copies count once. Every micro-batch goes
through all rows of the state; a row per post would make each batch of a long
feed slower than the one before.

Clock ticks travel through the aggregations as rows with a NULL key and no
post, so they count 0. Results are filtered on counts only, never on the key:
a predicate on a grouping key would be pushed below the aggregations and the
watermark into the tick source, and the ticks would no longer move the clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.config import SLIDE_SECONDS, WINDOW_SECONDS


def _secs(n: int) -> str:
    return f"{int(n)} seconds"


def _distinct_posts() -> Column:
    """Number of different posts in a group; copies combine inside each task before the shuffle."""
    return F.size(F.collect_set("post_id")).cast("long")


def panes(events: DataFrame, key: str, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """``pane`` (window struct), ``key``, ``n``: posts per key and pane, each once (ticks count 0)."""
    return events.groupBy(F.window("et", _secs(slide_seconds)).alias("pane"), key).agg(_distinct_posts().alias("n"))


def pane_counts(events: DataFrame, key: str = "cell_id", slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Closed panes with at least one post: ``key, window_start, window_end, activity``."""
    p = panes(events, key, slide_seconds)
    return p.where(F.col("n") > 0).select(
        key,
        F.col("pane.start").alias("window_start"),
        F.col("pane.end").alias("window_end"),
        F.col("n").cast("long").alias("activity"),
    )


def dated_pane_counts(events: DataFrame, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Closed panes with posts: ``cell_id, pane_us, first_us, n``, ``first_us`` being the first creation time."""
    p = events.groupBy(F.window("et", _secs(slide_seconds)).alias("pane"), "cell_id").agg(
        _distinct_posts().alias("n"), F.min("created").alias("first")
    )
    return p.where(F.col("n") > 0).select(
        "cell_id", F.unix_micros("pane.start").alias("pane_us"), F.unix_micros("first").alias("first_us"), "n"
    )


def sliding_counts(
    events: DataFrame,
    key: str = "cell_id",
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """Closed sliding windows with at least one post: ``key, window_end, activity``."""
    p = panes(events, key, slide_seconds)
    w = F.window(F.window_time("pane"), _secs(window_seconds), _secs(slide_seconds))
    s = p.groupBy(w.alias("w"), key).agg(F.sum("n").alias("activity"))
    return s.where(F.col("activity") > 0).select(
        key, F.col("w.end").alias("window_end"), F.col("activity").cast("long").alias("activity")
    )


def _shift(c: Column, seconds: int) -> Column:
    return c + F.make_dt_interval(secs=F.lit(int(seconds)))


def decaying_counts(
    events: DataFrame,
    key: str = "cell_id",
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """Sliding windows with posts, plus one 0 row when a key falls silent.

    Panes are grouped into windows one slide longer than the activity window,
    ``[e - 63 s, e)``; each group yields ``a(e)`` (panes in the last 60 s) and
    ``a(e - 3 s)`` (panes before the last one). A row is emitted when ``a(e) >
    0`` or when ``a(e) = 0`` right after ``a(e - 3 s) > 0``, as soon as the
    watermark closes ``e``, with no further input needed from that key.
    """
    p = panes(events, key, slide_seconds)
    w = F.window(F.window_time("pane"), _secs(window_seconds + slide_seconds), _secs(slide_seconds))
    current = F.when(F.col("pane.start") >= _shift(w.start, slide_seconds), F.col("n")).otherwise(0)
    previous = F.when(F.col("pane.end") <= _shift(w.end, -slide_seconds), F.col("n")).otherwise(0)
    s = p.groupBy(w.alias("w"), key).agg(F.sum(current).alias("a"), F.sum(previous).alias("prev"))
    return s.where((F.col("a") > 0) | (F.col("prev") > 0)).select(
        key, F.col("w.end").alias("window_end"), F.col("a").cast("long").alias("activity")
    )
