"""Streaming inputs: the post feeds and an event-time clock.

A *tick* is a heartbeat row (``ts`` only) on a separate clock source. Ticks
advance a stream's watermark without carrying posts, so windows close and
silent cells report 0 even when the feed goes quiet; a tick some time after the
last post ends a bounded replay and closes every window that holds posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import CELL_DEG, LATE_LIMIT_SECONDS
from gridpulse.functions.grid import cell_id, is_valid_point
from gridpulse.sources.posts import within_late_limit
from gridpulse.sources.schemas import GEO_LINES, GEO_POSTS, TICKS
from gridpulse.sources.tables import read_stream

# A tick this long after the last post, beyond the stream's wait, closes all of its windows.
CLOSING_SECONDS = 300


def post_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw post feed (``geo_posts`` schema) as a stream."""
    return read_stream(spark, path, GEO_POSTS, max_files_per_trigger)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text-coordinate feed (``geo_lines`` schema) as a stream."""
    return read_stream(spark, path, GEO_LINES, max_files_per_trigger)


def tick_stream(spark: SparkSession, path: str) -> DataFrame:
    return read_stream(spark, path, TICKS)


def wall_clock_ticks(spark: SparkSession, ticks_per_second: int = 1) -> DataFrame:
    """Heartbeats at the wall-clock time, from Spark's built-in rate source.

    For a live feed whose creation times track the clock: the watermark keeps
    moving when the feed is idle, so windows close and silent cells fall to 0
    on time. Not for replays of history, whose event times lie in the past.
    """
    rate = spark.readStream.format("rate").option("rowsPerSecond", int(ticks_per_second)).load()
    return rate.select(F.col("timestamp").alias("ts"))


def create_clock(spark: SparkSession, path: str) -> None:
    """Create an empty clock source folder (works on any file system Spark writes to)."""
    spark.createDataFrame([], TICKS).write.mode("errorifexists").parquet(path)


def add_closing_tick(spark: SparkSession, clock: str, events: DataFrame, wait_seconds: int) -> None:
    """Append the tick that closes every window of ``events`` (a batch read, event time ``et``) to a clock source.

    It lies just past the last event, so posts created later still count in the next run.
    """
    last = events.agg(F.max("et").alias("ts")).where("ts is not null")
    after = F.make_dt_interval(secs=F.lit(int(wait_seconds) + CLOSING_SECONDS))
    last.select((F.col("ts") + after).alias("ts")).write.mode("append").parquet(clock)


def counted_posts(
    raw: DataFrame,
    cell_deg: int = CELL_DEG,
    late_limit_seconds: int = LATE_LIMIT_SECONDS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Posts a live map counts: valid position and received within the late limit.

    Columns: ``post_id, et`` (event time = creation time), ``cell_id`` and the
    extra ``keep`` columns (``lat``/``lon`` are the flattened position).
    """
    lat, lon = F.col("geo.lat"), F.col("geo.lon")
    ok = is_valid_point(lat, lon) & within_late_limit(late_limit_seconds)
    extra = {"lat": lat.alias("lat"), "lon": lon.alias("lon")}
    return raw.where(ok).select(
        "post_id",
        F.col("created_at").alias("et"),
        cell_id(lat, lon, cell_deg).alias("cell_id"),
        *[extra.get(c, F.col(c)) for c in keep],
    )


def with_clock(events: DataFrame, ticks: DataFrame | None) -> DataFrame:
    """Union the events with clock ticks (``post_id`` NULL, other columns NULL)."""
    if ticks is None:
        return events
    fill = [
        (F.col("ts").alias("et") if f.name == "et" else F.lit(None).cast(f.dataType).alias(f.name))
        for f in events.schema.fields
    ]
    return events.unionByName(ticks.select(*fill))


def on_time(events: DataFrame, delay_seconds: int) -> DataFrame:
    """The events under a watermark on ``et`` that waits ``delay_seconds`` for those out of order."""
    return events.withWatermark("et", f"{int(delay_seconds)} seconds")


def distinct_per_pane(
    events: DataFrame,
    keys: list[str],
    delay_seconds: int,
    pane_seconds: int = 3,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per post, key and pane, under a watermark on ``et``.

    The redelivered copies of a post fall in the same pane, so grouping by
    ``(pane, keys, post_id)`` counts each post once. Unlike a streaming
    ``dropDuplicates``, the aggregation combines copies inside each task
    before the shuffle, so a post redelivered many times never loads one task.
    Output rows carry ``et`` = the pane's last instant (an event-time column
    later windows can use), ``keys``, ``post_id`` and the ``carry`` columns.
    """
    grouped = on_time(events, delay_seconds).groupBy(F.window("et", f"{int(pane_seconds)} seconds").alias("_pane"), *keys, "post_id")
    aggs = [F.first(c).alias(c) for c in carry] or [F.count(F.lit(1)).alias("_copies")]
    return grouped.agg(*aggs).select(F.window_time("_pane").alias("et"), *keys, "post_id", *carry)


def first_seen_per_post(events: DataFrame, delay_seconds: int, pane_seconds: int = 3) -> DataFrame:
    """Per pane, cell and post: ``is_new``, true in the micro-batch that first sees the post.

    Meant for ``update`` output: a post's group is emitted when it appears and
    again when a later copy arrives. The earliest and the latest trigger time that
    saw it are the same only the first time, also if the clock is set back in
    between. Copies combine inside each task before the shuffle, so a post
    redelivered many times never loads one task. Clock ticks appear with a NULL
    cell and post.
    """
    wm = on_time(events, delay_seconds).withColumn("_seen", F.current_timestamp())
    return wm.groupBy(F.window("et", f"{int(pane_seconds)} seconds").alias("pane"), "cell_id", "post_id").agg(
        (F.min("_seen") == F.max("_seen")).alias("is_new")
    )
