"""Named streaming jobs: read a feed as a stream, keep state, write tables.

Each job reads its feed with a declared schema from ``tables_dir`` (or from
``source``, a folder the feed drops files into), keeps its checkpoint and
outputs under ``out_dir`` (default: a fresh run folder under the session's
checkpoint folder) and returns the output table as read back.

A job run consumes what the feed holds now. When ``close=True`` (default) it
then adds a tick just past the last post to its clock source and resumes from its
checkpoint, so every open window is closed and written: the result is the
final answer for the feed as it stands, and later posts count in the next run.
With ``close=False`` the job stops with windows still open and resumes on the next run.

Windowed jobs wait ``wait_seconds`` of event time for posts that arrive out of order. A
post that comes later still makes the run and all later ones on its folder fail; none is dropped without a word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridpulse.config import CELL_DEG, LATE_LIMIT_SECONDS, SLIDE_SECONDS, VIEWPORT_HEIGHT, VIEWPORT_WIDTH
from gridpulse.functions.grid import cell_id, is_valid_point
from gridpulse.functions.projection import mercator_x, mercator_y
from gridpulse.functions.text import is_no_location
from gridpulse.operators.alerts import activity_alerts
from gridpulse.operators.boxes import box_buckets, inside, point_bucket
from gridpulse.operators.hotspot_tracks import track_hotspots
from gridpulse.operators.travel import MAX_KMH, MIN_KM
from gridpulse.operators.words import stop_word_set
from gridpulse.plans.ingest_jobs import flat_posts
from gridpulse.sources.lines import parse_coordinates
from gridpulse.sources.posts import reject_reason, within_late_limit
from gridpulse.sources.tables import read_stream, read_table, table_path
from gridpulse.sources.update_log import latest_per_cell
from gridpulse.streaming import activity as stream_activity
from gridpulse.streaming import feeds, live_map, notices, purge, sessions, totals
from gridpulse.streaming.runner import run_available
from gridpulse.streaming.travel import TravelSink
from gridpulse.streaming.words import RankingSink, window_word_counts
from gridpulse.sources.schemas import GEO_POSTS, POST_DELETES, TICKS
from gridpulse.workspace import new_run_dir, table_exists


# Event time that windowed jobs wait for posts that arrive out of order.
WAIT_SECONDS = 86_400

HOTSPOTS = "window_end TIMESTAMP, cell_id INT, activity BIGINT, born_at TIMESTAMP, born_cell INT"


def _root(spark, out_dir, job):
    return (out_dir or new_run_dir(spark, job)).rstrip("/")


def _posts(spark, tables_dir, source, max_files):
    return feeds.post_stream(spark, source or table_path(tables_dir, "geo_posts"), max_files)


def _file_sink(df: DataFrame, root: str, mode: str = "append") -> DataStreamWriter:
    return (
        df.writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode(mode)
    )


def replay(
    spark: SparkSession,
    root: str,
    build: Callable[[DataFrame], DataStreamWriter],
    feed: DataFrame,
    wait_seconds: int,
    close: bool = True,
    one_batch: bool = False,
) -> None:
    """Run the query ``build(ticks)`` over the feed, then close it with a tick past the last post of ``feed``.

    ``feed`` is a batch read of the counted posts. With ``one_batch`` (the feed is read
    whole in the first micro-batch) the tick is added up front: the watermark only moves
    after a batch, so the tick cannot overtake any post, and one run both counts and closes.
    """
    clock, late_log = f"{root}/clock", f"{root}/late"
    if not table_exists(spark, clock, TICKS):
        feeds.create_clock(spark, clock)
    if not (close and one_batch):
        run_available(build(feeds.tick_stream(spark, clock)), late_log, many_batches=not one_batch)
    if close:
        feeds.add_closing_tick(spark, clock, feed, wait_seconds)
        run_available(build(feeds.tick_stream(spark, clock)), late_log, many_batches=not one_batch)


def _counted_feed(spark, tables_dir, source, late_limit_seconds):
    """The posts that a windowed job counts, as a batch."""
    stored = spark.read.schema(GEO_POSTS).parquet(source or table_path(tables_dir, "geo_posts"))
    return feeds.counted_posts(stored, CELL_DEG, late_limit_seconds)


def post_source(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest the post feed as a stream into an append-only raw posts table.

    The feed is read with its declared schema and every delivery is appended
    once (the file sink's log makes the output exactly once across restarts).
    """
    root = _root(spark, out_dir, "post_source")
    run_available(_file_sink(_posts(spark, tables_dir, source, max_files_per_trigger), root))
    return spark.read.parquet(f"{root}/out").select(
        "post_id", "created_at", "received_at", "user_id", "geo", "text", "lang"
    )


def _windowed_job(spark, tables_dir, out_dir, job, shape, source, max_files, late_limit_seconds, close, wait_seconds,
                  cell_deg=CELL_DEG):
    root = _root(spark, out_dir, job)

    def build(ticks):
        counted = feeds.counted_posts(_posts(spark, tables_dir, source, max_files), cell_deg, late_limit_seconds)
        return _file_sink(shape(feeds.on_time(feeds.with_clock(counted, ticks), wait_seconds)), root)

    feed = _counted_feed(spark, tables_dir, source, late_limit_seconds)
    replay(spark, root, build, feed, wait_seconds, close, one_batch=max_files is None)
    return spark.read.parquet(f"{root}/out")


def sliding_activity(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    late_limit_seconds: int = LATE_LIMIT_SECONDS,
    close: bool = True,
    wait_seconds: int = WAIT_SECONDS,
) -> DataFrame:
    """Each cell's posts in the trailing 60 s, every 3 s of event time, appended once per closed window."""
    return _windowed_job(
        spark, tables_dir, out_dir, "sliding_activity", stream_activity.sliding_counts,
        source, max_files_per_trigger, late_limit_seconds, close, wait_seconds,
    )


def tumbling_counts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    late_limit_seconds: int = LATE_LIMIT_SECONDS,
    close: bool = True,
    wait_seconds: int = WAIT_SECONDS,
) -> DataFrame:
    """Each cell's posts per 3 s pane of event time, appended once per closed pane."""
    return _windowed_job(
        spark, tables_dir, out_dir, "tumbling_counts", stream_activity.pane_counts,
        source, max_files_per_trigger, late_limit_seconds, close, wait_seconds,
    )


def activity_decay(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    late_limit_seconds: int = LATE_LIMIT_SECONDS,
    close: bool = True,
    wait_seconds: int = WAIT_SECONDS,
) -> DataFrame:
    """Sliding activity plus a single 0 row when a cell falls silent."""
    return _windowed_job(
        spark, tables_dir, out_dir, "activity_decay", stream_activity.decaying_counts,
        source, max_files_per_trigger, late_limit_seconds, close, wait_seconds,
    )


def resume_activity_after_stop(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = 1,
    late_limit_seconds: int = LATE_LIMIT_SECONDS,
) -> DataFrame:
    """Sliding activity run in stages from one checkpoint: stop, resume, close, resume again.

    The first run consumes the feed and stops with windows open; the second
    resumes from the checkpoint and closes them; the third finds nothing new.
    The rows written across the runs are the output of one uninterrupted run.
    """
    root = _root(spark, out_dir, "resume_activity")
    for close in (False, True, False):
        sliding_activity(spark, tables_dir, root, source, max_files_per_trigger, late_limit_seconds, close)
    return spark.read.parquet(f"{root}/out")


def box_sliding_activity(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    late_limit_seconds: int = LATE_LIMIT_SECONDS,
    close: bool = True,
    wait_seconds: int = WAIT_SECONDS,
) -> DataFrame:
    """Each watched box's posts in the trailing 60 s, every 3 s of event time.

    The watched boxes are a static table joined to the stream on coarse cells; a
    post inside several boxes counts in each.
    """
    root = _root(spark, out_dir, "box_sliding_activity")
    boxes = read_table(spark, tables_dir, "watch_boxes").select("box_id", "west", "south", "east", "north")

    def build(ticks):
        raw = _posts(spark, tables_dir, source, max_files_per_trigger)
        counted = feeds.counted_posts(raw, CELL_DEG, late_limit_seconds, keep=("lat", "lon"))
        events = feeds.on_time(feeds.with_clock(counted, ticks), wait_seconds)
        at = point_bucket(F.col("lat"), F.col("lon"))
        near = (at[0] == F.col("bc")) & (at[1] == F.col("br"))
        cond = near & inside(F.col("lat"), F.col("lon"), F.col("west"), F.col("south"), F.col("east"), F.col("north"))
        # Ticks (and posts outside every box) keep a NULL box and count 0 in no
        # box's window; the join comes after the watermark, so nothing here can
        # keep a tick from moving the clock.
        in_boxes = events.join(box_buckets(boxes), cond, "left").select(
            F.when(F.col("box_id").isNotNull(), F.col("post_id")).alias("post_id"), "et", "box_id"
        )
        return _file_sink(stream_activity.sliding_counts(in_boxes, "box_id"), root)

    feed = _counted_feed(spark, tables_dir, source, late_limit_seconds)
    replay(spark, root, build, feed, wait_seconds, close, one_batch=max_files_per_trigger is None)
    return spark.read.parquet(f"{root}/out")


def stream_hotspot_clusters(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    late_limit_seconds: int = LATE_LIMIT_SECONDS,
    min_posts: int = 1,
    close: bool = True,
    wait_seconds: int = WAIT_SECONDS,
) -> DataFrame:
    """Connected hot spots every 3 s, each with an id that it keeps while it grows, moves, merges or splits.

    The stream appends closed windows (``out``). Their hot spots are then appended to
    ``hotspots``, going on from the ids of the last window that an earlier run has written.
    """
    root = _root(spark, out_dir, "stream_hotspot_clusters")
    windows = sliding_activity(
        spark, tables_dir, root, source, max_files_per_trigger, late_limit_seconds, close, wait_seconds
    )
    active, known = windows.where(F.col("activity") >= min_posts), None
    if table_exists(spark, f"{root}/hotspots", HOTSPOTS):
        done = spark.read.schema(HOTSPOTS).parquet(f"{root}/hotspots")
        at = F.unix_micros("window_end")
        last = done.agg(F.max(at)).first()[0]
        if last is not None:
            known = done.where(at == last)
            active = active.where(at >= last)
    found = track_hotspots(active, known)
    if known is not None:
        found = found.where(at > last)
    found.write.mode("append").parquet(f"{root}/hotspots")
    return spark.read.schema(HOTSPOTS).parquet(f"{root}/hotspots")


def cell_activity_anomalies(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    late_limit_seconds: int = LATE_LIMIT_SECONDS,
    factor: float = 2,
    min_posts: int = 5,
    close: bool = True,
    wait_seconds: int = WAIT_SECONDS,
) -> DataFrame:
    """Alerts on cells busier in the trailing minute than ``factor`` times their average over the hour before.

    The stream appends closed panes (``out``). Alerts for windows that are closed are then
    appended to ``alerts``, each once.
    """
    root = _root(spark, out_dir, "cell_activity_anomalies")

    def build(ticks):
        counted = feeds.counted_posts(_posts(spark, tables_dir, source, max_files_per_trigger), CELL_DEG, late_limit_seconds)
        dated = feeds.with_clock(counted.withColumn("created", F.col("et")), ticks)
        return _file_sink(stream_activity.dated_pane_counts(feeds.on_time(dated, wait_seconds)), root)

    feed = _counted_feed(spark, tables_dir, source, late_limit_seconds)
    replay(spark, root, build, feed, wait_seconds, close, one_batch=max_files_per_trigger is None)
    panes = spark.read.parquet(f"{root}/out")
    alerts = activity_alerts(panes, factor, min_posts)
    if not close:
        # Panes are appended in the order in which they close.
        closed = panes.select(F.timestamp_micros(F.max("pane_us") + SLIDE_SECONDS * 1_000_000)).scalar()
        alerts = alerts.where(F.col("window_end") <= closed)
    if table_exists(spark, f"{root}/alerts", alerts.schema):
        known = spark.read.schema(alerts.schema).parquet(f"{root}/alerts").select("cell_id", "window_end")
        alerts = alerts.join(known, ["cell_id", "window_end"], "left_anti")
    alerts.write.mode("append").parquet(f"{root}/alerts")
    return spark.read.schema(alerts.schema).parquet(f"{root}/alerts")


def windowed_top_words(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    late_limit_seconds: int = LATE_LIMIT_SECONDS,
    k: int = 3,
    close: bool = True,
    wait_seconds: int = WAIT_SECONDS,
) -> DataFrame:
    """Top ``k`` words per cell and one-minute window, appended once per closed window."""
    root = _root(spark, out_dir, "windowed_top_words")
    stops = stop_word_set(read_table(spark, tables_dir, "stop_words"))

    def build(ticks):
        raw = _posts(spark, tables_dir, source, max_files_per_trigger)
        counted = feeds.counted_posts(raw, CELL_DEG, late_limit_seconds, keep=("text",))
        events = feeds.distinct_per_pane(
            feeds.with_clock(counted, ticks), ["cell_id"], wait_seconds, pane_seconds=60, carry=("text",)
        )
        counts = window_word_counts(events, stops)
        return (
            counts.writeStream.foreachBatch(RankingSink(f"{root}/out", k))
            .option("checkpointLocation", f"{root}/checkpoint")
            .outputMode("append")
        )

    feed = _counted_feed(spark, tables_dir, source, late_limit_seconds)
    replay(spark, root, build, feed, wait_seconds, close, one_batch=max_files_per_trigger is None)
    out = spark.read.parquet(f"{root}/out")
    return out.select("cell_id", "window_start", "word", "n", "rank")


def deduplicate_posts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each post once to a clean posts table, dropping redelivered copies.

    A post is new if the table does not hold it yet, so copies are dropped however
    far apart they arrive, across restarts too.
    """
    root = _root(spark, out_dir, "deduplicate_posts")
    raw = _posts(spark, tables_dir, source, max_files_per_trigger)
    run_available(
        raw.writeStream.foreachBatch(totals.CleanPostsSink(root)).option("checkpointLocation", f"{root}/checkpoint")
    )
    return spark.read.schema(GEO_POSTS).parquet(f"{root}/out").select(*GEO_POSTS.fieldNames())


def impossible_travel_alerts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    late_limit_seconds: int = LATE_LIMIT_SECONDS,
    close: bool = True,
    wait_seconds: int = WAIT_SECONDS,
    max_kmh: float = MAX_KMH,
    min_km: float = MIN_KM,
) -> DataFrame:
    """Alert once on each jump between an author's consecutive posts that is too fast for anyone to have travelled."""
    root = _root(spark, out_dir, "impossible_travel_alerts")
    columns = ("created_at", "lat", "lon")

    def build(ticks):
        raw = _posts(spark, tables_dir, source, max_files_per_trigger)
        counted = feeds.counted_posts(raw, CELL_DEG, late_limit_seconds, ("user_id", *columns)).drop("cell_id")
        posts = feeds.distinct_per_pane(feeds.with_clock(counted, ticks), ["user_id"], wait_seconds, carry=columns)
        return (
            posts.writeStream.foreachBatch(TravelSink(root, max_kmh, min_km))
            .option("checkpointLocation", f"{root}/checkpoint")
            .outputMode("append")
        )

    feed = _counted_feed(spark, tables_dir, source, late_limit_seconds)
    replay(spark, root, build, feed, wait_seconds, close, one_batch=max_files_per_trigger is None)
    return spark.read.parquet(f"{root}/out").drop("batch")


def delete_latency(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    notice_source: str | None = None,
    max_files_per_trigger: int | None = None,
    max_wait_seconds: int = 86_400,
    close: bool = True,
    wait_seconds: int = WAIT_SECONDS,
) -> DataFrame:
    """How long each post stood before its delete notice came, if one did; each post is appended once.

    Posts and notices (``post_deletes``, or the folder ``notice_source``) are both read as streams. ``close`` ends the
    wait for notices still to come, so leave it off for all but the last run over a feed that goes on.
    """
    root = _root(spark, out_dir, "delete_latency")
    notice_path = notice_source or table_path(tables_dir, "post_deletes")

    def build(ticks):
        posts = _posts(spark, tables_dir, source, max_files_per_trigger).select("post_id", "received_at")
        deletes = read_stream(spark, notice_path, POST_DELETES, max_files_per_trigger)
        return _file_sink(notices.delete_latency(posts, deletes, ticks, max_wait_seconds, wait_seconds), root)

    received = spark.read.schema(GEO_POSTS).parquet(source or table_path(tables_dir, "geo_posts")).select(F.col("received_at").alias("et"))
    deleted = spark.read.schema(POST_DELETES).parquet(notice_path).select(F.col("deleted_at").alias("et"))
    one_batch = max_files_per_trigger is None
    replay(spark, root, build, received.unionAll(deleted), wait_seconds + max_wait_seconds, close, one_batch)
    return spark.read.parquet(f"{root}/out")


def author_sessions(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    late_limit_seconds: int = LATE_LIMIT_SECONDS,
    gap_seconds: int = 300,
    close: bool = True,
    wait_seconds: int = WAIT_SECONDS,
) -> DataFrame:
    """Each author's posts grouped into sessions with more than ``gap_seconds`` of silence between them.

    Posts without a position count too, but add no cell.
    """
    root = _root(spark, out_dir, "author_sessions")
    lat, lon = F.col("geo.lat"), F.col("geo.lon")

    def counted(raw):
        cell = F.when(is_valid_point(lat, lon), cell_id(lat, lon))
        return raw.where(within_late_limit(late_limit_seconds)).select("post_id", F.col("created_at").alias("et"), "user_id", cell.alias("cell_id"))

    def build(ticks):
        events = feeds.with_clock(counted(_posts(spark, tables_dir, source, max_files_per_trigger)), ticks)
        return _file_sink(sessions.author_sessions(events, gap_seconds, wait_seconds), root)

    feed = counted(spark.read.schema(GEO_POSTS).parquet(source or table_path(tables_dir, "geo_posts")))
    replay(spark, root, build, feed, wait_seconds + gap_seconds, close, one_batch=max_files_per_trigger is None)
    return spark.read.parquet(f"{root}/out")


def purge_deleted_posts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    notices: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep a clean posts table from which posts named by a delete notice are removed for good.

    Posts and notices (``post_deletes``, or the folder ``notices``) are both read as streams. A
    notice counts for copies of the post that come later too, also after a restart.
    """
    root = _root(spark, out_dir, "purge_deleted_posts")
    posts = flat_posts(_posts(spark, tables_dir, source, max_files_per_trigger)).withColumn("deleted", F.lit(False))
    deletes = read_stream(spark, notices or table_path(tables_dir, "post_deletes"), POST_DELETES, max_files_per_trigger)
    rows = posts.unionByName(deletes.select("post_id", F.lit(True).alias("deleted")), allowMissingColumns=True)
    sink = purge.PurgeSink(root)
    run_available(rows.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint"))
    sink.remove_replaced()
    return purge.stored_posts(spark, root).drop("day")


def stream_cell_totals(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """All-time accepted posts per cell, however late, kept in a table updated per micro-batch.

    The per-cell totals (``totals/batch=N``) and the changed cells
    (``updates/batch=N``) are written per batch; a post counts in the batch
    that first saw it, so copies count once, across restarts too.
    """
    root = _root(spark, out_dir, "stream_cell_totals")
    raw = _posts(spark, tables_dir, source, max_files_per_trigger)
    located = raw.where(is_valid_point(F.col("geo.lat"), F.col("geo.lon"))).select(
        "post_id", "created_at", cell_id(F.col("geo.lat"), F.col("geo.lon")).alias("cell_id")
    )
    run_available(
        located.writeStream.foreachBatch(totals.TotalsSink(root)).option("checkpointLocation", f"{root}/checkpoint")
    )
    log = spark.read.parquet(f"{root}/updates").drop("batch")
    return latest_per_cell(log).select("cell_id", "center_lat", "center_lon", "activity")


def stream_recent_points(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    width: int = VIEWPORT_WIDTH,
    height: int = VIEWPORT_HEIGHT,
) -> DataFrame:
    """Every located post projected to pixels as it arrives (stateless, copies pass)."""
    root = _root(spark, out_dir, "stream_recent_points")
    raw = _posts(spark, tables_dir, source, max_files_per_trigger)
    lat, lon = F.col("geo.lat"), F.col("geo.lon")
    dots = raw.where(is_valid_point(lat, lon)).select(
        "post_id",
        F.col("created_at").alias("ts"),
        lat.alias("lat"),
        lon.alias("lon"),
        mercator_x(lon, width).alias("x"),
        mercator_y(lat, height).alias("y"),
    )
    run_available(_file_sink(dots, root))
    return spark.read.parquet(f"{root}/out")


def _map_reject_reason(late_limit_seconds):
    """Why the live map does not count a row, apart from duplicates."""
    return F.coalesce(reject_reason(), F.when(~within_late_limit(late_limit_seconds), F.lit("too_late")))


def _rejects_writer(raw: DataFrame, root: str, late_limit_seconds: int) -> DataStreamWriter:
    rows = raw.select("post_id", "created_at", "received_at", _map_reject_reason(late_limit_seconds).alias("reason"))
    return rows.writeStream.foreachBatch(totals.RejectsSink(root)).option("checkpointLocation", f"{root}/checkpoint")


def live_map_rejects(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    late_limit_seconds: int = LATE_LIMIT_SECONDS,
) -> DataFrame:
    """Every feed row that the live map does not count, with the reason; duplicates included."""
    root = _root(spark, out_dir, "live_map_rejects")
    run_available(_rejects_writer(_posts(spark, tables_dir, source, max_files_per_trigger), root, late_limit_seconds))
    return spark.read.schema("post_id BIGINT, received_at TIMESTAMP, reason STRING").parquet(f"{root}/rejects").drop("batch")


def start_live_map_rejects(
    spark: SparkSession,
    source: str,
    out_dir: str,
    trigger_seconds: int = 3,
    late_limit_seconds: int = LATE_LIMIT_SECONDS,
    max_files_per_trigger: int | None = None,
):
    """The part of the live map job that sets rows aside: start it beside ``start_live_map``, on the same feed.

    It returns the running ``StreamingQuery`` and writes to ``out_dir/set_aside/rejects``.
    """
    raw = feeds.post_stream(spark, source, max_files_per_trigger)
    writer = _rejects_writer(raw, f"{out_dir.rstrip('/')}/set_aside", late_limit_seconds)
    return writer.trigger(processingTime=f"{int(trigger_seconds)} seconds").start()


def _live_map(spark, root, events, rejects, cell_deg=CELL_DEG):
    query = (
        events.writeStream.foreachBatch(live_map.LiveMapSink(f"{root}/map", cell_deg))
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("update")
    )
    run_available(query)
    run_available(_file_sink(rejects, f"{root}/rejects"))
    return live_map.read_snapshot(spark, f"{root}/map")


def stream_activity_snapshot(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    late_limit_seconds: int = LATE_LIMIT_SECONDS,
) -> DataFrame:
    """The live map job over the post feed; returns the snapshot table (every cell).

    Also writes the update log (``map/updates``) and the rows set aside
    (``rejects``: no location, not a number, out of range, clock skew, too late).
    """
    root = _root(spark, out_dir, "live_map")
    raw = _posts(spark, tables_dir, source, max_files_per_trigger)
    counted = feeds.counted_posts(raw, CELL_DEG, late_limit_seconds)
    events = feeds.first_seen_per_post(counted, late_limit_seconds)
    rejects = _posts(spark, tables_dir, source, max_files_per_trigger).select(
        "post_id", "received_at", _map_reject_reason(late_limit_seconds).alias("reason")
    ).where(F.col("reason").isNotNull())
    return _live_map(spark, root, events, rejects)


def stream_text_activity_snapshot(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    delay_seconds: int = LATE_LIMIT_SECONDS,
) -> DataFrame:
    """The live map job over the text-coordinate feed (time = arrival); returns the snapshot.

    Lines whose location is neither the no-location sentinel nor ``"lat,lon"``
    numbers are written with their post id to ``rejects``.
    """
    root = _root(spark, out_dir, "text_live_map")
    path = source or table_path(tables_dir, "geo_lines")
    lines = parse_coordinates(feeds.line_stream(spark, path, max_files_per_trigger))
    ok = is_valid_point(F.col("lat"), F.col("lon"))
    counted = lines.where(ok).select(
        "post_id", F.col("received_at").alias("et"), cell_id(F.col("lat"), F.col("lon")).alias("cell_id")
    )
    events = feeds.first_seen_per_post(counted, delay_seconds)
    bad = F.col("lat").isNull() & ~F.coalesce(is_no_location(F.col("location")), F.lit(False))
    rejects = parse_coordinates(feeds.line_stream(spark, path, max_files_per_trigger)).where(bad).select(
        "post_id", "received_at", "location"
    )
    return _live_map(spark, root, events, rejects)


def start_live_map(
    spark: SparkSession,
    source: str,
    out_dir: str,
    trigger_seconds: int = 3,
    late_limit_seconds: int = LATE_LIMIT_SECONDS,
    max_files_per_trigger: int | None = None,
    wall_clock: bool = True,
    keep_batches: int = 20,
):
    """Start the live map job on a feed folder and return the running ``StreamingQuery``.

    Every ``trigger_seconds`` the job counts new posts into panes, appends the
    changed cells to ``out_dir/map/updates`` and adds a version to ``out_dir/map/snapshot``.
    With ``wall_clock`` a heartbeat from Spark's rate source joins the stream:
    the watermark and the map time follow the clock while the feed is idle, so
    silent cells fall to 0 on time (for live feeds, not for replays of history).
    The folders of all but the last ``keep_batches`` batches of this run are removed.
    Stop it with ``query.stop()``; a restart resumes from ``out_dir/checkpoint``.
    """
    root = out_dir.rstrip("/")
    raw = feeds.post_stream(spark, source, max_files_per_trigger)
    counted = feeds.counted_posts(raw, CELL_DEG, late_limit_seconds)
    ticks = feeds.wall_clock_ticks(spark) if wall_clock else None
    events = feeds.first_seen_per_post(feeds.with_clock(counted, ticks), late_limit_seconds)
    sink = live_map.LiveMapSink(f"{root}/map", CELL_DEG, clock_moves_map=wall_clock, keep_batches=keep_batches)
    return (
        events.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("update")
        .trigger(processingTime=f"{int(trigger_seconds)} seconds")
        .start()
    )
