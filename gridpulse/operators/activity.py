"""Windowed activity over accepted posts, in batch.

Windows are ``[e - 60 s, e)`` on creation time for every ``e`` that is a
multiple of 3 s since the Unix epoch. Posts are first counted per cell and
3 s pane (a hash aggregate with map-side combining), and windows are sums of
20 consecutive panes: the 20-fold fan-out of sliding windows is applied to
pane counts, whose number is bounded by cells x time, never to raw posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import CELL_DEG, SLIDE_SECONDS, WINDOW_SECONDS
from gridpulse.functions.grid import cell_id, center_lat_of, center_lon_of, grid_shape
from gridpulse.functions.time import MICROS, epoch_micros
from gridpulse.operators.cells import attach_centers


def _ts(value):
    return value if hasattr(value, "_jc") else F.lit(value).cast("timestamp")


def _panes_per_window(window_seconds: int, slide_seconds: int) -> int:
    if window_seconds % slide_seconds:
        raise ValueError("the window must be a whole number of slides")
    return window_seconds // slide_seconds


def keyed(posts: DataFrame, cell_deg: int = CELL_DEG) -> DataFrame:
    """``cell_id, us`` (creation time in epoch microseconds) of accepted posts."""
    return posts.select(
        cell_id(F.col("lat"), F.col("lon"), cell_deg).alias("cell_id"),
        epoch_micros(F.col("created_at")).alias("us"),
    )


def pane_counts(posts: DataFrame, cell_deg: int = CELL_DEG, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Posts per cell and pane: ``cell_id, pane_us`` (pane start, epoch us), ``n``."""
    step = slide_seconds * MICROS
    k = keyed(posts, cell_deg)
    return k.groupBy("cell_id", (F.col("us") - F.pmod("us", F.lit(step))).alias("pane_us")).agg(
        F.count(F.lit(1)).alias("n")
    )


def sliding_counts(
    posts: DataFrame,
    cell_deg: int = CELL_DEG,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """``cell_id, end_us, activity`` for every window holding at least one post."""
    m = _panes_per_window(window_seconds, slide_seconds)
    step = slide_seconds * MICROS
    panes = pane_counts(posts, cell_deg, slide_seconds)
    spread = panes.select("cell_id", "pane_us", "n", F.explode(F.sequence(F.lit(1), F.lit(m))).alias("k"))
    spread = spread.select("cell_id", (F.col("pane_us") + F.col("k") * step).alias("end_us"), "n")
    return spread.groupBy("cell_id", "end_us").agg(F.sum("n").cast("long").alias("activity"))


def sliding_activity(posts: DataFrame, cell_deg: int = CELL_DEG, **kw) -> DataFrame:
    """``cell_id, window_end, activity`` for every non-empty window."""
    s = sliding_counts(posts, cell_deg, **kw)
    return s.select("cell_id", F.timestamp_micros("end_us").alias("window_end"), "activity")


def window_changes(
    posts: DataFrame,
    cell_deg: int = CELL_DEG,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """``cell_id, end_us, activity, previous`` at every window end where a cell's
    activity may differ from the window before (including the drop to 0).

    Each pane is spread over ``m + 1`` ends: the ``m`` windows holding it and
    the end right after the last, where it has just left the window. So every
    group carries both ``a(c, e)`` and ``a(c, e - slide)``.
    """
    m = _panes_per_window(window_seconds, slide_seconds)
    step = slide_seconds * MICROS
    panes = pane_counts(posts, cell_deg, slide_seconds)
    spread = panes.select(
        "cell_id", "n", F.explode(F.sequence(F.lit(1), F.lit(m + 1))).alias("k"), "pane_us"
    ).select("cell_id", "n", "k", (F.col("pane_us") + F.col("k") * step).alias("end_us"))
    return spread.groupBy("cell_id", "end_us").agg(
        F.sum(F.when(F.col("k") <= m, F.col("n")).otherwise(0)).cast("long").alias("activity"),
        F.sum(F.when(F.col("k") >= 2, F.col("n")).otherwise(0)).cast("long").alias("previous"),
    )


def replay_history(posts: DataFrame, cell_deg: int = CELL_DEG, **kw) -> DataFrame:
    """Update-log rows for every change of a cell's windowed activity.

    ``batch_time, cell_id, center_lat, center_lon, activity``; a 0 marks the
    cell falling silent. Read in time order they reproduce the full history.
    """
    ch = window_changes(posts, cell_deg, **kw).where(F.col("activity") != F.col("previous"))
    cid = F.col("cell_id")
    return ch.select(
        F.timestamp_micros("end_us").alias("batch_time"),
        "cell_id",
        center_lat_of(cid, cell_deg).alias("center_lat"),
        center_lon_of(cid, cell_deg).alias("center_lon"),
        "activity",
    )


def decay_rows(posts: DataFrame, cell_deg: int = CELL_DEG, **kw) -> DataFrame:
    """Sliding activity plus one 0 row right after each run of non-empty windows."""
    ch = window_changes(posts, cell_deg, **kw)
    keep = (F.col("activity") > 0) | (F.col("previous") > 0)
    return ch.where(keep).select("cell_id", F.timestamp_micros("end_us").alias("window_end"), "activity")


def global_series(posts: DataFrame, cell_deg: int = CELL_DEG, **kw) -> DataFrame:
    """Per window end: total posts, active cells and the busiest cell's activity."""
    s = sliding_counts(posts, cell_deg, **kw)
    return s.groupBy("end_us").agg(
        F.sum("activity").cast("long").alias("total"),
        F.count(F.lit(1)).alias("active_cells"),
        F.max("activity").alias("peak"),
    ).select(F.timestamp_micros("end_us").alias("window_end"), "total", "active_cells", "peak")


def dense_ticks(
    posts: DataFrame,
    spark,
    from_time,
    to_time,
    cell_deg: int = CELL_DEG,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """Every cell's activity at every tick ``e`` with ``from_time < e <= to_time``, zeros included.

    The dense frame (cells x ticks) is generated from one range, not joined;
    only posts that reach into the range are read and counted.
    """
    step = slide_seconds * MICROS
    lo_us, hi_us = (
        spark.range(1)
        .select(epoch_micros(_ts(from_time)).alias("lo"), epoch_micros(_ts(to_time)).alias("hi"))
        .first()
    )
    first_tick = lo_us - (lo_us % step) + step
    last_tick = hi_us - (hi_us % step)
    n_ticks = max(0, (last_tick - first_tick) // step + 1)
    n_cols, n_rows = grid_shape(cell_deg)
    n_cells = n_cols * n_rows
    frame = spark.range(n_cells * n_ticks).select(
        (F.col("id") % n_cells).cast("int").alias("cell_id"),
        (F.lit(first_tick) + F.floor(F.col("id") / n_cells) * step).alias("end_us"),
    )
    reach = posts.where(
        (F.col("created_at") >= F.timestamp_micros(F.lit(first_tick - window_seconds * MICROS)))
        & (F.col("created_at") < F.timestamp_micros(F.lit(last_tick)))
    )
    counts = sliding_counts(reach, cell_deg, window_seconds, slide_seconds).where(
        F.col("end_us").between(first_tick, last_tick)
    )
    dense = frame.join(counts, ["cell_id", "end_us"], "left")
    cid = F.col("cell_id")
    return dense.select(
        "cell_id",
        F.timestamp_micros("end_us").alias("window_end"),
        center_lat_of(cid, cell_deg).alias("center_lat"),
        center_lon_of(cid, cell_deg).alias("center_lon"),
        F.coalesce("activity", F.lit(0)).cast("long").alias("activity"),
    )


def live_snapshot(posts: DataFrame, as_of, cell_deg: int = CELL_DEG, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per cell, accepted posts created in ``[as_of - window, as_of)``.

    The time predicate reaches the Parquet scan as a pushed filter.
    """
    t = _ts(as_of)
    start = F.timestamp_micros(epoch_micros(t) - window_seconds * MICROS)
    recent = posts.where((F.col("created_at") >= start) & (F.col("created_at") < t))
    counts = recent.groupBy(cell_id(F.col("lat"), F.col("lon"), cell_deg).alias("cell_id")).agg(
        F.count(F.lit(1)).alias("activity")
    )
    return attach_centers(counts, cell_deg).select("cell_id", "center_lat", "center_lon", "activity")


def top_cells(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest cells ranked by activity, ties by cell id.

    ``orderBy(...).limit(k)`` plans as a distributed top-k; only ``k`` rows
    reach the final ranking.
    """
    top = snapshot.where(F.col("activity") > 0).orderBy(F.desc("activity"), F.asc("cell_id")).limit(int(k))
    # The ranking window sees only the k rows the limit kept.
    rank = F.row_number().over(Window.orderBy(F.desc("activity"), F.asc("cell_id")))
    return top.select(rank.cast("int").alias("rank"), "cell_id", "center_lat", "center_lon", "activity")


def trailing_activity(
    posts: DataFrame,
    cell_deg: int = CELL_DEG,
    window_seconds: int = WINDOW_SECONDS,
    bucket_seconds: int = 300,
) -> DataFrame:
    """For each post, its cell's posts created in the closed range ``[ts - 60 s, ts]``.

    Posts are counted per (cell, exact time) first, so a busy cell costs one
    row per distinct time. The range frame runs per cell and ``bucket_seconds``;
    each bucket also receives the last minute of the one before as context rows,
    so no partition holds more than that stretch of one cell.
    """
    w_us = window_seconds * MICROS
    b_us = bucket_seconds * MICROS
    if w_us > b_us:
        raise ValueError("bucket_seconds must be at least the window")
    k_posts = posts.select(
        "post_id",
        cell_id(F.col("lat"), F.col("lon"), cell_deg).alias("cell_id"),
        F.col("created_at").alias("ts"),
        epoch_micros(F.col("created_at")).alias("us"),
    )
    per_time = k_posts.groupBy("cell_id", "us").agg(F.count(F.lit(1)).alias("n"))
    bucket = F.floor(F.col("us") / b_us)
    homes = F.array(
        F.struct(bucket.alias("b"), F.lit(True).alias("own")),
        F.struct((bucket + 1).alias("b"), F.lit(False).alias("own")),
    )
    near_end = (F.col("us") - bucket * b_us) >= (b_us - w_us)
    placed = per_time.select(
        "cell_id", "us", "n", F.explode(F.slice(homes, 1, F.when(near_end, 2).otherwise(1))).alias("h")
    )
    frame = Window.partitionBy("cell_id", "h.b").orderBy("us").rangeBetween(-w_us, 0)
    totals = placed.select("cell_id", "us", "h.own", F.sum("n").over(frame).alias("activity")).where("own")
    return k_posts.join(totals.drop("own"), ["cell_id", "us"]).select(
        "post_id", "cell_id", "ts", F.col("activity").cast("long").alias("activity")
    )


#: Times that one task answers, each with up to a row per grid cell.
TIMES_PER_TASK = 2_000


def activity_at_times(
    posts: DataFrame,
    times: DataFrame,
    key: str,
    time_col: str,
    cell_deg: int = CELL_DEG,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """``key, carry, cell_id, activity, peak``: posts per cell in ``[T - window, T)`` for many times ``T``.

    ``key`` is unique and ``T`` need not be aligned; ``peak`` is the busiest cell's activity at ``T``. Within
    the slide that begins at ``b``, a cell starts with its posts in ``[b - window, b)``, gains those created
    since and loses those that turn older than the window. These changes are summed once per cell and slide, in
    the order of time, and each sum holds for all times up to the next change. So the work follows the posts
    near the times and the rows of the answer, and no time is paired with posts.
    """
    _panes_per_window(window_seconds, slide_seconds)  # the window is a whole number of slides
    step = slide_seconds * MICROS
    w_us = window_seconds * MICROS
    pane = lambda us: us - F.pmod(us, F.lit(step))
    asks = times.select(key, *carry, epoch_micros(F.col(time_col)).alias("at_us")).withColumn("b_us", pane(F.col("at_us")))
    asked = asks.select("b_us").distinct()
    reach = asked.select(F.explode(F.sequence(F.col("b_us") - w_us, F.col("b_us"), F.lit(step))).alias("pane_us")).distinct()
    near = posts.withColumn("pane_us", pane(epoch_micros(F.col("created_at")))).join(reach, "pane_us", "left_semi")
    exact = keyed(near, cell_deg).groupBy("cell_id", "us").agg(F.count(F.lit(1)).alias("n")).withColumn("pane_us", pane(F.col("us")))
    panes = exact.groupBy("cell_id", "pane_us").agg(F.sum("n").alias("n"))
    spread = panes.select("cell_id", "n", F.explode(F.sequence(F.col("pane_us") + step, F.col("pane_us") + w_us, F.lit(step))).alias("b_us"))
    held = spread.join(asked, "b_us", "left_semi").groupBy("b_us", "cell_id").agg(F.sum("n").alias("d"))
    gained = exact.select(F.col("pane_us").alias("b_us"), "cell_id", F.col("n").alias("d"), F.col("us").alias("at_us"))
    lost = exact.select((F.col("pane_us") + w_us).alias("b_us"), "cell_id", (-F.col("n")).alias("d"), (F.col("us") + w_us).alias("at_us"))
    changes = held.withColumn("at_us", F.col("b_us") - 1).unionByName(gained.unionByName(lost).join(asked, "b_us", "left_semi"))
    marks = asks.select("b_us", F.lit(None).cast("int").alias("cell_id"), F.lit(None).cast("long").alias("d"), "at_us").distinct()
    # Few bytes of changes grow into many rows, so the number of tasks follows the times and not the bytes.
    tasks = max(posts.sparkSession.sparkContext.defaultParallelism, times.count() // TIMES_PER_TASK)
    rows = changes.withColumn("ask", F.lit(0)).unionByName(marks.withColumn("ask", F.lit(1))).repartition(tasks, "b_us")
    # A post created at T itself is not seen at T, nor has one created at T - window left: times come first.
    in_order = Window.partitionBy("b_us").orderBy("at_us", F.desc("ask")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumns({"passed": F.sum("ask").over(in_order), "last": F.sum("ask").over(Window.partitionBy("b_us"))})
    sums = placed.where("ask = 0").groupBy("b_us", "cell_id", "passed", "last").agg(F.sum("d").alias("d"))
    by_cell = Window.partitionBy("b_us", "cell_id").orderBy("passed")
    held_until = sums.select(
        "b_us", "cell_id", "passed", F.sum("d").over(by_cell).alias("activity"), F.coalesce(F.lead("passed").over(by_cell), "last").alias("until")
    ).where((F.col("activity") > 0) & (F.col("until") > F.col("passed")))
    seen = held_until.select("b_us", "cell_id", "activity", F.explode(F.sequence(F.col("passed") + 1, F.col("until"))).alias("nth"))
    seen = seen.withColumn("peak", F.max("activity").over(Window.partitionBy("b_us", "nth")))
    nth = F.dense_rank().over(Window.partitionBy("b_us").orderBy("at_us")).cast("long")
    return seen.join(asks.withColumn("nth", nth), ["b_us", "nth"]).select(key, *carry, "cell_id", "activity", "peak")
