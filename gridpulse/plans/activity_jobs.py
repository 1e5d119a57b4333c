"""Named jobs over windowed activity: the map as of a time, series and replays.

Windows are ``[e - 60 s, e)`` on creation time, ``e`` a multiple of 3 s since
the Unix epoch. Jobs that take a time default to the feed's current time (the
first tick after the latest post received within the late limit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import CELL_DEG, VIEWPORT_HEIGHT, VIEWPORT_WIDTH, WINDOW_SECONDS
from gridpulse.functions.grid import center_lat_of, center_lon_of
from gridpulse.functions.projection import mercator_x, mercator_y
from gridpulse.functions.time import MICROS, epoch_micros
from gridpulse.operators import activity, clusters, heat, words
from gridpulse.plans.common import POSITION, TIMED, accepted, as_time, feed_now, raw_posts
from gridpulse.plans.sql import (
    CELLED_CTE,
    FEED_NOW_US,
    sql_center_lat,
    sql_center_lon,
    sql_mercator_x,
    sql_mercator_y,
)
from gridpulse.sources.tables import read_table
from gridpulse.workspace import new_run_dir


def _as_of(spark, tables_dir, as_of):
    return as_time(as_of) if as_of is not None else feed_now(raw_posts(spark, tables_dir))


def live_snapshot(spark: SparkSession, tables_dir: str, as_of=None, cell_deg: int = CELL_DEG) -> DataFrame:
    """Per cell, accepted posts created in the minute before ``as_of``."""
    return activity.live_snapshot(accepted(spark, tables_dir, TIMED), _as_of(spark, tables_dir, as_of), cell_deg)


LIVE_SNAPSHOT_SQL = f"""WITH {CELLED_CTE}
SELECT cell_id, {sql_center_lat('cell_id')} AS center_lat, {sql_center_lon('cell_id')} AS center_lon, count(*) AS activity
FROM celled WHERE us >= {FEED_NOW_US} - 60000000 AND us < {FEED_NOW_US}
GROUP BY cell_id"""


def top_active_cells(spark: SparkSession, tables_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The ``k`` busiest cells in the minute before ``as_of``, ranked."""
    return activity.top_cells(live_snapshot(spark, tables_dir, as_of), k)


TOP_ACTIVE_CELLS_SQL = f"""WITH {CELLED_CTE},
snap AS (SELECT cell_id, count(*) AS activity FROM celled
         WHERE us >= {FEED_NOW_US} - 60000000 AND us < {FEED_NOW_US} GROUP BY cell_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY activity DESC, cell_id) AS INTEGER) AS rank, * FROM snap)
SELECT rank, cell_id, {sql_center_lat('cell_id')} AS center_lat, {sql_center_lon('cell_id')} AS center_lon, activity
FROM ranked WHERE rank <= 10"""


def hotspot_clusters(
    spark: SparkSession, tables_dir: str, as_of=None, min_posts: int = 1, cell_deg: int = CELL_DEG
) -> DataFrame:
    """Cells active before ``as_of`` grouped into edge-connected hot spots."""
    snap = live_snapshot(spark, tables_dir, as_of, cell_deg).where(F.col("activity") >= min_posts)
    return clusters.hotspot_clusters(snap, cell_deg)


HOTSPOT_CLUSTERS_SQL = f"""WITH RECURSIVE {CELLED_CTE},
active AS (SELECT cell_id, count(*) AS activity FROM celled
           WHERE us >= {FEED_NOW_US} - 60000000 AND us < {FEED_NOW_US} GROUP BY cell_id),
edges AS (
  SELECT a.cell_id AS src, b.cell_id AS dst FROM active a JOIN active b
    ON (a.cell_id // 72 = b.cell_id // 72
        AND (abs(a.cell_id % 72 - b.cell_id % 72) = 1 OR abs(a.cell_id % 72 - b.cell_id % 72) = 71))
    OR (a.cell_id % 72 = b.cell_id % 72 AND abs(a.cell_id // 72 - b.cell_id // 72) = 1)
),
reach(src, dst) AS (
  SELECT cell_id, cell_id FROM active
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT a.cell_id, a.activity, CAST(min(r.dst) AS INTEGER) AS cluster_id
FROM active a JOIN reach r ON r.src = a.cell_id GROUP BY a.cell_id, a.activity"""


def recent_points(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    horizon_seconds: int = WINDOW_SECONDS,
    width: int = VIEWPORT_WIDTH,
    height: int = VIEWPORT_HEIGHT,
) -> DataFrame:
    """Accepted posts created in ``[as_of - horizon, as_of)`` as map dots."""
    t = _as_of(spark, tables_dir, as_of)
    start = F.timestamp_micros(epoch_micros(t) - int(horizon_seconds) * MICROS)
    p = accepted(spark, tables_dir, TIMED).where((F.col("created_at") >= start) & (F.col("created_at") < t))
    return p.select(
        "post_id",
        F.col("created_at").alias("ts"),
        "lat",
        "lon",
        mercator_x(F.col("lon"), width).alias("x"),
        mercator_y(F.col("lat"), height).alias("y"),
    )


RECENT_POINTS_SQL = f"""WITH {CELLED_CTE}
SELECT post_id, created_at AS ts, lat, lon, {sql_mercator_x('lon')} AS x, {sql_mercator_y('lat')} AS y
FROM celled WHERE us >= {FEED_NOW_US} - 60000000 AND us < {FEED_NOW_US}"""


def trailing_activity(spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG) -> DataFrame:
    """For each accepted post, its cell's posts in the closed minute ending at it."""
    return activity.trailing_activity(accepted(spark, tables_dir, TIMED), cell_deg)


TRAILING_ACTIVITY_SQL = f"""WITH {CELLED_CTE},
per_time AS (SELECT cell_id, us, count(*) AS n FROM celled GROUP BY cell_id, us),
totals AS (SELECT cell_id, us, sum(n) OVER (PARTITION BY cell_id ORDER BY us
           RANGE BETWEEN 60000000 PRECEDING AND CURRENT ROW) AS activity FROM per_time)
SELECT c.post_id, c.cell_id, c.created_at AS ts, CAST(t.activity AS BIGINT) AS activity
FROM celled c JOIN totals t USING (cell_id, us)"""


def _sliding_sql(select: str) -> str:
    return f"""WITH {CELLED_CTE},
panes AS (SELECT cell_id, us - (us % 3000000 + 3000000) % 3000000 AS pane_us, count(*) AS n
          FROM celled GROUP BY ALL),
spread AS (SELECT cell_id, pane_us + k * 3000000 AS end_us, k, n FROM panes, range(1, 22) r(k)),
win AS (SELECT cell_id, end_us,
          sum(CASE WHEN k <= 20 THEN n ELSE 0 END) AS activity,
          sum(CASE WHEN k >= 2 THEN n ELSE 0 END) AS previous
        FROM spread GROUP BY ALL)
{select}"""


def global_activity_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick: total posts in the trailing minute, active cells and the busiest cell."""
    return activity.global_series(accepted(spark, tables_dir, TIMED))


GLOBAL_ACTIVITY_SERIES_SQL = _sliding_sql(
    """SELECT to_timestamp(end_us // 1000000) AS window_end, CAST(sum(activity) AS BIGINT) AS total,
  count(*) AS active_cells, max(activity) AS peak
FROM win WHERE activity > 0 GROUP BY end_us"""
)


def replay_activity_history(
    spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG, out_dir: str | None = None
) -> DataFrame:
    """Update-log rows for every change of a cell's trailing-minute activity.

    The rows are written as an update log under ``out_dir`` (default: a fresh
    run folder), partitioned by UTC day of ``batch_time`` (days since the
    epoch) so readers of a time range prune partitions, and returned as read back.
    """
    out = out_dir or new_run_dir(spark, "replayed_log")
    history = activity.replay_history(accepted(spark, tables_dir, TIMED), cell_deg)
    day = F.floor(epoch_micros(F.col("batch_time")) / 86_400_000_000).cast("int")
    history.withColumn("epoch_day", day).write.mode("errorifexists").partitionBy("epoch_day").parquet(out)
    return spark.read.parquet(out).select("batch_time", "cell_id", "center_lat", "center_lon", "activity")


REPLAY_ACTIVITY_HISTORY_SQL = _sliding_sql(
    f"""SELECT to_timestamp(end_us // 1000000) AS batch_time, cell_id, {sql_center_lat('cell_id')} AS center_lat,
  {sql_center_lon('cell_id')} AS center_lon, CAST(activity AS BIGINT) AS activity
FROM win WHERE activity <> previous"""
)

# Sliding activity of every non-empty window (the batch form of the streaming job).
SLIDING_ACTIVITY_SQL = _sliding_sql(
    """SELECT cell_id, to_timestamp(end_us // 1000000) AS window_end, CAST(activity AS BIGINT) AS activity
FROM win WHERE activity > 0"""
)

# Sliding activity with one 0 row after each run of non-empty windows.
ACTIVITY_DECAY_SQL = _sliding_sql(
    """SELECT cell_id, to_timestamp(end_us // 1000000) AS window_end, CAST(activity AS BIGINT) AS activity
FROM win WHERE activity > 0 OR previous > 0"""
)


def dense_tick_activity(
    spark: SparkSession, tables_dir: str, from_time=None, to_time=None, span_seconds: int = 300
) -> DataFrame:
    """Every cell's trailing-minute activity at every tick in ``(from_time, to_time]``.

    Without times, the range is the ``span_seconds`` up to the feed's current time.
    """
    posts = accepted(spark, tables_dir, TIMED)
    if to_time is None:
        now = spark.range(1).select(epoch_micros(feed_now(raw_posts(spark, tables_dir)))).first()[0]
        to_time = F.timestamp_micros(F.lit(now))
        from_time = F.timestamp_micros(F.lit(now - span_seconds * MICROS)) if from_time is None else from_time
    return activity.dense_ticks(posts, spark, from_time, to_time)


DENSE_TICK_ACTIVITY_SQL = f"""WITH {CELLED_CTE},
bounds AS (SELECT {FEED_NOW_US} AS hi),
ticks AS (SELECT hi - k * 3000000 AS end_us FROM bounds, range(0, 100) r(k)),
panes AS (SELECT cell_id, us - (us % 3000000 + 3000000) % 3000000 AS pane_us, count(*) AS n FROM celled GROUP BY ALL),
win AS (SELECT p.cell_id, t.end_us, sum(p.n) AS activity FROM ticks t JOIN panes p
        ON p.pane_us >= t.end_us - 60000000 AND p.pane_us < t.end_us GROUP BY ALL)
SELECT CAST(g.i AS INTEGER) AS cell_id, to_timestamp(t.end_us // 1000000) AS window_end,
  {sql_center_lat('g.i')} AS center_lat, {sql_center_lon('g.i')} AS center_lon,
  CAST(coalesce(w.activity, 0) AS BIGINT) AS activity
FROM range(2592) g(i) CROSS JOIN ticks t LEFT JOIN win w ON w.cell_id = g.i AND w.end_us = t.end_us"""


def snapshot_per_poll(spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG) -> DataFrame:
    """The active cells each map poll saw: posts per cell in the minute before the poll."""
    polls = read_table(spark, tables_dir, "map_polls")
    seen = activity.activity_at_times(accepted(spark, tables_dir, TIMED), polls, "poll_id", "polled_at", cell_deg)
    return seen.select("poll_id", "cell_id", "activity")


SNAPSHOT_PER_POLL_SQL = f"""WITH {CELLED_CTE}
SELECT p.poll_id, c.cell_id, count(*) AS activity
FROM map_polls p JOIN celled c ON c.us >= epoch_us(p.polled_at) - 60000000 AND c.us < epoch_us(p.polled_at)
GROUP BY ALL"""


def heat_points_per_poll(spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG) -> DataFrame:
    """For every map poll, the heat points its client would draw in its viewport."""
    polls = read_table(spark, tables_dir, "map_polls")
    posts, cid = accepted(spark, tables_dir, TIMED), F.col("cell_id")
    cells = activity.activity_at_times(posts, polls, "poll_id", "polled_at", cell_deg, carry=("width", "height")).withColumns(
        {"center_lat": center_lat_of(cid, cell_deg), "center_lon": center_lon_of(cid, cell_deg)}
    )
    return heat.heat_points_per_request(cells, "poll_id")


HEAT_POINTS_PER_POLL_SQL = f"""WITH {CELLED_CTE},
per_poll AS (
  SELECT p.poll_id, c.cell_id, count(*) AS activity,
    any_value(CASE WHEN p.width > 0 AND p.height > 0 THEN p.width ELSE 960 END) AS w,
    any_value(CASE WHEN p.width > 0 AND p.height > 0 THEN p.height ELSE 500 END) AS h
  FROM map_polls p JOIN celled c ON c.us >= epoch_us(p.polled_at) - 60000000 AND c.us < epoch_us(p.polled_at)
  GROUP BY p.poll_id, c.cell_id
)
SELECT poll_id, cell_id, activity,
  {sql_mercator_x(sql_center_lon('cell_id'), 'w')} AS x,
  {sql_mercator_y(sql_center_lat('cell_id'), 'h')} AS y,
  least(1.0, greatest(0.0005, activity / (0.75 * max(activity) OVER (PARTITION BY poll_id)))) AS intensity
FROM per_poll"""


def top_words(spark: SparkSession, tables_dir: str, k: int = 3, cell_deg: int = CELL_DEG) -> DataFrame:
    """Most frequent words of each cell's accepted posts, stop words left out."""
    from gridpulse.functions.grid import cell_id as cell_of

    posts = accepted(spark, tables_dir, POSITION + ["text"]).select(
        cell_of(F.col("lat"), F.col("lon"), cell_deg).alias("cell_id"), "text"
    )
    counts = words.word_counts(posts, read_table(spark, tables_dir, "stop_words"), ["cell_id"])
    return words.top_k(counts, ["cell_id"], k).select("cell_id", "word", "n", "rank")


TOP_WORDS_SQL = f"""WITH {CELLED_CTE},
stops AS (SELECT DISTINCT lower(trim(word)) AS word FROM stop_words WHERE lower(trim(word)) <> ''),
w AS (SELECT cell_id, lower(unnest(regexp_extract_all(coalesce(text, ''), '[\\p{{L}}\\p{{N}}]+'))) AS word FROM celled),
counts AS (SELECT cell_id, word, count(*) AS n FROM w WHERE word NOT IN (SELECT word FROM stops) GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY cell_id ORDER BY n DESC, word) AS INTEGER) AS rank FROM counts)
SELECT cell_id, word, n, rank FROM ranked WHERE rank <= 3"""
