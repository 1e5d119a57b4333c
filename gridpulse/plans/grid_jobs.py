"""Named jobs over single posts and per-cell totals of the post feed.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame; ``tables_dir`` holds the tables as ``<name>.parquet``. The ``*_SQL``
constants state the same results in DuckDB SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import CELL_DEG, VIEWPORT_HEIGHT, VIEWPORT_WIDTH
from gridpulse.functions.projection import mercator_x, mercator_y
from gridpulse.operators import cells, sketches
from gridpulse.operators.boxes import bbox_filter as box_filter
from gridpulse.operators.boxes import watch_box_counts as box_counts
from gridpulse.plans.common import POSITION, TIMED, accepted, raw_posts
from gridpulse.plans.sql import (
    ACCEPTED_CTE,
    CELLED_CTE,
    sql_cell_id,
    sql_center_lat,
    sql_center_lon,
    sql_mercator_x,
    sql_mercator_y,
)
from gridpulse.sources import posts as post_ops
from gridpulse.sources.tables import read_table
from gridpulse.workspace import new_run_dir


def _points(spark, tables_dir):
    return post_ops.extract_coordinates(raw_posts(spark, tables_dir))


def cell_id(spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG) -> DataFrame:
    """Grid cell of every raw post row (copies kept; NULL for invalid positions)."""
    return cells.bin_points(_points(spark, tables_dir), cell_deg)


CELL_ID_SQL = f"""SELECT post_id, geo.lat AS lat, geo.lon AS lon, {sql_cell_id('geo.lat', 'geo.lon')} AS cell_id
FROM geo_posts"""


def snap_to_center(spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG) -> DataFrame:
    """Centre of the cell of every raw post row (NULL for invalid positions)."""
    return cells.snap_points(_points(spark, tables_dir), cell_deg)


SNAP_TO_CENTER_SQL = f"""SELECT post_id,
  {sql_center_lat(sql_cell_id('geo.lat', 'geo.lon'))} AS center_lat,
  {sql_center_lon(sql_cell_id('geo.lat', 'geo.lon'))} AS center_lon
FROM geo_posts"""


def cell_center(spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG) -> DataFrame:
    """Centre of each distinct cell id in the update log (computed, not as written)."""
    return cells.centers_of_ids(read_table(spark, tables_dir, "cell_writes"), cell_deg)


CELL_CENTER_SQL = f"""SELECT cell_id, {sql_center_lat('cell_id')} AS center_lat, {sql_center_lon('cell_id')} AS center_lon
FROM (SELECT DISTINCT cell_id FROM cell_writes)"""


def assign_cells(spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG) -> DataFrame:
    """Accepted posts keyed by cell with the cell's centre."""
    return cells.assign_cells(accepted(spark, tables_dir, TIMED), cell_deg)


ASSIGN_CELLS_SQL = f"""WITH {CELLED_CTE}
SELECT post_id, created_at AS ts, lat, lon, cell_id,
  {sql_center_lat('cell_id')} AS center_lat, {sql_center_lon('cell_id')} AS center_lon
FROM celled"""


def mercator_xy(
    spark: SparkSession, tables_dir: str, width: int = VIEWPORT_WIDTH, height: int = VIEWPORT_HEIGHT
) -> DataFrame:
    """Accepted posts projected to viewport pixels."""
    p = accepted(spark, tables_dir, POSITION)
    return p.select(
        "post_id", "lat", "lon", mercator_x(F.col("lon"), width).alias("x"), mercator_y(F.col("lat"), height).alias("y")
    )


MERCATOR_XY_SQL = f"""WITH {ACCEPTED_CTE}
SELECT post_id, lat, lon, {sql_mercator_x('lon')} AS x, {sql_mercator_y('lat')} AS y FROM accepted"""


def bbox_filter(
    spark: SparkSession, tables_dir: str, west=-180.0, south=-90.0, east=180.0, north=90.0
) -> DataFrame:
    """Accepted posts inside one bounding box (edges inclusive, may cross the antimeridian)."""
    return box_filter(accepted(spark, tables_dir, POSITION), west, south, east, north)


BBOX_FILTER_SQL = f"""WITH {ACCEPTED_CTE}
SELECT post_id, lat, lon FROM accepted WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"""


def extract_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact position of every raw post row, values passed through unchanged."""
    return _points(spark, tables_dir)


EXTRACT_COORDINATES_SQL = "SELECT post_id, geo.lat AS lat, geo.lon AS lon FROM geo_posts"


def drop_unlocated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw post rows that carry a position (odd values kept; validation is elsewhere)."""
    return post_ops.drop_unlocated(raw_posts(spark, tables_dir))


DROP_UNLOCATED_SQL = """SELECT * FROM geo_posts WHERE geo IS NOT NULL AND geo.lat IS NOT NULL AND geo.lon IS NOT NULL"""


def cell_counts(spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG) -> DataFrame:
    """Accepted posts per cell."""
    return cells.cell_counts(accepted(spark, tables_dir, POSITION), cell_deg)


CELL_COUNTS_SQL = f"""WITH {CELLED_CTE}
SELECT cell_id, {sql_center_lat('cell_id')} AS center_lat, {sql_center_lon('cell_id')} AS center_lon,
  count(*) AS activity
FROM celled GROUP BY cell_id"""


def zero_fill(spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG) -> DataFrame:
    """Post counts of every cell of the grid, silent cells as 0."""
    counts = cells.cell_counts(accepted(spark, tables_dir, POSITION), cell_deg)
    return cells.zero_fill(counts, spark, cell_deg)


ZERO_FILL_SQL = f"""WITH {CELLED_CTE},
counts AS (SELECT cell_id, count(*) AS n FROM celled GROUP BY cell_id)
SELECT CAST(g.i AS INTEGER) AS cell_id, {sql_center_lat('g.i')} AS center_lat, {sql_center_lon('g.i')} AS center_lon,
  coalesce(c.n, 0) AS activity
FROM range(2592) g(i) LEFT JOIN counts c ON c.cell_id = g.i"""


def densify_cells(spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG) -> DataFrame:
    """One weight-1 row per accepted post and one weight-0 row per silent cell."""
    return cells.densify(accepted(spark, tables_dir, POSITION), spark, cell_deg)


DENSIFY_CELLS_SQL = f"""WITH {CELLED_CTE}
SELECT cell_id, {sql_center_lat('cell_id')} AS center_lat, {sql_center_lon('cell_id')} AS center_lon,
  post_id, 1 AS weight FROM celled
UNION ALL
SELECT CAST(g.i AS INTEGER), {sql_center_lat('g.i')}, {sql_center_lon('g.i')}, CAST(NULL AS BIGINT), 0
FROM range(2592) g(i) WHERE g.i NOT IN (SELECT cell_id FROM celled)"""


def cell_counts_by_lang(spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG) -> DataFrame:
    """Accepted posts per cell and feed language."""
    return cells.counts_by_lang(accepted(spark, tables_dir, POSITION + ["lang"]), cell_deg)


CELL_COUNTS_BY_LANG_SQL = f"""WITH {CELLED_CTE}
SELECT cell_id, nullif(lower(regexp_replace(lang, '^\\s+|\\s+$', '', 'g')), '') AS lang, count(*) AS activity
FROM celled GROUP BY ALL"""


def multi_resolution_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cell counts at every allowed cell size."""
    return cells.multi_resolution_counts(accepted(spark, tables_dir, POSITION))


MULTI_RESOLUTION_COUNTS_SQL = (
    f"WITH {ACCEPTED_CTE}\n"
    + "\nUNION ALL\n".join(
        f"""SELECT {s} AS cell_deg, c AS cell_id, {sql_center_lat('c', s)} AS center_lat,
  {sql_center_lon('c', s)} AS center_lon, count(*) AS activity
FROM (SELECT {sql_cell_id('lat', 'lon', s)} AS c FROM accepted) GROUP BY c"""
        for s in (1, 2, 3, 5, 6, 9, 10, 15, 18, 30, 45, 90)
    )
)


def hourly_cell_counts(spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG) -> DataFrame:
    """Accepted posts per cell and UTC hour of creation."""
    return cells.hourly_counts(accepted(spark, tables_dir, TIMED), cell_deg)


HOURLY_CELL_COUNTS_SQL = f"""WITH {CELLED_CTE}
SELECT cell_id, to_timestamp((us - ((us % 3600000000) + 3600000000) % 3600000000) // 1000000) AS hour_start,
  count(*) AS activity
FROM celled GROUP BY ALL"""


def watch_box_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted posts inside each watched bounding box."""
    return box_counts(accepted(spark, tables_dir, POSITION), read_table(spark, tables_dir, "watch_boxes"))


WATCH_BOX_COUNTS_SQL = f"""WITH {ACCEPTED_CTE}
SELECT b.box_id, b.label, count(a.post_id) AS posts
FROM watch_boxes b LEFT JOIN accepted a
  ON a.lat >= b.south AND a.lat <= b.north
 AND CASE WHEN b.west <= b.east THEN a.lon >= b.west AND a.lon <= b.east WHEN b.west > b.east THEN a.lon >= b.west OR a.lon <= b.east END
GROUP BY b.box_id, b.label"""


def late_arrivals(spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG) -> DataFrame:
    """Per cell, posts received more than a minute after creation and the worst delay."""
    return cells.late_arrivals(accepted(spark, tables_dir, TIMED + ["received_at"]), cell_deg)


LATE_ARRIVALS_SQL = f"""WITH {CELLED_CTE}
SELECT cell_id, count(*) AS late_posts,
  max((epoch_us(received_at) - us) / 1000000.0) AS max_delay_s
FROM celled WHERE epoch_us(received_at) - us > 60000000 GROUP BY cell_id"""


def approx_distinct_users_per_cell(spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG) -> DataFrame:
    """Estimated distinct authors per cell."""
    return sketches.distinct_users_per_cell(accepted(spark, tables_dir, POSITION + ["user_id"]), cell_deg)


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the arrival delay of accepted posts."""
    return sketches.delay_quantiles(accepted(spark, tables_dir, ["created_at", "received_at"]))


def heavy_hitter_cells(spark: SparkSession, tables_dir: str, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Cells holding at least ``phi`` of all accepted posts.

    ``eps`` is the error allowed, as a share of all posts. The grid is small enough to count
    exactly, so every value of it is kept.
    """
    return sketches.heavy_hitter_cells(accepted(spark, tables_dir, POSITION), phi)


HEAVY_HITTER_CELLS_SQL = f"""WITH {CELLED_CTE},
counts AS (SELECT cell_id, count(*) AS approx_posts FROM celled GROUP BY cell_id)
SELECT cell_id, approx_posts FROM counts WHERE approx_posts >= 0.01 * (SELECT sum(approx_posts) FROM counts)"""


def quarantine_invalid_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw rows a live map would not count, each with its first reason.

    The rejected rows are written to ``out_dir/quarantine`` and the other rows
    (one per valid post, unchanged) to ``out_dir/posts``; ``out_dir`` defaults
    to a fresh run folder. Returns the quarantine table as read back.
    """
    out = out_dir or new_run_dir(spark, "quarantine")
    clean, rejects = post_ops.quarantine(raw_posts(spark, tables_dir))
    rejects.write.mode("errorifexists").parquet(f"{out}/quarantine")
    clean.write.mode("errorifexists").parquet(f"{out}/posts")
    return spark.read.parquet(f"{out}/quarantine")


QUARANTINE_INVALID_POSTS_SQL = """WITH tagged AS (
  SELECT post_id, received_at,
    CASE WHEN geo IS NULL OR geo.lat IS NULL OR geo.lon IS NULL THEN 'no_location'
         WHEN isnan(geo.lat) OR isnan(geo.lon) THEN 'not_a_number'
         WHEN NOT (geo.lat BETWEEN -90 AND 90) OR NOT (geo.lon BETWEEN -180 AND 180) THEN 'out_of_range'
         WHEN created_at > received_at THEN 'clock_skew' END AS reason
  FROM geo_posts
)
SELECT post_id, received_at, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT post_id, received_at, 'duplicate' FROM (
  SELECT post_id, received_at, row_number() OVER (PARTITION BY post_id) AS k FROM tagged WHERE reason IS NULL
) WHERE k > 1"""
