"""Named jobs over the snapshot update log and the heat map drawn from it.

The update log (``cell_writes``) is the live map job's output: per batch, the
cells whose activity changed. A cell's current row is its row with the
largest ``batch_id``; replayed batches repeat identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.operators import heat
from gridpulse.operators.snapshot_age import snapshot_age
from gridpulse.plans.common import as_time
from gridpulse.plans.sql import LATEST_CTE, sql_mercator_x, sql_mercator_y
from gridpulse.sources import update_log
from gridpulse.sources.tables import read_table
from gridpulse.workspace import new_run_dir


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "cell_writes")


def _current(spark, tables_dir):
    return update_log.latest_per_cell(_log(spark, tables_dir))


def latest_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cell's current row of the update log, zeros kept."""
    return _current(spark, tables_dir).select(
        "cell_id", "batch_id", "center_lat", "center_lon", "activity", "batch_time"
    )


LATEST_PER_CELL_SQL = f"""WITH {LATEST_CTE}
SELECT cell_id, batch_id, center_lat, center_lon, activity, batch_time FROM latest"""


def active_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose current activity is above zero."""
    return update_log.active_cells(_current(spark, tables_dir))


ACTIVE_CELLS_SQL = f"""WITH {LATEST_CTE}
SELECT cell_id, center_lat, center_lon, activity FROM latest WHERE activity > 0"""


def peak_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest current activity over all cells (0 for an empty log)."""
    return update_log.peak_activity(_current(spark, tables_dir))


PEAK_ACTIVITY_SQL = f"""WITH {LATEST_CTE}
SELECT CAST(coalesce(max(activity), 0) AS BIGINT) AS peak FROM latest"""


def snapshot_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active cells as JSON records ``{bbid, activity, latitude, longitude}``."""
    return update_log.snapshot_json(_current(spark, tables_dir))


SNAPSHOT_JSON_SQL = f"""WITH {LATEST_CTE}
SELECT CAST(json_object('bbid', cell_id, 'activity', activity, 'latitude', center_lat, 'longitude', center_lon) AS VARCHAR) AS json
FROM latest WHERE activity > 0"""


def serve_active_cells_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the active cells as JSON objects (one per line) and return them.

    The folder holds one object per row with exactly the fields ``bbid,
    activity, latitude, longitude``; it defaults to a fresh run folder.
    """
    out = out_dir or new_run_dir(spark, "served_cells")
    records = update_log.served_records(_current(spark, tables_dir))
    records.write.mode("errorifexists").json(out)
    return spark.read.schema(records.schema).json(out)


SERVE_ACTIVE_CELLS_JSON_SQL = f"""WITH {LATEST_CTE}
SELECT cell_id AS bbid, activity, center_lat AS latitude, center_lon AS longitude FROM latest WHERE activity > 0"""


def snapshot_as_of_batch_time(spark: SparkSession, tables_dir: str, as_of=None, lookback_seconds: int = 1800) -> DataFrame:
    """The snapshot as it stood at ``as_of`` (default: ``lookback_seconds`` before the newest write)."""
    log = _log(spark, tables_dir)
    if as_of is None:
        as_of = log.select(F.max("batch_time") - F.make_dt_interval(secs=F.lit(lookback_seconds))).scalar()
    snap = update_log.snapshot_as_of(log, as_time(as_of))
    return snap.select("cell_id", "batch_id", "center_lat", "center_lon", "activity")


SNAPSHOT_AS_OF_BATCH_TIME_SQL = """WITH t AS (SELECT max(batch_time) - INTERVAL 1800 SECOND AS as_of FROM cell_writes)
SELECT cell_id, arg_max(batch_id, batch_id) AS batch_id, arg_max(center_lat, batch_id) AS center_lat,
  arg_max(center_lon, batch_id) AS center_lon, arg_max(activity, batch_id) AS activity
FROM cell_writes WHERE batch_time <= (SELECT as_of FROM t) GROUP BY cell_id"""


def compact_update_log(
    spark: SparkSession, tables_dir: str, retention_seconds: int = 0, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the log keeping current rows (and superseded rows within the retention)."""
    out = out_dir or new_run_dir(spark, "compacted_log")
    compacted = update_log.compact(_log(spark, tables_dir), retention_seconds)
    compacted.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


COMPACT_UPDATE_LOG_SQL = f"""WITH {LATEST_CTE}
SELECT batch_id, cell_id, center_lat, center_lon, activity, batch_time FROM latest"""


def snapshot_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the whole log to a keyed snapshot table, idempotently.

    Applying batches in ``batch_id`` order with replace-by-key equals keeping
    each cell's row with the largest ``batch_id``, so all batches are merged in
    one aggregate with the table's current rows; re-applying changes nothing.
    """
    out = out_dir or new_run_dir(spark, "snapshot")
    return update_log.upsert_snapshot_table(spark, out, _log(spark, tables_dir))


SNAPSHOT_UPSERT_SQL = f"""WITH {LATEST_CTE}
SELECT cell_id, center_lat, center_lon, activity, batch_id FROM latest"""


def publish_snapshot_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish a whole new version of the snapshot after every batch, and return what each version holds."""
    versions = update_log.publish_versions(spark, out_dir or new_run_dir(spark, "snapshot_versions"), _log(spark, tables_dir))
    return versions.groupBy("version").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("activity") > 0).alias("active_cells"),
        F.sum("activity").alias("total_activity"),
        F.max("activity").alias("peak"),
    )


# The snapshot after every batch of the log.
_VERSIONS_CTE = """rows AS (SELECT DISTINCT batch_id, cell_id, center_lat, center_lon, activity FROM cell_writes),
held AS (SELECT *, lead(batch_id) OVER (PARTITION BY cell_id ORDER BY batch_id) AS until FROM rows),
versions AS (SELECT b.batch_id AS version, h.* FROM (SELECT DISTINCT batch_id FROM rows) b
             JOIN held h ON b.batch_id >= h.batch_id AND (h.until IS NULL OR b.batch_id < h.until))"""

PUBLISH_SNAPSHOT_VERSIONS_SQL = f"""WITH {_VERSIONS_CTE}
SELECT version, count(*) AS cells, count(*) FILTER (activity > 0) AS active_cells,
  CAST(sum(activity) AS BIGINT) AS total_activity, max(activity) AS peak FROM versions GROUP BY version"""


def live_map_retention(spark: SparkSession, tables_dir: str, keep_batches: int = 20) -> DataFrame:
    """The snapshots that the live map still holds when it keeps its last ``keep_batches`` batches.

    A cell's row may have been written by an older batch (``written_in``): old batches go,
    their effect on the map stays.
    """
    log = _log(spark, tables_dir)
    newest = log.select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(int(keep_batches)).collect()
    kept = sorted(r.batch_id for r in newest) or [0]
    return update_log.snapshots(log, kept).select(
        F.col("version").alias("snapshot_batch"), "cell_id", "center_lat", "center_lon", "activity",
        F.col("batch_id").alias("written_in"),
    )


LIVE_MAP_RETENTION_SQL = f"""WITH {_VERSIONS_CTE}
SELECT version AS snapshot_batch, cell_id, center_lat, center_lon, activity, batch_id AS written_in
FROM versions WHERE version IN (SELECT DISTINCT batch_id FROM rows ORDER BY batch_id DESC LIMIT 20)"""


def _points(spark, tables_dir):
    return heat.heat_points(update_log.active_cells(_current(spark, tables_dir)))


def heat_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active cells as heat points: pixel position and intensity."""
    return _points(spark, tables_dir)


HEAT_POINTS_SQL = f"""WITH {LATEST_CTE},
active AS (SELECT * FROM latest WHERE activity > 0)
SELECT cell_id, center_lat, center_lon, activity,
  {sql_mercator_x('center_lon')} AS x, {sql_mercator_y('center_lat')} AS y,
  least(1.0, greatest(0.0005, activity / (0.75 * (SELECT max(activity) FROM active)))) AS intensity
FROM active"""


def heat_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active cells' activity relative to 75% of the peak."""
    return _points(spark, tables_dir).select("cell_id", "activity", "intensity")


HEAT_INTENSITY_SQL = f"""WITH {LATEST_CTE},
active AS (SELECT * FROM latest WHERE activity > 0)
SELECT cell_id, activity,
  least(1.0, greatest(0.0005, activity / (0.75 * (SELECT max(activity) FROM active)))) AS intensity
FROM active"""


def heat_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blurred, saturating opacity per viewport pixel."""
    return heat.heat_surface(_points(spark, tables_dir))


HEAT_SURFACE_SQL = f"""WITH pts AS ({HEAT_POINTS_SQL}),
stamped AS (
  SELECT CAST(round(x) AS INTEGER) + dx AS px, CAST(round(y) AS INTEGER) + dy AS py,
    intensity / (1 + exp(1.702 * (sqrt(dx * dx + dy * dy) - 20) / 10)) AS a
  FROM pts, range(-39, 40) rx(dx), range(-39, 40) ry(dy)
  WHERE y IS NOT NULL AND dx * dx + dy * dy < 1600
)
SELECT CAST(px AS INTEGER) AS px, CAST(py AS INTEGER) AS py, 1 - product(1 - a) AS alpha
FROM stamped WHERE px BETWEEN 0 AND 959 AND py BETWEEN 0 AND 499
GROUP BY px, py HAVING 1 - product(1 - a) > 0"""


def heat_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat-surface pixels with their gradient colour."""
    return heat.heat_colors(heat_surface(spark, tables_dir))


def _color_sql(where: str) -> str:
    ch = []
    for a, b, c in ((17, 228, 244), (75, 253, 91), (95, 225, 105)):
        ch.append(
            f"CAST(round(CASE WHEN t <= 0.5 THEN {a} + (t / 0.5) * ({b} - {a}) "
            f"ELSE {b} + ((t - 0.5) / 0.5) * ({c} - {b}) END) AS INTEGER)"
        )
    return f"""WITH surf AS ({HEAT_SURFACE_SQL}),
lv AS (SELECT px, py, alpha, round(255 * alpha) AS level, round(255 * alpha) / 255.0 AS t FROM surf)
SELECT px, py, alpha, CASE WHEN level > 0 THEN printf('#%02X%02X%02X', {', '.join(ch)}) END AS color
FROM lv {where}"""


HEAT_COLOR_SQL = _color_sql("")


def render_heat_map(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the coloured heat-map raster (pixels with a colour) and return it."""
    out = out_dir or new_run_dir(spark, "heat_raster")
    raster = heat.render(_points(spark, tables_dir))
    raster.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


RENDER_HEAT_MAP_SQL = _color_sql("WHERE level > 0")


def poll_snapshot_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last update batch before every client's poll, and how old it was by then."""
    return snapshot_age(read_table(spark, tables_dir, "map_polls"), _log(spark, tables_dir))


POLL_SNAPSHOT_AGE_SQL = """WITH batches AS (SELECT batch_time, max(batch_id) AS batch_id FROM cell_writes GROUP BY batch_time)
SELECT poll_id, batch_id, batch_time, (epoch_us(polled_at) - epoch_us(batch_time)) / 1e6 AS age_s
FROM map_polls ASOF LEFT JOIN batches ON polled_at >= batch_time"""
