"""The snapshot update log and the keyed snapshot it defines.

The live map job appends, per micro-batch, one row for every cell whose
activity changed (``batch_id, cell_id, center_lat, center_lon, activity,
batch_time``). A later batch supersedes an earlier one, so the snapshot is each
cell's row with the largest ``batch_id``; replayed batches repeat identical
rows and change nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.workspace import table_exists

LOG_COLUMNS = ["batch_id", "cell_id", "center_lat", "center_lon", "activity", "batch_time"]


def latest_per_cell(log: DataFrame, key: str = "cell_id", version: str = "batch_id") -> DataFrame:
    """Each key's row with the largest version, whatever the file order.

    A hash aggregate with ``max_by``: partial aggregation runs before the
    shuffle, so a cell written in every batch costs one row per task.
    """
    values = [c for c in log.columns if c != key]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*values), F.col(version)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in values])


def snapshot_as_of(log: DataFrame, as_of) -> DataFrame:
    """The snapshot as it stood at ``as_of``: rows written later never show."""
    t = F.lit(as_of).cast("timestamp") if not hasattr(as_of, "_jc") else as_of
    return latest_per_cell(log.where(F.col("batch_time") <= t))


def active_cells(snapshot: DataFrame) -> DataFrame:
    """Cells whose current activity is above zero (filter after picking the current row)."""
    return snapshot.where(F.col("activity") > 0).select("cell_id", "center_lat", "center_lon", "activity")


def peak_activity(snapshot: DataFrame) -> DataFrame:
    """One row: the largest current activity, 0 when there are no cells."""
    return snapshot.agg(F.coalesce(F.max(F.col("activity").cast("long")), F.lit(0).cast("long")).alias("peak"))


def snapshot_json(snapshot: DataFrame) -> DataFrame:
    """Active cells as JSON records with the map's field names, in the map's order."""
    rec = F.struct(
        F.col("cell_id").alias("bbid"),
        F.col("activity").alias("activity"),
        F.col("center_lat").alias("latitude"),
        F.col("center_lon").alias("longitude"),
    )
    return active_cells(snapshot).select(F.to_json(rec).alias("json"))


def served_records(snapshot: DataFrame) -> DataFrame:
    """Active cells under the map's field names: ``bbid, activity, latitude, longitude``."""
    return active_cells(snapshot).select(
        F.col("cell_id").alias("bbid"),
        "activity",
        F.col("center_lat").alias("latitude"),
        F.col("center_lon").alias("longitude"),
    )


def compact(log: DataFrame, retention_seconds: int = 0) -> DataFrame:
    """The log without superseded rows older than the retention.

    A row is kept if it is its cell's current row, or if it was written less
    than ``retention_seconds`` before the newest batch. With the default of 0
    only current rows remain, one per cell. Replayed copies collapse to one.
    """
    deduped = log.dropDuplicates(["batch_id", "cell_id"])
    current = latest_per_cell(deduped).select("cell_id", F.col("batch_id").alias("_current"))
    newest = deduped.agg(F.max("batch_time").alias("_newest"))
    joined = deduped.join(current, "cell_id")
    horizon = F.lit(newest.scalar()) - F.make_dt_interval(secs=F.lit(int(retention_seconds)))
    keep = (F.col("batch_id") == F.col("_current")) | (F.col("batch_time") > horizon)
    if retention_seconds <= 0:
        keep = F.col("batch_id") == F.col("_current")
    return joined.where(keep).select(*LOG_COLUMNS)


def apply_updates(snapshot: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a keyed snapshot (``cell_id`` key, ``batch_id`` version).

    The result holds each cell's row with the largest ``batch_id`` over the old
    snapshot and the updates, so re-applying any batch leaves it unchanged.
    """
    cols = ["cell_id", "center_lat", "center_lon", "activity", "batch_id"]
    merged = updates.select(*cols) if snapshot is None else snapshot.select(*cols).unionByName(updates.select(*cols))
    return latest_per_cell(merged).select(*cols)


SNAPSHOT_TABLE_SCHEMA = "cell_id INT, center_lat DOUBLE, center_lon DOUBLE, activity BIGINT, batch_id BIGINT"


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` (at most a row per grid cell) as one file of a new version of the table at ``path``.

    A single file appears at once and whole, so a reader sees either the version
    before or this one, and a crash while writing leaves the version before in place.
    """
    df.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/version={int(version)}")


def newest_version(spark, path: str, schema: str) -> tuple[DataFrame, int]:
    """The newest version of a versioned table, and its number."""
    versions = spark.read.schema(f"{schema}, version BIGINT").parquet(path)
    newest = max(version_numbers(versions), default=-1)
    return versions.where(F.col("version") == newest).drop("version"), newest


def version_numbers(versions: DataFrame) -> set[int]:
    """Versions with a file, by the folders' names; older ones may go while this runs."""
    return {int(n) for f in versions.inputFiles() for n in re.findall(r"/version=(\d+)/", f)}


def snapshots(log: DataFrame, batches: list[int]) -> DataFrame:
    """The snapshot after each of ``batches`` (ascending): ``version`` and the columns of the snapshot table.

    Rows up to the first batch are reduced to one per cell before anything is ordered.
    """
    columns = ["cell_id", "center_lat", "center_lon", "activity", "batch_id"]
    log = log.select(*columns)
    base = latest_per_cell(log.where(F.col("batch_id") <= batches[0])).select(*columns)
    later = log.where(F.col("batch_id").between(batches[0] + 1, batches[-1])).dropDuplicates(["batch_id", "cell_id"])
    until = F.lead("batch_id").over(Window.partitionBy("cell_id").orderBy("batch_id"))
    shown = F.filter(F.lit(batches).cast("array<bigint>"), lambda b: (b >= F.col("batch_id")) & (F.col("until").isNull() | (b < F.col("until"))))
    return base.unionByName(later).withColumn("until", until).select(F.explode(shown).alias("version"), *columns)


def publish_versions(spark, path: str, log: DataFrame, batches_per_job: int = 500) -> DataFrame:
    """Add the snapshot after each batch of ``log`` to the versioned table at ``path``, and return all versions.

    The batches are applied in order, ``batches_per_job`` of them at a time on top of the
    last version before them. A version is one file, so it appears at once and whole.
    Batches that have a version are passed over, so a run cut short is simply repeated.
    """
    schema, path = f"{SNAPSHOT_TABLE_SCHEMA}, version BIGINT", path.rstrip("/")
    columns = [c.split()[0] for c in SNAPSHOT_TABLE_SCHEMA.split(", ")]
    done = version_numbers(spark.read.schema(schema).parquet(path)) if table_exists(spark, path, schema) else set()
    batches = sorted(r.batch_id for r in log.select("batch_id").distinct().collect())
    for i in range(0, len(batches), batches_per_job):
        missing = [b for b in batches[i : i + batches_per_job] if b not in done]
        if missing:
            before = max((b for b in done if b < missing[0]), default=None)
            changes = log.select(*columns)
            if before is not None:
                # Only this version's folder is listed: a listing of all versions in every round would grow with their square.
                published = spark.read.schema(SNAPSHOT_TABLE_SCHEMA).parquet(f"{path}/version={before}")
                changes = changes.where(F.col("batch_id") > before).unionByName(published)
            snapshots(changes, missing).repartition("version").write.mode("append").partitionBy("version").parquet(path)
            done |= set(missing)
    return spark.read.schema(schema).parquet(path)


def create_snapshot_table(spark, path: str, reset: bool = False) -> DataFrame:
    """Create the typed, keyed snapshot table at ``path`` if it does not exist.

    An existing table is kept (a restarted job resumes from it) unless
    ``reset`` is set, which adds an empty version.
    """
    exists = table_exists(spark, path, SNAPSHOT_TABLE_SCHEMA)
    if not exists or reset:
        version = newest_version(spark, path, SNAPSHOT_TABLE_SCHEMA)[1] + 1 if exists else 0
        # A file without rows has no version to find, so an empty table holds one row without a cell.
        empty = spark.range(1).select(*(F.lit(None).cast(t).alias(n) for n, t in map(str.split, SNAPSHOT_TABLE_SCHEMA.split(", "))))
        write_version(empty, path, version)
    return newest_version(spark, path, SNAPSHOT_TABLE_SCHEMA)[0].where("cell_id is not null")


def upsert_snapshot_table(spark, path: str, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` (update-log rows) to the snapshot table at ``path`` by ``cell_id``.

    The merged table becomes a new version beside the old one, so it never
    overwrites what it reads. Re-applying a batch leaves the content unchanged.
    """
    create_snapshot_table(spark, path)
    current, version = newest_version(spark, path, SNAPSHOT_TABLE_SCHEMA)
    write_version(apply_updates(current.where("cell_id is not null"), updates), path, version + 1)
    return create_snapshot_table(spark, path)
