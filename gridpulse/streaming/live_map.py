"""The live map job: trailing-minute activity of every cell, upserted per micro-batch.

The stream keeps, per cell, 3 s pane and post, when the post was seen
(``update`` mode, state bounded by the watermark; copies of a post
combine map-side). Each micro-batch then, in ``foreachBatch``:

1. counts the posts first seen in this batch into the pane state of the
   previous batch (panes of the last minute only: at most cells x 20 rows) and
   advances the map time ``E``, the first 3 s tick after the latest counted post;
2. derives the dense snapshot (every cell's posts in ``[E - 60 s, E)``, 0 for
   silent cells) from that state, and the previous one from the previous state;
3. appends the cells whose activity changed to the update log
   (``batch_id, cell_id, center_lat, center_lon, activity, batch_time``);
4. writes the snapshot as a new version; readers take the newest.

Every output of batch ``N`` is a function of batch ``N``'s input and batch
``N - 1``'s state and is written to a batch-specific path with overwrite (the
snapshot comes from the state, never from itself), so a batch
re-run after a failure rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import CELL_DEG, SLIDE_SECONDS, WINDOW_SECONDS
from gridpulse.functions.grid import cell_spine
from gridpulse.functions.time import MICROS
from gridpulse.sources.update_log import newest_version, write_version
from gridpulse.workspace import remove_own

STATE_SCHEMA = "cell_id INT, pane_us BIGINT, n BIGINT, e_us BIGINT"
SNAPSHOT_SCHEMA = "cell_id INT, center_lat DOUBLE, center_lon DOUBLE, activity BIGINT"


class LiveMapSink:
    """``foreachBatch`` function maintaining the pane state, update log and snapshot under ``root``."""

    def __init__(self, root: str, cell_deg: int = CELL_DEG, window_seconds: int = WINDOW_SECONDS,
                 slide_seconds: int = SLIDE_SECONDS, clock_moves_map: bool = False, keep_batches: int | None = None):
        self.root = root.rstrip("/")
        # Folders of older batches go, except those of runs before this one. A batch needs the state before it.
        self.keep_batches = keep_batches and max(2, keep_batches)
        self.written: list[int] = []
        # With a wall-clock heartbeat in the stream, its panes (no cell) also move
        # the map time forward, so an idle feed lets every cell fall to 0.
        self.clock_moves_map = clock_moves_map
        self.cell_deg = cell_deg
        self.window_us = window_seconds * MICROS
        self.step_us = slide_seconds * MICROS

    def path(self, kind: str, batch_id: int | None = None) -> str:
        return f"{self.root}/{kind}" if batch_id is None else f"{self.root}/{kind}/batch={batch_id}"

    def _state(self, spark: SparkSession, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], STATE_SCHEMA)
        return spark.read.schema(STATE_SCHEMA).parquet(self.path("state", batch_id))

    def _snapshot(self, spark: SparkSession, state: DataFrame) -> DataFrame:
        """Every cell's activity from a pane state (panes of the last minute only)."""
        sums = state.where(F.col("pane_us").isNotNull()).groupBy("cell_id").agg(F.sum("n").alias("activity"))
        return cell_spine(spark, self.cell_deg).join(F.broadcast(sums), "cell_id", "left").select(
            "cell_id", "center_lat", "center_lon", F.coalesce("activity", F.lit(0)).cast("long").alias("activity")
        )

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()  # the stateful stage runs once, not once for every output
        try:
            self._apply(changed, batch_id)
        finally:
            changed.unpersist()
        if self.keep_batches:
            self.written.append(batch_id)
            while len(self.written) > self.keep_batches:
                old = self.written.pop(0)
                for folder in (self.path("updates", old), self.path("snapshot") + f"/version={old}", self.path("state", old)):
                    remove_own(changed.sparkSession, folder)

    def _apply(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        prev_state = self._state(spark, batch_id - 1)
        prev = prev_state.agg(F.max("e_us").alias("e")).first()
        # A post counts in the batch that first saw it; later copies re-emit it as not new.
        first_time = changed.where("is_new").select(
            "cell_id", "post_id", F.unix_micros(F.col("pane.start")).alias("pane_us")
        )
        fresh = (
            first_time.where(F.col("cell_id").isNotNull())
            .groupBy("cell_id", "pane_us")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        movers = first_time if self.clock_moves_map else first_time.where(F.col("cell_id").isNotNull())
        now = movers.agg(F.max("pane_us").alias("p")).first()
        ends = [e for e in (prev["e"], None if now["p"] is None else now["p"] + self.step_us) if e is not None]
        e_us = max(ends) if ends else None
        if e_us is None:
            state = spark.createDataFrame([], STATE_SCHEMA)
        else:
            merged = (
                prev_state.where(F.col("pane_us").isNotNull())
                .select("cell_id", "pane_us", "n")
                .unionByName(fresh)
                .groupBy("cell_id", "pane_us")
                .agg(F.sum("n").cast("long").alias("n"))
            )
            live = merged.where(F.col("pane_us") >= e_us - self.window_us).withColumn(
                "e_us", F.lit(e_us).cast("long")
            )
            marker = spark.range(1).select(
                F.lit(None).cast("int").alias("cell_id"),
                F.lit(None).cast("long").alias("pane_us"),
                F.lit(0).cast("long").alias("n"),
                F.lit(e_us).cast("long").alias("e_us"),
            )
            state = live.select("cell_id", "pane_us", "n", "e_us").unionByName(marker)
        state.write.mode("overwrite").parquet(self.path("state", batch_id))

        snapshot = self._snapshot(spark, self._state(spark, batch_id))
        before = self._snapshot(spark, self._state(spark, batch_id - 1)).select(
            "cell_id", F.col("activity").alias("_before")
        )
        batch_time = F.timestamp_micros(F.lit(e_us)) if e_us is not None else F.lit(None).cast("timestamp")
        snapshot.join(before, "cell_id").where(F.col("activity") != F.col("_before")).select(
            F.lit(batch_id).cast("long").alias("batch_id"),
            "cell_id",
            "center_lat",
            "center_lon",
            "activity",
            batch_time.alias("batch_time"),
        ).write.mode("overwrite").parquet(self.path("updates", batch_id))
        write_version(snapshot, self.path("snapshot"), batch_id)


def read_update_log(spark: SparkSession, root: str) -> DataFrame:
    """The job's update log (``cell_writes`` layout)."""
    log = spark.read.parquet(f"{root.rstrip('/')}/updates")
    return log.select("batch_id", "cell_id", "center_lat", "center_lon", "activity", "batch_time")


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The job's current snapshot: every cell with its activity, from the newest whole version."""
    return newest_version(spark, f"{root.rstrip('/')}/snapshot", SNAPSHOT_SCHEMA)[0]
