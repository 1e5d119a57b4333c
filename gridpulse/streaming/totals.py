"""Streams that keep every post once, however late its copies arrive.

The clean posts table itself is the memory: a micro-batch appends the posts that
earlier batches have not written. Copies of a post share its creation time, so the
table is partitioned by creation day and a batch reads the ids of its own days
only. Batch ``N`` is written to batch-specific folders with overwrite, from its
input and the folders of earlier batches, so a re-run batch rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.config import CELL_DEG
from gridpulse.functions.grid import center_lat_of, center_lon_of
from gridpulse.sources.posts import duplicate_rows

TOTALS_SCHEMA = "cell_id INT, activity BIGINT"


class CleanPostsSink:
    """``foreachBatch`` function appending each post once to ``root/out/batch=N/day=D``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/batch={batch_id}"

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        rows = rows.withColumn("day", F.date_format("created_at", "yyyy-MM-dd"))
        new = rows.dropDuplicates(["post_id"])
        if batch_id > 0:
            days = [r.day for r in rows.select("day").distinct().collect()]
            known = spark.read.schema("post_id BIGINT, batch BIGINT, day STRING").parquet(f"{self.root}/out")
            known = known.where((F.col("batch") < batch_id) & F.col("day").isin(days))
            new = new.join(known.select("post_id"), "post_id", "left_anti")
        new.write.mode("overwrite").partitionBy("day").parquet(self.path("out", batch_id))


class TotalsSink(CleanPostsSink):
    """Adds the batch's new posts to per-cell totals (at most one row per cell).

    Writes the totals to ``root/totals/batch=N`` and the cells whose total
    changed to the update log ``root/updates/batch=N``.
    """

    def __init__(self, root: str, cell_deg: int = CELL_DEG):
        super().__init__(root)
        self.cell_deg = cell_deg

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        super().__call__(rows, batch_id)
        spark = rows.sparkSession
        totals = lambda batch: spark.read.schema(TOTALS_SCHEMA).parquet(self.path("totals", batch))
        new = spark.read.schema("cell_id INT").parquet(self.path("out", batch_id))
        added = new.groupBy("cell_id").agg(F.count(F.lit(1)).alias("activity"))
        both = totals(batch_id - 1).unionByName(added) if batch_id > 0 else added
        both.groupBy("cell_id").agg(F.sum("activity").cast("long").alias("activity")).write.mode(
            "overwrite"
        ).parquet(self.path("totals", batch_id))
        cid = F.col("cell_id")
        added.select("cell_id").join(totals(batch_id), "cell_id").select(
            F.lit(batch_id).cast("long").alias("batch_id"),
            "cell_id",
            center_lat_of(cid, self.cell_deg).alias("center_lat"),
            center_lon_of(cid, self.cell_deg).alias("center_lon"),
            "activity",
        ).write.mode("overwrite").parquet(self.path("updates", batch_id))


class RejectsSink(CleanPostsSink):
    """Writes the feed rows that a map does not count to ``root/rejects/batch=N``, each with its reason.

    Rows carry ``post_id, created_at, received_at, reason``. Of the rows without a reason, the
    first of each post counts; the others are duplicates, also of posts in earlier batches.
    """

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()
        try:
            valid = rows.where("reason is null")
            super().__call__(valid.select("post_id", "created_at"), batch_id)
            new = rows.sparkSession.read.schema("post_id BIGINT").parquet(self.path("out", batch_id))
            copies = valid.groupBy("post_id").agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies"))
            counted = copies.join(new.withColumn("new", F.lit(1)), "post_id", "left")
            extra = counted.select("post_id", "received_at", (F.col("copies") - F.coalesce("new", F.lit(0))).alias("extra"))
            rejects = rows.where("reason is not null").select("post_id", "received_at", "reason")
            rejects.unionByName(duplicate_rows(extra.where("extra > 0"))).write.mode("overwrite").parquet(
                self.path("rejects", batch_id)
            )
        finally:
            rows.unpersist()
