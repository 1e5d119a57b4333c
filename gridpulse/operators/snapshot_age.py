"""How old the map was that a client got."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.time import MICROS, epoch_micros


def snapshot_age(polls: DataFrame, writes: DataFrame, slot_seconds: int = 60) -> DataFrame:
    """``poll_id, batch_id, batch_time, age_s``: the last batch of ``writes`` up to each poll's time, null before the first.

    Of batches with the same time the largest id counts. Polls and batches meet by time slot. Each slot
    holds its own batches and the last one before it, so no poll is compared with the whole log.
    """
    slot = lambda us: F.floor(us / (slot_seconds * MICROS)).alias("slot")
    batches = writes.groupBy(epoch_micros(F.col("batch_time")).alias("us")).agg(F.max("batch_id").alias("batch_id"))
    batch = F.struct("us", "batch_id")
    slots = batches.groupBy(slot(F.col("us"))).agg(F.collect_list(batch).alias("own"), F.max(batch).alias("last"))
    polls = polls.select("poll_id", epoch_micros(F.col("polled_at")).alias("at")).withColumn("slot", slot(F.col("at")))
    before = F.last("last", ignorenulls=True).over(Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    slots = polls.select("slot").distinct().join(slots, "slot", "full").select("slot", "own", before.alias("before"))
    known = F.concat(F.coalesce("own", F.array().cast("array<struct<us:bigint,batch_id:bigint>>")), F.array("before"))
    found = polls.join(slots, "slot").select("poll_id", "at", F.array_max(F.filter(known, lambda b: b["us"] <= F.col("at"))).alias("batch"))
    return found.select(
        "poll_id", "batch.batch_id", F.timestamp_micros("batch.us").alias("batch_time"),
        ((F.col("at") - F.col("batch.us")) / MICROS).alias("age_s"),
    )
