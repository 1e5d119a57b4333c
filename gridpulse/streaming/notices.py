"""Posts and their delete notices, joined as two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.time import MICROS, epoch_micros
from gridpulse.streaming.feeds import distinct_per_pane, with_clock

#: Copies are combined in panes of this length, so event times are known to within it.
PANE_SECONDS = 3


def delete_latency(posts: DataFrame, notices: DataFrame, ticks: DataFrame, max_wait_seconds: int, wait_seconds: int) -> DataFrame:
    """``post_id, received_at, deleted_at, stood_s``: each post once, when its notice has come or can no longer come.

    ``posts`` holds ``post_id, received_at`` and ``notices`` ``post_id, deleted_at``, copies included. A notice counts up to
    ``max_wait_seconds`` before or after its post, and both sides are kept as state for as long.
    """

    def once(rows, time):
        timed = with_clock(rows.withColumn("et", F.col(time)), ticks)
        found = distinct_per_pane(timed, [], wait_seconds, PANE_SECONDS, carry=(time,))
        # Ticks have no post. They need a key all the same, or the join would drop them and the clock stand still.
        return found.withColumn("key", F.coalesce("post_id", F.lit(0))).withColumn("is_tick", F.isnull("post_id"))

    left, right = once(posts, "received_at").alias("p"), once(notices, "deleted_at").alias("d")
    reach = F.expr(f"INTERVAL {int(max_wait_seconds) + PANE_SECONDS} SECONDS")  # a literal, from which Spark tells how long to keep state
    lag = epoch_micros(F.col("d.deleted_at")) - epoch_micros(F.col("p.received_at"))
    same = (F.col("p.key") == F.col("d.key")) & (F.col("p.is_tick") == F.col("d.is_tick"))
    near = (F.col("d.et") >= F.col("p.et") - reach) & (F.col("d.et") <= F.col("p.et") + reach)
    joined = left.join(right, same & near & (F.abs(lag) <= int(max_wait_seconds) * MICROS), "left")
    # A condition on both sides stays above the join, where it cannot keep a tick from moving the clock.
    return joined.where(F.least("p.post_id", "d.post_id").isNotNull()).select(
        "p.post_id", "p.received_at", "d.deleted_at", (lag / MICROS).alias("stood_s")
    )
