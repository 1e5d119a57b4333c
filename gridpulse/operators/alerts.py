"""Cells that are much busier than they were in the hour before."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import SLIDE_SECONDS, WINDOW_SECONDS
from gridpulse.functions.time import MICROS

BASELINE_SECONDS = 3600


def activity_alerts(
    panes: DataFrame,
    factor: float = 2,
    min_posts: int = 5,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    baseline_seconds: int = BASELINE_SECONDS,
) -> DataFrame:
    """``cell_id, window_end, activity, baseline`` where activity exceeds ``factor`` times the baseline.

    ``panes`` holds ``cell_id, pane_us, first_us, n``: posts per cell and pane, and when the
    first of them was created. The baseline is the cell's posts per minute in the hour before
    the window; time before the first post of any cell does not count. The comparison is
    exact. Each cell is looked at in stretches of time, with the hour before as context.
    """
    step, window, reach = slide_seconds * MICROS, window_seconds * MICROS, (window_seconds + baseline_seconds) * MICROS
    began = panes.select(F.min("first_us")).scalar()
    ends = F.sequence(F.col("pane_us") + step, F.col("pane_us") + window, F.lit(step))
    busy = (
        panes.select("cell_id", F.explode(ends).alias("us"), "n")
        .groupBy("cell_id", "us").agg(F.sum("n").alias("activity")).where(F.col("activity") >= min_posts)
    )
    stretch = F.floor(F.col("us") / (2 * reach))
    past = panes.select("cell_id", F.col("pane_us").alias("us"), "n").withColumn(
        # A pane also counts for windows that end up to an hour and a minute later.
        "stretch", F.explode(F.array_distinct(F.array(stretch, F.floor((F.col("us") + reach) / (2 * reach)))))
    )
    asked = busy.withColumn("stretch", stretch)
    before = Window.partitionBy("cell_id", "stretch").orderBy("us").rangeBetween(-reach, -window - step)
    seen = asked.unionByName(past, allowMissingColumns=True).withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    length = F.col("us") - window - F.greatest(F.col("us") - reach, began)
    exact = lambda c, digits: c.cast(f"decimal({digits},0)")
    above = exact(F.col("activity"), 12) * exact(F.col("length"), 10) > (
        F.lit(Decimal(str(factor))) * exact(F.col("before"), 14) * F.lit(60 * MICROS)
    )
    return seen.where("activity is not null").withColumn("length", length).where((F.col("length") > 0) & above).select(
        "cell_id", F.timestamp_micros("us").alias("window_end"), F.col("activity").cast("long").alias("activity"),
        (F.col("before") * (60.0 * MICROS) / F.col("length")).alias("baseline"),
    )
