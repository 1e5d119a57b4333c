"""Approximate aggregates: distinct authors, delay quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.config import CELL_DEG
from gridpulse.functions.grid import cell_id
from gridpulse.functions.time import delay_seconds


def distinct_users_per_cell(posts: DataFrame, cell_deg: int = CELL_DEG, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per cell (relative s.d. ``rsd``).

    Each task keeps one fixed-size sketch per cell and the shuffle moves
    sketches, not user ids.
    """
    return posts.groupBy(cell_id(F.col("lat"), F.col("lon"), cell_deg).alias("cell_id")).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users")
    )


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def delay_quantiles(posts: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``received_at - created_at`` (seconds, delays >= 0).

    ``percentile_approx`` keeps a mergeable summary per task; its rank error is
    at most ``1 / accuracy`` of the row count. Empty input gives NULL values.
    """
    delay = delay_seconds(F.col("created_at"), F.col("received_at"))
    qs = [float(q) for q in quantiles]
    summary = posts.select(delay.alias("d")).where(F.col("d") >= 0).agg(
        F.percentile_approx("d", qs, accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("lag_s"))
    padded = F.when(F.col("v").isNull(), F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("quantile"),
        F.array(*[F.lit(None).cast("double") for _ in qs]).alias("lag_s"),
    )).otherwise(pairs)
    return summary.select(F.explode(padded).alias("p")).select(
        F.col("p.quantile").cast("double").alias("quantile"), F.col("p.lag_s").cast("double").alias("lag_s")
    )


def heavy_hitter_cells(posts: DataFrame, phi: float = 0.01, cell_deg: int = CELL_DEG) -> DataFrame:
    """Cells holding at least ``phi`` of all accepted posts, with their counts.

    The grid bounds the key space, so exact per-cell counts cost one scan and
    one shuffle of at most one row per cell per task; the counts are exact,
    which is within any error bound. The total is a scalar subquery summing
    the per-cell counts; Spark reuses the counts' shuffle for it.
    """
    counts = posts.groupBy(cell_id(F.col("lat"), F.col("lon"), cell_deg).alias("cell_id")).agg(
        F.count(F.lit(1)).alias("approx_posts")
    )
    total = counts.select(F.sum("approx_posts")).scalar()
    return counts.where(F.col("approx_posts") >= F.lit(phi) * total).select("cell_id", "approx_posts")
