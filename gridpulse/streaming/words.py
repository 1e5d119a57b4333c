"""Streaming top words per cell and one-minute window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.config import BROADCAST_ROW_LIMIT
from gridpulse.functions.text import words
from gridpulse.operators.words import top_k
from gridpulse.workspace import broadcast_checked


def window_word_counts(events: DataFrame, stops: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Closed ``(cell, window, word)`` counts, stop words removed (append mode).

    ``stops`` is a small static table joined by broadcast up to a checked size. Clock ticks carry
    no text and yield no words; no filter on the cell is applied, since it
    would be pushed below the watermark and keep ticks from moving the clock.
    """
    exploded = events.select("et", "cell_id", F.explode(words(F.col("text"))).alias("word"))
    kept = exploded.join(broadcast_checked(stops, BROADCAST_ROW_LIMIT), "word", "left_anti")
    return kept.groupBy(F.window("et", f"{int(window_seconds)} seconds").alias("w"), "cell_id", "word").agg(
        F.count(F.lit(1)).alias("n")
    )


class RankingSink:
    """``foreachBatch`` function ranking each closed window's words into ``root/batch=N``.

    Append mode hands every closed window's counts to exactly one batch, so a
    batch holds complete windows; re-running a batch rewrites its folder.
    """

    def __init__(self, root: str, k: int = 3):
        self.root = root.rstrip("/")
        self.k = k

    def __call__(self, counts: DataFrame, batch_id: int) -> None:
        flat = counts.select("cell_id", F.col("w.start").alias("window_start"), "word", "n")
        ranked = top_k(flat, ["cell_id", "window_start"], self.k)
        ranked.select("cell_id", "window_start", "word", F.col("n").cast("long").alias("n"), "rank").write.mode(
            "overwrite"
        ).parquet(f"{self.root}/batch={batch_id}")
