"""Most frequent words per group (cell, or cell and window)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import BROADCAST_ROW_LIMIT
from gridpulse.functions.text import words
from gridpulse.workspace import broadcast_checked


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct normalised stop words (trimmed, lower-cased, empty ones dropped)."""
    w = F.lower(F.trim(F.col("word")))
    return stop_words.select(w.alias("word")).where(F.col("word") != "").distinct()


def word_counts(posts: DataFrame, stop_words: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., word, n``: occurrences of each non-stop word per group."""
    exploded = posts.select(*keys, F.explode(words(F.col("text"))).alias("word"))
    stops = broadcast_checked(stop_word_set(stop_words), BROADCAST_ROW_LIMIT)
    kept = exploded.join(stops, "word", "left_anti")
    return kept.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, keys: list[str], k: int = 3, shards: int = 64) -> DataFrame:
    """Per group, words ranked by ``n`` descending then word ascending; ranks 1..k.

    Ranking runs in two steps so no task holds a whole group's vocabulary: each
    group's words are hashed into ``shards`` sub-groups and ranked there first;
    a group's top ``k`` is always among its sub-groups' top ``k``.
    """
    order = [F.desc("n"), F.asc("word")]
    shard = F.pmod(F.hash("word"), F.lit(int(shards)))
    first = counts.withColumn("_shard", shard).withColumn(
        "_r", F.row_number().over(Window.partitionBy(*keys, "_shard").orderBy(*order))
    )
    candidates = first.where(F.col("_r") <= k).drop("_shard", "_r")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))
