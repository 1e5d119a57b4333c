"""Connected groups of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.workspace import cut_lineage


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): the smallest node that links lead to.

    Large-star and small-star steps take turns: first every node passes its larger
    neighbours on to its smallest one, then its smaller neighbours. Links never get more,
    and after a logarithmic number of rounds each node hangs on its root alone. Every
    round is checkpointed, so a lost executor costs one round at most.
    """
    links = cut_lineage(
        links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    state = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = both.join(least, "node").where("other > node").select("other", F.least("node", "least").alias("low"))
        large = large.toDF("high", "low").distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low != least").select("low", "least")
        links = cut_lineage(small.union(least).toDF("high", "low").distinct())
        found = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                links.select("low", "low").distinct()
            )
        state = found
