"""Travel alerts on a stream: authors' last posts are kept between micro-batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.distance import EARTH_RADIUS_KM
from gridpulse.operators.travel import MAX_KMH, MIN_KM, impossible_travel
from gridpulse.sources.schemas import GEO_POSTS

LAST_POSTS = "user_id BIGINT, post_id BIGINT, created_at TIMESTAMP, lat DOUBLE, lon DOUBLE"


class TravelSink:
    """``foreachBatch`` function that appends the alerts of each batch to ``root/out/batch=N``.

    A batch brings posts in the order of their creation time: all later ones come in later batches. Each
    author's last post is written to ``root/last/batch=N``, so a batch that runs again finds what it found before.
    It is kept for as long as it takes to get to the other side of the earth, since after that no jump is too fast.
    """

    def __init__(self, root: str, max_kmh: float = MAX_KMH, min_km: float = MIN_KM):
        self.root = root.rstrip("/")
        self.max_kmh, self.min_km = max_kmh, min_km
        self.kept_seconds = math.ceil(math.pi * EARTH_RADIUS_KM / max_kmh * 3600)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        posts = rows.where("post_id is not null").select(*(c.split()[0] for c in LAST_POSTS.split(", ")))
        if batch_id > 0:
            posts = posts.unionByName(rows.sparkSession.read.schema(LAST_POSTS).parquet(f"{self.root}/last/batch={batch_id - 1}"))
        posts = posts.persist()
        try:
            alerts = impossible_travel(posts, self.max_kmh, self.min_km)
            alerts.write.mode("overwrite").parquet(f"{self.root}/out/batch={batch_id}")
            newest = posts.agg(F.max("created_at")).first()[0]
            recent = posts if newest is None else posts.where(
                F.col("created_at") >= F.lit(newest) - F.make_dt_interval(secs=F.lit(self.kept_seconds))
            )
            last = recent.groupBy("user_id").agg(F.max(F.struct("created_at", "post_id", "lat", "lon")).alias("last"))
            last.select("user_id", "last.*").write.mode("overwrite").parquet(f"{self.root}/last/batch={batch_id}")
        finally:
            posts.unpersist()
