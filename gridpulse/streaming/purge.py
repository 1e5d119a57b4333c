"""A posts table that honours delete notices, in whatever order posts and notices arrive.

The table is kept by creation day. A micro-batch writes every day that it touches anew, as
``root/posts/batch=N/day=D``: the posts stored so far and the new ones, without those that a
notice names. Only then it lists these days in ``root/days/batch=N``, so readers see whole days,
and a batch that is run again writes the same folders again. Notices are kept in
``root/notices``, for posts and copies that come later.

A day is rewritten for a single deletion, so the job suits a run every hour or so and not
one every few seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.sources.schemas import POSTS
from gridpulse.workspace import remove_own

STORED = T.StructType([*POSTS.fields, T.StructField("batch", T.LongType()), T.StructField("day", T.StringType())])
DAYS_SCHEMA = "day STRING, batch BIGINT"
NOTICES_SCHEMA = "post_id BIGINT, batch BIGINT"


def _day(ts: str) -> Column:
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd"), F.lit("undated"))


def stored_posts(spark: SparkSession, root: str, before_batch: int | None = None) -> DataFrame:
    """The posts table with its ``day``: the newest version of each day (of batches up to ``before_batch``)."""
    days = spark.read.schema(DAYS_SCHEMA).parquet(f"{root}/days")
    if before_batch is not None:
        days = days.where(F.col("batch") < before_batch)
    newest = days.groupBy("day").agg(F.max("batch").alias("batch"))
    posts = spark.read.schema(STORED).parquet(f"{root}/posts")
    return posts.join(newest, ["day", "batch"], "left_semi").select(*POSTS.names, "day")


def superseded_days(spark: SparkSession, root: str) -> DataFrame:
    """``batch, day`` of folders under ``root/posts`` that a newer version has replaced.

    A run removes those that it wrote itself. Older ones still hold deleted posts until their
    owner removes them; this is the list.
    """
    days = spark.read.schema(DAYS_SCHEMA).parquet(f"{root}/days")
    newest = days.groupBy("day").agg(F.max("batch").alias("newest"))
    return days.join(newest, "day").where("batch < newest").select("batch", "day")


class PurgeSink:
    """``foreachBatch`` function for rows of the posts table with a flag ``deleted``, true for a notice."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.newest: dict[str, int] = {}  # batch of this run that last wrote a day
        self.replaced: list[str] = []

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        self.remove_replaced()  # the batch before this one is complete and will not run again
        rows = rows.persist()
        try:
            self._apply(rows, batch_id)
        finally:
            rows.unpersist()

    def _apply(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        rows.where("deleted").select("post_id").distinct().write.mode("overwrite").parquet(
            f"{self.root}/notices/batch={batch_id}"
        )
        notices = spark.read.schema(NOTICES_SCHEMA).parquet(f"{self.root}/notices").where(F.col("batch") <= batch_id)
        posts = rows.where("not deleted").drop("deleted").withColumn("day", _day("ts"))
        touched = posts.select("day")
        if batch_id > 0:
            stored = stored_posts(spark, self.root, batch_id)
            hit = stored.join(notices.where(F.col("batch") == batch_id), "post_id", "left_semi")
            touched = touched.union(hit.select("day"))
        days = [r.day for r in touched.distinct().collect()]
        if batch_id > 0:
            posts = posts.unionByName(stored.where(F.col("day").isin(days)))
        posts.dropDuplicates(["post_id"]).join(notices, "post_id", "left_anti").write.mode("overwrite").partitionBy(
            "day"
        ).parquet(f"{self.root}/posts/batch={batch_id}")
        spark.createDataFrame([(d,) for d in days], "day STRING").write.mode("overwrite").parquet(
            f"{self.root}/days/batch={batch_id}"
        )
        self.replaced = [f"{self.root}/posts/batch={self.newest[d]}/day={d}" for d in days if d in self.newest]
        self.newest |= dict.fromkeys(days, batch_id)

    def remove_replaced(self) -> None:
        """Remove the folders of this run that the last batch has replaced."""
        while self.replaced:
            remove_own(SparkSession.active(), self.replaced.pop())
