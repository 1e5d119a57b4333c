"""Running streaming queries to completion over the data available now."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridpulse.workspace import table_exists

#: How many of its last progress reports a query keeps.
PROGRESS_KEPT = "spark.sql.streaming.numRecentProgressUpdates"
#: Over how many partitions a new query deals its rows and its state.
PARTITIONS = "spark.sql.shuffle.partitions"
#: Seconds between looks at a running query's reports.
LOOK_SECONDS = 10


def late_rows(query: StreamingQuery) -> int:
    """Rows that came later than the query waits, and are missing from its output."""
    return sum(op.numRowsDroppedByWatermark for p in query.recentProgress for op in p.stateOperators)


def run_available(writer: DataStreamWriter, late_log: str | None = None, many_batches: bool = False) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it has
    processed everything present at start (then it stops by itself).

    With ``late_log``, a folder of the job, it fails if rows came later than the stream waits. Their
    batches are committed by then, so a repeated run would not see them again: their number is noted in
    the folder, and every later run fails too, until the job is rebuilt in a new folder.

    With ``many_batches``, for a feed that is taken a few files at a time, a new query keeps its state in no
    more partitions than the cluster has cores: each batch writes a file for every partition of every
    aggregation, however few rows it has. A query that goes on keeps the number with which it began.
    """
    spark = writer._spark

    def refuse(late):
        raise RuntimeError(f"{late} rows came after their windows had closed; rebuild the job in a new folder and wait longer for late rows")

    if late_log and table_exists(spark, late_log, "late BIGINT"):
        refuse(spark.read.schema("late BIGINT").parquet(late_log).first()[0])
    kept = {name: spark.conf.get(name) for name in (PROGRESS_KEPT, PARTITIONS)}
    spark.conf.set(PROGRESS_KEPT, 2**31 - 1)  # late rows are reported batch by batch, and a long feed has many
    if many_batches:
        spark.conf.set(PARTITIONS, min(int(kept[PARTITIONS]), spark.sparkContext.defaultParallelism))
    late, err = 0, None
    try:
        query = writer.trigger(availableNow=True).start()
        try:
            while not query.awaitTermination(LOOK_SECONDS):
                if late_log and late_rows(query):
                    query.stop()
        except Exception as failure:  # what came late before the failure has to be noted too
            err = failure
        late = late_rows(query) if late_log else 0
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    if late:
        spark.createDataFrame([(late,)], "late BIGINT").write.mode("overwrite").parquet(late_log)
        refuse(late)
    err = err or query.exception()
    if err is not None:
        raise err
    return query
