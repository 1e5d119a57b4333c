"""Where jobs keep their state and outputs, and guarded broadcasts.

Jobs write checkpoints, logs and result tables under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a cluster), each
run in a fresh sub-folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``, a shared file
    system). A local-mode session without one gets a fresh scratch folder on
    this machine, registered on the session so every job of the session uses it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
        root = tempfile.mkdtemp(prefix="gridpulse-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/gridpulse/{job}/{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, path: str, schema) -> bool:
    """True when a Parquet table is present at ``path`` (read with its declared schema)."""
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException:
        return False


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in this run, on whatever file system it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_checked(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    Counting a lookup table is cheap; above the limit the join falls back to a
    shuffle join planned by Spark, so the broadcast never grows with the data.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it.

    Iterative jobs call this so their plans stay short; the data survives the
    loss of an executor because it lives on the shared file system.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
