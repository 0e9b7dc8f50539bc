"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a join side may have to be shipped to every executor. A file listing
# row or a centre is well under 1 KiB, so this bounds a broadcast at a few hundred MiB.
BROADCAST_ROW_LIMIT = 2_000_000


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, job state and exported files.

    Taken from ``spark.checkpoint.dir``, which a cluster sets to storage every executor can
    reach. Only a local-mode session without that setting gets a fresh temporary folder, which
    is then also made the checkpoint folder of the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path under the work root that no earlier run has used."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the work root and read it back.

    For results used more than once: later steps read the table, also after executors are lost.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(table: DataFrame) -> DataFrame:
    """Deal the rows of a table just read to all cores where its files would leave most without work.

    Large tables have a scan task for every core anyway and are returned unchanged.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table.repartition(cores) if table.rdd.getNumPartitions() < cores else table


def row_count_at_most(df: DataFrame, limit: int) -> int | None:
    """Number of rows of ``df`` if it is at most ``limit``, else None; reads at most limit+1."""
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``limit`` rows.

    Larger inputs are returned unchanged, so the join falls back to a shuffle join (with
    adaptive skew splitting) instead of an executor running out of memory.
    """
    return F.broadcast(df) if row_count_at_most(df, limit) is not None else df
