"""Session helpers: where jobs write their tables, and checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A table whose size is bounded by construction (one row per column, per
# metric, ...) may be broadcast explicitly when it holds at most this many
# rows.  Joins with tables that grow with the data (one row per series or
# per bucket) are left to adaptive execution, which broadcasts a side only
# after measuring it and shuffles otherwise.
BROADCAST_MAX_ROWS = 100_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables, models and stream checkpoints.

    Taken from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh temporary folder; a cluster session must name a
    folder that every executor can reach.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it to a shared folder "
            "that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="heliotrope-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, below the work folder."""
    return f"{work_dir(spark)}/heliotrope/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    Reading the written table back cuts the lineage, so a lost executor
    costs a re-read of the table instead of a rerun of the whole job.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_samples(df: DataFrame, path: str) -> DataFrame:
    """``write_table`` for history windows.

    Neighbouring windows share all rows but one.  Plain values keep these repeats visible to the compression;
    a dictionary would hide them."""
    df.write.mode("overwrite").option("parquet.enable.dictionary", "false").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession):
    """Let Spark delete the shuffle files of every query as soon as it ends.

    For jobs that write each step as a table and read it back, so that no later
    query needs them.  Otherwise they stay until Spark's driver collects garbage."""
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


def drop_tables(spark: SparkSession, *paths: str) -> None:
    """Delete tables that the running job has written and no longer reads."""
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a table whose row count is bounded by construction.

    The bound is checked: the table is persisted and counted once (callers
    pass small aggregates such as one row per series), and a larger table
    is joined with a shuffle instead.
    """
    df = df.persist()
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
