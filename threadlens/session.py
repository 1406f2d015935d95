"""Session-level helpers: shared work folders, checked broadcasts and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dictionary-like side (rows) that is ever broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path set by the operator. Only a local
    session without the setting gets a private folder, which keeps tests self-contained.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        local_dir = tempfile.mkdtemp(prefix="threadlens-ckpt-")
        sc.setCheckpointDir(local_dir)
        return local_dir
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/threadlens/{job}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` as a broadcast side only after counting that it holds at most ``limit`` rows.

    Larger inputs are returned unhinted, so the planner falls back to a shuffle join.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage.

    Used where later steps must see exactly the same rows (for example positional ids), and
    to make a long plan survive the loss of executors without recomputing from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Unlike ``stable`` this forgets the sort orders and filters that Spark knows of the rows.
    In a loop of joins those double each time, until planning takes minutes. The sizes of the
    new table are known, so small ones are broadcast without a hint.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tune(spark: SparkSession) -> SparkSession:
    """Session settings the jobs are planned for.

    - Adaptive execution re-plans joins and coalesces small shuffle partitions at run time,
      and splits skewed join partitions.
    - Joins keyed by (document, term) reuse a partitioning by document alone, so the many
      per-document joins of keyword extraction add no shuffles.
    - Repeated JSON keys keep the last value, as JSON parsers commonly do.
    - Coalesced shuffle partitions may be as small as 16 KB: text stages turn each shuffled
      post into about a hundred token rows and several sorts, so even a small shuffle should
      stay spread over all cores.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    return spark


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob on any Hadoop-compatible file system, sorted."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path) or []
    return sorted(str(s.getPath().toString()) for s in found)
