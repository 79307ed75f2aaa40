"""Session settings, shared working folders and lineage cuts.

Iterative jobs cut their lineage with reliable checkpoints.  Those, and any
intermediate tables, live below the shared folder the cluster names in
``spark.checkpoint.dir``; the library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def recommended_builder(master: str | None = None, partitions: int = 8):
    """A SparkSession builder with the settings the library is tuned for.

    Adaptive execution re-plans joins and skewed shuffles at run time, the
    session clock is UTC so revision times compare as written, and the
    context cleaner removes checkpoint files of states that are no longer
    referenced, which keeps long iterations from filling the shared folder.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the folder already set on the context, else the one named by
    ``spark.checkpoint.dir``.  Raises when neither is set, because a
    machine-local fallback would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors; "
            "iterative jobs checkpoint their state there"
        )
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/surfrank-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Let jobs shuffle into ``count`` partitions, as many as the buckets of the tables that they join."""
    before = spark.conf.get(PARTITIONS_CONF)
    spark.conf.set(PARTITIONS_CONF, str(count))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS_CONF, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Spark forgets how a checkpoint's rows are partitioned, so a later join or
    aggregate on the same key shuffles them again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename_folder(spark: SparkSession, src: str, dst: str) -> None:
    """Move a finished folder into place, atomically on HDFS-like stores."""
    fs, s = _hadoop_path(spark, src)
    _, d = _hadoop_path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")
