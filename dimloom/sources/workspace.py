"""Shared work folders for checkpoints, stream state and scratch tables.

Everything an executor must be able to read back after a failure lives under
the folder named by ``spark.checkpoint.dir``, which on a cluster is a shared
file system. Only a local-mode session without that setting falls back to a
fresh folder on the local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints and scratch tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        _ensure_rdd_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="dimloom-work-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder that every "
        "executor can read and write, such as one on HDFS or object storage")


def _ensure_rdd_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared work folder (not created)."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def scratch_table(df, label: str):
    """Write ``df`` as Parquet to a new folder under the shared work folder and
    read it back; returns ``(table, path)``.

    Like a reliable checkpoint this cuts the lineage and survives the loss of
    executors. Unlike one, the table read back carries the real size of its
    files, so the planner's size estimates stay true from one step of an
    iteration to the next instead of compounding. Rows (and any ids they
    carry) are fixed once written.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def remove_scratch_table(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_table`` wrote in this run.

    Only paths under the shared work folder are accepted; a folder anywhere
    else is never touched.
    """
    root = shared_work_dir(spark) + "/"
    if not path.startswith(root):
        raise ValueError(f"{path} is not a scratch table under {root}")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
