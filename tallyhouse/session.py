"""Session-level settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, and
    ``DataFrame.checkpoint`` writes there too, so the folder is also
    registered with the SparkContext when only the setting names it.  A local
    session without the setting gets a fresh local folder; on a cluster that
    folder would exist on one machine only, so the setting is required there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tallyhouse-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


# Spark holds the rows of a task in many times this much memory once it sorts them
SIZE_PER_TASK = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def deal_by_size(spark: SparkSession) -> None:
    """Let the number of tasks follow the data, so that a task's memory does not grow with it.

    Shuffles start with many partitions, which Spark joins into tasks of about
    16 MB, and a task reads 16 MB of files at most, as it may sort them to write
    them by month.  Values that the session already has are kept.
    """
    for name, value in SIZE_PER_TASK.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and cut its lineage.

    Used where several actions read the same derived data; a lost executor
    then costs a re-read of the checkpoint files, not a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_once(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into Parquet files below the checkpoint root and read it back.

    Beside ``materialize`` this takes a fraction of the disk, and readers open
    only the columns they need, which tells where the rows are many.
    """
    path = new_work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def warehouse_folder(spark: SparkSession) -> str:
    """Where jobs keep the stored warehouse unless they are told otherwise."""
    return f"{checkpoint_root(spark)}/tallyhouse/warehouse"


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tallyhouse/{label}-{uuid.uuid4().hex[:12]}"
