"""Session settings the jobs rely on: a shared checkpoint folder and scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that is used as it
    is.  Only when none is set (a local session, as in tests) is a fresh local
    folder created and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="floorwatch-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one job run."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def pin(df: DataFrame, name: str = "pinned", rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage in one pass (an eager ``checkpoint()`` computes its input
    twice) and fixes the rows, so later reads of tables that the job is about to
    append to cannot change them.  ``rows_per_file`` bounds the rows of a file (0: no bound):
    a task holds many rows of a file in memory at once, which is too much if each is megabytes large.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal ``df`` by ``keys`` over all shuffle partitions of the session.

    Spark merges the partitions of its own shuffles until few more than one per core are left.  That
    goes by their packed size, of which status events have little, so a task would sort or count
    ever more rows as the tables grow.  These partitions are not merged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
