"""Replace a table's content without deleting anything.

Each write goes to a new ``v=<sequence>`` folder under the table folder.  Spark
marks a committed write with ``_SUCCESS``; readers take the newest committed
version, so a reader never sees a half-written replacement and a failed write
leaves the previous content current.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from floorwatch.sources import fs


def new_version_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_version_path(spark: SparkSession, table_path: str) -> str | None:
    """The newest committed version folder of the table, or None."""
    return next(committed_version_paths(spark, table_path), None)


def committed_version_paths(spark: SparkSession, table_path: str) -> Iterator[str]:
    """The table's committed version folders, newest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_path)
    hfs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not hfs.exists(root):
        return
    names = []
    for status in hfs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            names.append(name)
    for name in sorted(names, reverse=True):
        path = f"{table_path.rstrip('/')}/{name}"
        if fs.exists(spark, f"{path}/_SUCCESS"):
            yield path


def publish(df: DataFrame, table_path: str, fmt: str = "parquet", options: dict | None = None,
            partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the table's new current version and return its folder."""
    path = new_version_path(table_path)
    writer = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.mode("errorifexists").save(path)
    return path
