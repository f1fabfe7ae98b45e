"""Dense 1-based positions in a total order, computed on the executors.

A global ``row_number()`` window runs in one task.  Instead the rows are sorted
with range partitioning and pinned with a reliable checkpoint, so partition ids
and the order inside each partition no longer change on recomputation.  Each
partition's row count gives its offset (a table with one row per partition, so
its broadcast is bounded by the partition count), and a row's position is its
partition offset plus its index inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorwatch.session import spread

_PID = "_fw_pid"
_IDX = "_fw_idx"


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 1) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... following ``order``.

    Rows equal under ``order`` take consecutive positions in an arbitrary order.
    Needs ``spark.checkpoint.dir`` (see :func:`floorwatch.session.ensure_checkpoint_dir`).
    """
    sorted_rows = df.orderBy(*order).persist(StorageLevel.MEMORY_AND_DISK)
    ordered = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias(_IDX),
    )
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"), F.min(_IDX).alias("_first"))
    running = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID,
        "_first",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
    )
    placed = tagged.join(F.broadcast(offsets), _PID)
    position = F.col("_offset") + (F.col(_IDX) - F.col("_first")) + F.lit(start)
    return placed.select(*df.columns, position.cast("long").alias(name))


def with_time_positions(
    df: DataFrame,
    time_col: str,
    ties: Sequence[str],
    name: str = "position",
    start: int = 1,
    leading: Sequence[str] = (),
    bucket_seconds: int = 60,
) -> DataFrame:
    """Positions in (``leading``, ``time_col``, ``ties``) order, without a global sort.

    Rows are grouped by (``leading``, time bucket).  A bucket's offset is the number
    of rows in all earlier buckets, found in two levels: a running sum over the buckets
    of each day, and one over the days, of which there are few.  A row's position is its
    bucket offset plus its ``row_number`` inside the bucket.  The result is a pure function of the rows, so
    a recomputed task reproduces it; a bucket holds at most ``bucket_seconds`` rows
    per distinct tie value when (time, ties) is unique.
    """
    from floorwatch.functions.time import SECONDS_PER_DAY, epoch_seconds

    bucket_cols = [*leading, "_fw_tb"]
    tagged = df.withColumn("_fw_tb", F.floor(epoch_seconds(F.col(time_col)) / F.lit(bucket_seconds)))
    counts = tagged.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_n"))
    day_cols = [*leading, "_fw_day"]
    counts = counts.withColumn("_fw_day", F.floor(F.col("_fw_tb") * bucket_seconds / SECONDS_PER_DAY))
    earlier = lambda window, n: F.coalesce(F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = counts.groupBy(*day_cols).agg(F.sum("_n").alias("_in_day"))
    days = days.select(*day_cols, earlier(Window.orderBy(*day_cols), "_in_day").alias("_before_day"))
    within = earlier(Window.partitionBy(*day_cols).orderBy("_fw_tb"), "_n")
    offsets = counts.withColumn("_within", within).join(days, day_cols).select(
        *bucket_cols, (F.col("_before_day") + F.col("_within")).alias("_offset"))
    in_bucket = Window.partitionBy(*bucket_cols).orderBy(F.col(time_col), *[F.col(c) for c in ties])
    placed = spread(tagged, *bucket_cols).join(offsets, bucket_cols).withColumn("_fw_rn", F.row_number().over(in_bucket))
    position = F.col("_offset") + F.col("_fw_rn") - F.lit(1) + F.lit(start)
    return placed.select(*df.columns, position.cast("long").alias(name))
