"""Load the raw log as a file stream, by key, with checkpointed progress.

Files are read with a fixed text schema (nothing inferred) and consumed oldest
first.  Each micro-batch goes through the same per-delivery judgment as the
delivery replay under the key rule: conflicts are judged within a delivery and a
key loaded earlier is never loaded again.  Because that rule only appends keys the
fact still lacks, a micro-batch replayed after a restart from the checkpoint adds
nothing twice, and the stream's own checkpoint makes sure none is skipped.

A delivery can be spread over several files and micro-batches, while its conflicts can be judged
only on all of it.  So rows wait in an inbox until a later delivery has arrived or the run
ends.  What still comes in for a delivery judged before is judged by itself.  The inbox is stored
by delivery day, and only the folders of unfinished days are read again.

Line totals are kept beside the fact: each load adds what its events change, found from
the events next to them.  The totals record up to which fact key they count, so events
appended just before a stop are counted by the next run, and none twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.model import LINE, RAW_TEXT_SCHEMA
from floorwatch.operators import history, intervals
from floorwatch.plans.replay import DELIVERY, appended_with_delivery, load_deliveries
from floorwatch.session import ensure_checkpoint_dir
from floorwatch.sources import fs
from floorwatch.sources.versions import current_version_path, publish
from floorwatch.sources.warehouse import Warehouse

TOTALS_SCHEMA = "production_line_id string, total_uptime_seconds bigint, floor_downtime_seconds bigint"
_KEPT_SCHEMA = f"{TOTALS_SCHEMA}, events bigint, upto_key bigint"


def raw_log_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The raw log folder as a stream of text rows, oldest files first."""
    return (
        spark.readStream.schema(RAW_TEXT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", False)
        .parquet(source_dir)
    )


def line_totals(wh: Warehouse) -> DataFrame:
    """The current per-line uptime and downtime table kept by the stream."""
    return _kept_totals(wh).drop("events", "upto_key")


def _kept_totals(wh: Warehouse) -> DataFrame:
    path = current_version_path(wh.spark, wh.path("line_totals"))
    if path is None:
        return wh.spark.createDataFrame([], _KEPT_SCHEMA)
    return wh.spark.read.schema(_KEPT_SCHEMA).parquet(path)


def refresh_line_totals(wh: Warehouse) -> None:
    """Count the fact's events that the totals don't hold yet and publish the new totals."""
    fact, statuses, kept = wh.fact(), wh.statuses(), _kept_totals(wh)
    counted, largest = kept.agg(F.max("upto_key")).first()[0], wh.mark_and_max_key()[1]
    up, down = "total_uptime_seconds", "floor_downtime_seconds"
    if counted is None:
        state_time = intervals.event_state_time(intervals.event_sequences(fact, statuses))
        sizes = state_time.groupBy(LINE).agg(F.count("*").alias("events"))
        totals = intervals.line_uptime_downtime(state_time).join(sizes, LINE)
    elif counted == largest:
        return
    else:
        is_new = F.col("event_key") > counted
        changes = history.changes_by(fact.where(is_new), fact.where(~is_new), statuses).withColumnRenamed("events", "added")
        events = F.coalesce("events", F.lit(0)) + F.coalesce("added", F.lit(0))
        # The side of a line's only event has no figure yet.
        total = lambda old, change, side: F.when(F.col("added").isNull(), F.col(old)).when(
            (events > 1) | (F.col(side) == 0), F.coalesce(old, F.lit(0)) + F.col(change)).alias(old)
        totals = kept.join(changes, LINE, "full").select(
            LINE, total(up, "uptime", "running"), total(down, "downtime", "stopped"), events.alias("events"))
    publish(totals.withColumn("upto_key", F.lit(largest).cast("long")), wh.path("line_totals"))


def _day_folders(spark: SparkSession, batch_path: str) -> dict[dt.date, str]:
    """The folder of each delivery day that a micro-batch left in the inbox."""
    stored = current_version_path(spark, batch_path)
    names = fs.subfolders(spark, stored) if stored else []
    return {dt.date.fromisoformat(name.removeprefix(f"{DELIVERY}=")): f"{stored}/{name}" for name in names}


def run_event_stream(
    wh: Warehouse,
    source_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    keep_line_totals: bool = False,
    run_time: dt.datetime | None = None,
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Consume every file now in ``source_dir`` (available-now trigger) into ``wh``.

    Returns every fact row appended so far, with the delivery day that brought it.  A stream
    that is not done after ``timeout_seconds`` is stopped and raises ``TimeoutError``.
    """
    spark = wh.spark
    ensure_checkpoint_dir(spark)
    if keep_line_totals:
        refresh_line_totals(wh)

    inbox = wh.path(f"inbox/{hashlib.sha1(checkpoint_dir.encode()).hexdigest()[:12]}")

    def load(rows: DataFrame) -> None:
        load_deliveries(wh, rows, mode="key", run_time=run_time)
        if keep_line_totals:
            refresh_line_totals(wh)

    waiting: dict[int, dict[dt.date, str]] = {}  # per micro-batch, the inbox folder of each unfinished day

    def load_waiting(batches: int, last_one_too: bool) -> None:
        """Judge the deliveries of the first ``batches`` micro-batches that are complete."""
        finished = wh.finished_deliveries()
        for i in range(batches):
            folders = waiting[i] if i in waiting else _day_folders(spark, f"{inbox}/batch={i}")
            waiting[i] = {day: folder for day, folder in folders.items() if day not in finished}
        days = sorted({day for folders in waiting.values() for day in folders})
        ready = set(days if last_one_too else days[:-1])
        if folders := [folder for found in waiting.values() for day, folder in found.items() if day in ready]:
            rows = spark.read.schema(RAW_TEXT_SCHEMA).option("basePath", inbox).parquet(*folders)
            load(rows.select(*RAW_TEXT_SCHEMA.fieldNames()))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if current_version_path(spark, f"{inbox}/batch={batch_id}") is None:
            late = batch.where(F.col(DELIVERY).isin(*(wh.finished_deliveries() or [None])))
            if not late.isEmpty():
                load(late)
            publish(batch, f"{inbox}/batch={batch_id}", partition_by=[DELIVERY])
        load_waiting(batch_id + 1, last_one_too=False)

    query = (
        raw_log_stream(spark, source_dir, files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    if query.awaitTermination(timeout_seconds) is False:
        query.stop()
        raise TimeoutError(f"the stream was stopped after {timeout_seconds} s; the next run continues it")
    if query.exception() is not None:
        raise query.exception()
    if query.lastProgress:
        load_waiting(query.lastProgress["batchId"] + 1, last_one_too=True)
    return appended_with_delivery(wh)
