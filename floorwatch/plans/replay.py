"""Load daily deliveries in order, resumably.

Deliveries are processed in ascending ``delivery_date`` in steps of one or more
consecutive deliveries.  Inside a step every delivery is judged exactly as if it
were loaded alone after the ones before it:

``global``  a delivery's mark is the fact's latest time before the step, raised by
            the latest row each earlier delivery of the step appended.  A delivery
            appends its valid rows strictly after that mark, and its own latest
            appended row raises the mark for the next one; so the running maximum
            over earlier deliveries' valid rows is the mark a one-by-one load reads.
``key``     a (line, time) not in the fact is appended by the first delivery in
            which it is valid (clean, storable, one status within the delivery);
            later deliveries skip it, whatever status they give it.

A step writes its quarantine (rows tagged with their delivery), new line ids, fact rows
(with the delivery that brought them) and rejected rows, then records each of its
deliveries as finished.  A run stopped at any point resumes with the first
unfinished delivery; under the key rule a step that half-wrote before the stop
appends only what is still missing, so the final fact is the same.

A step holds a fixed number of deliveries (``deliveries_per_step``), the same however large
they are: row counts never decide how much is recorded, or lost by a stop, at once.  Several
deliveries share a step to save the fixed cost of a Spark job per table write.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorwatch.functions.time import ntz_literal
from floorwatch.model import LINE, TIME
from floorwatch.operators import loading, validation
from floorwatch.plans.load import all_rejects
from floorwatch.session import ensure_checkpoint_dir, pin
from floorwatch.sources.quarantine import write_quarantine
from floorwatch.sources.raw_log import check_required_columns
from floorwatch.sources.warehouse import Warehouse

DELIVERY = "delivery_date"


def _append_step(wh: Warehouse, batch: DataFrame, mode: str, run_time: dt.datetime) -> str:
    """Judge and append the deliveries in ``batch``; return the load id."""
    load_id = uuid.uuid4().hex
    batch = validation.flag_rows(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _judge_and_append(wh, batch, mode, run_time, load_id)
    finally:
        batch.unpersist()


def _judge_and_append(wh: Warehouse, batch: DataFrame, mode: str, run_time: dt.datetime, load_id: str) -> str:
    clean = validation.clean_events_with_delivery(batch)
    bad = validation.quarantined_events(batch, keep_delivery=True)
    # One quarantine version per step, each row tagged with its delivery.  Partitioning
    # the folder by delivery would create a directory per delivery per step, whose
    # commit cost dwarfs the rows; with one delivery per step a version is one delivery.
    write_quarantine(bad, wh.quarantine_path)
    wh.append_lines(loading.new_lines(clean, wh.lines()))

    # Both what is appended and what is rejected are read from it.
    judged = pin(loading.judged(clean, group=[DELIVERY]), "judged")
    valid = loading.accepted_rows(judged, group=[DELIVERY])
    rejected = loading.rejected_rows(judged)
    fact = wh.every_event()
    mark, max_key = wh.mark_and_max_key()
    if mode == "global":
        valid_time = F.when(F.col("error_reason").isNull(), F.col(TIME))
        per_delivery = judged.groupBy(DELIVERY).agg(F.max(valid_time).alias("_latest"))
        earlier = Window.orderBy(DELIVERY).rowsBetween(Window.unboundedPreceding, -1)
        start = ntz_literal(mark)
        marks = per_delivery.select(
            DELIVERY, F.greatest(start, F.max("_latest").over(earlier)).alias("_mark")
        )
        after = F.col("_mark").isNull() | (F.col(TIME) > F.col("_mark"))
        to_append = valid.join(marks, DELIVERY).where(after).drop("_mark")
        rejected = rejected.join(marks, DELIVERY).where(after).drop("_mark")
    elif mode == "key":
        span = clean.agg(F.min(TIME), F.max(TIME)).first()
        fresh = loading.absent_from_fact(valid, fact, (span[0], span[1]))
        first = Window.partitionBy(LINE, TIME).orderBy(DELIVERY)
        to_append = pin(
            fresh.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n"),
            "to-append",
        )
        loaded_on = to_append.select(LINE, TIME, F.col(DELIVERY).alias("_loaded_on"))
        rejected = (
            loading.absent_from_fact(rejected, fact, (span[0], span[1]))
            .join(loaded_on, [LINE, TIME], "left")
            .where(F.col("_loaded_on").isNull() | (F.col("_loaded_on") > F.col(DELIVERY)))
            .drop("_loaded_on")
        )
    else:
        raise ValueError(f"replay supports modes 'global' and 'key', not {mode!r}")

    rejected = pin(rejected, "rejected")
    keyed = loading.assign_event_keys(to_append, max_key + 1, order_first=[DELIVERY])
    wh.append_fact(keyed, load_id)
    # A delivery with reject rows that never finished belongs to this very step, stopped after
    # its one reject write; re-running the step must not write them again.
    half_written = wh.reject_deliveries().join(wh.progress().select(DELIVERY), DELIVERY, "left_anti")
    rejects = all_rejects(batch, rejected, run_time, wh.max_reject_key(), keep_delivery=True)
    wh.append_rejects(rejects.join(half_written, DELIVERY, "left_anti"))
    return load_id


def load_deliveries(
    wh: Warehouse,
    batch: DataFrame,
    mode: str = "key",
    run_time: dt.datetime | None = None,
) -> list[dt.date]:
    """Load every delivery in ``batch`` as one step and record them finished."""
    ensure_checkpoint_dir(batch.sparkSession)
    check_required_columns(batch.columns)
    run_time = run_time or dt.datetime.now().replace(microsecond=0)
    dates = sorted(r[0] for r in batch.select(DELIVERY).distinct().collect())
    if not dates:
        return []
    load_id = _append_step(wh, batch, mode, run_time)
    wh.record_progress(dates, load_id, dt.datetime.now().replace(microsecond=0))
    wh.register_views()
    return dates


#: Consecutive deliveries loaded, and recorded as finished, together.
DELIVERIES_PER_STEP = 250


def replay_deliveries(
    wh: Warehouse,
    raw: DataFrame,
    mode: str = "key",
    deliveries_per_step: int = DELIVERIES_PER_STEP,
    run_time: dt.datetime | None = None,
    max_steps: int | None = None,
    after_step: Callable[[list[dt.date]], None] | None = None,
) -> DataFrame:
    """Load the raw log's deliveries in ascending order, resuming after finished ones.

    ``max_steps`` ends the run early (the rest is picked up by the next run).
    Returns every fact row this warehouse appended, with its delivery day.
    """
    spark = raw.sparkSession
    ensure_checkpoint_dir(spark)
    check_required_columns(raw.columns)
    run_time = run_time or dt.datetime.now().replace(microsecond=0)
    finished = wh.finished_deliveries()
    pending = sorted(r[0] for r in raw.select(DELIVERY).distinct().collect() if r[0] not in finished)
    steps = [pending[i:i + deliveries_per_step] for i in range(0, len(pending), deliveries_per_step)]
    for n, step in enumerate(steps):
        if max_steps is not None and n >= max_steps:
            break
        batch = raw.where(F.col(DELIVERY).isin(*step))
        load_id = _append_step(wh, batch, mode, run_time)
        wh.record_progress(step, load_id, dt.datetime.now().replace(microsecond=0))
        if after_step is not None:
            after_step(step)
    wh.register_views()
    return appended_with_delivery(wh)


def appended_with_delivery(wh: Warehouse) -> DataFrame:
    return wh.appended_fact().select("event_key", LINE, "status_id", TIME, DELIVERY)
