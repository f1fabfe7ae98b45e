"""One incremental load of a raw batch into the warehouse.

Order of work, so a failing check changes no table:

1. check the required columns;
2. read the mark (latest loaded time) and the largest fact key, once, as literals;
3. validate and write the quarantine (always, also when empty);
4. judge the candidates and pin the rows to append with a checkpoint, so later
   reads of the growing fact cannot change them;
5. append new line ids, then the fact rows, then the rejected rows with reasons.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.functions.time import ntz_literal
from floorwatch.model import LINE, TIME
from floorwatch.operators import loading, validation
from floorwatch.session import ensure_checkpoint_dir, pin
from floorwatch.sources.quarantine import write_quarantine
from floorwatch.sources.raw_log import check_required_columns
from floorwatch.sources.warehouse import Warehouse


class ConflictingBatchError(ValueError):
    """A batch holds rows the fact cannot take, and the load was asked to refuse it."""


@dataclass
class LoadPlan:
    """What a load would do, as lazy frames over the batch and the fact as it was."""

    clean: DataFrame
    quarantined: DataFrame
    candidates: DataFrame
    judged: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    new_lines: DataFrame
    mark: dt.datetime | None
    max_key: int


def plan_load(wh: Warehouse, raw: DataFrame, mode: str = "global") -> LoadPlan:
    """Judge a batch against the warehouse without writing anything."""
    if mode not in loading.MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {loading.MODES}")
    check_required_columns(raw.columns)
    fact = wh.every_event()
    mark, max_key = wh.mark_and_max_key()
    clean = validation.clean_events(raw).select(LINE, "status_id", TIME)
    if mode == "global":
        candidates = loading.newer_than_mark(clean, mark)
    elif mode == "per_line":
        candidates = loading.newer_than_line_marks(clean, wh.line_marks())
    else:
        span = clean.agg(F.min(TIME), F.max(TIME)).first()
        candidates = loading.absent_from_fact(clean, fact, (span[0], span[1]))
    judged = loading.judged(candidates)
    return LoadPlan(
        clean=clean,
        quarantined=validation.quarantined_events(raw),
        candidates=candidates,
        judged=judged,
        accepted=loading.accepted_rows(judged),
        rejected=loading.rejected_rows(judged),
        new_lines=loading.new_lines(clean, wh.lines()),
        mark=mark,
        max_key=max_key,
    )


@dataclass
class LoadResult:
    load_id: str
    appended: DataFrame
    rejected: DataFrame
    quarantine_path: str
    mark: dt.datetime | None


def run_load(
    wh: Warehouse,
    raw: DataFrame,
    mode: str = "global",
    load_data: bool = True,
    on_conflict: str = "reject",
    run_time: dt.datetime | None = None,
) -> LoadResult:
    """Validate, quarantine and (unless ``load_data`` is False) load one raw batch.

    ``on_conflict="raise"`` refuses the whole batch, before any table write, when a
    candidate would be rejected; the default records such rows in the reject table.
    """
    spark = raw.sparkSession
    ensure_checkpoint_dir(spark)
    check_required_columns(raw.columns)
    load_id = uuid.uuid4().hex
    run_time = run_time or dt.datetime.now().replace(microsecond=0)
    if not load_data:
        return _validate_only(wh, raw, load_id)
    # Validation does not read the fact, so a lost cached block is simply recomputed.
    flagged = validation.flag_rows(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        plan = plan_load(wh, flagged, mode)
        # Candidates of the key and per-line rules read the fact; pin them before it grows.
        judged = pin(plan.judged, "judged")
        rejected = loading.rejected_rows(judged)
        if load_data and on_conflict == "raise" and not rejected.isEmpty():
            raise ConflictingBatchError("batch holds conflicting keys or over-long line ids")
        quarantine_path = write_quarantine(plan.quarantined, wh.quarantine_path)

        to_append = loading.assign_event_keys(loading.accepted_rows(judged), plan.max_key + 1)
        wh.append_lines(plan.new_lines)
        wh.append_fact(to_append, load_id)
        wh.append_rejects(all_rejects(flagged, rejected, run_time, wh.max_reject_key()))
    finally:
        flagged.unpersist()
    wh.register_views()  # a view keeps the files it was made with
    appended = wh.appended_fact().where(F.col("load_id") == F.lit(load_id)).drop("load_id", "delivery_date")
    return LoadResult(load_id, appended, rejected, quarantine_path, plan.mark)


def all_rejects(flagged: DataFrame, rejected: DataFrame, run_time: dt.datetime, key_offset: int,
                keep_delivery: bool = False) -> DataFrame:
    """Reject-table rows for a batch: quarantined raw rows and refused candidates.

    One increasing id over the union keeps ``reject_key`` distinct across both parts.
    ``keep_delivery`` records each row's delivery day (used by delivery replays).
    """
    bad = validation.reject_events(flagged, run_time, keep_delivery=keep_delivery).drop("reject_key")
    refused = load_reject_rows(rejected if keep_delivery else rejected.drop("delivery_date"), run_time, 0)
    refused = refused.drop("reject_key")
    if "delivery_date" in bad.columns and "delivery_date" not in refused.columns:
        refused = refused.withColumn("delivery_date", F.lit(None).cast("date"))
    if "delivery_date" in refused.columns and "delivery_date" not in bad.columns:
        bad = bad.withColumn("delivery_date", F.lit(None).cast("date"))
    both = bad.unionByName(refused)
    return both.select(
        (F.monotonically_increasing_id() + F.lit(key_offset + 1)).alias("reject_key"), *both.columns
    )


def _validate_only(wh: Warehouse, raw: DataFrame, load_id: str) -> LoadResult:
    """Split the batch and write its quarantine; read and write no warehouse table."""
    spark = raw.sparkSession
    quarantine_path = write_quarantine(validation.quarantined_events(raw), wh.quarantine_path)
    fact_cols = "event_key bigint, production_line_id string, status_id tinyint, event_time timestamp_ntz"
    empty = spark.createDataFrame([], fact_cols)
    rejected = spark.createDataFrame([], fact_cols + ", error_reason string").drop("event_key")
    return LoadResult(load_id, empty, rejected, quarantine_path, None)


def load_reject_rows(rejected: DataFrame, run_time: dt.datetime, key_offset: int) -> DataFrame:
    from floorwatch.model import STATUS_CODES

    names = None
    for name, code in STATUS_CODES.items():
        cond = F.col("status_id") == F.lit(code)
        names = F.when(cond, F.lit(name)) if names is None else names.when(cond, F.lit(name))
    extra = ["delivery_date"] if "delivery_date" in rejected.columns else []
    return rejected.select(
        (F.monotonically_increasing_id() + F.lit(key_offset + 1)).alias("reject_key"),
        LINE,
        names.alias("status_name"),
        TIME,
        "error_reason",
        ntz_literal(run_time).alias("rejection_timestamp"),
        *extra,
    )
