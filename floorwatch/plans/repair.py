"""Load a batch together with those of its quarantined rows that can be repaired.

Clean rows are loaded first, by key.  A repaired row only fills a gap: it is skipped when
the fact or any clean row of the batch, loaded or rejected, has its line and time.  The
others are judged like clean candidates.  What is beyond repair becomes the quarantine's
current content; repaired rows that are refused go to the reject table with the reason.

A run that was stopped can be started again: rows already in the fact are skipped.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.model import FACT_COLUMNS, LINE, TIME
from floorwatch.operators import loading, validation
from floorwatch.operators.repair import repaired_events
from floorwatch.plans.load import load_reject_rows, run_load
from floorwatch.session import pin
from floorwatch.sources.quarantine import write_quarantine
from floorwatch.sources.warehouse import Warehouse


def run_repair_load(wh: Warehouse, raw: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Load ``raw`` by key, then its repaired rows; return the fact rows that the repair added."""
    run_time = run_time or dt.datetime.now().replace(microsecond=0)
    run_load(wh, raw, mode="key", run_time=run_time)

    quarantined = validation.quarantined_events(raw)
    read = repaired_events(quarantined)
    repaired = pin(read.where("is_repaired").select(LINE, "status_id", TIME), "repaired")
    span = repaired.agg(F.min(TIME), F.max(TIME)).first()
    taken = wh.every_event().select(LINE, TIME).unionByName(validation.clean_events(raw).select(LINE, TIME))
    judged = pin(loading.judged(loading.absent_from_fact(repaired, taken, (span[0], span[1]))), "judged")
    accepted = loading.accepted_rows(judged)

    beyond = read.where(~F.col("is_repaired")).select(LINE, "status_name", "raw_timestamp", *[
        c for c in quarantined.columns if c not in (LINE, "status_name", "raw_timestamp", "status_id", TIME)])
    write_quarantine(beyond, wh.quarantine_path)
    load_id = uuid.uuid4().hex
    wh.append_lines(loading.new_lines(accepted, wh.lines()))
    wh.append_fact(loading.assign_event_keys(accepted, wh.max_event_key() + 1), load_id)
    wh.append_rejects(load_reject_rows(loading.rejected_rows(judged), run_time, wh.max_reject_key()))
    wh.register_views()
    return wh.appended_fact().where(F.col("load_id") == load_id).select(*FACT_COLUMNS)
