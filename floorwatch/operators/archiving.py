"""Which events a line can do without, and what its totals owe to them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.functions.time import ntz_literal, seconds_between
from floorwatch.model import LINE, RUNNING_STATUS_NAMES, START, STOP, STOPPED_STATUS_NAMES, TIME
from floorwatch.operators.sequencing import with_next_events

SUMMARY_TOTALS = ("archived_events", "archived_uptime_seconds", "archived_downtime_seconds", "archived_cycles",
                  "archived_cycle_seconds")
SUMMARY_SCHEMA = "production_line_id string, retained_from timestamp_ntz, archived_events long, retained_events long, " \
                 "archived_uptime_seconds long, archived_downtime_seconds long, archived_cycles long, archived_cycle_seconds long"


def retained_from(fact: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per line, the time from which its events stay, as (production_line_id, retained_from).

    That is its latest START or STOP before ``cutoff``, which opens the cycle and the interval
    running at that time; else its latest event before it; else its first event.
    """
    before = F.col(TIME) < ntz_literal(cutoff)
    latest = lambda condition: F.max(F.when(condition, F.col(TIME)))
    return fact.groupBy(LINE).agg(F.coalesce(
        latest(before & F.col("status_id").isin(START, STOP)), latest(before), F.min(TIME)).alias("retained_from"))


def archive_summary(fact: DataFrame, statuses: DataFrame, kept: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per line, its archived and retained events and the archived ones' share of every total.

    ``kept`` comes from :func:`retained_from`.  Archived events lie before ``cutoff`` and so do the
    events that end their cycles; an interval may end with the line's first event after it.  Only
    these are put in sequence, however much the fact holds since.
    """
    after = F.col(TIME) >= ntz_literal(cutoff)
    named = fact.join(statuses.select("status_id", "status_name"), "status_id").select(LINE, TIME, "status_id", "status_name")
    closing = named.where(after).groupBy(LINE).agg(
        F.min(TIME).alias(TIME), F.min_by("status_id", TIME).alias("status_id"), F.min_by("status_name", TIME).alias("status_name"))
    bounds = F.col("status_id").isin(START, STOP)
    followed = with_next_events(named.where(~after).unionByName(closing), LINE, TIME, {"next_": F.lit(True), "bound_": bounds}, ["status_id"])
    gone = F.col(TIME) < F.col("retained_from")
    gap, cycle = seconds_between(TIME, "next_event_time"), bounds & (F.col("bound_status_id") == STOP)
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    totals = followed.join(kept, LINE).where(gone).groupBy(LINE).agg(
        total(F.when(F.col("status_name").isin(*RUNNING_STATUS_NAMES), gap)).alias("archived_uptime_seconds"),
        total(F.when(F.col("status_name").isin(*STOPPED_STATUS_NAMES), gap)).alias("archived_downtime_seconds"),
        F.count_if(cycle).cast("long").alias("archived_cycles"),
        total(F.when(cycle, seconds_between(TIME, "bound_event_time"))).alias("archived_cycle_seconds"))
    counts = fact.join(kept, LINE).groupBy(LINE, "retained_from").agg(
        F.count_if(gone).cast("long").alias("archived_events"), F.count_if(~gone).cast("long").alias("retained_events"))
    zero = {c: F.coalesce(c, F.lit(0).cast("long")) for c in SUMMARY_TOTALS}
    return counts.join(totals, LINE, "left").withColumns(zero).select(
        LINE, "retained_from", "archived_events", "retained_events", *SUMMARY_TOTALS[1:])
