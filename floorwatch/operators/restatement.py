"""Which reported line days a load changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.functions.time import epoch_seconds, ntz_literal
from floorwatch.model import LINE, RUNNING_STATUS_NAMES, TIME
from floorwatch.operators.intervals import days_of, seconds_of_day
from floorwatch.operators.sequencing import with_next_events
from floorwatch.session import pin


def uptime_restatement(old_fact: DataFrame, appended: DataFrame, statuses: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Line days up to that of ``mark`` whose uptime or downtime changed when ``appended`` was loaded.

    ``mark`` is the latest event time of the old fact; without one nothing was reported.  A line's
    days can change only from its last old event before its first appended one, so each line is
    read from that day on; of events after the mark's day, each line's first closes its open
    interval.  One pass finds every event's successor in the new fact and in the old one.
    """
    if mark is None:
        return old_fact.sparkSession.createDataFrame([], (
            "production_line_id string, day date, old_uptime_seconds long, new_uptime_seconds long, old_downtime_seconds long, new_downtime_seconds long"))
    at = F.col(TIME)
    end_of_report = ntz_literal(dt.datetime.combine(mark.date() + dt.timedelta(days=1), dt.time()))
    known = lambda df: df.join(statuses.select("status_id", "status_name"), "status_id").select(
        LINE, TIME, F.col("status_name").isin(*RUNNING_STATUS_NAMES).alias("running"))
    old, new = known(old_fact), known(appended)

    # One row per line is small enough to join without dealing the events by line, of which one may have many.
    firsts = pin(new.groupBy(LINE).agg(F.min(TIME).alias("first")), "firsts")
    lasts = old.join(firsts, LINE).where(at < F.col("first")).groupBy(LINE).agg(F.max(TIME).alias("last"))
    opening = F.to_date(F.coalesce("last", "first")).cast("timestamp_ntz").alias("opening")
    touched = pin(firsts.join(lasts, LINE, "left").select(LINE, opening), "touched")
    old, new = old.join(touched, LINE), new.join(touched, LINE)
    edge = lambda df, time, running: df.groupBy(LINE, "opening").agg(time(TIME).alias(TIME), running("running", TIME).alias("running"))
    before = edge(old.where(at < F.col("opening")), F.max, F.max_by)
    after = edge(new.where(at >= end_of_report), F.min, F.min_by)
    events = old.where(at >= F.col("opening")).unionByName(before).withColumn("is_new", F.lit(False)).unionByName(
        new.where(at < end_of_report).unionByName(after).withColumn("is_new", F.lit(True)))

    followed = with_next_events(pin(events, "events"), LINE, TIME, {"next_": F.lit(True), "old_": ~F.col("is_new")})
    span = lambda end, in_old, in_new: F.struct(F.col(end).alias("end"), F.lit(in_old).alias("in_old"), F.lit(in_new).alias("in_new"))
    spans = followed.select(LINE, "running", F.greatest(at, F.col("opening")).alias("start"), F.explode(
        F.when(F.col("is_new"), F.array(span("next_event_time", False, True)))
        .when(F.col("next_event_time") == F.col("old_event_time"), F.array(span("next_event_time", True, True)))
        .otherwise(F.array(span("next_event_time", False, True), span("old_event_time", True, False)))).alias("span"))
    cut = spans.select(LINE, "running", "start", F.least("span.end", end_of_report).alias("end"), "span.in_old", "span.in_new",
                       F.col("span.end").isNotNull().alias("closed")).where("closed and start < end")
    days = cut.select("*", F.explode(days_of(F.col("start"), F.col("end"))).alias("day"))
    seconds = seconds_of_day(epoch_seconds("start"), epoch_seconds("end"), F.col("day"))
    total = lambda counts, running: F.sum(F.when(F.col(counts) & (F.col("running") == running), seconds).otherwise(0)).cast("long")
    return days.groupBy(LINE, "day").agg(
        total("in_old", True).alias("old_uptime_seconds"), total("in_new", True).alias("new_uptime_seconds"),
        total("in_old", False).alias("old_downtime_seconds"), total("in_new", False).alias("new_downtime_seconds"),
    ).where("old_uptime_seconds <> new_uptime_seconds or old_downtime_seconds <> new_downtime_seconds")
