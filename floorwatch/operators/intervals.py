"""Event sequences and the running/stopped time they imply.

A line's status holds from each event until that line's next event.  Intervals
after START or ON count as uptime, intervals after STOP as downtime; a line's last
event has no following interval, so it adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwatch.functions.time import SECONDS_PER_DAY, epoch_seconds, seconds_between
from floorwatch.model import LINE, RUNNING_STATUS_NAMES, STOPPED_STATUS_NAMES, TIME
from floorwatch.operators.sequencing import DEFAULT_BUCKET_SECONDS, with_next_event

# Reference SQL (DuckDB) for event_sequences over the raw fact and status tables.
EVENT_SEQUENCES_SQL = """
SELECT f.production_line_id,
       f.event_time AS event_start_time,
       s.status_name AS event_start_status,
       LEAD(f.event_time) OVER w AS event_next_time,
       LEAD(f.status_id) OVER w AS event_next_status_id,
       CAST(date_diff('second', f.event_time, LEAD(f.event_time) OVER w) AS BIGINT) AS gap_seconds
FROM stored_events f JOIN status_codes s ON f.status_id = s.status_id
WINDOW w AS (PARTITION BY f.production_line_id ORDER BY f.event_time)
"""

EVENT_STATE_TIME_SQL = f"""
SELECT production_line_id, event_start_time, event_start_status,
       CASE WHEN event_start_status IN ('START', 'ON') THEN gap_seconds ELSE 0 END AS uptime_seconds,
       CASE WHEN event_start_status = 'STOP' THEN gap_seconds ELSE 0 END AS downtime_seconds
FROM ({EVENT_SEQUENCES_SQL})
"""

LINE_UPTIME_DOWNTIME_SQL = f"""
SELECT production_line_id,
       CAST(SUM(uptime_seconds) AS BIGINT) AS total_uptime_seconds,
       CAST(SUM(downtime_seconds) AS BIGINT) AS floor_downtime_seconds
FROM ({EVENT_STATE_TIME_SQL})
GROUP BY production_line_id
"""

FLOOR_TOTALS_SQL = f"""
SELECT CAST(SUM(total_uptime_seconds) AS BIGINT) AS operational_uptime_seconds,
       CAST(SUM(floor_downtime_seconds) AS BIGINT) AS operational_downtime_seconds
FROM ({LINE_UPTIME_DOWNTIME_SQL})
"""

STATUS_JOIN_SQL = """
SELECT f.event_key, f.production_line_id, f.status_id, s.status_name, f.event_time
FROM stored_events f JOIN status_codes s ON f.status_id = s.status_id
"""


def status_join(fact: DataFrame, statuses: DataFrame) -> DataFrame:
    """Fact rows with their status name; rows with an unknown code are dropped.

    The status dimension is a few rows, so the planner broadcasts it by its measured
    size; a large one would fall back to a shuffle join.
    """
    names = statuses.select("status_id", "status_name")
    return fact.join(names, "status_id", "inner").select(
        "event_key", LINE, "status_id", "status_name", TIME
    )


def event_sequences(
    fact: DataFrame, statuses: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Every event with its status name, the line's next event and the gap to it."""
    named = status_join(fact, statuses).select(LINE, TIME, "status_name", "status_id")
    seq = with_next_event(named, LINE, TIME, carry=["status_id"], bucket_seconds=bucket_seconds)
    return seq.select(
        LINE,
        F.col(TIME).alias("event_start_time"),
        F.col("status_name").alias("event_start_status"),
        F.col("next_event_time").alias("event_next_time"),
        F.col("next_status_id").alias("event_next_status_id"),
        seconds_between(TIME, "next_event_time").alias("gap_seconds"),
    )


def event_state_time(sequences: DataFrame) -> DataFrame:
    """Each event's following interval as uptime or downtime seconds."""
    status = F.col("event_start_status")
    gap = F.col("gap_seconds")
    return sequences.select(
        LINE,
        "event_start_time",
        "event_start_status",
        F.when(status.isin(*RUNNING_STATUS_NAMES), gap).otherwise(F.lit(0).cast("long")).alias("uptime_seconds"),
        F.when(status.isin(*STOPPED_STATUS_NAMES), gap).otherwise(F.lit(0).cast("long")).alias("downtime_seconds"),
    )


def line_uptime_downtime(state_time: DataFrame) -> DataFrame:
    """Per line, total running and stopped seconds (null only when every term is null)."""
    return state_time.groupBy(LINE).agg(
        F.sum("uptime_seconds").cast("long").alias("total_uptime_seconds"),
        F.sum("downtime_seconds").cast("long").alias("floor_downtime_seconds"),
    )


def floor_totals(line_totals: DataFrame) -> DataFrame:
    """One row: running and stopped seconds of the whole floor."""
    return line_totals.agg(
        F.sum("total_uptime_seconds").cast("long").alias("operational_uptime_seconds"),
        F.sum("floor_downtime_seconds").cast("long").alias("operational_downtime_seconds"),
    )


def days_of(start: Column, end: Column) -> Column:
    """The calendar days that [start, end) overlaps with positive length; start must be before end."""
    end_day = F.to_date(end)
    ends_at_midnight = end == end_day.cast("timestamp_ntz")
    last_day = F.when(ends_at_midnight, F.date_sub(end_day, 1)).otherwise(end_day)
    return F.sequence(F.to_date(start), last_day, F.expr("INTERVAL 1 DAY"))


def seconds_of_day(start: Column, end: Column, day: Column) -> Column:
    """Seconds of ``day`` that [start, end), given in epoch seconds, covers."""
    midnight = F.unix_date(day).cast("long") * SECONDS_PER_DAY
    return F.least(end, midnight + SECONDS_PER_DAY) - F.greatest(start, midnight)


def daily_line_uptime(sequences: DataFrame) -> DataFrame:
    """Per line and calendar day, running and stopped seconds, intervals cut at midnight.

    Each interval [start, next) is exploded into the days it overlaps with positive
    length (silent days inside a long interval included), so the per-day rows are
    produced on the executors and summed with a partial aggregation.
    """
    start, end = F.col("event_start_time"), F.col("event_next_time")
    spans = sequences.where(F.col("gap_seconds") > 0).select(
        LINE,
        epoch_seconds(start).alias("_s"),
        epoch_seconds(end).alias("_e"),
        F.col("event_start_status").isin(*RUNNING_STATUS_NAMES).alias("_up"),
        F.col("event_start_status").isin(*STOPPED_STATUS_NAMES).alias("_down"),
        F.explode(days_of(start, end)).alias("day"),
    )
    covered = seconds_of_day(F.col("_s"), F.col("_e"), F.col("day"))
    zero = F.lit(0).cast("long")
    return spans.groupBy(LINE, "day").agg(
        F.sum(F.when(F.col("_up"), covered).otherwise(zero)).cast("long").alias("uptime_seconds"),
        F.sum(F.when(F.col("_down"), covered).otherwise(zero)).cast("long").alias("downtime_seconds"),
    )


def floor_daily_totals(daily: DataFrame) -> DataFrame:
    """Per calendar day, floor running and stopped seconds and the lines observed."""
    return daily.groupBy("day").agg(
        F.sum("uptime_seconds").cast("long").alias("uptime_seconds"),
        F.sum("downtime_seconds").cast("long").alias("downtime_seconds"),
        F.count(F.lit(1)).alias("lines"),
    )


def line_availability(line_totals: DataFrame) -> DataFrame:
    """Per line, the share of observed time spent running."""
    up = F.col("total_uptime_seconds")
    down = F.col("floor_downtime_seconds")
    total = up + down
    return line_totals.select(
        LINE,
        up.alias("uptime_seconds"),
        down.alias("downtime_seconds"),
        F.when(total > 0, up.cast("double") / total.cast("double")).alias("availability"),
    )


def longest_downtime_intervals(sequences: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` longest STOP intervals of the floor, ranked 1 to ``k``."""
    from pyspark.sql import Window

    stops = sequences.where(
        F.col("event_start_status").isin(*STOPPED_STATUS_NAMES) & F.col("gap_seconds").isNotNull()
    )
    order = [F.col("gap_seconds").desc(), F.col(LINE).asc(), F.col("event_start_time").asc()]
    top = stops.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        LINE,
        F.col("event_start_time").alias("stop_time"),
        F.col("event_next_time").alias("restart_time"),
        F.col("event_next_status_id").alias("restart_status_id"),
        "gap_seconds",
    )
