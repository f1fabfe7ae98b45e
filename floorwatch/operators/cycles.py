"""Production cycles: a START or STOP event and the STOP that follows it.

ON events never separate a START from its STOP, so they are removed before the
pairing.  A STOP followed by a STOP also counts as a cycle; ``require_start`` keeps
only cycles that open with a START.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.functions.time import seconds_between
from floorwatch.model import LINE, START, STOP, TIME
from floorwatch.operators.sequencing import DEFAULT_BUCKET_SECONDS, with_next_event

BOUNDARY_EVENTS_SQL = """
SELECT event_key, production_line_id, status_id, event_time
FROM stored_events WHERE status_id IN (1, 3)
"""

BOUNDARY_PAIRS_SQL = """
SELECT production_line_id,
       event_time AS start_timestamp,
       LEAD(event_time) OVER w AS next_event_timestamp,
       LEAD(status_id) OVER w AS next_event_status_id,
       status_id AS start_status_id
FROM stored_events WHERE status_id IN (1, 3)
WINDOW w AS (PARTITION BY production_line_id ORDER BY event_time)
"""

CYCLE_PAIRS_SQL = f"""
SELECT production_line_id, start_timestamp, next_event_timestamp, next_event_status_id
FROM ({BOUNDARY_PAIRS_SQL})
"""

CYCLE_DURATIONS_SQL = f"""
SELECT production_line_id, start_timestamp, next_event_timestamp AS stop_timestamp,
       CAST(date_diff('second', start_timestamp, next_event_timestamp) AS BIGINT) AS duration_seconds
FROM ({BOUNDARY_PAIRS_SQL}) WHERE next_event_status_id = 3
"""

STRICT_CYCLE_DURATIONS_SQL = f"""
SELECT production_line_id, start_timestamp, next_event_timestamp AS stop_timestamp,
       CAST(date_diff('second', start_timestamp, next_event_timestamp) AS BIGINT) AS duration_seconds
FROM ({BOUNDARY_PAIRS_SQL}) WHERE next_event_status_id = 3 AND start_status_id = 1
"""

CYCLE_TOTAL_SQL = f"""
SELECT CAST(SUM(duration_seconds) AS BIGINT) AS cycle_uptime_seconds FROM ({CYCLE_DURATIONS_SQL})
"""

LINE_CYCLE_STATS_SQL = f"""
SELECT production_line_id,
       COUNT(*) AS cycles,
       CAST(SUM(duration_seconds) AS BIGINT) AS total_seconds,
       MIN(duration_seconds) AS min_seconds,
       MAX(duration_seconds) AS max_seconds,
       CAST(SUM(duration_seconds) AS DOUBLE) / COUNT(*) AS mean_seconds,
       COUNT(*) FILTER (WHERE start_status_id = 1) AS strict_cycles
FROM (
  SELECT production_line_id, start_status_id,
         date_diff('second', start_timestamp, next_event_timestamp) AS duration_seconds
  FROM ({BOUNDARY_PAIRS_SQL}) WHERE next_event_status_id = 3
)
GROUP BY production_line_id
"""

MONTHLY_CYCLE_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', start_timestamp) AS DATE) AS month,
       COUNT(*) AS cycles,
       CAST(SUM(date_diff('second', start_timestamp, next_event_timestamp)) AS BIGINT) AS total_duration_seconds,
       COUNT(DISTINCT production_line_id) AS lines,
       COUNT(*) FILTER (WHERE start_status_id = 1) AS strict_cycles
FROM ({BOUNDARY_PAIRS_SQL}) WHERE next_event_status_id = 3
GROUP BY 1
"""


def boundary_events(fact: DataFrame) -> DataFrame:
    """Fact events that can open or close a cycle: START and STOP."""
    return fact.where(F.col("status_id").isin(START, STOP))


def _pairs(fact: DataFrame, bucket_seconds: int) -> DataFrame:
    bounds = boundary_events(fact).select(LINE, TIME, "status_id")
    return with_next_event(bounds, LINE, TIME, carry=["status_id"], bucket_seconds=bucket_seconds)


def cycle_pairs(fact: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each START or STOP event with the line's next START or STOP event."""
    return _pairs(fact, bucket_seconds).select(
        LINE,
        F.col(TIME).alias("start_timestamp"),
        F.col("next_event_time").alias("next_event_timestamp"),
        F.col("next_status_id").alias("next_event_status_id"),
    )


def cycles(
    fact: DataFrame, require_start: bool = False, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Completed cycles with the opening status (``start_status_id``) kept."""
    pairs = _pairs(fact, bucket_seconds).where(F.col("next_status_id") == F.lit(STOP))
    if require_start:
        pairs = pairs.where(F.col("status_id") == F.lit(START))
    return pairs.select(
        LINE,
        F.col(TIME).alias("start_timestamp"),
        F.col("next_event_time").alias("stop_timestamp"),
        seconds_between(TIME, "next_event_time").alias("duration_seconds"),
        F.col("status_id").alias("start_status_id"),
    )


def cycle_durations(
    fact: DataFrame, require_start: bool = False, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Completed cycles of every line with their length in seconds."""
    return cycles(fact, require_start, bucket_seconds).drop("start_status_id")


def cycle_total(durations: DataFrame) -> DataFrame:
    """One row: the summed length of all completed cycles (null when there is none)."""
    return durations.agg(F.sum("duration_seconds").cast("long").alias("cycle_uptime_seconds"))


def line_cycle_stats(cycles_with_status: DataFrame) -> DataFrame:
    """Per line, cycle count and length statistics, and how many open with a START."""
    d = F.col("duration_seconds")
    return cycles_with_status.groupBy(LINE).agg(
        F.count(F.lit(1)).alias("cycles"),
        F.sum(d).cast("long").alias("total_seconds"),
        F.min(d).alias("min_seconds"),
        F.max(d).alias("max_seconds"),
        (F.sum(d).cast("double") / F.count(F.lit(1))).alias("mean_seconds"),
        F.count_if(F.col("start_status_id") == F.lit(START)).cast("long").alias("strict_cycles"),
    )


def monthly_cycle_summary(cycles_with_status: DataFrame) -> DataFrame:
    """Per calendar month of the cycle start, the floor's cycles and their length."""
    return cycles_with_status.groupBy(
        F.trunc(F.to_date("start_timestamp"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("cycles"),
        F.sum("duration_seconds").cast("long").alias("total_duration_seconds"),
        F.count_distinct(LINE).alias("lines"),
        F.count_if(F.col("start_status_id") == F.lit(START)).cast("long").alias("strict_cycles"),
    )


def approx_cycle_duration_quantiles(durations: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per line, approximate 50th, 90th and 99th percentile of cycle length.

    ``percentile_approx`` keeps a mergeable sketch per line, so a hot line is
    summarised partially on every executor; its rank error is at most n / accuracy,
    a tenth of one percent of a line's cycles by default.
    """
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return durations.groupBy(LINE).agg(F.count(F.lit(1)).alias("cycles"), q.alias("_q")).select(
        LINE,
        "cycles",
        F.col("_q")[0].cast("long").alias("p50_seconds"),
        F.col("_q")[1].cast("long").alias("p90_seconds"),
        F.col("_q")[2].cast("long").alias("p99_seconds"),
    )
