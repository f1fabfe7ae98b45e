"""What the floor was doing when: state periods, shifts and simultaneous stops.

All three start from events and the intervals they open, and keep a line or a day that
holds very many events spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorwatch.functions.time import SECONDS_PER_DAY, epoch_seconds, seconds_between
from floorwatch.model import LINE, RUNNING_STATUS_NAMES, STOPPED_STATUS_NAMES, TIME
from floorwatch.operators.intervals import days_of, status_join
from floorwatch.operators.sequencing import DEFAULT_BUCKET_SECONDS, with_next_event

#: A floor works in a handful of shifts; a longer list is taken for a mistake.
MOST_SHIFTS = 100

LINE_STATE_PERIODS_SQL = """
WITH events AS (
  SELECT f.production_line_id, f.event_time, s.status_name = 'STOP' AS stopped
  FROM stored_events f JOIN status_codes s ON f.status_id = s.status_id),
marked AS (
  SELECT *, CASE WHEN stopped IS DISTINCT FROM LAG(stopped) OVER w THEN 1 ELSE 0 END AS opens,
         LEAD(event_time) OVER w AS next_time
  FROM events WINDOW w AS (PARTITION BY production_line_id ORDER BY event_time)),
numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY production_line_id ORDER BY event_time) AS n FROM marked),
periods AS (
  SELECT production_line_id, MIN(event_time) AS start_time, MAX(event_time) AS last_event, BOOL_OR(next_time IS NULL) AS is_open,
         MAX(next_time) AS next_time, ANY_VALUE(stopped) AS stopped, COUNT(*) AS events
  FROM numbered GROUP BY production_line_id, n)
SELECT production_line_id, start_time, CASE WHEN is_open THEN last_event ELSE next_time END AS end_time,
       CASE WHEN stopped THEN 'stopped' ELSE 'running' END AS state, is_open,
       CAST(date_diff('second', start_time, CASE WHEN is_open THEN last_event ELSE next_time END) AS BIGINT) AS duration_seconds, events
FROM periods
"""

SHIFT_UPTIME_REPORT_SQL = """
WITH seq AS (
  SELECT f.production_line_id, s.status_name = 'STOP' AS stopped, f.event_time AS a,
         LEAD(f.event_time) OVER (PARTITION BY f.production_line_id ORDER BY f.event_time) AS b
  FROM stored_events f JOIN status_codes s ON f.status_id = s.status_id),
days AS (
  SELECT CAST(UNNEST(generate_series(date_trunc('day', MIN(event_time)) - INTERVAL 1 DAY, MAX(event_time), INTERVAL 1 DAY)) AS TIMESTAMP) AS d
  FROM stored_events),
shifts AS (
  SELECT CAST(d AS DATE) AS shift_date, shift_name, d + to_seconds(start_second) AS x,
         d + to_seconds(end_second + CASE WHEN end_second <= start_second THEN 86400 ELSE 0 END) AS y
  FROM days, shift_definitions),
parts AS (
  SELECT production_line_id, shift_date, shift_name, stopped, date_diff('second', greatest(a, x), least(b, y)) AS n
  FROM seq JOIN shifts ON a < y AND b > x)
SELECT production_line_id, shift_date, shift_name, CAST(SUM(CASE WHEN stopped THEN 0 ELSE n END) AS BIGINT) AS uptime_seconds,
       CAST(SUM(CASE WHEN stopped THEN n ELSE 0 END) AS BIGINT) AS downtime_seconds
FROM parts GROUP BY ALL
"""

SIMULTANEOUS_STOPS_SQL = """
WITH stops AS (
  SELECT * FROM (
    SELECT s.status_name, f.event_time AS a, LEAD(f.event_time) OVER (PARTITION BY f.production_line_id ORDER BY f.event_time) AS b
    FROM stored_events f JOIN status_codes s ON f.status_id = s.status_id)
  WHERE status_name = 'STOP' AND b IS NOT NULL),
days AS (SELECT UNNEST(generate_series(date_trunc('day', MIN(a)), MAX(b), INTERVAL 1 DAY)) AS t FROM stops),
changes AS (
  SELECT t, SUM(n) AS n FROM (
    SELECT a AS t, 1 AS n FROM stops UNION ALL SELECT b, -1 FROM stops UNION ALL SELECT t, 0 FROM days) GROUP BY t),
levels AS (
  SELECT CAST(t AS DATE) AS day, t, SUM(n) OVER (ORDER BY t) AS lines,
         date_diff('second', t, COALESCE(LEAD(t) OVER (ORDER BY t), t)) AS seconds
  FROM changes),
totals AS (SELECT day, lines, MIN(t) AS first, SUM(seconds) AS seconds FROM levels WHERE seconds > 0 GROUP BY day, lines)
SELECT day, CAST(lines AS BIGINT) AS peak_lines, CAST(first AS TIMESTAMP) AS peak_time, CAST(seconds AS BIGINT) AS peak_seconds
FROM totals WHERE lines > 0 QUALIFY ROW_NUMBER() OVER (PARTITION BY day ORDER BY lines DESC) = 1
"""


def line_state_periods(fact: DataFrame, statuses: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each line's history of uninterrupted running and stopped periods.

    A period is known by the event that closes it: the last one before the state changes, or
    the line's last.  Events are first merged per time bucket; only what a bucket leaves open
    is carried to the next closing event, so no task needs all events of a line.
    """
    stopped = F.col("status_name").isin(*STOPPED_STATUS_NAMES)
    events = with_next_event(
        status_join(fact, statuses).select(LINE, TIME, stopped.alias("stopped")), LINE, TIME, ["stopped"], bucket_seconds=bucket_seconds)
    closes = F.col("next_stopped").isNull() | (F.col("next_stopped") != F.col("stopped"))
    bucket = F.floor(epoch_seconds(TIME) / F.lit(bucket_seconds))
    latest_first = Window.partitionBy(LINE, "bucket").orderBy(F.col(TIME).desc())
    merged = (
        events.withColumn("bucket", bucket)
        .withColumn("closing", F.min(F.when(closes, F.col(TIME))).over(latest_first))
        .groupBy(LINE, "bucket", "closing")
        .agg(F.min(TIME).alias("start_time"), F.max(F.when(closes, F.col("next_event_time"))).alias("changed"),
             F.max("stopped").alias("stopped"), F.count(F.lit(1)).alias("events"))
    )
    later = Window.partitionBy(LINE).orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    closings = merged.groupBy(LINE, "bucket").agg(F.min("closing").alias("first")).select(
        LINE, "bucket", F.last("first", ignorenulls=True).over(later).alias("later"))
    periods = merged.join(closings, [LINE, "bucket"]).groupBy(LINE, F.coalesce("closing", "later").alias("closing")).agg(
        F.min("start_time").alias("start_time"), F.max("changed").alias("changed"), F.max("stopped").alias("stopped"),
        F.sum("events").alias("events"))
    end = F.coalesce("changed", "closing")
    return periods.select(
        LINE,
        "start_time",
        end.alias("end_time"),
        F.when(F.col("stopped"), "stopped").otherwise("running").alias("state"),
        F.col("changed").isNull().alias("is_open"),
        seconds_between(F.col("start_time"), end).alias("duration_seconds"),
        "events",
    )


def shift_uptime_report(sequences: DataFrame, shifts: DataFrame) -> DataFrame:
    """Per line and working shift, running and stopped seconds, intervals cut at shift changes.

    ``shifts`` (shift_name, start_second, end_second) recur every day; one whose end is not after
    its start ends on the next day and belongs to the day on which it began.  The few shifts
    become part of the plan, so intervals meet them without a join.
    """
    known = shifts.select("shift_name", "start_second", "end_second").limit(MOST_SHIFTS + 1).collect()
    if len(known) > MOST_SHIFTS:
        raise ValueError(f"more than {MOST_SHIFTS} shifts a day")
    day = SECONDS_PER_DAY
    working = [F.struct(F.lit(name).alias("shift_name"), F.lit(start).cast("long").alias("opens"),
                        F.lit(end + (day if end <= start else 0)).cast("long").alias("shuts")) for name, start, end in known]
    start, end = F.col("event_start_time"), F.col("event_next_time")
    # A night shift of the day before may reach into the interval's first day.
    days = F.concat(F.array(F.date_sub(F.to_date(start), 1)), days_of(start, end))
    parts = (
        sequences.where(F.col("gap_seconds") > 0)
        .select(LINE, "event_start_status", epoch_seconds(start).alias("_s"), epoch_seconds(end).alias("_e"), F.explode(days).alias("shift_date"))
        .select("*", F.inline(F.array(*working) if working else F.expr("cast(array() as array<struct<shift_name:string,opens:bigint,shuts:bigint>>)")))
        .withColumn("_midnight", F.unix_date("shift_date").cast("long") * day)
        .withColumn("_seconds", F.least(F.col("_e"), F.expr("_midnight + shuts")) - F.greatest(F.col("_s"), F.expr("_midnight + opens")))
        .where("_seconds > 0")
    )
    total = lambda names: F.sum(F.when(F.col("event_start_status").isin(*names), F.col("_seconds")).otherwise(0)).cast("long")
    return parts.groupBy(LINE, "shift_date", "shift_name").agg(
        total(RUNNING_STATUS_NAMES).alias("uptime_seconds"), total(STOPPED_STATUS_NAMES).alias("downtime_seconds"))


def simultaneous_stops(sequences: DataFrame) -> DataFrame:
    """Per calendar day, the most lines stopped at once, when that was first so, and for how long.

    Every stop adds one line at its start and takes it away at its end.  Changes are summed per
    second, the lines stopped at each midnight follow from the days' sums (one row a day), and
    each day then counts on its own: no task sees more than a day's seconds.
    """
    stops = sequences.where(F.col("event_start_status").isin(*STOPPED_STATUS_NAMES) & (F.col("gap_seconds") > 0))
    changes = stops.select(F.explode(F.array(
        F.struct(F.col("event_start_time").alias("time"), F.lit(1).alias("lines")),
        F.struct(F.col("event_next_time").alias("time"), F.lit(-1).alias("lines")))).alias("change")).select("change.*")
    changes = changes.groupBy("time").agg(F.sum("lines").alias("lines")).withColumn("day", F.to_date("time"))

    in_order = Window.orderBy("day")
    daily = changes.groupBy("day").agg(F.sum("lines").alias("lines")).select(
        "day", F.sum("lines").over(in_order).alias("after"), (F.sum("lines").over(in_order) - F.col("lines")).alias("before"),
        F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.col("day")).alias("until"))
    midnights = daily.select(F.col("day").alias("from"), "after", "before", F.explode(F.sequence("day", "until", F.expr("INTERVAL 1 DAY"))).alias("day"))
    midnights = midnights.select(
        F.col("day").cast("timestamp_ntz").alias("time"), F.when(F.col("day") == F.col("from"), F.col("before")).otherwise(F.col("after")).alias("lines"), "day")

    in_day = Window.partitionBy("day").orderBy("time")
    until = F.coalesce(epoch_seconds(F.lead("time").over(in_day)), (F.unix_date("day").cast("long") + 1) * SECONDS_PER_DAY)
    levels = changes.unionByName(midnights).select(
        "day", "time", F.sum("lines").over(in_day.rowsBetween(Window.unboundedPreceding, 0)).alias("lines"), (until - epoch_seconds("time")).alias("seconds"))
    # A change at midnight leaves a level of no length before it.
    held = levels.where("seconds > 0 and lines > 0").groupBy("day", "lines").agg(F.min("time").alias("first"), F.sum("seconds").alias("seconds"))
    return held.groupBy("day").agg(F.max(F.struct("lines", "first", "seconds")).alias("peak")).select(
        "day", F.col("peak.lines").alias("peak_lines"), F.col("peak.first").alias("peak_time"), F.col("peak.seconds").alias("peak_seconds"))
