"""Audits of the fact and of its status order.

The warehouse accepts lines that break the START, ON, STOP order (they are common
in real feeds); these operators report such breaks and dangling references
without removing any row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.model import LINE, TIME

# Status changes (previous -> current) that break the START, ON, STOP order.
VIOLATIONS = (("START", "START"), ("ON", "START"), ("STOP", "ON"), ("STOP", "STOP"))

SEQUENCE_VIOLATIONS_SQL = """
WITH named AS (
  SELECT f.production_line_id, f.event_time, s.status_name,
         LAG(s.status_name) OVER w AS previous_status,
         LAG(f.event_time) OVER w AS previous_time
  FROM stored_events f JOIN status_codes s ON f.status_id = s.status_id
  WINDOW w AS (PARTITION BY f.production_line_id ORDER BY f.event_time)
)
SELECT production_line_id, event_time, previous_status, status_name AS status, previous_time
FROM named
WHERE (previous_status, status_name) IN (('START', 'START'), ('ON', 'START'), ('STOP', 'ON'), ('STOP', 'STOP'))
"""

LINE_SEQUENCE_HEALTH_SQL = f"""
WITH v AS ({SEQUENCE_VIOLATIONS_SQL}),
counts AS (
  SELECT production_line_id,
         COUNT(*) FILTER (WHERE previous_status = 'START' AND status = 'START') AS start_start,
         COUNT(*) FILTER (WHERE previous_status = 'ON' AND status = 'START') AS on_start,
         COUNT(*) FILTER (WHERE previous_status = 'STOP' AND status = 'ON') AS stop_on,
         COUNT(*) FILTER (WHERE previous_status = 'STOP' AND status = 'STOP') AS stop_stop
  FROM v GROUP BY production_line_id
),
lines AS (
  SELECT f.production_line_id, COUNT(*) AS events, arg_min(s.status_name, f.event_time) AS first_status
  FROM stored_events f LEFT JOIN status_codes s ON f.status_id = s.status_id
  GROUP BY f.production_line_id
)
SELECT l.production_line_id, l.events,
       COALESCE(c.start_start, 0) AS start_start, COALESCE(c.on_start, 0) AS on_start,
       COALESCE(c.stop_on, 0) AS stop_on, COALESCE(c.stop_stop, 0) AS stop_stop,
       COALESCE(c.start_start + c.on_start + c.stop_on + c.stop_stop, 0) AS violations,
       l.first_status
FROM lines l LEFT JOIN counts c USING (production_line_id)
"""

LINE_LAST_STATE_SQL = """
SELECT f.production_line_id,
       MAX(f.event_time) AS last_event_time,
       arg_max(f.status_id, f.event_time) AS last_status_id,
       arg_max(s.status_name, f.event_time) AS last_status_name,
       COUNT(*) AS events
FROM stored_events f LEFT JOIN status_codes s ON f.status_id = s.status_id
GROUP BY f.production_line_id
"""

ORPHAN_FACT_AUDIT_SQL = """
SELECT f.event_key, f.production_line_id, f.status_id,
       l.production_line_id IS NULL AS missing_line,
       s.status_id IS NULL AS missing_status
FROM stored_events f
LEFT JOIN known_lines l ON f.production_line_id = l.production_line_id
LEFT JOIN status_codes s ON f.status_id = s.status_id
WHERE l.production_line_id IS NULL OR s.status_id IS NULL
"""

IDLE_LINES_SQL = """
SELECT production_line_id FROM known_lines
WHERE production_line_id NOT IN (SELECT production_line_id FROM stored_events)
"""

HIGH_WATER_MARK_SQL = "SELECT MAX(event_time) AS mark FROM stored_events"


def sequence_violations(sequences: DataFrame, statuses: DataFrame) -> DataFrame:
    """Events whose status breaks the order relative to the line's previous event.

    Built from ``event_sequences``: the row of event e carries e's successor, so a
    break is reported at the successor with e as its previous event.  A line's first
    event has no predecessor and is never reported.
    """
    names = statuses.select(
        F.col("status_id").alias("event_next_status_id"), F.col("status_name").alias("status")
    )
    pairs = sequences.where(F.col("event_next_time").isNotNull()).join(
        names, "event_next_status_id", "inner"
    )
    broken = None
    for prev, cur in VIOLATIONS:
        cond = (F.col("event_start_status") == F.lit(prev)) & (F.col("status") == F.lit(cur))
        broken = cond if broken is None else broken | cond
    return pairs.where(broken).select(
        LINE,
        F.col("event_next_time").alias(TIME),
        F.col("event_start_status").alias("previous_status"),
        "status",
        F.col("event_start_time").alias("previous_time"),
    )


def line_sequence_health(fact: DataFrame, statuses: DataFrame, violations: DataFrame) -> DataFrame:
    """Per line, event count, breaks of each kind and the status of the first event."""
    names = statuses.select("status_id", "status_name")
    lines = (
        fact.join(names, "status_id", "left")
        .groupBy(LINE)
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min_by("status_name", TIME).alias("first_status"),
        )
    )
    kinds = {}
    for prev, cur in VIOLATIONS:
        name = f"{prev.lower()}_{cur.lower()}"
        kinds[name] = F.count_if(
            (F.col("previous_status") == F.lit(prev)) & (F.col("status") == F.lit(cur))
        ).cast("long")
    counts = violations.groupBy(LINE).agg(*[v.alias(k) for k, v in kinds.items()])
    joined = lines.join(counts, LINE, "left")
    filled = [F.coalesce(F.col(k), F.lit(0).cast("long")).alias(k) for k in kinds]
    total = sum((F.coalesce(F.col(k), F.lit(0).cast("long")) for k in kinds), F.lit(0).cast("long"))
    return joined.select(LINE, "events", *filled, total.alias("violations"), "first_status")


def line_last_state(fact: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per line, the latest event, its status and the line's event count."""
    names = statuses.select("status_id", "status_name")
    return (
        fact.join(names, "status_id", "left")
        .groupBy(LINE)
        .agg(
            F.max(TIME).alias("last_event_time"),
            F.max_by("status_id", TIME).alias("last_status_id"),
            F.max_by("status_name", TIME).alias("last_status_name"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def orphan_fact_audit(fact: DataFrame, lines: DataFrame, statuses: DataFrame) -> DataFrame:
    """Fact rows whose line or status is missing from its dimension."""
    known = lines.select(LINE).distinct().withColumn("_line_known", F.lit(True))
    codes = statuses.select("status_id").distinct().withColumn("_status_known", F.lit(True))
    audited = fact.join(known, LINE, "left").join(codes, "status_id", "left")
    missing_line = F.col("_line_known").isNull()
    missing_status = F.col("_status_known").isNull()
    return audited.where(missing_line | missing_status).select(
        "event_key",
        LINE,
        "status_id",
        missing_line.alias("missing_line"),
        missing_status.alias("missing_status"),
    )


def idle_lines(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Registered lines without any stored event."""
    # Distinct first: the fact's ids shrink map-side to one row per line per partition.
    return lines.select(LINE).join(fact.select(LINE).distinct(), LINE, "left_anti")


def high_water_mark(fact: DataFrame) -> DataFrame:
    """One row: the latest loaded event time over all lines (null for an empty fact)."""
    return fact.agg(F.max(TIME).alias("mark"))
