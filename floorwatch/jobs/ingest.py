"""Ingest jobs over the raw status log: scan, validate, encode and audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.functions.time import ntz_literal
from floorwatch.model import LINE, TIME
from floorwatch.operators import loading, validation
from floorwatch.operators.ordinals import with_time_positions
from floorwatch.operators.quality import high_water_mark as _mark_frame
from floorwatch.sources import raw_log
from floorwatch.sources.tables import FloorTables


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_log.read_raw_log(spark, FloorTables(spark, tables_dir).path("line_events_raw"))


def raw_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir)


def required_columns_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = FloorTables(spark, tables_dir).path("line_events_raw")
    return raw_log.required_columns_report(spark.read.parquet(path))


def rename_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_log.rename_project(_raw(spark, tables_dir))


def status_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.status_encoded(_raw(spark, tables_dir))


def timestamp_parse_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.timestamps_parsed(_raw(spark, tables_dir))


def timestamp_parse_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.timestamps_parsed(_raw(spark, tables_dir), lenient=True)


def validity_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validity_split(_raw(spark, tables_dir))


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.clean_events(_raw(spark, tables_dir))


def lenient_clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.clean_events(_raw(spark, tables_dir), lenient=True)


def quarantined_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.quarantined_events(_raw(spark, tables_dir))


def storage_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.storage_conform(validation.clean_events(_raw(spark, tables_dir)))


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.distinct_lines(validation.clean_events(_raw(spark, tables_dir)))


def duplicate_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.duplicate_key_audit(validation.clean_events(_raw(spark, tables_dir)))


def batch_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.batch_load_audit(_raw(spark, tables_dir))


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.quarantine_reason_counts(_raw(spark, tables_dir))


def chronological_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows numbered 1..n by (event_time, line, status), repeats kept."""
    clean = validation.clean_events(_raw(spark, tables_dir)).select(LINE, "status_id", TIME)
    numbered = with_time_positions(clean, TIME, [LINE, "status_id"], name="position")
    return numbered.select("position", LINE, "status_id", TIME)


def new_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FloorTables(spark, tables_dir)
    return loading.new_lines(validation.clean_events(_raw(spark, tables_dir)), t.lines)


def _stored_mark(t: FloorTables) -> dt.datetime | None:
    return _mark_frame(t.fact).first()[0]


def newer_than_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FloorTables(spark, tables_dir)
    clean = validation.clean_events(_raw(spark, tables_dir))
    return loading.newer_than_mark(clean, _stored_mark(t))


def late_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean delivered rows at or before the mark that the fact lacks.

    A global load drops them silently; this lists them with how late they came.
    """
    t = FloorTables(spark, tables_dir)
    mark = _stored_mark(t)
    clean = validation.clean_events_with_delivery(_raw(spark, tables_dir))
    if mark is None:
        return clean.limit(0).withColumn("days_late", F.lit(0))
    late = clean.where(F.col(TIME) <= ntz_literal(mark))
    span = late.agg(F.min(TIME)).first()[0]
    missing = loading.absent_from_fact(late, t.fact, (span, mark))
    return missing.select(
        LINE,
        "status_id",
        TIME,
        "delivery_date",
        F.datediff(F.col("delivery_date"), F.to_date(TIME)).cast("int").alias("days_late"),
    )


# ---- Reference SQL (DuckDB, over the four tables as views) for the jobs above ----

RAW_LOG_SCAN_SQL = 'SELECT production_line_id, status, "timestamp", delivery_date, note FROM line_events_raw'

RENAME_PROJECT_SQL = 'SELECT production_line_id, status AS status_name, "timestamp" AS event_time FROM line_events_raw'

LENIENT_TIME_SQL = (
    "CASE WHEN regexp_full_match(\"timestamp\", "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?') "
    "THEN try_strptime(substr(\"timestamp\", 1, 10) || 'T' || substr(\"timestamp\", 12, 8), '%Y-%m-%dT%H:%M:%S') "
    "+ CASE WHEN substr(\"timestamp\", 21, 1) >= '5' THEN INTERVAL 1 SECOND ELSE INTERVAL 0 SECOND END END"
)

TIMESTAMP_PARSE_LENIENT_SQL = f'SELECT "timestamp", {LENIENT_TIME_SQL} AS event_time FROM line_events_raw'

LENIENT_CLEAN_EVENTS_SQL = f"""
SELECT production_line_id, status AS status_name, {LENIENT_TIME_SQL} AS event_time,
       CAST(CASE status WHEN 'START' THEN 1 WHEN 'ON' THEN 2 WHEN 'STOP' THEN 3 END AS TINYINT) AS status_id
FROM line_events_raw
WHERE production_line_id IS NOT NULL AND production_line_id NOT IN ('', 'NA')
  AND status IN ('START', 'ON', 'STOP') AND ({LENIENT_TIME_SQL}) IS NOT NULL
"""

NEW_LINES_SQL = f"""
SELECT DISTINCT production_line_id FROM ({validation.CLEAN_EVENTS_SQL})
WHERE length(production_line_id) <= 10
  AND production_line_id NOT IN (SELECT production_line_id FROM known_lines)
"""

NEWER_THAN_MARK_SQL = f"""
SELECT * FROM ({validation.CLEAN_EVENTS_SQL})
WHERE event_time > (SELECT MAX(event_time) FROM stored_events)
   OR (SELECT MAX(event_time) FROM stored_events) IS NULL
"""

CHRONOLOGICAL_SORT_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY event_time, production_line_id, status_id) AS position,
       production_line_id, status_id, event_time
FROM ({validation.CLEAN_EVENTS_SQL})
"""

LATE_ROW_AUDIT_SQL = f"""
WITH c AS (
  SELECT production_line_id, {validation.STATUS_ID_SQL} AS status_id, ({validation.STRICT_TIME_SQL}) AS event_time, delivery_date
  FROM line_events_raw
  WHERE {validation.LINE_PRESENT_SQL} AND {validation.STATUS_ID_SQL} IS NOT NULL AND ({validation.STRICT_TIME_SQL}) IS NOT NULL
)
SELECT c.production_line_id, c.status_id, c.event_time, c.delivery_date,
       CAST(date_diff('day', CAST(c.event_time AS DATE), c.delivery_date) AS INTEGER) AS days_late
FROM c
WHERE c.event_time <= (SELECT MAX(event_time) FROM stored_events)
  AND NOT EXISTS (SELECT 1 FROM stored_events f
                  WHERE f.production_line_id = c.production_line_id AND f.event_time = c.event_time)
"""

STATUS_ENCODE_SQL = validation.STATUS_ENCODE_SQL
TIMESTAMP_PARSE_STRICT_SQL = validation.TIMESTAMP_PARSE_STRICT_SQL
VALIDITY_SPLIT_SQL = validation.VALIDITY_SPLIT_SQL
CLEAN_EVENTS_SQL = validation.CLEAN_EVENTS_SQL
QUARANTINED_EVENTS_SQL = validation.QUARANTINED_EVENTS_SQL
STORAGE_CONFORM_SQL = validation.STORAGE_CONFORM_SQL
DISTINCT_LINES_SQL = validation.DISTINCT_LINES_SQL
DUPLICATE_KEY_AUDIT_SQL = validation.DUPLICATE_KEY_AUDIT_SQL
BATCH_LOAD_AUDIT_SQL = validation.BATCH_LOAD_AUDIT_SQL
QUARANTINE_REASON_COUNTS_SQL = validation.QUARANTINE_REASON_COUNTS_SQL
