"""Validation of raw status rows.

A raw row is clean when its line id is present, its status text is exactly a known
status and its time text parses strictly.  Clean rows are encoded for loading;
the others are quarantined with what could be parsed and the original time text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwatch.functions.lines import id_length, line_id_present, line_id_storable
from floorwatch.functions.status import status_encode
from floorwatch.functions.time import ntz_literal, parse_lenient, parse_strict
from floorwatch.model import (
    LINE,
    REASON_BAD_TIMESTAMP,
    REASON_MISSING_LINE,
    REASON_UNKNOWN_STATUS,
    REQUIRED_RAW_COLUMNS,
    TIME,
)
from floorwatch.session import spread

STRICT_TIME_SQL = "CASE WHEN regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(\"timestamp\", '%Y-%m-%dT%H:%M:%S') END"
STATUS_ID_SQL = "CAST(CASE status WHEN 'START' THEN 1 WHEN 'ON' THEN 2 WHEN 'STOP' THEN 3 END AS TINYINT)"
LINE_PRESENT_SQL = "(production_line_id IS NOT NULL AND production_line_id NOT IN ('', 'NA'))"

VALIDITY_SPLIT_SQL = f"""
SELECT production_line_id, status, "timestamp",
       ({LINE_PRESENT_SQL} AND {STATUS_ID_SQL} IS NOT NULL AND ({STRICT_TIME_SQL}) IS NOT NULL) AS is_clean
FROM line_events_raw
"""

CLEAN_EVENTS_SQL = f"""
SELECT production_line_id, status AS status_name, ({STRICT_TIME_SQL}) AS event_time, {STATUS_ID_SQL} AS status_id
FROM line_events_raw
WHERE {LINE_PRESENT_SQL} AND {STATUS_ID_SQL} IS NOT NULL AND ({STRICT_TIME_SQL}) IS NOT NULL
"""

QUARANTINED_EVENTS_SQL = f"""
SELECT production_line_id, status AS status_name, ({STRICT_TIME_SQL}) AS event_time, {STATUS_ID_SQL} AS status_id,
       "timestamp" AS raw_timestamp, note
FROM line_events_raw
WHERE NOT ({LINE_PRESENT_SQL} AND {STATUS_ID_SQL} IS NOT NULL AND ({STRICT_TIME_SQL}) IS NOT NULL)
   OR production_line_id IS NULL
"""

STATUS_ENCODE_SQL = f"SELECT status, {STATUS_ID_SQL} AS status_id FROM line_events_raw"

TIMESTAMP_PARSE_STRICT_SQL = f'SELECT "timestamp", ({STRICT_TIME_SQL}) AS event_time FROM line_events_raw'

REJECT_REASON_SQL = f"""
CASE WHEN NOT COALESCE({LINE_PRESENT_SQL}, FALSE) THEN 'missing_line_id'
     WHEN {STATUS_ID_SQL} IS NULL THEN 'unknown_status'
     ELSE 'bad_timestamp' END
"""

QUARANTINE_REASON_COUNTS_SQL = f"""
SELECT {REJECT_REASON_SQL} AS error_reason, COUNT(*) AS rejected_rows, COUNT(DISTINCT delivery_date) AS deliveries
FROM line_events_raw
WHERE NOT ({LINE_PRESENT_SQL} AND {STATUS_ID_SQL} IS NOT NULL AND ({STRICT_TIME_SQL}) IS NOT NULL)
   OR production_line_id IS NULL
GROUP BY 1
"""

BATCH_LOAD_AUDIT_SQL = f"""
SELECT delivery_date,
       COUNT(*) AS raw_rows,
       COUNT(*) FILTER (WHERE ok) AS clean_rows,
       COUNT(*) FILTER (WHERE NOT ok) AS quarantined_rows,
       COUNT(DISTINCT CASE WHEN ok THEN production_line_id END) AS distinct_lines
FROM (SELECT delivery_date, production_line_id,
             COALESCE({LINE_PRESENT_SQL} AND {STATUS_ID_SQL} IS NOT NULL AND ({STRICT_TIME_SQL}) IS NOT NULL, FALSE) AS ok
      FROM line_events_raw)
GROUP BY delivery_date
"""

STORAGE_CONFORM_SQL = f"""
SELECT production_line_id, status_id, event_time,
       CAST(length(production_line_id) AS INTEGER) AS id_length,
       length(production_line_id) <= 10 AS storable
FROM ({CLEAN_EVENTS_SQL})
"""

DISTINCT_LINES_SQL = f"SELECT DISTINCT production_line_id FROM ({CLEAN_EVENTS_SQL})"

DUPLICATE_KEY_AUDIT_SQL = f"""
SELECT production_line_id, event_time, COUNT(*) AS n_rows, COUNT(DISTINCT status_id) AS n_statuses,
       COUNT(DISTINCT status_id) > 1 AS conflicting
FROM ({CLEAN_EVENTS_SQL})
GROUP BY production_line_id, event_time
HAVING COUNT(*) > 1
"""


def flag_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with their strict validation results, for reuse by several steps.

    Operators below accept either raw rows or this frame; a load persists it once
    so the quarantine, the clean rows and the audits all share one validation.
    """
    return _flags(raw)


def _flags(raw: DataFrame, lenient: bool = False) -> DataFrame:
    if "_clean" in raw.columns and not lenient:
        return raw
    if "_clean" in raw.columns:
        raw = raw.drop("_status_id", "_event_time", "_line_ok", "_clean")
    parse = parse_lenient if lenient else parse_strict
    return raw.select(
        "*",
        status_encode("status").alias("_status_id"),
        parse("timestamp").alias("_event_time"),
        line_id_present(LINE).alias("_line_ok"),
    ).withColumn(
        "_clean",
        F.col("_line_ok") & F.col("_status_id").isNotNull() & F.col("_event_time").isNotNull(),
    )


def status_encoded(raw: DataFrame) -> DataFrame:
    """Each raw status text with its code (null when not exactly a known status)."""
    return raw.select("status", status_encode("status").alias("status_id"))


def timestamps_parsed(raw: DataFrame, lenient: bool = False) -> DataFrame:
    """Each raw time text with its zone-less value (null when it does not parse)."""
    parse = parse_lenient if lenient else parse_strict
    return raw.select("timestamp", parse("timestamp").alias(TIME))


def validity_split(raw: DataFrame) -> DataFrame:
    """Every raw row with its three texts and whether it is clean."""
    return _flags(raw).select(LINE, "status", "timestamp", F.col("_clean").alias("is_clean"))


def clean_events(raw: DataFrame, lenient: bool = False) -> DataFrame:
    """Clean raw rows, encoded for loading; repeats are kept."""
    return (
        _flags(raw, lenient)
        .where(F.col("_clean"))
        .select(
            LINE,
            F.col("status").alias("status_name"),
            F.col("_event_time").alias(TIME),
            F.col("_status_id").alias("status_id"),
        )
    )


def clean_events_with_delivery(raw: DataFrame) -> DataFrame:
    """Clean rows keeping the delivery day that brought them."""
    return (
        _flags(raw)
        .where(F.col("_clean"))
        .select(
            LINE,
            F.col("_status_id").alias("status_id"),
            F.col("_event_time").alias(TIME),
            "delivery_date",
        )
    )


def _extra_columns(raw: DataFrame) -> list[str]:
    return [c for c in raw.columns if c not in REQUIRED_RAW_COLUMNS and not c.startswith("_")]


def reject_reason() -> Column:
    """The first failing check of a flagged raw row."""
    return (
        F.when(~F.col("_line_ok"), F.lit(REASON_MISSING_LINE))
        .when(F.col("_status_id").isNull(), F.lit(REASON_UNKNOWN_STATUS))
        .otherwise(F.lit(REASON_BAD_TIMESTAMP))
    )


def quarantined_events(raw: DataFrame, with_reason: bool = False, keep_delivery: bool = False) -> DataFrame:
    """Raw rows that fail validation, with parsed parts and the original time text.

    Extra raw columns (such as ``note``) are kept after the fixed ones;
    ``delivery_date`` only when ``keep_delivery`` is set.
    """
    extras = [c for c in _extra_columns(raw) if c != "delivery_date" or keep_delivery]
    bad = _flags(raw).where(~F.col("_clean"))
    cols = [
        F.col(LINE),
        F.col("status").alias("status_name"),
        F.col("_event_time").alias(TIME),
        F.col("_status_id").alias("status_id"),
        F.col("timestamp").alias("raw_timestamp"),
        *[F.col(c) for c in extras],
    ]
    if with_reason:
        cols.append(reject_reason().alias("error_reason"))
    return bad.select(*cols)


def reject_events(raw: DataFrame, run_time, key_offset: int = 0, keep_delivery: bool = False) -> DataFrame:
    """Quarantined rows as reject-table rows with a reason and one rejection time.

    ``reject_key`` is distinct: ``key_offset`` plus a per-partition increasing id,
    assigned on the raw scan so a retried task reproduces it.
    """
    bad = _flags(raw).where(~F.col("_clean"))
    return bad.select(
        (F.monotonically_increasing_id() + F.lit(key_offset + 1)).alias("reject_key"),
        F.col(LINE),
        F.col("status").alias("status_name"),
        F.col("_event_time").alias(TIME),
        reject_reason().alias("error_reason"),
        ntz_literal(run_time).alias("rejection_timestamp"),
        *(["delivery_date"] if keep_delivery and "delivery_date" in raw.columns else []),
    )


def quarantine_reason_counts(raw: DataFrame) -> DataFrame:
    """Per reject reason, rejected rows and the deliveries they came in."""
    bad = _flags(raw).where(~F.col("_clean"))
    return bad.groupBy(reject_reason().alias("error_reason")).agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        F.count_distinct("delivery_date").alias("deliveries"),
    )


def batch_load_audit(raw: DataFrame) -> DataFrame:
    """Per delivery day: raw, clean and quarantined rows and distinct clean lines."""
    flagged = _flags(raw)
    clean = F.col("_clean")
    return flagged.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(clean).cast("long").alias("clean_rows"),
        F.count_if(~clean).cast("long").alias("quarantined_rows"),
        F.count_distinct(F.when(clean, F.col(LINE))).alias("distinct_lines"),
    )


def storage_conform(clean: DataFrame) -> DataFrame:
    """Clean rows with their id length and whether they fit the warehouse."""
    return clean.select(
        LINE,
        "status_id",
        TIME,
        id_length(LINE).cast("int").alias("id_length"),
        line_id_storable(LINE).alias("storable"),
    )


def distinct_lines(clean: DataFrame) -> DataFrame:
    """Distinct line ids among clean rows, compared as exact text."""
    return clean.select(LINE).distinct()


def duplicate_key_audit(clean: DataFrame) -> DataFrame:
    """(line, time) keys carried by two or more clean rows, and whether statuses differ."""
    return (
        spread(clean.select(LINE, TIME, "status_id"), LINE, TIME)
        .groupBy(LINE, TIME)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("status_id").alias("n_statuses"),
        )
        .where(F.col("n_rows") > 1)
        .withColumn("conflicting", F.col("n_statuses") > 1)
    )
