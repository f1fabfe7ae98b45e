"""Shared names, codes and schemas of the warehouse."""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Status names and their codes, as stored in the status dimension.
STATUS_CODES = {"START": 1, "ON": 2, "STOP": 3}
START, ON, STOP = 1, 2, 3
# Statuses whose following interval counts as running time; STOP counts as stopped.
RUNNING_STATUS_NAMES = ("START", "ON")
STOPPED_STATUS_NAMES = ("STOP",)

# Raw log columns a batch must carry, in the order they are checked.
REQUIRED_RAW_COLUMNS = ("production_line_id", "status", "timestamp")
# Line-id tokens that mean "no line" in a raw log.
MISSING_LINE_TOKENS = ("", "NA")
# Longest line id the line dimension stores.
MAX_LINE_ID_LENGTH = 10

# Reject reasons, in the order the checks run.
REASON_MISSING_LINE = "missing_line_id"
REASON_UNKNOWN_STATUS = "unknown_status"
REASON_BAD_TIMESTAMP = "bad_timestamp"
REASON_ID_TOO_LONG = "line_id_too_long"
REASON_CONFLICT = "conflicting_key"

LINE = "production_line_id"
TIME = "event_time"

RAW_TEXT_SCHEMA = StructType(
    [
        StructField("production_line_id", StringType()),
        StructField("status", StringType()),
        StructField("timestamp", StringType()),
        StructField("delivery_date", DateType()),
        StructField("note", StringType()),
    ]
)

FACT_SCHEMA = StructType(
    [
        StructField("event_key", LongType()),
        StructField("production_line_id", StringType()),
        StructField("status_id", ByteType()),
        StructField("event_time", TimestampNTZType()),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

# Appended fact files also record which load wrote each row and which delivery brought it.
APPENDED_FACT_SCHEMA = StructType(
    FACT_SCHEMA.fields
    + [StructField("load_id", StringType()), StructField("delivery_date", DateType())]
)

LINE_SCHEMA = StructType([StructField("production_line_id", StringType())])

STATUS_SCHEMA = StructType(
    [StructField("status_id", ByteType()), StructField("status_name", StringType())]
)

REJECT_SCHEMA = StructType(
    [
        StructField("reject_key", LongType()),
        StructField("production_line_id", StringType()),
        StructField("status_name", StringType()),
        StructField("event_time", TimestampNTZType()),
        StructField("error_reason", StringType()),
        StructField("rejection_timestamp", TimestampNTZType()),
    ]
)

REPORT_SCHEMA = StructType(
    [
        StructField("section", StringType()),
        StructField("item", StringType()),
        StructField("metric", StringType()),
        StructField("minutes", DoubleType()),
    ]
)
