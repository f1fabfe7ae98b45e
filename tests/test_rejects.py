"""Reject rows of quarantined raw rows, and the required-column report."""

import pytest

from floorwatch.jobs import ingest, loads
from floorwatch.operators.validation import (
    LINE_PRESENT_SQL,
    QUARANTINED_EVENTS_SQL,
    REJECT_REASON_SQL,
    STATUS_ID_SQL,
    STRICT_TIME_SQL,
)
from floorwatch.sources.raw_log import MissingColumnError, required_columns_report
from tests.helpers import duck, rows_of_spark


def test_reject_events_match_quarantine(spark, sf001):
    df = loads.reject_events(spark, sf001)
    rows = df.collect()
    con = duck(sf001)
    clean = f"{LINE_PRESENT_SQL} AND {STATUS_ID_SQL} IS NOT NULL AND ({STRICT_TIME_SQL}) IS NOT NULL"
    expected = con.execute(
        f"SELECT production_line_id, status AS status_name, {REJECT_REASON_SQL} AS error_reason "
        f"FROM line_events_raw WHERE NOT COALESCE({clean}, FALSE)"
    ).fetchall()
    got = sorted(((r.production_line_id, r.status_name, r.error_reason) for r in rows), key=repr)
    assert got == sorted(expected, key=repr)
    assert len({r.reject_key for r in rows}) == len(rows)
    assert len({r.rejection_timestamp for r in rows}) == 1
    n_quarantined = con.execute(f"SELECT COUNT(*) FROM ({QUARANTINED_EVENTS_SQL})").fetchall()[0][0]
    assert len(rows) == n_quarantined


def test_required_columns_report(spark, sf001):
    rows = rows_of_spark(ingest.required_columns_check(spark, sf001))
    assert rows == [("production_line_id", True), ("status", True), ("timestamp", True)]
    df = spark.createDataFrame([("a", "ON")], "production_line_id string, status string")
    with pytest.raises(MissingColumnError, match="'timestamp'"):
        required_columns_report(df)
    df = spark.createDataFrame([("a",)], "Status string")
    with pytest.raises(MissingColumnError, match="'production_line_id'"):
        required_columns_report(df)
