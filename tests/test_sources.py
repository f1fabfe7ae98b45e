"""The headed-text raw source, the warehouse views and the quarantine round trip."""

import os
import tempfile

import pytest

from floorwatch.operators import validation
from floorwatch.sources.quarantine import read_quarantine, write_quarantine
from floorwatch.sources.raw_log import MissingColumnError, read_raw_log
from floorwatch.sources.warehouse import Warehouse
from tests.fixtures import fact_frame, golden_events


def _csv(text):
    folder = tempfile.mkdtemp(prefix="floorwatch-csv-")
    path = os.path.join(folder, "log.csv")
    with open(path, "w") as f:
        f.write(text)
    return path


def test_csv_binds_by_name_and_keeps_text(spark):
    # made-up raw log: reordered headers, an extra column, tokens that must stay text
    path = _csv(
        "timestamp,extra,status,production_line_id\n"
        "2024-01-01T00:00:00,x,ON,NA\n"
        "2024-01-01T00:00:01,y,ON, a \n"
        "2024-01-01T00:00:02,z,ON,b\n"
    )
    raw = read_raw_log(spark, path, fmt="csv")
    assert raw.columns == ["production_line_id", "status", "timestamp", "extra"]
    rows = [(r.production_line_id, r.status) for r in raw.collect()]
    assert rows == [("NA", "ON"), (" a ", "ON"), ("b", "ON")]
    assert sorted(r.production_line_id for r in validation.clean_events(raw).collect()) == [" a ", "b"]


def test_csv_without_status_header_fails(spark):
    path = _csv("production_line_id,timestamp\na,2024-01-01T00:00:00\n")
    with pytest.raises(MissingColumnError, match="status"):
        read_raw_log(spark, path, fmt="csv")


def test_missing_input_fails(spark):
    with pytest.raises(Exception):
        read_raw_log(spark, "/nonexistent/floorwatch/raw.parquet")


def test_warehouse_views(spark):
    root = tempfile.mkdtemp(prefix="floorwatch-wh-")
    history = f"{root}/history"
    fact_frame(spark, golden_events()).write.parquet(history)
    Warehouse(spark, f"{root}/wh", history_fact=history).setup()
    down = spark.sql(
        "SELECT production_line_id, floor_downtime_seconds FROM line_uptime_downtime "
        "ORDER BY floor_downtime_seconds DESC, production_line_id LIMIT 1"
    ).collect()
    assert [(r[0], r[1]) for r in down] == [("gr-np-47", 3400)]
    assert spark.sql("SELECT COUNT(*) FROM cycle_durations").first()[0] == 3
    assert spark.sql("SELECT COUNT(*) FROM dim_status").first()[0] == 3


def test_quarantine_round_trip_keeps_nulls_blanks_and_empties(spark):
    folder = tempfile.mkdtemp(prefix="floorwatch-q-") + "/quarantine"
    # made-up bad rows, including a multi-line note with quotes and commas
    rows = [(None, "", " x ", 'say "hi", then\nleave'), ("NA", None, "", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, note string")
    write_quarantine(df, folder)
    back = read_quarantine(spark, folder, ["a", "b", "c", "note"]).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
    write_quarantine(df.limit(0), folder)
    assert read_quarantine(spark, folder, ["a", "b", "c", "note"]).count() == 0
