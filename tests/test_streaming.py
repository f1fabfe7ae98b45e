"""The stream judges a delivery only when all of it is there."""

import datetime as dt

from pyspark.sql import functions as F

from floorwatch.plans import replay
from floorwatch.session import scratch_path
from floorwatch.streaming import event_load
from floorwatch.streaming.event_load import run_event_stream
from tests.test_loads import D1, D2, D3, _deliveries, _raw, _rows, _t, _wh


def _facts_and_rejects(wh, loaded):
    return _rows(loaded), sorted((r.production_line_id or "", r.error_reason) for r in wh.rejects().collect())


def test_a_delivery_split_over_files_is_judged_as_one(spark):
    # made-up rows: A reports two statuses for one time, each in a file of its own
    parts = [[("A", "ON", _t(5), D1, None), ("B", "ON", _t(6), D1, None)],
             [("A", "STOP", _t(5), D1, None), ("B", "IDLE", _t(7), D1, None)],
             [("A", "ON", _t(9), D2, None)]]
    source, checkpoint = scratch_path(spark, "split"), scratch_path(spark, "split-progress")
    whole, streamed = _wh(spark), _wh(spark)
    for rows in parts:
        _raw(spark, rows).coalesce(1).write.mode("append").parquet(source)
    expected = _facts_and_rejects(whole, replay.replay_deliveries(whole, spark.read.parquet(source)))
    assert _facts_and_rejects(streamed, run_event_stream(streamed, source, checkpoint)) == expected
    assert len(expected[0]) == 2 and len(expected[1]) == 3
    assert _facts_and_rejects(streamed, run_event_stream(streamed, source, checkpoint)) == expected


def test_a_micro_batch_reads_unfinished_deliveries_only(spark, monkeypatch):
    source, read, load = scratch_path(spark, "daily"), [], event_load.load_deliveries

    def recorded(wh, rows, **options):
        read.append({part for path in rows.inputFiles() for part in path.split("/") if part.startswith("delivery_date=")})
        return load(wh, rows, **options)

    monkeypatch.setattr(event_load, "load_deliveries", recorded)
    for i, day in enumerate((D1, D2, D3)):
        _raw(spark, [("A", "ON", _t(i), day, None)]).coalesce(1).write.mode("append").parquet(source)
    assert run_event_stream(_wh(spark), source, scratch_path(spark, "daily-progress")).count() == 3
    assert read == [{f"delivery_date={day}"} for day in (D1, D2, D3)]


def test_views_show_what_was_loaded(spark):
    wh = _wh(spark)
    replay.replay_deliveries(wh, _deliveries(spark).where(F.col("delivery_date") == F.lit(D1)), run_time=dt.datetime(2024, 1, 9))
    assert spark.table("fact_events").count() == 3
    assert spark.table("line_uptime_downtime").count() == 2
