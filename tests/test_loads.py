"""Ingest checks, the three load rules, replays and restarts on small made-up batches."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from floorwatch.functions.time import parse_lenient, parse_strict
from floorwatch.model import FACT_SCHEMA
from floorwatch.operators import validation
from floorwatch.plans import load as load_plan
from floorwatch.plans import replay
from floorwatch.sources.raw_log import MissingColumnError, bind_raw_columns
from floorwatch.sources.warehouse import Warehouse

RAW = "production_line_id string, status string, timestamp string, delivery_date date, note string"
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _wh(spark, history=None):
    root = tempfile.mkdtemp(prefix="floorwatch-wh-")
    hist = None
    if history is not None:
        hist = f"{root}/history"
        spark.createDataFrame(history, FACT_SCHEMA).write.parquet(hist)
    return Warehouse(spark, f"{root}/wh", history_fact=hist).setup()


def _t(sec):
    return (dt.datetime(2024, 1, 1) + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%S")


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_status_and_line_checks(spark):
    # made-up raw rows with the usual kinds of dirt
    raw = _raw(spark, [
        ("a", "ON", _t(0), D1, None),
        ("a", "on", _t(1), D1, None),
        ("a", " ON", _t(2), D1, None),
        ("a", "IDLE", _t(3), D1, None),
        ("a", "", _t(4), D1, None),
        ("", "ON", _t(5), D1, None),
        ("NA", "ON", _t(6), D1, None),
        (" NA", "ON", _t(7), D1, None),
        (None, "ON", _t(8), D1, None),
        ("a", "ON", "junk", D1, "x"),
        ("a", "ON", "2024-02-30T00:00:00", D1, None),
        ("a", "ON", "", D1, None),
    ])
    clean = validation.clean_events(raw).collect()
    assert sorted(r.production_line_id for r in clean) == [" NA", "a"]
    bad = validation.quarantined_events(raw).collect()
    assert len(bad) == 10
    assert {r.raw_timestamp for r in bad if r.event_time is None} == {"junk", "2024-02-30T00:00:00", ""}
    reasons = {r.error_reason: r.rejected_rows for r in validation.quarantine_reason_counts(raw).collect()}
    assert reasons == {"unknown_status": 4, "missing_line_id": 3, "bad_timestamp": 3}


def test_time_parsing(spark):
    df = spark.createDataFrame(
        [(x,) for x in [
            "2024-01-01T00:00:00", "2024-01-01 00:00:00", "2024-01-01T00:00:00.600",
            "2024-01-01T00:00:00.499999", "2024-12-31T23:59:59.5", "2024-01-01T24:00:00",
            "2024-01-01", "2024-01-01T00:00:00Z", " 2024-01-01T00:00:00", "2023-02-29T00:00:00",
            "2024-13-01T00:00:00", None,
        ]],
        "t string",
    )
    got = {r.t: (r.s, r.l) for r in df.select("t", parse_strict("t").alias("s"), parse_lenient("t").alias("l")).collect()}
    base = dt.datetime(2024, 1, 1)
    assert got["2024-01-01T00:00:00"] == (base, base)
    assert got["2024-01-01 00:00:00"] == (None, base)
    assert got["2024-01-01T00:00:00.600"] == (None, base + dt.timedelta(seconds=1))
    assert got["2024-01-01T00:00:00.499999"] == (None, base)
    assert got["2024-12-31T23:59:59.5"] == (None, dt.datetime(2025, 1, 1))
    for bad in ["2024-01-01T24:00:00", "2024-01-01", "2024-01-01T00:00:00Z", " 2024-01-01T00:00:00",
                "2023-02-29T00:00:00", "2024-13-01T00:00:00", None]:
        assert got[bad] == (None, None), bad


def test_zone_free_durations(spark):
    """A cycle across a daylight-saving change lasts its wall-clock length."""
    from floorwatch.operators import cycles

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        fact = spark.createDataFrame(
            [(1, "a", 1, dt.datetime(2024, 3, 10, 1, 30)), (2, "a", 3, dt.datetime(2024, 3, 10, 3, 30))],
            FACT_SCHEMA,
        )
        assert [r.duration_seconds for r in cycles.cycle_durations(fact).collect()] == [7200]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_columns_bind_by_name(spark):
    df = spark.createDataFrame([("x", _t(0), "ON", "a")], "extra string, timestamp string, status string, production_line_id string")
    bound = bind_raw_columns(df)
    assert bound.columns[:3] == ["production_line_id", "status", "timestamp"]
    assert validation.clean_events(bound).count() == 1
    with pytest.raises(MissingColumnError, match="status"):
        bind_raw_columns(spark.createDataFrame([("a", _t(0))], "production_line_id string, timestamp string"))


def _appended(result):
    return sorted((r.production_line_id, r.status_id, r.event_time) for r in result.appended.collect())


@pytest.mark.parametrize("mode, expected", [("global", 1), ("per_line", 3), ("key", 3)])
def test_load_rules(spark, mode, expected):
    history = [(1, "A", 2, dt.datetime(2024, 1, 1, 0, 1, 40))]  # A@100
    wh = _wh(spark, history)
    raw = _raw(spark, [("A", "ON", _t(100), D1, None), ("B", "ON", _t(90), D1, None),
                       ("B", "ON", _t(100), D1, None), ("B", "ON", _t(110), D1, None)])
    result = load_plan.run_load(wh, raw, mode=mode)
    assert len(_appended(result)) == expected
    keys = [r.event_key for r in result.appended.collect()]
    assert len(set(keys)) == len(keys) and min(keys) > 1
    again = load_plan.run_load(wh, raw, mode=mode)
    assert again.appended.count() == 0


@pytest.mark.parametrize("mode, expected", [("global", 0), ("per_line", 0), ("key", 1)])
def test_late_rows(spark, mode, expected):
    wh = _wh(spark, [(1, "A", 2, dt.datetime(2024, 1, 1, 0, 1, 40))])
    result = load_plan.run_load(wh, _raw(spark, [("A", "ON", _t(50), D1, None)]), mode=mode)
    assert result.appended.count() == expected


def test_conflicts_and_long_ids_are_rejected(spark):
    wh = _wh(spark)
    raw = _raw(spark, [
        ("A", "ON", _t(1), D1, None), ("A", "ON", _t(1), D1, None),
        ("A", "ON", _t(2), D1, None), ("A", "STOP", _t(2), D1, None),
        ("abcdefghijk", "ON", _t(3), D1, None),
    ])
    result = load_plan.run_load(wh, raw, mode="global")
    assert _appended(result) == [("A", 2, dt.datetime(2024, 1, 1, 0, 0, 1))]
    reasons = sorted(r.error_reason for r in result.rejected.collect())
    assert reasons == ["conflicting_key", "conflicting_key", "line_id_too_long"]
    assert sorted(r.production_line_id for r in wh.lines().collect()) == ["A"]
    assert {r.error_reason for r in wh.rejects().collect()} == {"conflicting_key", "line_id_too_long"}
    with pytest.raises(load_plan.ConflictingBatchError):
        load_plan.run_load(_wh(spark), raw, mode="global", on_conflict="raise")


def test_validate_only_writes_only_quarantine(spark):
    import os

    from floorwatch.sources.quarantine import read_quarantine

    root = tempfile.mkdtemp(prefix="floorwatch-wh-")
    wh = Warehouse(spark, f"{root}/wh")
    raw = _raw(spark, [("A", "IDLE", _t(1), D1, None), ("A", "ON", _t(2), D1, None)])
    load_plan.run_load(wh, raw, load_data=False)
    assert os.listdir(f"{root}/wh") == ["quarantine"]
    back = read_quarantine(spark, wh.quarantine_path, ["production_line_id", "status_name"])
    assert [(r[0], r[1]) for r in back.collect()] == [("A", "IDLE")]


def test_validate_only_and_header_only(spark):
    wh = _wh(spark)
    raw = _raw(spark, [("A", "IDLE", _t(1), D1, None)])
    load_plan.run_load(wh, raw, load_data=False)
    assert wh.fact().count() == 0 and wh.lines().count() == 0
    empty = _raw(spark, [])
    result = load_plan.run_load(wh, empty)
    assert result.appended.count() == 0


def _deliveries(spark):
    # made-up deliveries: late rows, re-sends, a conflict inside one delivery
    return _raw(spark, [
        ("A", "START", _t(10), D1, None), ("A", "STOP", _t(20), D1, None), ("B", "ON", _t(15), D1, None),
        ("A", "ON", _t(5), D2, None), ("A", "START", _t(30), D2, None), ("B", "STOP", _t(25), D2, None),
        ("B", "ON", _t(25), D2, None), ("A", "STOP", _t(20), D2, None),
        ("B", "STOP", _t(26), D3, None), ("A", "STOP", _t(40), D3, None), ("A", "ON", _t(5), D3, None),
        ("C", "IDLE", _t(1), D3, None),
    ])


def _rows(df):
    return sorted((r.production_line_id, r.status_id, r.event_time, r.delivery_date) for r in df.collect())


def _one_by_one(spark, raw, mode):
    """Brute force: one plain load per delivery, in order."""
    wh = _wh(spark)
    out = []
    for day in sorted({r.delivery_date for r in raw.select("delivery_date").collect()}):
        res = load_plan.run_load(wh, raw.where(F.col("delivery_date") == F.lit(day)), mode=mode)
        out += [(r.production_line_id, r.status_id, r.event_time, day) for r in res.appended.collect()]
    return sorted(out)


@pytest.mark.parametrize("mode", ["global", "key"])
def test_replay_steps_match_one_by_one(spark, mode):
    raw = _deliveries(spark)
    expected = _one_by_one(spark, raw, mode)
    for budget in (1, 5, 1000):
        got = replay.replay_deliveries(_wh(spark), raw, mode=mode, deliveries_per_step=budget)
        assert _rows(got) == expected, budget
        keys = [r.event_key for r in got.collect()]
        assert len(set(keys)) == len(keys)


def test_replay_restart(spark):
    raw = _deliveries(spark)
    whole = _wh(spark)
    full = _rows(replay.replay_deliveries(whole, raw, mode="key", deliveries_per_step=1))
    full_rejects = sorted((r.production_line_id, r.error_reason) for r in whole.rejects().collect())
    wh = _wh(spark)
    replay.replay_deliveries(wh, raw, mode="key", deliveries_per_step=1, max_steps=1)
    # a stop inside the next delivery: its rows were written, its progress was not
    replay._append_step(wh, raw.where(F.col("delivery_date") == F.lit(D2)), "key", dt.datetime(2024, 1, 4))
    resumed = replay.replay_deliveries(wh, raw, mode="key", deliveries_per_step=1)
    assert _rows(resumed) == full
    assert replay.replay_deliveries(wh, raw, mode="key", deliveries_per_step=1).count() == len(full)
    assert sorted((r.production_line_id, r.error_reason) for r in wh.rejects().collect()) == full_rejects


def test_mark_counts_loads_missing_from_the_log(spark):
    """Fact rows written by a load that stopped before logging still raise the mark and key."""
    history = [(5, "A", 2, dt.datetime(2024, 1, 1, 0, 1, 40))]
    wh = _wh(spark, history)
    assert wh.mark_and_max_key() == (dt.datetime(2024, 1, 1, 0, 1, 40), 5)
    stray = spark.createDataFrame(
        [(9, "B", 2, dt.datetime(2024, 1, 2), "stopped-load", None)],
        "event_key bigint, production_line_id string, status_id tinyint, event_time timestamp_ntz, "
        "load_id string, delivery_date date",
    )
    stray.write.mode("append").partitionBy("load_id").parquet(wh.path("fact"))
    assert wh.mark_and_max_key() == (dt.datetime(2024, 1, 2), 9)
    result = load_plan.run_load(wh, _raw(spark, [("C", "ON", "2024-01-03T00:00:00", D1, None)]))
    assert [r.event_key for r in result.appended.collect()] == [10]
    assert wh.mark_and_max_key() == (dt.datetime(2024, 1, 3), 10)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_load_rules_ignore_session_time_zone(spark, zone):
    """The mark and time ranges are zone-less literals, whatever the session zone."""
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for mode, expected in [("global", 1), ("key", 3)]:
            wh = _wh(spark, [(1, "A", 2, dt.datetime(2024, 1, 1, 0, 1, 40))])
            raw = _raw(spark, [("A", "ON", _t(100), D1, None), ("B", "ON", _t(90), D1, None),
                               ("B", "ON", _t(100), D1, None), ("B", "ON", _t(110), D1, None)])
            assert load_plan.run_load(wh, raw, mode=mode).appended.count() == expected, mode
            replayed = replay.replay_deliveries(_wh(spark, [(1, "A", 2, dt.datetime(2024, 1, 1, 0, 1, 40))]), raw, mode=mode)
            assert replayed.count() == expected, mode
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_line_marks_count_loads_without_marks(spark):
    """A stopped load's rows still set their lines' marks for the per-line rule."""
    wh = _wh(spark, [(5, "A", 2, dt.datetime(2024, 1, 1, 0, 1, 40))])
    stray = spark.createDataFrame(
        [(9, "B", 2, dt.datetime(2024, 1, 2), "stopped-load", None)],
        "event_key bigint, production_line_id string, status_id tinyint, event_time timestamp_ntz, "
        "load_id string, delivery_date date",
    )
    stray.write.mode("append").partitionBy("load_id").parquet(wh.path("fact"))
    marks = {r[0]: r[1] for r in wh.line_marks().collect()}
    assert marks == {"A": dt.datetime(2024, 1, 1, 0, 1, 40), "B": dt.datetime(2024, 1, 2)}
    raw = _raw(spark, [("B", "ON", "2024-01-01T12:00:00", D1, None), ("A", "ON", "2024-01-01T12:00:00", D1, None)])
    result = load_plan.run_load(wh, raw, mode="per_line")
    assert [r.production_line_id for r in result.appended.collect()] == ["A"]
    assert {r[0]: r[1] for r in wh.line_marks().collect()}["A"] == dt.datetime(2024, 1, 1, 12)


def test_reset_starts_over_only_when_asked(spark):
    wh = _wh(spark, history=[(7, "a", 1, dt.datetime(2023, 1, 1))])
    load_plan.run_load(wh, _raw(spark, [("a", "ON", _t(5), D1, None), ("b", "junk", _t(6), D1, None)]))
    assert Warehouse(spark, wh.root, history_fact=wh.history_fact).setup().fact().count() == 2
    before = wh.path("fact"), wh.history_fact

    wh.setup(reset=True)
    assert wh.fact().count() == wh.lines().count() == wh.rejects().count() == 0 and wh.statuses().count() == 3
    load_plan.run_load(wh, _raw(spark, [("b", "ON", _t(2), D1, None), ("a", "STOP", _t(1), D1, None), ("long-line-id", "ON", _t(1), D1, None)]))
    expected = [(1, "a", 3), (2, "b", 2)]
    rows = lambda df: sorted(tuple(r)[:3] for r in df.collect())
    assert rows(wh.fact()) == rows(spark.table("fact_events")) == expected
    assert rows(Warehouse(spark, wh.root, history_fact=before[1]).setup().fact()) == expected  # opens at the newest generation
    assert sorted(r[0] for r in wh.lines().collect()) == ["a", "b"]
    assert spark.read.parquet(before[0]).count() == spark.read.parquet(before[1]).count() == 1  # what was there stays on disk


def test_failed_reset_changes_nothing(spark):
    wh = _wh(spark, history=[(7, "a", 1, dt.datetime(2023, 1, 1))])
    with pytest.raises(Exception):
        wh.setup(statuses=spark.range(1), reset=True)
    assert wh.fact().count() == Warehouse(spark, wh.root, history_fact=wh.history_fact).fact().count() == 1


def test_current_folders_hold_only_current_rows(spark):
    wh = _wh(spark)
    for bad in (["x", "y"], ["z"]):
        load_plan.run_load(wh, _raw(spark, [("a", b, _t(1), D1, None) for b in bad]))
        wh.write_report(spark.createDataFrame([("Q1", b, "m", 1.0) for b in bad], "section string, item string, metric string, minutes double"))
    assert [r.status_name for r in spark.read.option("header", True).csv(wh.current_quarantine).collect()] == ["z"]
    assert [r.item for r in spark.read.parquet(wh.current_report).collect()] == ["z"]
