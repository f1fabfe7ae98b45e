"""Archiving old events and repairing quarantined rows, on small made-up tables."""

import datetime as dt

import pytest

from floorwatch.operators import kpis
from floorwatch.plans.archive import archive_events
from floorwatch.plans.load import run_load
from floorwatch.plans.repair import run_repair_load
from floorwatch.sources.quarantine import read_quarantine
from floorwatch.sources.warehouse import Warehouse
from tests.fixtures import DAY, EDGE_CASES, fact_frame, seconds_case
from tests.test_loads import D1, _raw, _t, _wh


def _at(seconds):
    return DAY + dt.timedelta(seconds=seconds)


@pytest.fixture()
def floor(spark, tmp_path):
    events = [e for line, spec in EDGE_CASES.items() for e in seconds_case(line, spec)]
    fact_frame(spark, events).write.parquet(f"{tmp_path}/history")
    return Warehouse(spark, f"{tmp_path}/wh", history_fact=f"{tmp_path}/history").setup()


def _totals(wh):
    return {r[0]: tuple(v or 0 for v in r[1:]) for r in kpis.line_figures(wh.fact(), wh.statuses()).collect()}


def test_archive_keeps_every_total(floor):
    before, events = _totals(floor), {tuple(r) for r in floor.fact().collect()}
    for cutoff in (35, 35, 60):
        rows = {r.production_line_id: r for r in archive_events(floor, _at(cutoff)).collect()}
        after = _totals(floor)
        assert set(rows) == set(after) == set(before)
        for line, r in rows.items():
            archived = r.archived_uptime_seconds, r.archived_downtime_seconds, r.archived_cycle_seconds
            assert tuple(a + b for a, b in zip(archived, after[line])) == before[line]
        moved, left = ([tuple(r) for r in df.collect()] for df in (floor.archived_events(), floor.fact()))
        assert len(moved) + len(left) == len(events) and {*moved, *left} == events
        assert len(moved) == sum(r.archived_events for r in rows.values()) and len(left) == sum(r.retained_events for r in rows.values())
        if cutoff == 35:  # START@0 ON@10 STOP@30 | START@50 STOP@90
            assert tuple(rows["normal"])[1:] == (_at(30), 2, 3, 30, 0, 1, 30)
            assert tuple(rows["open"])[1:] == (_at(0), 0, 2, 0, 0, 0, 0)
    assert tuple(rows["normal"])[1:] == (_at(50), 3, 2, 30, 20, 1, 30)


def test_stopped_archiving_changes_nothing(floor, monkeypatch):
    before = sorted(floor.fact().collect())
    monkeypatch.setattr("floorwatch.sources.fs.write_text", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        archive_events(floor, _at(35))
    assert sorted(floor.fact().collect()) == before and floor.archived_events() is None
    monkeypatch.undo()
    archive_events(floor, _at(35))
    assert sorted(floor.fact().unionByName(floor.archived_events()).collect()) == before


def test_loads_after_archiving(spark):
    wh = _wh(spark)
    first = _raw(spark, [("a", s, _t(i), D1, None) for i, s in enumerate(("START", "ON", "STOP", "START"))])
    run_load(wh, first, mode="key")
    archive_events(wh, dt.datetime(2025, 1, 1))
    assert (wh.fact().count(), wh.archived_events().count()) == (1, 3)
    assert run_load(wh, first, mode="key").appended.count() == 0
    assert [r.event_key for r in run_load(wh, _raw(spark, [("a", "STOP", _t(9), D1, None)])).appended.collect()] == [5]
    assert wh.fact().count() == 2


def test_repair_fills_gaps_only(spark):
    # Made-up rows, badly written on purpose.
    wh = _wh(spark, [(1, "a", 1, dt.datetime(2024, 1, 1))])
    spaced = lambda s: _t(s).replace("T", " ")
    raw = _raw(spark, [
        ("a", "stop", _t(0), D1, None),                  # the fact has this time
        ("a", "ON", _t(1), D1, None), ("a", "stop", _t(1), D1, None),  # clean data wins
        ("a", "ON", _t(2), D1, None), ("a", "STOP", _t(2), D1, None), ("a", " on ", _t(2), D1, None),  # also where it is rejected
        ("a", " Ｓｔart ", spaced(3), D1, None), ("a", "start", _t(3), D1, "again"),
        ("a", "on", _t(4), D1, None), ("a", "STOP", spaced(4), D1, None),  # two statuses
        ("b" * 11, "on", _t(5), D1, None),
        ("new", "STOP", _t(6) + ".5", D1, None),
        ("a", "\tON", _t(8), D1, None), ("a", "ON", "soon", D1, "kept"), ("NA", "on", _t(8), D1, None), (None, "ON", _t(8), D1, None),
    ])
    added = sorted(tuple(r)[1:] for r in run_repair_load(wh, raw).collect())
    base = dt.datetime(2024, 1, 1)
    assert added == [("a", 1, base + dt.timedelta(seconds=3)), ("new", 3, base + dt.timedelta(seconds=7))]
    keys = [r.event_key for r in wh.fact().collect()]
    assert len(keys) == len(set(keys)) == 4
    assert "new" in {r[0] for r in wh.lines().collect()}
    left = read_quarantine(spark, wh.quarantine_path, ["production_line_id", "status_name", "raw_timestamp", "note"]).collect()
    assert sorted((r.production_line_id or "", r.note or "") for r in left) == [("", ""), ("NA", ""), ("a", ""), ("a", "kept")]
    reasons = [r.error_reason for r in wh.rejects().where("event_time >= timestamp_ntz'2024-01-01 00:00:04'").collect()]
    assert reasons.count("conflicting_key") == 2 and reasons.count("line_id_too_long") == 1
    assert run_repair_load(wh, raw).count() == 0
