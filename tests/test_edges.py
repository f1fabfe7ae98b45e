"""Sequence edge cases: repeated STOPs and STARTs, open cycles, one-event lines."""

import pytest

from floorwatch.operators import cycles, intervals, kpis, quality
from tests.fixtures import EDGE_CASES, fact_frame, seconds_case, status_frame

EXPECTED = {
    # line: (cycles, strict cycles, uptime, downtime, violations)
    "normal": ([30, 40], [30, 40], 70, 20, 0),
    "dstop": ([10, 30], [10], 10, 30, 1),
    "dstart": ([30], [30], 40, 0, 1),
    "open": ([], [], 10, 0, 0),
    "nostart": ([], [], 10, 0, 0),
    "onstop": ([30], [], 20, 10, 1),
    "lstart": ([], [], None, 0, 0),
    "lstop": ([], [], 0, None, 0),
}


@pytest.fixture(scope="module")
def edges(spark):
    events = [e for line, spec in EDGE_CASES.items() for e in seconds_case(line, spec)]
    return fact_frame(spark, events), status_frame(spark)


def _per_line(df, value):
    out = {}
    for r in df.collect():
        out.setdefault(r.production_line_id, []).append(r[value])
    return {k: sorted(v) for k, v in out.items()}


def test_cycles(edges):
    fact, _ = edges
    got = _per_line(cycles.cycle_durations(fact), "duration_seconds")
    strict = _per_line(cycles.cycle_durations(fact, require_start=True), "duration_seconds")
    for line, (cyc, st, *_rest) in EXPECTED.items():
        assert got.get(line, []) == cyc, line
        assert strict.get(line, []) == st, line


def test_uptime_downtime(edges):
    fact, statuses = edges
    totals = intervals.line_uptime_downtime(intervals.event_state_time(intervals.event_sequences(fact, statuses)))
    got = {r[0]: (r[1], r[2]) for r in totals.collect()}
    for line, (_c, _s, up, down, _v) in EXPECTED.items():
        assert got[line] == (up, down), line


def test_line_figures_hold_uptime_downtime_and_cycles_of_one_pass(edges):
    got = {r[0]: tuple(r)[1:] for r in kpis.line_figures(*edges, bucket_seconds=20).collect()}
    assert got == {line: (up, down, sum(cyc) if cyc else None) for line, (cyc, _s, up, down, _v) in EXPECTED.items()}


def test_violations(edges):
    fact, statuses = edges
    v = quality.sequence_violations(intervals.event_sequences(fact, statuses), statuses)
    counts = {}
    for r in v.collect():
        counts[r.production_line_id] = counts.get(r.production_line_id, 0) + 1
    for line, (*_x, expected) in EXPECTED.items():
        assert counts.get(line, 0) == expected, line


def test_q3_ranking(edges):
    fact, statuses = edges
    totals = intervals.line_uptime_downtime(intervals.event_state_time(intervals.event_sequences(fact, statuses)))
    ranked = [r.production_line_id for r in kpis.downtime_ranking(totals).orderBy("rank").collect()]
    assert ranked[0] == "dstop"
    assert ranked[-1] == "lstop"
    zero = [line for line in ranked if EXPECTED[line][3] == 0]
    assert zero == sorted(zero)
    assert [r.production_line_id for r in kpis.q3_top_downtime(totals, 1).collect()] == ["dstop"]


def test_strict_cycles_within_uptime(edges):
    fact, statuses = edges
    totals = {r[0]: r[1] or 0 for r in intervals.line_uptime_downtime(
        intervals.event_state_time(intervals.event_sequences(fact, statuses))).collect()}
    for line, durations in _per_line(cycles.cycle_durations(fact, require_start=True), "duration_seconds").items():
        assert sum(durations) <= totals[line]


def test_daily_split_matches_totals(spark):
    """Intervals cut at midnight still sum to the line totals."""
    import datetime as dt

    events = [
        ("a", "START", dt.datetime(2024, 3, 9, 22, 0, 0)),
        ("a", "STOP", dt.datetime(2024, 3, 12, 1, 0, 0)),
        ("a", "ON", dt.datetime(2024, 3, 13, 0, 0, 0)),
        ("a", "STOP", dt.datetime(2024, 3, 13, 0, 0, 30)),
    ]
    fact, statuses = fact_frame(spark, events), status_frame(spark)
    seq = intervals.event_sequences(fact, statuses)
    daily = {(r.day.isoformat(), r.uptime_seconds, r.downtime_seconds) for r in intervals.daily_line_uptime(seq).collect()}
    assert daily == {
        ("2024-03-09", 7200, 0),
        ("2024-03-10", 86400, 0),
        ("2024-03-11", 86400, 0),
        ("2024-03-12", 3600, 82800),
        ("2024-03-13", 30, 0),
    }
