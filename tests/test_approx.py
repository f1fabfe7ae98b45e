"""Approximate queries stay within their stated error against exact answers."""

import math

from floorwatch.jobs import analytics
from floorwatch.operators.cycles import CYCLE_DURATIONS_SQL
from tests.helpers import duck


def test_cycle_quantiles_are_close_in_rank(spark, sf001):
    con = duck(sf001)
    durations = {}
    for line, d in con.execute(f"SELECT production_line_id, duration_seconds FROM ({CYCLE_DURATIONS_SQL})").fetchall():
        durations.setdefault(line, []).append(d)
    rows = analytics.approx_cycle_duration_quantiles(spark, sf001).collect()
    assert {r.production_line_id for r in rows} == set(durations)
    for r in rows:
        values = sorted(durations[r.production_line_id])
        n = len(values)
        assert r.cycles == n
        assert r.p50_seconds <= r.p90_seconds <= r.p99_seconds
        for q, got in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.production_line_id, q, got)
            assert any(abs(k - target) <= slack for k in ranks), (r.production_line_id, q, got)


def test_daily_active_lines_estimate(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(
        "SELECT CAST(event_time AS DATE), COUNT(DISTINCT production_line_id) FROM stored_events GROUP BY 1"
    ).fetchall())
    events = dict(con.execute("SELECT CAST(event_time AS DATE), COUNT(*) FROM stored_events GROUP BY 1").fetchall())
    rows = analytics.approx_daily_active_lines(spark, sf001).collect()
    assert {r.day for r in rows} == set(exact)
    close = 0
    for r in rows:
        assert r.events == events[r.day]
        assert r.active_lines_estimate >= 1
        err = abs(r.active_lines_estimate - exact[r.day]) / exact[r.day]
        assert err <= 0.10
        close += err <= 0.05
    assert close >= 0.99 * len(rows)
