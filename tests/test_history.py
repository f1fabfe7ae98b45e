"""Totals after each delivery, compared with totals computed anew for every delivery."""

import datetime as dt
import random

import pytest

from floorwatch.operators.history import report_history
from floorwatch.operators.intervals import event_sequences, event_state_time, line_uptime_downtime
from floorwatch.streaming.event_load import line_totals, refresh_line_totals
from tests.fixtures import status_frame
from tests.test_loads import _wh

DAY = dt.datetime(2024, 3, 1)
COLUMNS = "production_line_id string, status_id byte, event_time timestamp_ntz, delivery_date date"


def _frames(spark, events, deliveries):
    stored = spark.createDataFrame([e for e in events if e[3] is None], COLUMNS)
    appended = spark.createDataFrame([e for e in events if e[3]], COLUMNS)
    return stored, appended, spark.createDataFrame([(d,) for d in deliveries], "delivery_date date")


def _plain(events, day):
    """Totals over the events known on ``day``, line by line."""
    lines, cycles = {}, []
    for line in sorted({e[0] for e in events}):
        known = sorted((at, status) for name, status, at, arrived in events if name == line and (arrived is None or arrived <= day))
        gaps = [(s, int((b - a).total_seconds())) for (a, s), (b, _) in zip(known, known[1:])]
        if known:
            side = lambda wanted: None if len(known) == 1 and known[0][1] in wanted else sum(g for s, g in gaps if s in wanted)
            lines[line] = side((1, 2)), side((3,))
        bounds = [e for e in known if e[1] != 2]
        cycles += [int((b - a).total_seconds()) for (a, _), (b, s) in zip(bounds, bounds[1:]) if s == 3]
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    top = min(lines, key=lambda n: (lines[n][1] is None, -(lines[n][1] or 0), n), default=None)
    return (sum(e[3] == day for e in events), total([u for u, _ in lines.values()]), total([d for _, d in lines.values()]),
            total(cycles), top, lines[top][1] if top else None)


@pytest.mark.parametrize("seed,stored_share", [(1, 0.4), (2, 0.0), (3, 0.9)])
def test_equals_totals_computed_anew(spark, seed, stored_share):
    draw = random.Random(seed)
    days = [DAY.date() + dt.timedelta(days=d) for d in (0, 1, 2, 5, 6, 11)]
    times = {(draw.choice("aab"), draw.randrange(0, 400_000, 1000)) for _ in range(150)}
    events = [(line, draw.choice((1, 2, 3)), DAY + dt.timedelta(seconds=s), None if draw.random() < stored_share else draw.choice(days[1:5]))
              for line, s in sorted(times)]
    events.append(("lone", 3, DAY, days[1]))
    stored, appended, deliveries = _frames(spark, events, days)
    got = {r[0]: tuple(r)[1:] for r in report_history(stored, appended, status_frame(spark), deliveries).collect()}
    assert got == {day: _plain(events, day) for day in days}


def test_late_stop_and_no_events(spark):
    one, two, three = (DAY.date() + dt.timedelta(days=d) for d in range(3))
    at = lambda s: DAY + dt.timedelta(seconds=s)
    events = [("a", 3, at(0), two), ("a", 1, at(100), two), ("a", 2, at(40), three)]
    stored, appended, deliveries = _frames(spark, events, [one, two, three])
    rows = sorted(tuple(r) for r in report_history(stored, appended, status_frame(spark), deliveries).collect())
    assert rows == [(one, 0, None, None, None, None, None), (two, 2, 0, 100, None, "a", 100), (three, 1, 60, 40, None, "a", 40)]
    assert report_history(stored, appended.limit(0), status_frame(spark), deliveries.limit(0)).count() == 0



def test_kept_line_totals_follow_each_load(spark):
    at = lambda s: DAY + dt.timedelta(seconds=s)
    day = 86_400
    loads = [[("a", 1, 0), ("a", 3, 9 * day), ("one", 3, 5)], [("a", 3, 4 * day), ("a", 2, 4 * day + 7), ("new", 1, 3)],
             [("one", 1, 2), ("new", 3, 2 * day), ("a", 3, 20 * day), ("other", 2, 1)], []]
    wh, key = _wh(spark), 0
    for n, events in enumerate(loads):
        rows = [(key + i + 1, line, status, at(s)) for i, (line, status, s) in enumerate(events)]
        key += len(rows)
        if rows:
            wh.append_fact(spark.createDataFrame(rows, "event_key long, production_line_id string, status_id byte, event_time timestamp_ntz"), f"load{n}")
        refresh_line_totals(wh)
        anew = line_uptime_downtime(event_state_time(event_sequences(wh.fact(), wh.statuses())))
        assert sorted(map(tuple, line_totals(wh).collect())) == sorted(map(tuple, anew.collect()))
