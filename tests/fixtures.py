"""Small inputs built by the tests (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from floorwatch.model import FACT_SCHEMA, STATUS_CODES

DAY = dt.datetime(2020, 10, 7)


def _every_15(start: str, end: str, skip=()):
    t = dt.datetime.combine(DAY.date(), dt.time.fromisoformat(start))
    stop = dt.datetime.combine(DAY.date(), dt.time.fromisoformat(end))
    out = []
    while t <= stop:
        if t.time().isoformat() not in skip:
            out.append(t)
        t += dt.timedelta(minutes=15)
    return out


def _at(*times):
    return [dt.datetime.combine(DAY.date(), dt.time.fromisoformat(x)) for x in times]


def golden_events():
    """The 70-event sample day of four lines: (line, status name, time)."""
    rows = []
    rows += [("gr-np-08", "ON", t) for t in _every_15("01:00:08", "05:45:08")]
    rows += [("gr-np-08", "STOP", t) for t in _at("05:55:08")]
    rows += [("gr-np-22", "START", t) for t in _at("03:05:02")]
    rows += [("gr-np-22", "ON", t) for t in _every_15("03:15:02", "05:45:02")]
    rows += [("gr-np-47", "START", t) for t in _at("01:33:20", "02:15:02", "05:00:00")]
    rows += [("gr-np-47", "ON", t) for t in _every_15("01:45:20", "02:00:20")]
    rows += [("gr-np-47", "ON", t) for t in _every_15("02:30:20", "04:00:20")]
    rows += [("gr-np-47", "ON", t) for t in _every_15("05:00:20", "05:45:20")]
    rows += [("gr-np-47", "STOP", t) for t in _at("02:03:20", "04:15:02", "05:55:17")]
    rows += [("gr-np-55", "ON", t) for t in _every_15("01:00:00", "06:00:00", skip=("02:30:00", "04:30:00", "05:30:00"))]
    return rows


def fact_frame(spark, events):
    """Fact rows from (line, status name, time) tuples, keys in time order."""
    ordered = sorted(events, key=lambda e: (e[2], e[0]))
    rows = [(i + 1, line, STATUS_CODES[s], t) for i, (line, s, t) in enumerate(ordered)]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def status_frame(spark):
    return spark.createDataFrame([(c, n) for n, c in STATUS_CODES.items()], "status_id tinyint, status_name string")


def seconds_case(line, spec):
    """'START@0 ON@10' -> events at DAY plus the given seconds."""
    out = []
    for item in spec.split():
        status, sec = item.split("@")
        out.append((line, status, DAY + dt.timedelta(seconds=int(sec))))
    return out


EDGE_CASES = {
    "normal": "START@0 ON@10 STOP@30 START@50 STOP@90",
    "dstop": "START@0 STOP@10 STOP@40",
    "dstart": "START@0 START@10 STOP@40",
    "open": "START@0 ON@10",
    "nostart": "ON@0 STOP@10",
    "onstop": "STOP@0 ON@10 STOP@30",
    "lstart": "START@0",
    "lstop": "STOP@0",
}
