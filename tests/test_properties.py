"""Properties of the sequencing and validation operators on random made-up inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from floorwatch.operators import intervals, validation
from floorwatch.operators.sequencing import with_next_event
from tests.fixtures import fact_frame, status_frame

BASE = dt.datetime(2024, 1, 1)
STATUSES = ["START", "ON", "STOP"]

events = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(STATUSES), st.integers(0, 4 * 86400)),
    min_size=0,
    max_size=40,
    unique_by=lambda e: (e[0], e[2]),
)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _brute_next(evs):
    by_line = {}
    for line, status, sec in evs:
        by_line.setdefault(line, []).append((sec, status))
    out = {}
    for line, items in by_line.items():
        items.sort()
        for i, (sec, _s) in enumerate(items):
            out[(line, sec)] = items[i + 1][0] if i + 1 < len(items) else None
    return out


@SLOW
@given(evs=events, width=st.sampled_from([1, 97, 3600, 86400]))
def test_next_event_equals_per_line_lead(spark, evs, width):
    df = spark.createDataFrame(
        [(line, BASE + dt.timedelta(seconds=sec), s) for line, s, sec in evs],
        "line string, t timestamp_ntz, s string",
    )
    got = {
        (r.line, int((r.t - BASE).total_seconds())): (None if r.next_t is None else int((r.next_t - BASE).total_seconds()))
        for r in with_next_event(df, "line", "t", ["s"], bucket_seconds=width).collect()
    }
    assert got == _brute_next(evs)


@SLOW
@given(evs=events)
def test_gaps_cover_each_line(spark, evs):
    """Uptime plus downtime equals last minus first time for lines with two or more events."""
    fact = fact_frame(spark, [(line, s, BASE + dt.timedelta(seconds=sec)) for line, s, sec in evs])
    totals = intervals.line_uptime_downtime(intervals.event_state_time(intervals.event_sequences(fact, status_frame(spark))))
    spans = {}
    for line, _s, sec in evs:
        lo, hi, n = spans.get(line, (sec, sec, 0))
        spans[line] = (min(lo, sec), max(hi, sec), n + 1)
    for r in totals.collect():
        lo, hi, n = spans[r.production_line_id]
        if n >= 2:
            assert (r.total_uptime_seconds or 0) + (r.floor_downtime_seconds or 0) == hi - lo


raw_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "", "NA", " a", None]),
        st.sampled_from(["START", "ON", "STOP", "on", " ON", "", None]),
        st.sampled_from(["2024-01-01T00:00:00", "2024-02-30T00:00:00", "junk", "", None, "2024-01-01 00:00:00"]),
    ),
    max_size=30,
)


@SLOW
@given(rows=raw_rows)
def test_clean_plus_quarantined_is_raw(spark, rows):
    raw = spark.createDataFrame(rows, "production_line_id string, status string, timestamp string")
    assert validation.clean_events(raw).count() + validation.quarantined_events(raw).count() == len(rows)


keyed_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "B", "a b"]), st.integers(0, 3 * 86400)),
    max_size=40,
    unique=True,
)


@SLOW
@given(rows=keyed_rows, start=st.integers(1, 10**12), width=st.sampled_from([1, 60, 3600]))
def test_time_positions_are_dense_and_ordered(spark, rows, start, width):
    from floorwatch.operators.ordinals import with_positions, with_time_positions

    df = spark.createDataFrame(
        [(line, BASE + dt.timedelta(seconds=sec)) for line, sec in rows], "line string, t timestamp_ntz"
    )
    ordered = sorted(rows, key=lambda r: (r[1], r[0].encode()))
    expected = {(line, sec): start + i for i, (line, sec) in enumerate(ordered)}

    for numbered in (
        with_time_positions(df, "t", ["line"], name="k", start=start, bucket_seconds=width),
        with_positions(df, [F.col("t"), F.col("line")], name="k", start=start),
    ):
        got = {(r.line, int((r.t - BASE).total_seconds())): r.k for r in numbered.collect()}
        assert got == expected
