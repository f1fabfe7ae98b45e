"""State periods, shifts, simultaneous stops and restated days on small hand-worked cases."""

import datetime as dt

import pytest

from floorwatch.operators import intervals, periods, restatement
from floorwatch.operators.sequencing import with_next_events
from pyspark.sql import functions as F
from tests.fixtures import DAY, EDGE_CASES, fact_frame, seconds_case, status_frame

HOUR = 3600


def _at(seconds):
    return DAY + dt.timedelta(seconds=seconds)


def _sequences(spark, *events):
    return intervals.event_sequences(fact_frame(spark, [e for case in events for e in case]), status_frame(spark))


def _day(n):
    return DAY.date() + dt.timedelta(days=n)


@pytest.mark.parametrize("bucket_seconds", [7, 3600])
def test_periods_merge_equal_states_across_buckets(spark, bucket_seconds):
    events = [e for line, spec in EDGE_CASES.items() for e in seconds_case(line, spec)]
    found = {}
    for r in periods.line_state_periods(fact_frame(spark, events), status_frame(spark), bucket_seconds).orderBy("start_time").collect():
        found.setdefault(r.production_line_id, []).append(
            (r.state, int((r.start_time - DAY).total_seconds()), int((r.end_time - DAY).total_seconds()), r.is_open, r.duration_seconds, r.events))
    assert found == {
        "normal": [("running", 0, 30, False, 30, 2), ("stopped", 30, 50, False, 20, 1), ("running", 50, 90, False, 40, 1), ("stopped", 90, 90, True, 0, 1)],
        "dstop": [("running", 0, 10, False, 10, 1), ("stopped", 10, 40, True, 30, 2)],
        "dstart": [("running", 0, 40, False, 40, 2), ("stopped", 40, 40, True, 0, 1)],
        "open": [("running", 0, 10, True, 10, 2)],
        "nostart": [("running", 0, 10, False, 10, 1), ("stopped", 10, 10, True, 0, 1)],
        "onstop": [("stopped", 0, 10, False, 10, 1), ("running", 10, 30, False, 20, 1), ("stopped", 30, 30, True, 0, 1)],
        "lstart": [("running", 0, 0, True, 0, 1)],
        "lstop": [("stopped", 0, 0, True, 0, 1)],
    }


def test_shifts_cut_intervals_and_reach_past_midnight(spark):
    seq = _sequences(spark, seconds_case("a", f"START@{5 * HOUR} STOP@{7 * HOUR} START@{31 * HOUR} STOP@{31 * HOUR + 10}"), seconds_case("b", "STOP@0"))
    shifts = spark.createDataFrame([("early", 6 * HOUR, 14 * HOUR), ("late", 14 * HOUR, 22 * HOUR), ("night", 22 * HOUR, 6 * HOUR)],
                                   "shift_name string, start_second int, end_second int")
    found = {tuple(r) for r in periods.shift_uptime_report(seq, shifts).collect()}
    assert found == {("a", _day(-1), "night", HOUR, 0), ("a", _day(0), "early", HOUR, 7 * HOUR), ("a", _day(0), "late", 0, 8 * HOUR),
                     ("a", _day(0), "night", 0, 8 * HOUR), ("a", _day(1), "early", 10, HOUR)}
    whole_day = spark.createDataFrame([("all", 6 * HOUR, 6 * HOUR)], shifts.schema)
    assert {tuple(r) for r in periods.shift_uptime_report(seq, whole_day).collect()} == {
        ("a", _day(-1), "all", HOUR, 0), ("a", _day(0), "all", HOUR, 23 * HOUR), ("a", _day(1), "all", 10, HOUR)}
    assert periods.shift_uptime_report(seq, shifts.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periods.shift_uptime_report(seq, spark.range(101).selectExpr("'x' as shift_name", "0 as start_second", "1 as end_second"))


def test_simultaneous_stops_carry_over_midnight(spark):
    day = 24 * HOUR
    seq = _sequences(
        spark,
        seconds_case("a", f"STOP@100 STOP@200 ON@{2 * day + 50}"),  # two stops in a row are one stopped line
        seconds_case("b", f"STOP@300 ON@400 STOP@500 ON@600 STOP@{3 * day}"),
        seconds_case("c", "STOP@400 ON@450"),  # stops as b restarts
        seconds_case("d", f"STOP@{4 * day - 10} ON@{4 * day}"),
    )
    found = {tuple(r) for r in periods.simultaneous_stops(seq).collect()}
    assert found == {(_day(0), 2, _at(300), 250), (_day(1), 1, _at(day), day), (_day(2), 1, _at(2 * day), 50), (_day(3), 1, _at(4 * day - 10), 10)}


def test_successors_of_several_kinds_in_one_pass(spark):
    rows = [("a", _at(t), t, t % 3 == 0) for t in range(0, 40, 4)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, n int, third boolean")
    for r in with_next_events(df, "k", "t", {"next_": F.lit(True), "third_": F.col("third")}, ["n"], bucket_seconds=5).collect():
        later = [n for _, _, n, _ in rows if n > r.n]
        assert r.next_n == min(later, default=None) and r.third_n == min((n for n in later if n % 3 == 0), default=None)


def test_restatement_lists_whole_days_that_changed(spark):
    day = 24 * HOUR
    old = [*seconds_case("late", f"START@0 STOP@{day} ON@{2 * day}"), *seconds_case("open", "STOP@10"), *seconds_case("same", f"ON@0 ON@{day}")]
    new = [*seconds_case("late", f"STOP@{HOUR} START@{2 * HOUR} ON@{HOUR + day}"), *seconds_case("open", f"ON@{9 * day} ON@{10 * day}"),
           *seconds_case("new", f"ON@{day} STOP@{day + 5} ON@{day + 6}"), *seconds_case("same", f"ON@{HOUR}")]
    found = restatement.uptime_restatement(fact_frame(spark, old), fact_frame(spark, new), status_frame(spark), _at(2 * day))
    assert {tuple(r) for r in found.collect()} == {
        ("late", _day(0), day, 23 * HOUR, 0, HOUR), ("late", _day(1), 0, 23 * HOUR, day, HOUR), ("new", _day(1), 0, 5, 0, 1),
        ("open", _day(0), 0, 0, 0, day - 10), ("open", _day(1), 0, 0, 0, day), ("open", _day(2), 0, 0, 0, day)}
    assert restatement.uptime_restatement(fact_frame(spark, old).limit(0), fact_frame(spark, new), status_frame(spark), None).count() == 0
